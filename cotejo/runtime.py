"""Runtime helpers for multi-step jobs: the checkpoint directory, staging tables and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cotejo.sources import files

T = TypeVar("T")
Stage = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Used to repartition small but compute-heavy data, whose cost adaptive query execution would underestimate.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder; a cluster never does.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cotejo-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cotejo/{label}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet under the checkpoint directory and read it back.

    The result survives executor loss and has no lineage. Unlike a cached or checkpointed DataFrame, it also
    has a known size, so Spark can choose a broadcast join before shuffling the other side.
    The files are deleted when the application exits.
    """
    path = new_staging_path(rows.sparkSession, label)
    staged = _write_and_read(rows, path, partition_by)
    files.delete_on_exit(rows.sparkSession, path)
    return staged


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits.

    Inside the context, Spark also cleans up shuffle files after each step, so peak disk usage is that of the largest
    step rather than the sum of all steps. Write or ``stage`` any result that must outlive the context.
    """
    staged_paths: list[str] = []

    def stage_scratch_table(rows: DataFrame, label: str) -> DataFrame:
        staged_paths.append(path := new_staging_path(spark, label))
        return _write_and_read(rows, path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield stage_scratch_table
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        for path in staged_paths:
            files.delete_folder(spark, path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first exception is raised after running actions finish; pending actions are cancelled.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(
            pool.map(
                lambda action: action(),
                [inherit_job_group(action) for action in actions],
            )
        )
