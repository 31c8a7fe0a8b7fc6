"""Read the input tables with explicit schemas. Each is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotejo.schemas import TABLE_SCHEMAS
from cotejo.sources import files

# Parquet bytes per micro-batch. A backlog is processed in several batches, each committed separately.
BYTES_PER_BATCH = 16 * 2**30

# By default Spark ignores files more than a week older than the newest, which would skip a restored backfill.
_MAX_FILE_AGE = "36500000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and new files, regardless of file age."""
    path = f"{data_dir}/{name}.parquet"
    if not files.is_folder(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
