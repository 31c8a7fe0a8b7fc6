"""Upsert a stream into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotejo.runtime import Stage, is_local_mode, scratch_tables
from cotejo.sources.stored_table import StoredTable

# Rows can arrive weeks late and must not be dropped, so there is no watermark and state must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class UpsertStream:
    """A stream that upserts each micro-batch into a table.

    ``changes`` transforms a batch into the rows to upsert, and may stage temporary tables that last until the commit;
    by default the batch is upserted as is. The batch ID is committed with the data, and the checkpoint is stored in the
    table's directory, so a batch replayed after a failure is detected and not applied twice.
    """

    source: DataFrame
    table: StoredTable
    changes: Callable[[DataFrame, Stage], DataFrame] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a Spark trigger, such as ``processingTime="5 minutes"``."""
        spark = self.source.sparkSession
        settings = dict(STATE_SETTINGS)
        if is_local_mode(spark):
            # State store partitions are never coalesced, and Spark's default of 200 would overload a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        writer = self.source.writeStream.outputMode("update").foreachBatch(
            self.apply_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _temporary_conf_defaults(spark, settings):
            return writer.start(checkpointLocation=f"{self.table.path}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the stream, and return a snapshot of the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, unless it has already been committed."""
        if self.table.has_reached(batch_id):
            # Spark only advances streaming state for batches that are evaluated, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_tables(batch_df.sparkSession) as stage:
                self.table.upsert(
                    self.changes(batch_df, stage) if self.changes else batch_df,
                    batch_id,
                )
