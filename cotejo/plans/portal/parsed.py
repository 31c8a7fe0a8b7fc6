"""The portal's records, parsed once and partitioned by month.

Raw dates are strings in several formats, so date filters cannot be pushed down to a scan of the raw records. This table
supports partition pruning, so an audit reads only its own months and the partition for unparseable dates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.frames import parse_columns
from cotejo.plans.portal.records import filter_in_range_or_undated, quarantine_reason
from cotejo.runtime import stage
from cotejo.schemas import PORTAL_FIELDS

_UNDATED_MONTH = 0


def _parse(raw_df: DataFrame) -> DataFrame:
    flagged_df = raw_df.withColumn("reason", quarantine_reason())
    with_raw_df = flagged_df.withColumn(
        "raw", F.when(F.isnotnull("reason"), F.struct(*raw_df.columns))
    )
    month = F.expr(
        f"coalesce(year(fecha_corte) * 100 + month(fecha_corte), {_UNDATED_MONTH})"
    )
    return parse_columns(with_raw_df, PORTAL_FIELDS).withColumn("month", month)


@dataclass(frozen=True)
class ParsedRecords:
    """A table of typed records partitioned by ``month``. Quarantined records also have ``reason`` and ``raw`` set."""

    table: DataFrame

    @classmethod
    def store(cls, raw_df: DataFrame, start: date, end: date) -> ParsedRecords:
        """Read the raw records once, then parse and stage those that are within the date range or undated."""
        parsed_df = _parse(filter_in_range_or_undated(raw_df, start, end))
        return cls(
            stage(parsed_df.hint("rebalance", "month"), "records", partition_by="month")
        )

    @classmethod
    def catch_up(cls, raw_df: DataFrame, path: str) -> ParsedRecords:
        """Incrementally load new files from a stream of raw records into a persistent table, exactly once."""
        parsed_df = _parse(raw_df)
        writer = parsed_df.writeStream.partitionBy("month").trigger(availableNow=True)
        writer.start(
            f"{path}/records", "parquet", checkpointLocation=f"{path}/checkpoint"
        ).awaitTermination()
        return cls(
            raw_df.sparkSession.read.schema(parsed_df.schema).parquet(f"{path}/records")
        )

    def between(self, start: date, end: date) -> ParsedRecords:
        """Filter to a narrower date range, keeping undated records because they may belong to it."""
        month, day = F.col("month"), F.col("fecha_corte")
        month_filter = (month == _UNDATED_MONTH) | month.between(
            *(bound.year * 100 + bound.month for bound in (start, end))
        )
        date_filter = day.isNull() | day.between(date_literal(start), date_literal(end))
        return ParsedRecords(self.table.where(month_filter & date_filter))

    def typed(self) -> DataFrame:
        """Return the records with a parseable date and fund."""
        return self.table.where("reason IS NULL").drop("reason", "raw", "month")

    def unreadable(self) -> DataFrame:
        """Return the quarantined records with their raw values and ``reason``."""
        return self.table.where("reason IS NOT NULL").select("raw.*", "reason")
