"""Streaming jobs that reconcile the portal with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.parsing import try_cast_exact_integer
from cotejo.operators.frames import union_by_name
from cotejo.plans.reconciliation.counts import COUNTS_SCHEMA
from cotejo.plans.reconciliation.sides import build_portal_side
from cotejo.plans.warehouse.report import read_report
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import Stage, new_staging_path
from cotejo.schemas import ATTRIBUTES, COUNT_KEY, OWN_LINE
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from cotejo.sources.tables import stream_table
from cotejo.sources.write_once import WriteOnceOutput
from cotejo.streaming.upserts import UpsertStream
from cotejo.streaming.warehouse import stream_warehouse

PUBLICATION_TIMEOUT_HOURS = 72

_TIMES_SCHEMA = "fecha_corte date, codigo_neg bigint, loaded_at timestamp_ntz, published_at timestamp_ntz"


def track_count_differences(
    report: DataFrame, raw_df: DataFrame, path: str
) -> UpsertStream:
    """Maintain a table at ``path`` with the unresolved count differences between a report and a raw record stream.

    The report is aggregated once, on the first run, and its counts enter the first batch as a second source. Dates
    and funds missing from the portal are therefore also reported, and later batches never reread the report.
    """
    spark = raw_df.sparkSession
    left_counts = report.groupBy(*COUNT_KEY).agg(
        F.count("*").alias("left_count"), F.lit(0).alias("right_count")
    )
    counts_output = WriteOnceOutput(spark, f"{path}/report_counts")
    if not counts_output.finished:
        counts_output.write(left_counts)
    published = build_portal_side(raw_df, COUNT_KEY).selectExpr(
        *COUNT_KEY, "0 AS left_count", "1 AS right_count"
    )
    counts = (
        published.unionByName(
            spark.readStream.schema(left_counts.schema).parquet(counts_output.folder)
        )
        .groupBy(*COUNT_KEY)
        .agg(
            F.sum("left_count").alias("left_count"),
            F.sum("right_count").alias("right_count"),
        )
        .selectExpr(
            "*",
            "left_count - right_count AS diferencia",
            f"left_count = right_count AS {TOMBSTONE_COLUMN}",
        )
    )
    return UpsertStream(counts, StoredTable(spark, path, COUNTS_SCHEMA, COUNT_KEY))


def track_timeouts(
    warehouse: Warehouse,
    raw_df: DataFrame,
    path: str,
    hours: int = PUBLICATION_TIMEOUT_HOURS,
) -> UpsertStream:
    """Maintain a table at ``path`` with the (date, fund) pairs that were loaded but not published within ``hours``.

    A stream-stream join would keep every row in state. A union needs only the earliest load and publication times per
    date and fund, which are stored in a second table; taking the minimum is idempotent, so replays are safe. An alert
    is updated or deleted whenever either time changes. Dimensions are joined per micro-batch, where adaptive query
    execution can handle skewed keys.
    """
    times_table = StoredTable(
        raw_df.sparkSession, f"{path}/first_times", _TIMES_SCHEMA, COUNT_KEY
    )
    fund_cells = warehouse.report_cells([ATTRIBUTES["codigo_neg"]])

    def compute_changes(events: DataFrame, stage: Stage) -> DataFrame:
        joined = events.join(fund_cells, "inm_id", "left").join(
            warehouse.days, "tie_id", "left"
        )
        keyed_events = joined.where(
            "nivel2 IS NOT NULL OR publicado_en IS NOT NULL"
        ).select(
            F.coalesce("fecha_corte", "fecha").alias("fecha_corte"),
            F.coalesce(
                "codigo_neg", try_cast_exact_integer(F.col("valor"), "bigint")
            ).alias("codigo_neg"),
            F.col("cargado_en").alias("loaded_at"),
            F.col("publicado_en").alias("published_at"),
        )
        aggs = [F.min(name).alias(name) for name in ("loaded_at", "published_at")]
        fund_events = keyed_events.where(
            f"fecha_corte IS NOT NULL AND codigo_neg <> {OWN_LINE}"
        )
        earliest = stage(fund_events.groupBy(*COUNT_KEY).agg(*aggs), "first-times")
        if times_table.exists:
            earliest = stage(
                earliest.union(times_table.lookup(earliest))
                .groupBy(*COUNT_KEY)
                .agg(*aggs),
                "first-times",
            )
        times_table.upsert(earliest)
        return earliest.selectExpr(
            "*",
            "if(published_at IS NULL, 'never', 'late') AS outcome",
            f"loaded_at IS NULL OR published_at <= loaded_at + INTERVAL {hours:d} HOURS AS {TOMBSTONE_COLUMN}",
        )

    events = union_by_name(
        [warehouse.facts, build_portal_side(raw_df, [*COUNT_KEY, "publicado_en"])]
    )
    alerts_table = StoredTable(
        raw_df.sparkSession, path, f"{_TIMES_SCHEMA}, outcome string", COUNT_KEY
    )
    return UpsertStream(events, alerts_table, compute_changes)


def stream_reconcile_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current count differences against the warehouse, added and resolved as portal records arrive."""
    report = read_report(spark, data_dir, COUNT_KEY)
    raw_df = stream_table(spark, data_dir, "registros_api")
    return track_count_differences(
        report, raw_df, output_dir or new_staging_path(spark, "differences")
    ).catch_up()


def stream_publication_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the (date, fund) pairs ``never`` published, or published ``late`` (over 72 hours after first load)."""
    warehouse = stream_warehouse(spark, data_dir)
    raw_df = stream_table(spark, data_dir, "registros_api")
    return track_timeouts(
        warehouse, raw_df, output_dir or new_staging_path(spark, "timeouts")
    ).catch_up()
