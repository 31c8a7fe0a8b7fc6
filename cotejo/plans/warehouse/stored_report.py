"""Persist the fund report as a sorted export or an incrementally refreshed table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import timestamp_ntz_literal
from cotejo.operators.frames import union_by_name
from cotejo.operators.ranking import with_global_rank
from cotejo.plans.warehouse.report import REPORT_SCHEMA, build_report, read_report
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import new_staging_path, stage
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable

REPORT_ORDER = (
    "fecha_corte",
    "tipo_entidad",
    "nombre_tipo_entidad",
    "codigo_entidad",
    "tipo_patrimonio",
)

_ROWS_PER_TASK = 2_000_000


def export_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<output_dir>/fund_report/anho=<year>/``, overwriting any previous export, and read it back.

    Reading a year's files in filename order yields its rows in ``REPORT_ORDER``. Rows are partitioned into equal
    rank ranges without sampling, so neither a large year nor a large group of ties causes skew.
    """
    staged = stage(report.withColumn("_row", F.monotonically_increasing_id()), "report")
    ranked = with_global_rank(
        staged.withColumn("anho", F.year("fecha_corte")),
        "sort_rank",
        REPORT_ORDER,
        ties="ties",
    )
    row_count = staged.count()
    num_partitions = max(
        row_count // _ROWS_PER_TASK + 1,
        report.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = F.expr(
        f"int((sort_rank - 1 + pmod(xxhash64(_row), ties)) div {row_count // num_partitions + 1})"
    )
    ordered = (
        ranked.repartitionById(num_partitions, partition_id)
        .select(*report.columns, "anho", "sort_rank")
        .sortWithinPartitions("anho", "sort_rank")
    )
    path = f"{output_dir}/fund_report"
    ordered.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("anho").parquet(path)
    return (
        report.sparkSession.read.schema(ordered.schema)
        .parquet(path)
        .select(*ordered.columns)
    )


def get_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored report table. ``refreshed`` flags rows whose cut-off date was rebuilt incrementally."""
    return StoredTable(
        spark, path, f"{REPORT_SCHEMA}, refreshed boolean", key=["fecha_corte"]
    )


def refresh_report(
    table: StoredTable, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Incrementally refresh the stored report with facts loaded before ``until`` (all facts by default).

    A late-arriving fact can change a line's sums, and therefore its codes and registry match. Each affected
    cut-off date is rebuilt from all its facts and replaced, even if the result is empty. The table stores a
    load-time watermark, so the refresh is idempotent.
    """
    loaded_at = F.col("cargado_en")
    if until is None:
        max_loaded_at = warehouse.facts.agg(F.max(loaded_at)).first()[0] or datetime.min
    else:
        max_loaded_at = until - timedelta(microseconds=1)
    new_watermark = max_loaded_at.isoformat(timespec="microseconds")
    watermark = table.progress
    snapshot = warehouse.with_facts_where(
        loaded_at <= timestamp_ntz_literal(max_loaded_at)
    )
    if watermark is None:
        table.upsert(
            build_report(snapshot).withColumn("refreshed", F.lit(False)), new_watermark
        )
    elif watermark < new_watermark:
        new_facts = snapshot.with_facts_where(
            loaded_at > timestamp_ntz_literal(datetime.fromisoformat(watermark))
        ).report_facts()
        affected_dates = stage(new_facts.select("fecha_corte").distinct(), "dates")
        rebuilt = build_report(snapshot.on_dates(affected_dates)).withColumn(
            "refreshed", F.lit(True)
        )
        table.upsert(
            union_by_name(
                [rebuilt, affected_dates.withColumn(TOMBSTONE_COLUMN, F.lit(True))]
            ),
            new_watermark,
        )


def fund_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full report, sorted and partitioned by year. ``sort_rank`` is each row's global rank."""
    return export_report(
        read_report(spark, data_dir), output_dir or new_staging_path(spark, "export")
    )


def fund_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stops: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 1, 15)),
) -> DataFrame:
    """Incrementally refresh a stored report up to each load time in ``stops``, then with all remaining facts."""
    warehouse = Warehouse.read(spark, data_dir)
    table = get_report_table(spark, output_dir or new_staging_path(spark, "report"))
    for until in (*stops, None):
        refresh_report(table, warehouse, until)
    return table.read()
