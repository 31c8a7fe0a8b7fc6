"""Load both sides of a reconciliation using the report's column names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import timestamp_ntz_literal
from cotejo.operators.frames import filter_date_range
from cotejo.plans.portal.records import parse_records
from cotejo.plans.warehouse.report import build_report
from cotejo.plans.warehouse.star import Warehouse
from cotejo.schemas import COUNT_KEY, REPORT_NAMES
from cotejo.sources.tables import read_table

PORTAL_NAMES = {
    report_name: portal_name for portal_name, report_name in REPORT_NAMES.items()
}


class ReconciliationSides(NamedTuple):
    """The warehouse report (left) and the parsed portal records (right), including duplicates."""

    left: DataFrame
    right: DataFrame


def build_portal_side(
    raw_df: DataFrame,
    columns: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Parse raw portal records, filter by date range and select ``columns`` using the report's column names."""
    if start and end and start.year == end.year:
        # Every valid date string contains its year, so this filter can be pushed down to Parquet before parsing.
        raw_df = raw_df.where(F.col("fecha_corte").contains(f"{start.year:04d}"))
    portal_columns = [
        PORTAL_NAMES.get(name, name) for name in dict.fromkeys([*COUNT_KEY, *columns])
    ]
    parsed_df = filter_date_range(
        parse_records(raw_df.select(*portal_columns)), "fecha_corte", start, end
    )
    return parsed_df.withColumnsRenamed(REPORT_NAMES).select(*columns)


def read_sides(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    start: date | None = None,
    end: date | None = None,
    as_of: date | None = None,
) -> ReconciliationSides:
    """Read the same columns from both sides, optionally limited to a range of cut-off dates.

    If ``as_of`` is set, include only rows loaded or published before the start of that day.
    """
    warehouse = Warehouse.read(spark, data_dir)
    raw_df = read_table(spark, data_dir, "registros_api")
    if as_of is not None:
        warehouse = warehouse.with_facts_where(
            F.col("cargado_en") < timestamp_ntz_literal(as_of)
        )
        raw_df = raw_df.where(F.col("publicado_en") < timestamp_ntz_literal(as_of))
    return ReconciliationSides(
        build_report(warehouse.between(start, end), columns),
        build_portal_side(raw_df, columns, start, end),
    )
