"""Evaluate the daily audit's late-data allowance by replaying history for all allowances at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.functions.parsing import try_cast_exact_integer
from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.pivot import pivot_sums
from cotejo.plans.calendars.schedule import read_calendar
from cotejo.plans.reconciliation.sides import build_portal_side
from cotejo.plans.warehouse.report import (
    LINE_KEY,
    REGISTRY_KEY,
    REPORT_TYPES,
    get_registered_funds,
)
from cotejo.plans.warehouse.star import Warehouse
from cotejo.schemas import ATTRIBUTES, COUNT_KEY, OWN_LINE
from cotejo.sources.tables import read_table

# The two attributes that determine whether a line is counted, and under which fund.
_COUNT_KEY_ATTRIBUTES = {
    "subtipo_patrimonio": ATTRIBUTES["sbtipo_neg"],
    "codigo_neg": ATTRIBUTES["codigo_neg"],
}


def _with_min_allowance(
    df: DataFrame, arrival_col: str, calendar: BusinessCalendar
) -> DataFrame:
    """Add ``since``, the minimum allowance at which the row is visible to the audit."""
    with_delay = calendar.with_count(
        df, "since", F.col("fecha_corte"), F.date_add(F.to_date(arrival_col), 1)
    )
    return with_delay.withColumn("since", F.expr("greatest(since, 1)"))


def _build_report_versions(
    warehouse: Warehouse, calendar: BusinessCalendar
) -> DataFrame:
    """Return the number of report ``rows`` each line contributes for allowances in ``[since, until)``.

    Late-arriving facts change a line's sums, so a line has one version per allowance at which new facts arrive.
    """
    facts = warehouse.line_facts(_COUNT_KEY_ATTRIBUTES.values()).where(
        "fecha_corte IS NOT NULL"
    )
    facts_with_allowance = _with_min_allowance(facts, "cargado_en", calendar)
    line_window = Window.partitionBy(*LINE_KEY).orderBy("since")
    codes = {
        name: try_cast_exact_integer(F.sum(name).over(line_window), REPORT_TYPES[name])
        for name in _COUNT_KEY_ATTRIBUTES
    }
    versions = pivot_sums(
        facts_with_allowance,
        [*LINE_KEY, "since"],
        "nivel2",
        "valor",
        _COUNT_KEY_ATTRIBUTES,
    ).withColumns({**codes, "until": F.lead("since").over(line_window)})
    funds = (
        get_registered_funds(warehouse)
        .where(f"codigo_neg <> {OWN_LINE}")
        .selectExpr(*REGISTRY_KEY, "1 AS rows")
    )
    return versions.join(funds, list(REGISTRY_KEY), "left").fillna({"rows": 0})


def _compute_count_deltas(
    warehouse: Warehouse, raw_records: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return the ``change`` in count difference per date and fund at each allowance (``since``) where rows arrive."""
    warehouse_deltas = _build_report_versions(warehouse, calendar).selectExpr(
        *COUNT_KEY, "stack(2, since, rows, until, -rows) AS (since, change)"
    )
    portal_records = _with_min_allowance(
        build_portal_side(raw_records, [*COUNT_KEY, "publicado_en"]),
        "publicado_en",
        calendar,
    )
    deltas = warehouse_deltas.where("since IS NOT NULL").union(
        portal_records.selectExpr(*COUNT_KEY, "since", "-1")
    )
    return deltas.groupBy(*COUNT_KEY, "since").agg(F.sum("change").alias("change"))


def replay_allowances(
    warehouse: Warehouse, raw_records: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Compare the count difference per date and fund at every allowance with its final value, in one pass per side.

    Only the allowances at which a finding opens or closes are computed; running sums fill in the rest. Each window
    partition holds at most one row per business day of delay.
    """
    deltas = _compute_count_deltas(warehouse, raw_records, calendar)
    max_allowance = deltas.agg(F.max(F.struct("since", "change"))["since"]).scalar()
    key_window = Window.partitionBy(*COUNT_KEY)
    running_difference = F.sum("change").over(key_window.orderBy("since"))
    open_delta = (running_difference != 0).cast("int") - (
        running_difference != F.col("change")
    ).cast("int")
    is_persistent = (F.sum("change").over(key_window) != 0).cast("int")
    yearly_deltas = (
        deltas.withColumns(
            {
                "anho": F.year("fecha_corte"),
                "opened": open_delta,
                "shown": open_delta * is_persistent,
            }
        )
        .groupBy("anho", "since")
        .agg(F.sum("opened").alias("opened"), F.sum("shown").alias("shown"))
    )
    year_window = Window.partitionBy("anho")
    running_window = year_window.orderBy("since")
    # Each row covers the allowances up to the next row. Allowances before a year's first arrival have no findings.
    allowance_ranges = yearly_deltas.select(
        "anho",
        "since",
        F.when(F.row_number().over(running_window) == 1, 1)
        .otherwise(F.col("since"))
        .alias("first"),
        (F.lead("since").over(running_window) - 1).alias("last"),
        F.sum("opened").over(running_window).alias("opened"),
        F.sum("shown").over(running_window).alias("shown"),
        F.sum("shown").over(year_window).alias("lasting"),
    ).withColumn("last", F.coalesce("last", max_allowance))
    return allowance_ranges.selectExpr(
        "*", "explode(sequence(first, last)) AS allowance"
    ).selectExpr(
        "anho",
        "allowance",
        "if(allowance < since, 0, opened) AS findings",
        "if(allowance < since, 0, opened - shown) AS false_alarms",
        "if(allowance < since, lasting, lasting - shown) AS overlooked",
    )


def allowance_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings per year that daily audits would have reported 1, 2, ... business days after each cut-off.

    An audit sees only data that arrived before its run date. ``false_alarms`` counts the ``findings`` later resolved
    by late-arriving data; ``overlooked`` counts persistent differences that were not yet visible. Every year with
    data has one row per allowance through the maximum arrival delay of any record, fund code or fund subtype, at
    which point both counts are 0.
    """
    raw_records = read_table(spark, data_dir, "registros_api")
    return replay_allowances(
        Warehouse.read(spark, data_dir), raw_records, read_calendar(spark, data_dir)
    )
