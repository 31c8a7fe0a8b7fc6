"""Daily reporting presence and completeness of funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotejo.operators import series
from cotejo.operators.reconcile import union_sides
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.plans.series.gaps import FUND
from cotejo.plans.warehouse.report import read_report
from cotejo.schemas import COUNT_KEY

# Cell values of the presence matrix.
PRESENT, EMPTY = "1", "Vacio"


def build_monthly_presence_matrix(report: DataFrame) -> DataFrame:
    """Build the presence matrix by fund and month, so it has 31 day columns regardless of history length."""
    day_columns = [
        f"CASE WHEN getbit(present, {day}) = 1 THEN '{PRESENT}' WHEN getbit(observed, {day}) = 1 THEN '{EMPTY}' END "
        f"AS d{day:02d}"
        for day in range(1, 32)
    ]
    bitmasks = series.build_month_bitmasks(report, FUND, "fecha_corte")
    return bitmasks.selectExpr(
        *FUND, "year(month) AS anho", "month(month) AS mes", *day_columns
    )


def list_empty_cells(report: DataFrame) -> DataFrame:
    """Return one row per empty cell of the presence matrix, computed directly from the bitmasks."""
    return (
        series.build_month_bitmasks(report, FUND, "fecha_corte")
        .where("observed <> present")
        .selectExpr("*", "explode(sequence(1, 31)) AS day")
        .where("getbit(observed & ~present, day) = 1")
        .selectExpr("*", "date_add(month, day - 1) AS fecha")
        .selectExpr(
            *FUND,
            "fecha",
            "CASE WHEN fecha < fecha_minima THEN 'before' WHEN fecha > fecha_maxima THEN 'after' "
            "ELSE 'inside' END AS placement",
        )
    )


def measure_completeness(sides: ReconciliationSides) -> DataFrame:
    """Count expected and reporting funds for each side and calendar day."""
    return series.compute_completeness(
        union_sides(*sides, COUNT_KEY), "side", FUND, "fecha_corte"
    ).selectExpr(
        "side",
        "fecha",
        "expected AS expected_funds",
        "reporting AS reporting_funds",
        "expected - reporting AS missing_funds",
        "expected > 0 AND reporting = 0 AS outage",
    )


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly fund-by-day matrix: ``1`` if the fund reported, ``Vacio`` if only others did, else null."""
    return build_monthly_presence_matrix(read_report(spark, data_dir, COUNT_KEY))


def absent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the presence matrix's empty cells, labelled ``before``, ``inside`` or ``after`` the fund's date range."""
    return list_empty_cells(read_report(spark, data_dir, COUNT_KEY))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and reporting fund counts per side and calendar day, and flag full-day outages."""
    return measure_completeness(read_sides(spark, data_dir, COUNT_KEY))
