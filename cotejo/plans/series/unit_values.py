"""Gap filling and outlier detection for the daily unit values of each fund's share classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.operators.series import forward_fill
from cotejo.plans.warehouse.report import read_report
from cotejo.schemas import SHARE_CLASS_KEY

_COLUMNS = (*SHARE_CLASS_KEY, "fecha_corte", "vlr_unid")

# The median of a smaller window is not a reliable baseline for outlier detection.
_MIN_WINDOW_SIZE = 3


def get_daily_unit_values(report: DataFrame) -> DataFrame:
    """Deduplicate to one unit value per share class and day, keeping the maximum."""
    non_null = report.where("tipo_participa IS NOT NULL AND vlr_unid IS NOT NULL")
    return non_null.groupBy(*SHARE_CLASS_KEY, "fecha_corte").agg(
        F.max("vlr_unid").alias("vlr_unid")
    )


def forward_fill_gaps(report: DataFrame) -> DataFrame:
    """Forward-fill unit values over each share class's date range, recording each value's source date."""
    return forward_fill(
        get_daily_unit_values(report), SHARE_CLASS_KEY, "fecha_corte"
    ).selectExpr(
        *SHARE_CLASS_KEY,
        "fecha",
        "vlr_unid",
        "fecha_corte AS source_date",
        "datediff(fecha, fecha_corte) AS days_stale",
    )


def find_outliers(report: DataFrame, neighbours: int = 3, factor: int = 2) -> DataFrame:
    """Find unit values more than ``factor`` times above or below the rolling median.

    The window covers the current row and ``neighbours`` rows on each side.
    """
    window = (
        Window.partitionBy(*SHARE_CLASS_KEY)
        .orderBy("fecha_corte")
        .rowsBetween(-neighbours, neighbours)
    )
    value = F.col("vlr_unid")
    median = F.col("local_median")
    return (
        get_daily_unit_values(report)
        .withColumn("nearby", F.collect_list(value).over(window))
        .where(F.size("nearby") >= _MIN_WINDOW_SIZE)
        .selectExpr(
            *_COLUMNS,
            "get(sort_array(nearby), int((size(nearby) - 1) div 2)) AS local_median",
        )
        .where((median > 0) & ((value > median * factor) | (value * factor < median)))
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily unit-value series per share class, forward-filling missing days."""
    return forward_fill_gaps(read_report(spark, data_dir, _COLUMNS))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local outliers in the unit-value series, such as misplaced decimal points present on both sides."""
    return find_outliers(read_report(spark, data_dir, _COLUMNS))
