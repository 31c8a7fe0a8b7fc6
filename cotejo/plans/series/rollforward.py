"""Monthly roll-forward of each share class's value, showing changes that reported flows do not explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.plans.warehouse.report import read_report
from cotejo.schemas import FLOWS, SHARE_CLASS_KEY, TOTAL_TYPE


def compute_roll_forward(report: DataFrame) -> DataFrame:
    """Compute the opening value, flows and closing value per share class and month.

    Each day is deduplicated to its greatest row, ordered by fund value and then by flows, with null flows as 0.
    The window runs after aggregation, over one row per month.
    """
    measures = F.struct(
        "vlr_fondo", *[F.zeroifnull(name).alias(name) for name in FLOWS]
    )
    daily = report.groupBy(*SHARE_CLASS_KEY, "fecha_corte").agg(
        F.max(measures).alias("day")
    )
    monthly = daily.groupBy(
        *SHARE_CLASS_KEY,
        F.year("fecha_corte").alias("anho"),
        F.month("fecha_corte").alias("mes"),
    ).agg(
        F.count("*").alias("day_count"),
        *[F.sum(f"day.{name}").alias(name) for name in FLOWS],
        F.max("fecha_corte").alias("closing_date"),
        F.max_by("day.vlr_fondo", "fecha_corte").alias("closing_value"),
    )
    month_window = Window.partitionBy(*SHARE_CLASS_KEY).orderBy("anho", "mes")
    opening = {
        f"opening_{suffix}": F.lag(f"closing_{suffix}").over(month_window)
        for suffix in ("date", "value")
    }
    unexplained = F.expr(
        "closing_value - (opening_value + rend_abon + aporte - retiro - anulac)"
    ).cast(TOTAL_TYPE)
    columns = [
        *SHARE_CLASS_KEY,
        "anho",
        "mes",
        "day_count",
        *opening,
        *FLOWS,
        "closing_date",
        "closing_value",
    ]
    return monthly.withColumns(opening).select(
        *columns, unexplained.alias("unexplained")
    )


def fund_value_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in value that reported flows do not explain, per share class and month."""
    return compute_roll_forward(
        read_report(
            spark, data_dir, [*SHARE_CLASS_KEY, "fecha_corte", "vlr_fondo", *FLOWS]
        )
    )
