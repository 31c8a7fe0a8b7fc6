"""Coverage metrics and gap detection for daily time series.

Input is first deduplicated to one row per series and day, so the window partitions below stay small regardless of
skew. Cost scales with the number of rows and gaps rather than with series times days, except where that cross
product is the requested output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotejo.functions.dates import days_spanned, explode_date_range
from cotejo.operators.frames import alias_columns
from cotejo.runtime import get_shuffle_partitions

COVERAGE_COLUMNS = (
    "fecha_minima",
    "fecha_maxima",
    "cantidad",
    "r_teoricos",
    "diferencia",
)


def distinct_series_days(
    df: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the distinct combinations of series and date, excluding null dates."""
    return df.select(*series_keys, date_col).where(F.isnotnull(date_col)).distinct()


def _with_missing_day_count(df: DataFrame) -> DataFrame:
    expected_days = days_spanned("fecha_minima", "fecha_maxima").cast("bigint")
    return df.withColumns(
        {"r_teoricos": expected_days, "diferencia": expected_days - F.col("cantidad")}
    )


def _coverage_aggregates(date_col: str) -> dict[str, Column]:
    return {
        "fecha_minima": F.min(date_col),
        "fecha_maxima": F.max(date_col),
        "cantidad": F.count("*"),
    }


def compute_coverage(
    df: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each series' date range and observed (``cantidad``), expected (``r_teoricos``) and missing day counts."""
    return _with_missing_day_count(
        distinct_series_days(df, series_keys, date_col)
        .groupBy(*series_keys)
        .agg(*alias_columns(_coverage_aggregates(date_col)))
    )


def spells(df: DataFrame, series_keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each gap of consecutive missing days (``fecha_inicio`` to ``fecha_fin``) with its series' coverage."""
    window = Window.partitionBy(*series_keys).orderBy(date_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_gaps = distinct_series_days(df, series_keys, date_col).select(
        *series_keys,
        F.date_add(date_col, 1).alias("fecha_inicio"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("fecha_fin"),
        *[
            agg_expr.over(unbounded_window).alias(name)
            for name, agg_expr in _coverage_aggregates(date_col).items()
        ],
    )
    return _with_missing_day_count(
        candidate_gaps.where(F.col("fecha_inicio") <= F.col("fecha_fin"))
    )


def find_missing_days(
    df: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per missing date (``fecha``) within each series' date range, with the series' coverage."""
    missing_date = explode_date_range(F.col("fecha_inicio"), F.col("fecha_fin")).alias(
        "fecha"
    )
    return spells(df, series_keys, date_col).select(
        *series_keys, missing_date, *COVERAGE_COLUMNS
    )


def find_observed_days(
    df: DataFrame, series_keys: Sequence[str], date_col: str, min_series: int = 1
) -> DataFrame:
    """Return the dates (``fecha``) on which at least ``min_series`` series have a row.

    The result has at most one row per calendar day, so it is marked for broadcast.
    """
    series_counts = (
        distinct_series_days(df, series_keys, date_col)
        .groupBy(F.col(date_col).alias("fecha"))
        .count()
    )
    return F.broadcast(
        series_counts.where(F.col("count") >= min_series).select("fecha")
    )


def build_month_bitmasks(
    df: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Build the presence matrix as bitmasks, with one row per series and ``month`` in which any series has data.

    Bit ``d`` of ``observed`` is set if any series has a row on day ``d`` of the month, and bit ``d`` of ``present``
    is set if this series does. ``fecha_minima`` and ``fecha_maxima`` are the series' first and last dates. Both
    ``collect_list`` results hold at most one entry per calendar month.
    """
    masks = (
        df.where(F.isnotnull(date_col))
        .groupBy(*series_keys, F.trunc(date_col, "month").alias("month"))
        .agg(F.expr(f"bit_or(shiftleft(1L, dayofmonth(`{date_col}`))) AS present"))
    )
    observed = masks.groupBy("month").agg(F.bit_or("present").alias("observed"))
    all_months = observed.agg(F.collect_list(F.struct("month", "observed"))).scalar()
    lowest_bit = "bit_count((present & -present) - 1)"
    highest_bit = "(length(bin(present)) - 1)"
    # Repartition explicitly: AQE would coalesce these few rows into one task, which would then build the whole matrix.
    repartitioned = masks.repartition(
        get_shuffle_partitions(df.sparkSession), *series_keys
    )
    per_series = repartitioned.groupBy(*series_keys).agg(
        F.expr(f"min(date_add(month, {lowest_bit} - 1)) AS fecha_minima"),
        F.expr(f"max(date_add(month, {highest_bit} - 1)) AS fecha_maxima"),
        F.expr("map_from_entries(collect_list(struct(month, present))) AS own_months"),
    )
    series_months = per_series.withColumn("all_months", all_months).select(
        "*", F.inline("all_months")
    )
    present_expr = "coalesce(own_months[month], 0) AS present"
    return series_months.selectExpr(
        *series_keys, "fecha_minima", "fecha_maxima", "month", "observed", present_expr
    )


def compute_completeness(
    df: DataFrame, group_col: str, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Count the ``expected`` and ``reporting`` series for each group and date (``fecha``) in its date range.

    A series is expected from its first date through its last. The expected count is a running sum of series starts
    and ends, which avoids exploding each series into one row per day.
    """
    series_window = Window.partitionBy(group_col, *series_keys).orderBy(date_col)
    boundary_flags = distinct_series_days(
        df, [group_col, *series_keys], date_col
    ).select(
        group_col,
        date_col,
        F.lag(date_col).over(series_window).isNull().alias("opens"),
        F.lead(date_col).over(series_window).isNull().alias("closes"),
    )
    daily_counts = boundary_flags.groupBy(group_col, date_col).agg(
        F.count("*").alias("seen"),
        F.count_if("opens").alias("opened"),
        F.count_if("closes").alias("closed"),
    )
    group_window = Window.partitionBy(group_col).orderBy(date_col)
    running_counts = daily_counts.withColumns(
        {
            "still_open": F.sum(F.col("opened") - F.col("closed")).over(group_window),
            "until": F.coalesce(
                F.date_sub(F.lead(date_col).over(group_window), 1), date_col
            ),
        }
    )
    has_rows = (F.col("fecha") == F.col("since")).cast("int")
    return (
        running_counts.withColumnRenamed(date_col, "since")
        .withColumn("fecha", explode_date_range(F.col("since"), F.col("until")))
        .select(
            group_col,
            "fecha",
            (F.col("still_open") + has_rows * F.col("closed")).alias("expected"),
            (has_rows * F.col("seen")).alias("reporting"),
        )
    )


def forward_fill(
    observations: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Forward-fill each observation to every date (``fecha``) before the next. Requires one row per series and day."""
    next_date = F.lead(date_col).over(
        Window.partitionBy(*series_keys).orderBy(date_col)
    )
    intervals = observations.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), date_col)
    )
    return intervals.select(
        *observations.columns,
        explode_date_range(F.col(date_col), F.col("_until")).alias("fecha"),
    )


def streaks(
    df: DataFrame, series_keys: Sequence[str], date_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return one row per run of consecutive days (``fecha_inicio`` to ``fecha_fin``).

    Requires one input row per series and day.
    """
    streak_key = F.date_sub(
        date_col,
        F.row_number().over(Window.partitionBy(*series_keys).orderBy(date_col)),
    )
    aggs = {"fecha_inicio": F.min(date_col), "fecha_fin": F.max(date_col), **extra_aggs}
    grouped = df.withColumn("_anchor", streak_key).groupBy(*series_keys, "_anchor")
    return grouped.agg(*alias_columns(aggs)).drop("_anchor")
