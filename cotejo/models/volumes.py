"""Forecast each institution's daily row count to detect incomplete deliveries.

Volumes show level shifts as funds open and close, and dip when a day's data is missing. A quantile of recent days
tracks the shifts and is robust to the dips. The quantile and lookback are chosen by backtesting each candidate on the
two preceding horizons. The three candidates with the lowest absolute error across all institutions are averaged.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.frames import union_by_name, filter_date_range
from cotejo.plans.portal.records import read_records
from cotejo.runtime import stage
from cotejo.schemas import INSTITUTION_KEY

# Only institutions that published within this many days before the start date are forecast.
ACTIVE_DAYS = 28
_NUM_BACKTESTS = 2
_ENSEMBLE_SIZE = 3

# (lookback days, quantile). A quantile of None selects the mean.
Candidate = tuple[int, float | None]
CANDIDATES: tuple[Candidate, ...] = (
    (ACTIVE_DAYS, None),
    *((days, quantile) for days in (5, 7, 14) for quantile in (0.5, 0.75)),
)


def daily_volumes(records: DataFrame, start: date, num_days: int) -> DataFrame:
    """Return one row per institution with ``volumes``, its daily record counts for ``num_days`` days from ``start``."""
    in_range = filter_date_range(
        records.dropna(subset=list(INSTITUTION_KEY)),
        "fecha_corte",
        start,
        start + timedelta(num_days - 1),
    )
    return (
        in_range.groupBy(
            *INSTITUTION_KEY,
            F.datediff("fecha_corte", date_literal(start)).alias("day"),
        )
        .count()
        .groupBy(*INSTITUTION_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day")
        )
        .selectExpr(
            *INSTITUTION_KEY,
            f"transform(sequence(0, {num_days - 1}), day -> coalesce(by_day[day], 0)) AS volumes",
        )
    )


def _slice_volumes(start: int, num_days: int) -> Column:
    return F.slice("volumes", start + 1, num_days)


def _is_active(origin: int) -> Column:
    return F.array_max(_slice_volumes(origin - ACTIVE_DAYS, ACTIVE_DAYS)) > 0


def _forecast_level(candidate: Candidate, origin: int) -> Column:
    """Return a candidate's daily volume forecast from day ``origin`` onward, using only earlier days."""
    lookback_days, quantile = candidate
    recent = _slice_volumes(origin - lookback_days, lookback_days)
    if quantile is None:
        return (
            F.aggregate(recent, F.lit(0.0), lambda acc, volume: acc + volume)
            / lookback_days
        )
    return F.sort_array(recent)[int(quantile * lookback_days)].cast("double")


def select_best_candidates(
    volumes: DataFrame, origin: int, horizon: int
) -> list[Candidate]:
    """Return the candidates with the lowest backtest error over the horizons leading up to day ``origin``."""
    backtests = union_by_name(
        volumes.where(_is_active(start)).select(
            _slice_volumes(start, horizon).alias("actuals"),
            F.posexplode(
                F.array(
                    *[_forecast_level(candidate, start) for candidate in CANDIDATES]
                )
            ).alias("candidate", "level"),
        )
        for start in range(origin - _NUM_BACKTESTS * horizon, origin, horizon)
    )
    abs_error = F.aggregate(
        "actuals", F.lit(0.0), lambda acc, actual: acc + F.abs(actual - F.col("level"))
    )
    ranked = (
        backtests.groupBy("candidate")
        .agg(F.round(F.sum(abs_error), 3).alias("error"))
        .orderBy("error", "candidate")
    )
    return [CANDIDATES[row.candidate] for row in ranked.take(_ENSEMBLE_SIZE)] or [
        CANDIDATES[0]
    ]


def forecast_volumes(records: DataFrame, start: date, horizon: int) -> DataFrame:
    """Return actual and expected row counts per active institution for ``horizon`` days from ``start``."""
    origin = ACTIVE_DAYS + _NUM_BACKTESTS * horizon
    volumes = stage(
        daily_volumes(records, start - timedelta(origin), origin + horizon), "volumes"
    )
    forecasts = [
        _forecast_level(candidate, origin)
        for candidate in select_best_candidates(volumes, origin, horizon)
    ]
    daily_counts = volumes.where(_is_active(origin)).select(
        *INSTITUTION_KEY,
        (sum(forecasts) / len(forecasts)).alias("expected_rows"),
        F.posexplode(_slice_volumes(origin, horizon)).alias("day", "actual_rows"),
    )
    fecha_corte = F.date_add(date_literal(start), "day").alias("fecha_corte")
    return daily_counts.select(
        *INSTITUTION_KEY, fecha_corte, "actual_rows", "expected_rows"
    )


def row_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    horizon: int = 14,
) -> DataFrame:
    """Return each institution's daily row counts alongside a forecast based only on data before ``start``."""
    return forecast_volumes(
        read_records(spark, data_dir, *INSTITUTION_KEY), start, horizon
    )
