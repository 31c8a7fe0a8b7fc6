"""Determine which cut-off dates each audit run covers.

Publishers have a grace period of two business days. From Monday to Thursday a run audits the business day whose grace
period has just ended, plus the non-business days just before it. On Friday it audits all history up to the same point.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.business_days import FRIDAY, BusinessCalendar
from cotejo.operators.holidays import holidays_of
from cotejo.sources.tables import read_table

GRACE_PERIOD_DAYS = 2
HISTORY_START = date(2016, 1, 1)
FULL_AUDIT_WEEKDAY = FRIDAY
SKIP, DAILY, FULL = "skip", "daily", "full"


class AuditScope(NamedTuple):
    """A run's date, mode and cut-off date range. Both bounds are ``None`` for a skipped run."""

    run_date: date
    run_mode: str
    fecha_inicio: date | None
    fecha_fin: date | None


def read_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    """Read the internal calendar, in which weekends and the dates in ``festivos`` are non-business days."""
    return BusinessCalendar(read_table(spark, data_dir, "festivos"))


def build_statutory_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> BusinessCalendar:
    """Build a calendar of the statutory holidays from ``first_year`` to ``last_year``, inclusive."""
    years_df = spark.range(max(first_year, MINYEAR), min(last_year, MAXYEAR) + 1)
    return BusinessCalendar(holidays_of(years_df.selectExpr("int(id) AS anho"), "anho"))


def read_dimension_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct dates (``fecha``) of the warehouse's time dimension."""
    return read_table(spark, data_dir, "tiempo").select("fecha").dropna().distinct()


def with_audit_date(
    df: DataFrame, output_col: str, cutoff_date: Column, calendar: BusinessCalendar
) -> DataFrame:
    """Add the run date whose daily window contains the cut-off date."""
    return calendar.with_shift(df, output_col, cutoff_date, GRACE_PERIOD_DAYS)


def with_daily_window(
    runs_df: DataFrame,
    calendar: BusinessCalendar,
    start_col: str = "fecha_inicio",
    end_col: str = "fecha_fin",
) -> DataFrame:
    """Add each ``run_date``'s daily window bounds. Windows of consecutive business days have no gaps or overlaps."""
    bounds_df = calendar.with_ordinal(runs_df, "_run", F.col("run_date"))
    bounds_df = calendar.with_day(
        bounds_df, "_covered", F.col("_run") - (GRACE_PERIOD_DAYS + 1)
    )
    bounds_df = calendar.with_day(bounds_df, end_col, F.col("_run") - GRACE_PERIOD_DAYS)
    return bounds_df.select(
        *runs_df.columns, F.date_add("_covered", 1).alias(start_col), end_col
    )


def plan_audits(runs_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Add the ``run_mode``, daily window and audited date range for each ``run_date``."""
    flagged_df = calendar.with_flag(runs_df, "_open", F.col("run_date"))
    mode = (
        F.when(~F.col("_open"), SKIP)
        .when(F.weekday("run_date") == FULL_AUDIT_WEEKDAY, FULL)
        .otherwise(DAILY)
    )
    planned_df = flagged_df.select(*runs_df.columns, mode.alias("run_mode"))
    run_mode = F.col("run_mode")
    start_date = F.when(run_mode == DAILY, F.col("window_start")).when(
        run_mode == FULL, date_literal(HISTORY_START)
    )
    return with_daily_window(
        planned_df, calendar, "window_start", "window_end"
    ).withColumns(
        {
            "fecha_inicio": start_date,
            "fecha_fin": F.when(run_mode != SKIP, F.col("window_end")),
        }
    )


def get_audit_scope(
    run_date: date, calendar: BusinessCalendar, mode: str | None = None
) -> AuditScope:
    """Compute one run's scope like :func:`plan_audits`, as Python dates that readers can use for predicate pushdown.

    ``mode`` overrides the schedule, for example to backfill a full audit that fell on a holiday.
    """
    if mode is None:
        if calendar.shift(run_date, 0) != run_date:
            return AuditScope(run_date, SKIP, None, None)
        mode = FULL if run_date.weekday() == FULL_AUDIT_WEEKDAY else DAILY
    start_dates = {
        DAILY: calendar.shift(run_date, -GRACE_PERIOD_DAYS - 1) + timedelta(days=1),
        FULL: HISTORY_START,
    }
    if mode not in start_dates:
        raise ValueError(f"The mode must be {DAILY!r} or {FULL!r}, not {mode!r}.")
    return AuditScope(
        run_date, mode, start_dates[mode], calendar.shift(run_date, -GRACE_PERIOD_DAYS)
    )


def audit_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode (skip, daily or full) and cut-off date range for every possible run date."""
    return plan_audits(
        read_dimension_dates(spark, data_dir).toDF("run_date"),
        read_calendar(spark, data_dir),
    )
