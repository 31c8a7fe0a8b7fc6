"""Sessionize events: consecutive events share a session if they are at most ``gap_seconds`` apart."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal, wall_clock_seconds_between
from cotejo.operators.frames import alias_columns


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    **extra_aggs: Column,
) -> DataFrame:
    """Pre-aggregate events by key and time bucket into ``session_start``, ``session_end`` and ``extra_aggs``.

    Buckets are ``gap_seconds`` wide, so events in the same bucket always share a session. Each key is reduced to at
    most one row per bucket regardless of its event count, which keeps the window in :func:`merge_sessions` small.
    """
    time_bucket = F.floor(
        wall_clock_seconds_between(date_literal(date.min), F.col(time_col))
        / gap_seconds
    ).alias("_slot")
    aggs = {
        "session_start": F.min(time_col),
        "session_end": F.max(time_col),
        **extra_aggs,
    }
    return events.groupBy(*keys, time_bucket).agg(*alias_columns(aggs)).drop("_slot")


def merge_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    extra_agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap_seconds`` apart.

    ``extra_agg_funcs`` maps each additional column to the aggregate function used to merge it.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_flags = sessions.withColumn(
        "_breaks",
        F.col("session_start")
        > max_previous_end + F.expr(f"INTERVAL {gap_seconds:d} SECONDS"),
    )
    sessionized = boundary_flags.withColumn(
        "_session", F.count_if("_breaks").over(window)
    )
    agg_funcs = {"session_start": F.min, "session_end": F.max, **extra_agg_funcs}
    merged = sessionized.groupBy(*keys, "_session").agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    return merged.drop("_session")
