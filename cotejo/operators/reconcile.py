"""Reconcile two copies of a table.

The two sides are unioned and counted in one aggregation instead of being joined. This needs a single shuffle of
partial counts, treats null keys as equal, and is unaffected by key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join, alias_columns

Side = Literal["left", "right"]

FINDING_METRICS = (
    "left_rows",
    "right_rows",
    "mismatched_keys",
    "missing_left",
    "missing_right",
)


def union_sides(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union the given columns of both tables, adding a ``side`` column set to ``left`` or ``right``."""
    return left.select(F.lit("left").alias("side"), *columns).union(
        right.select(F.lit("right"), *columns)
    )


def is_side(side: Side) -> Column:
    """Return a predicate matching the unioned rows that come from the given side."""
    return F.col("side") == side


def side_counts(suffix: str = "count") -> list[Column]:
    """Return aggregates that count the unioned rows per side, as ``left_<suffix>`` and ``right_<suffix>``."""
    return [
        F.count_if(is_side(side)).alias(f"{side}_{suffix}")
        for side in ("left", "right")
    ]


def compare_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left_count``, ``right_count`` and ``diferencia`` (left minus right) for each key on either side."""
    counts = union_sides(left, right, keys).groupBy(*keys).agg(*side_counts())
    return counts.withColumn("diferencia", F.col("left_count") - F.col("right_count"))


def find_mismatched_identities(
    identity_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the identities whose row counts differ between the two sides.

    ``identity_counts`` is the output of :func:`compare_counts` on identity columns that include ``keys``.

    ``kind`` is ``left_only``, ``right_only`` or ``copies``. ``key_difference`` is the net count difference for the
    identity's key. ``hidden`` flags mismatches that an audit would miss if it only looked for unmatched rows on the
    larger side of keys with unequal counts.
    """
    mismatches = identity_counts.where(F.col("diferencia") != 0)
    key_differences = mismatches.groupBy(*keys).agg(
        F.sum("diferencia").alias("key_difference")
    )
    left_only = F.col("right_count") == 0
    right_only = F.col("left_count") == 0
    is_reported = (left_only & (F.col("key_difference") > 0)) | (
        right_only & (F.col("key_difference") < 0)
    )
    return null_safe_join(mismatches, key_differences, keys).select(
        *[name for name in identity_counts.columns if name != "diferencia"],
        F.when(left_only, "left_only")
        .when(right_only, "right_only")
        .otherwise("copies")
        .alias("kind"),
        "key_difference",
        (~is_reported).alias("hidden"),
    )


def find_unmatched_rows(
    side: Side,
    df: DataFrame,
    differences: DataFrame,
    identity_cols: Sequence[str],
    include_hidden: bool = False,
) -> DataFrame:
    """Return the full rows of one side whose identity is missing from the other side, preserving duplicates.

    ``differences`` is the output of :func:`find_mismatched_identities`.
    """
    unmatched = differences.where(F.col("kind") == f"{side}_only")
    if not include_hidden:
        unmatched = unmatched.where(~F.col("hidden"))
    return null_safe_join(
        df, unmatched.select(*identity_cols), identity_cols, "left_semi"
    )


def aggregate_findings_by_key(
    identity_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate per-identity counts into audit metrics per key. Use :func:`sum_findings` to total them.

    ``missing_left`` counts the right rows whose identity is missing on the left, but only if the right has more
    rows for that key; ``missing_right`` is the reverse. ``mismatched_keys`` is 1 when the key's counts differ.
    """
    left_count = F.col("left_count")
    right_count = F.col("right_count")
    left_rows = F.sum(left_count)
    right_rows = F.sum(right_count)
    left_only_count = F.sum(F.when(right_count == 0, left_count).otherwise(0))
    right_only_count = F.sum(F.when(left_count == 0, right_count).otherwise(0))
    return identity_counts.groupBy(*keys).agg(
        left_rows.alias("left_rows"),
        right_rows.alias("right_rows"),
        (left_rows != right_rows).cast("bigint").alias("mismatched_keys"),
        F.when(right_rows > left_rows, right_only_count)
        .otherwise(0)
        .alias("missing_left"),
        F.when(left_rows > right_rows, left_only_count)
        .otherwise(0)
        .alias("missing_right"),
    )


def sum_findings(
    findings: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Sum the metrics from :func:`aggregate_findings_by_key` per group or overall. Empty sums default to 0."""
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in FINDING_METRICS}
    return findings.groupBy(*group_cols).agg(*alias_columns({**totals, **extra_aggs}))


def pair_unique_rows(
    left: DataFrame,
    right: DataFrame,
    identity_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``left_<value>`` and ``right_<value>`` columns for identities with exactly one row on each side."""
    value_aggs = [
        F.expr(f"max(`{name}`) FILTER (WHERE side = '{side}') AS `{side}_{name}`")
        for name in value_cols
        for side in ("left", "right")
    ]
    paired = (
        union_sides(left, right, [*identity_cols, *value_cols])
        .groupBy(*identity_cols)
        .agg(*side_counts(), *value_aggs)
    )
    return paired.where("left_count = 1 AND right_count = 1").drop(
        "left_count", "right_count"
    )
