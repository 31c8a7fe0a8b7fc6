"""Pivot attribute-value facts into columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.operators.frames import alias_columns


def pivot_sums(
    facts: DataFrame,
    keys: Sequence[str],
    attribute_col: str,
    value_col: str,
    columns: Mapping[str, int],
    kind: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key, with the sum of ``value_col`` for each attribute ID in ``columns``.

    Sums are cast to ``kind``, which defaults to the type of ``value_col``. A sum is null if the attribute has no
    values or the sum overflows. ``extra_aggs`` are additional aggregates over all facts for the key.

    Requires one shuffle, after a partial aggregation. With ``FILTER`` each fact updates only its own sum, whereas
    ``sum(when(...))`` would rewrite every high-precision decimal in the aggregation buffer.
    """
    kind = kind or facts.schema[value_col].dataType.simpleString()
    sums = [
        F.expr(
            f"try_cast(try_sum(`{value_col}`) FILTER (WHERE `{attribute_col}` = {attribute_id:d}) AS {kind}) AS `{name}`"
        )
        for name, attribute_id in columns.items()
    ]
    return facts.groupBy(*keys).agg(*sums, *alias_columns(extra_aggs))


def pivot_counts(
    facts: DataFrame,
    keys: Sequence[str],
    attribute_col: str,
    value_col: str,
    columns: Mapping[str, int],
) -> DataFrame:
    """Return one row per key, with the count of non-null values for each attribute ID in ``columns``."""
    counts = [
        F.expr(
            f"count(`{value_col}`) FILTER (WHERE `{attribute_col}` = {attribute_id:d}) AS `{name}`"
        )
        for name, attribute_id in columns.items()
    ]
    return facts.groupBy(*keys).agg(*counts)
