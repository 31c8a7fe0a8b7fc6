"""Common helpers for reshaping, filtering and joining DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotejo.functions.dates import date_literal
from cotejo.functions.parsing import parse_as


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow to avoid starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase every column name. Raises ``ValueError`` if the resulting names collide."""
    names = [name.lower() for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Columns differ only in case: {', '.join(duplicates)}.")
    return rows.toDF(*names)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``types``, in order, and cast each to its type."""
    return rows.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in types.items()]
    )


def parse_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace the given string columns with their parsed values. Unparseable values become null."""
    return rows.withColumns(
        {
            name: parse_as(F.col(name), dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def filter_date_range(
    rows: DataFrame, date_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end``, inclusive. ``None`` leaves that side unbounded."""
    if start is not None:
        rows = rows.where(F.col(date_col) >= date_literal(start))
    if end is not None:
        rows = rows.where(F.col(date_col) <= date_literal(end))
    return rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on ``keys``.

    ``also`` is an additional join condition. Unless it broadcasts, Spark reshuffles both sides for a null-safe
    join, even a side that was just aggregated by the join keys. This allows it to split skewed keys.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if also is not None:
        conditions.append(also)
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any extra per-key aggregates.

    Uses an aggregation instead of a window so that skewed keys are partially aggregated before the shuffle.
    """
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    latest = F.max_by(payload, F.struct(*order_by)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(latest, *alias_columns(extra_aggs))
    return grouped.select(*keys, "_latest.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )
