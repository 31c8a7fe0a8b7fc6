"""Skew-tolerant running sums and lag/lead over each key's history.

A window partitioned by key would send a skewed key to a single task. Instead, long histories are split into ordered
blocks. Windows run within each block, then add the totals of earlier blocks or use the boundary value of an adjacent one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join, alias_columns
from cotejo.runtime import stage

MAX_UNSPLIT_ROWS = 100_000


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls. Returns null if both are null."""
    return F.coalesce(left + right, left, right)


@dataclass(frozen=True)
class Histories:
    """``rows`` grouped by null-safe ``keys`` and ordered by ``order``, which must be unique within each key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    any_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Histories:
        """Split skewed keys into blocks numbered from 1; other keys use block 0. ``df`` is reread, so stage it."""
        skewed_keys = stage(
            df.groupBy(*keys)
            .count()
            .where(F.col("count") > MAX_UNSPLIT_ROWS)
            .drop("count"),
            "long-histories",
        )
        if skewed_keys.isEmpty():
            return cls(df.withColumn("_block", F.lit(0)), keys, order_by, False)
        partitioned = null_safe_join(
            df, skewed_keys, keys, "left_semi"
        ).repartitionByRange(*keys, *order_by)
        split_rows = stage(
            partitioned.withColumn("_block", F.spark_partition_id() + 1), "blocks"
        )
        unsplit_rows = null_safe_join(df, skewed_keys, keys, "left_anti").withColumn(
            "_block", F.lit(0)
        )
        return cls(unsplit_rows.union(split_rows), keys, order_by, True)

    def where(self, condition: Column) -> Histories:
        """Filter each history to the rows that satisfy ``condition``.

        ``explode`` hides the condition from the optimiser, which would otherwise infer a constraint for every
        downstream alias of its subexpressions.
        """
        flagged = self.rows.withColumn("_keep", F.explode(F.array(condition)))
        return replace(self, rows=flagged.where("_keep").drop("_keep"))

    def with_sums_before(self, values: Mapping[str, Column]) -> Histories:
        """Add a running sum of each named value over the key's preceding rows; null if no non-null value precedes."""

        def sum_preceding(
            value: Column, keys: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.sum(value).over(window)

        df = self.rows.withColumns(
            {
                name: sum_preceding(value, self._block, self.order)
                for name, value in values.items()
            }
        )
        if self.any_cut:
            block_offsets = {
                f"_to_{name}": sum_preceding(F.sum(value), self.keys, ["_block"])
                for name, value in values.items()
            }
            sums = {
                name: add_ignoring_nulls(F.col(name), F.col(f"_to_{name}"))
                for name in values
            }
            df = (
                self._join_per_block(df, block_offsets)
                .withColumns(sums)
                .drop(*block_offsets)
            )
        return replace(self, rows=df)

    def with_number(self, output_col: str) -> Histories:
        """Add a 1-based row number within each key."""
        counted = self.with_sums_before({output_col: F.lit(1)}).rows
        return replace(
            self,
            rows=counted.withColumn(
                output_col, (F.zeroifnull(output_col) + 1).cast("int")
            ),
        )

    def with_neighbour(
        self, output_col: str, value: Column, following: bool = False
    ) -> Histories:
        """Add the lag of ``value`` within each key, or its lead if ``following``. ``value`` must never be null."""
        offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
        df = self.rows.withColumn(
            output_col,
            offset_fn(value).over(
                Window.partitionBy(*self._block).orderBy(*self.order)
            ),
        )
        if self.any_cut:
            boundary_value = offset_fn(boundary_agg(value, F.struct(*self.order))).over(
                Window.partitionBy(*self.keys).orderBy("_block")
            )
            df = self._join_per_block(df, {"_across": boundary_value})
            df = df.withColumn(output_col, F.coalesce(output_col, "_across")).drop(
                "_across"
            )
        return replace(self, rows=df)

    @property
    def _block(self) -> list[str]:
        return [*self.keys, "_block"]

    def _join_per_block(self, df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        block_aggs = (
            self.rows.where("_block > 0")
            .groupBy(*self._block)
            .agg(*alias_columns(aggs))
        )
        return null_safe_join(
            df, stage(block_aggs, "block-figures"), self._block, "left"
        )
