"""Compute a global rank without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join
from cotejo.runtime import stage


def with_global_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[str],
    descending: bool = False,
    ties: str | None = None,
) -> DataFrame:
    """Add a rank column: 1 plus the number of rows that sort strictly before each row. Null is the smallest value.

    ``ties`` optionally names an extra column for the number of rows with the same rank.

    Rows are first aggregated by sort key, so frequent values cause no skew. The distinct keys are range-partitioned
    and ranked within each partition, offset by the row count of the preceding partitions. Only one count per
    partition is collected to the driver. ``df`` is read twice, so stage it if it is expensive to compute.
    """
    sort_exprs = [
        F.desc(column) if descending else F.asc(column) for column in order_by
    ]
    value_counts = df.groupBy(*order_by).agg(F.count("*").alias("_ties"))
    partitioned = stage(
        value_counts.repartitionByRange(*sort_exprs).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    partition_counts = dict(partitioned.groupBy("_range").agg(F.sum("_ties")).collect())
    start_ranks = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=1,
    )
    start_rank = F.expr(
        f"array({', '.join(f'{rank}L' for rank in start_ranks)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = partitioned.select(
        *order_by,
        (start_rank + F.sum("_ties").over(window) - F.col("_ties")).alias(rank_col),
        "_ties",
    )
    return null_safe_join(
        df,
        ranks.withColumnRenamed("_ties", ties) if ties else ranks.drop("_ties"),
        order_by,
    )
