"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.operators.chains import trace_to_roots
from cotejo.runtime import stage


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where("one <> other")
    return stage(
        pairs.selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high"
        ).distinct(),
        "edges",
    )


def _remap_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    mapping = roots.selectExpr(f"node AS {node_col}", "root AS _root")
    return (
        df.join(mapping, node_col, "left")
        .withColumn(node_col, F.coalesce("_root", node_col))
        .select(*df.columns)
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable through the two-column ``edges``.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees into their roots,
    as in Boruvka's algorithm. The graph at least halves every two iterations. The neighbours of a high-degree node
    are only aggregated or joined, never collected into a list.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parent_candidates = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, parent)"
        )
        forest = parent_candidates.groupBy("node").agg(
            F.min("parent").alias("parent"), F.lit(0).alias("weight")
        )
        roots = trace_to_roots(stage(forest, "forest")).where("depth > 0")
        labelled = _remap_to_roots(labelled, "component", roots)
        edges = _canonicalize_edges(
            _remap_to_roots(_remap_to_roots(edges, "low", roots), "high", roots)
        )
    return labelled
