"""Connected components for near-duplicate graphs: many small clusters, a few very large ones, and few long paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import Columns, map_batches
from cotejo.operators.components import with_component
from cotejo.runtime import Stage


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges ``(src, dst)``. ``roots`` maps each node to the minimum node in its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract each edge batch into stars centered on each local component's minimum node, which gets a self-loop."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        yield [
            nodes,
            nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))],
        ]


def connected_components(edges: DataFrame, scratch: Stage) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, the minimum node connected to it.

    Each batch of edges is first contracted locally. Only the centers of stars that share a node then need a
    distributed merge, and they are a small fraction of the graph.
    """
    src_col, dst_col = edges.columns
    non_loop_edges = edges.where(F.col(src_col) != F.col(dst_col)).hint(
        "rebalance", dst_col
    )
    stars = scratch(
        map_batches(non_loop_edges, _contract_to_stars, "node bigint, centre bigint"),
        "stars",
    )
    center_bounds = scratch(
        stars.groupBy("node").agg(
            F.min("centre").alias("least"), F.max("centre").alias("most")
        ),
        "centres",
    )
    shared_nodes = center_bounds.where("least < most")
    if shared_nodes.isEmpty():
        return center_bounds.selectExpr("node", "least AS component")
    center_edges = scratch(
        stars.join(shared_nodes, "node").select("centre", "least").distinct(), "merges"
    )
    center_components = with_component(
        center_edges.selectExpr("centre AS node").distinct(), center_edges
    ).toDF("least", "component")
    labeled_nodes = center_bounds.join(
        scratch(center_components, "merged-centres"), "least", "left"
    )
    return scratch(
        labeled_nodes.selectExpr("node", "coalesce(component, least) AS component"),
        "components",
    )
