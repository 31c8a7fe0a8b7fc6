"""Traverse chains of linked rows of arbitrary length.

Both operators use pointer jumping (Wyllie, 1979): in each iteration a row replaces its pointer with its target's
pointer three times, quadrupling the distance covered. A chain of a million rows takes ten iterations of equi-joins,
and no chain is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.runtime import stage

_HOPS = 3


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from every ``node`` to its root, a node whose parent is null.

    Returns ``node``, ``root``, ``depth`` and ``total``, the sum of ``weight`` from the root through the node
    (null if any weight is null). Nodes that lead to a cycle or to an unknown parent are dropped. ``nodes`` is read in
    every iteration, so stage it if it is expensive to compute.
    """
    state = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS target",
        "CAST(parent IS NOT NULL AS bigint) AS depth",
        "if(parent IS NULL, 0, weight) AS below_target",
        "if(parent IS NULL, weight, NULL) AS root_weight",
        "parent IS NULL AS arrived",
    )
    resolved = state.where("arrived")
    pending = state.where("NOT arrived")
    pointers, jump_distance = state, 1
    while True:
        next_pointers = pointers.toDF(*[f"next_{name}" for name in pointers.columns])
        for _ in range(_HOPS):
            pending = pending.join(
                next_pointers, F.col("target") == F.col("next_node")
            ).selectExpr(
                "node",
                "next_target AS target",
                "depth + next_depth AS depth",
                "below_target + next_below_target AS below_target",
                "next_root_weight AS root_weight",
                "next_arrived AS arrived",
            )
        state = stage(pending, "chains")
        jump_distance *= _HOPS + 1
        pointers = resolved.union(state)
        resolved = pointers.where("arrived")
        pending = state.where("NOT arrived")
        # Deeper nodes need an ancestor at the current depth limit. Without one, any pending nodes lead to a cycle.
        if state.where(f"arrived AND depth = {jump_distance - 1}").isEmpty():
            return resolved.selectExpr(
                "node", "target AS root", "depth", "root_weight + below_target AS total"
            )


def mark_reachable(steps: DataFrame) -> DataFrame:
    """Propagate the ``reached`` flag along ``successor`` pointers within each ``chain``.

    ``steps`` has one row per ``chain`` and ``position``. A successor is a greater position, or null at the end.
    Sets ``reached`` on every row reachable from an initially flagged row. Other columns pass through unchanged.
    """
    state = steps.withColumn("_jump", F.col("successor"))
    while True:
        next_pointers = state.where("_jump IS NOT NULL").selectExpr(
            "chain AS _chain", "position AS _from", "_jump AS _to"
        )
        paths = state.withColumn("_passed", F.array().cast("array<bigint>"))
        for _ in range(_HOPS):
            paths = paths.join(
                next_pointers, F.expr("chain = _chain AND _jump = _from"), "left"
            ).selectExpr(
                *steps.columns,
                "array_append(_passed, _jump) AS _passed",
                "_to AS _jump",
            )
        visited = paths.where("reached").selectExpr(
            "chain", "explode(_passed) AS position", "true AS _marked"
        )
        marked = paths.join(visited.distinct(), ["chain", "position"], "left")
        state = stage(
            marked.withColumn("reached", F.expr("reached OR _marked IS TRUE")).select(
                *steps.columns, "_jump"
            ),
            "steps",
        )
        if state.where("reached AND _jump IS NOT NULL").isEmpty():
            return state.drop("_jump")
