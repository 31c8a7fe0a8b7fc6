"""Find near-duplicate embeddings with an exact cosine similarity self-join within each label.

Vectors are L2-normalized, rotated onto their principal axes so that the leading dimensions dominate each dot product,
and compared one pair of tiles at a time. The remainder of a partial dot product is bounded by the product of the two
suffix norms, so pairs whose upper bound is below the threshold are pruned. Tiles are range partitions along the first
axis, and pairs of tiles that are too far apart on that axis are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import Columns, map_batches
from cotejo.llm.components import connected_components, union_components
from cotejo.operators.ranking import with_global_rank
from cotejo.runtime import Stage, scratch_tables, stage

_ROWS_PER_STRIP = 256
# Well above the rounding error of a unit-vector dot product. Pairs this close to the threshold are recomputed.
_TOLERANCE = 1e-9
_GROUP_KEYS = ["label", "width"]


def find_similar_vector_groups(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest ID in the connected component) and ``kept`` per row.

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` vectors have the same dimension
    and a double-precision cosine similarity of at least ``threshold``. Null, empty and zero vectors, and vectors with
    null or non-finite elements, are never linked. Rows with a null ID are never linked, have no component and are kept.
    Duplicate rows link to each other. Rows sharing an ID count as one component member and report the maximum link
    count among them. Other columns are ignored.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    valid_vectors = vectors.dropna().where(
        (max_abs > 0) & (max_abs < float("inf")) & ~F.exists("vector", F.isnull)
    )
    with scratch_tables(embeddings.sparkSession) as scratch:
        grouped = valid_vectors.groupBy("label", "vector").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
        numbered = grouped.withColumns(
            {"width": F.size("vector"), "number": F.monotonically_increasing_id()}
        )
        distinct_vectors = scratch(numbered, "distinct-vectors")
        comparator = _TileComparator(
            _compute_principal_axes(distinct_vectors), threshold
        )
        tile_pairs = _replicate_to_tile_pairs(
            distinct_vectors, comparator, tile_rows, scratch
        ).groupBy(*_GROUP_KEYS, "lower", "upper")
        schema = "number bigint, first bigint, links bigint, root bigint"
        links = scratch(
            tile_pairs.applyInArrow(lambda pair: comparator.of_tiles(pair), schema),
            "links",
        )

        members = scratch(
            valid_vectors.join(distinct_vectors, ["label", "vector"]).drop("vector"),
            "members",
        )
        components = connected_components(
            links.select("first", "root").union(members.select("vec_id", "first")),
            scratch,
        )
        member_links = members.join(
            links.groupBy("number").agg(F.sum("links").alias("links")), "number", "left"
        )
        link_counts = member_links.groupBy("vec_id").agg(
            F.expr("max(copies - 1 + coalesce(links, 0))").alias("n_links")
        )
        joined = vectors.join(link_counts, "vec_id", "left").join(
            components.toDF("vec_id", "component_id"), "vec_id", "left"
        )
        result = joined.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id = vec_id, true) AS kept",
        )
        return stage(result, "similar-vectors")


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as rows, each scaled losslessly by a power of two to avoid overflow or underflow when squaring."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compute_principal_axes(distinct_vectors: DataFrame) -> np.ndarray:
    """Return the PCA axes of the unit vectors with the most common dimension, as columns by descending variance."""
    most_common = (
        distinct_vectors.groupBy("width")
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    dim = most_common.width if most_common else 1

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(
                _l2_normalize(_matrix(batch["vector"])), 0, 1.0, axis=1
            )
            moments += augmented.T @ augmented
        yield [cells := np.flatnonzero(moments), moments.ravel()[cells]]

    partial_sums = map_batches(
        distinct_vectors.where(F.col("width") == dim).select("vector"),
        accumulate_moments,
        "cell int, sum double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _replicate_to_tile_pairs(
    distinct_vectors: DataFrame,
    comparator: _TileComparator,
    tile_rows: int,
    scratch: Stage,
) -> DataFrame:
    """Replicate each vector to every candidate (``lower``, ``upper``) tile pair that includes its ``tile``."""
    first_axis = F.lit(comparator.axes[:, 0])
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    dot_product = F.aggregate(
        F.zip_with("vector", first_axis, lambda x, a: x / F.col("scale") * a),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (x / F.col("scale")) ** 2, F.sqrt
    )
    projection = (
        F.when(F.col("width") == len(comparator.axes), dot_product / norm)
        .otherwise(0.0)
        .alias("lead")
    )
    projections = scratch(
        distinct_vectors.withColumn("scale", scale).select(
            *_GROUP_KEYS, projection, "number"
        ),
        "leads",
    )
    ranked = with_global_rank(projections, "rank", [*_GROUP_KEYS, "lead", "number"])
    tiled = scratch(
        ranked.withColumn("tile", F.expr(f"rank DIV {tile_rows}")).drop("rank"), "tiles"
    )

    tile_bounds = tiled.groupBy(*_GROUP_KEYS, "tile").agg(
        F.min("lead").alias("bottom"), F.max("lead").alias("top")
    )
    max_distance = np.sqrt(2 - 2 * comparator.threshold + _TOLERANCE)
    pairs = tile_bounds.selectExpr(*_GROUP_KEYS, "tile AS lower", "top").join(
        tile_bounds.selectExpr(*_GROUP_KEYS, "tile AS upper", "bottom"), _GROUP_KEYS
    )
    candidate_pairs = pairs.where(
        (F.col("lower") <= F.col("upper"))
        & (F.col("bottom") - F.col("top") <= max_distance)
    )
    pairs_by_tile = candidate_pairs.selectExpr(
        *_GROUP_KEYS,
        "lower",
        "upper",
        "explode(array_distinct(array(lower, upper))) AS tile",
    )
    vectors = distinct_vectors.join(tiled.select("number", "tile"), "number")
    return vectors.join(scratch(pairs_by_tile, "tile-pairs"), [*_GROUP_KEYS, "tile"])


@dataclass(frozen=True)
class _TileComparator:
    """Finds similar vectors in a pair of tiles. Vectors whose dimension does not match ``axes`` are not rotated."""

    axes: np.ndarray
    threshold: float

    def of_tiles(self, tile_pair: pa.Table) -> pa.Table:
        """Return the link count (``links``) and union-find ``root`` of each linked vector within a tile pair."""
        min_ids, copies, tile_ids = (
            tile_pair[name].to_numpy() for name in ("first", "copies", "tile")
        )
        lower_rows, upper_rows = (
            np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
            for side in ("lower", "upper")
        )
        link_counts = np.zeros(len(tile_pair), np.int64)
        roots = np.arange(len(tile_pair))
        for left, right in self.linked_pairs(
            _matrix(tile_pair["vector"].combine_chunks()), lower_rows, upper_rows
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        forest = pa.table(
            {
                "number": tile_pair["number"],
                "first": min_ids,
                "links": link_counts,
                "root": min_ids[roots],
            }
        )
        return forest.filter(link_counts > 0)

    def linked_pairs(
        self, vectors: np.ndarray, lower_rows: np.ndarray, upper_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of linked index pairs between two sets of rows, or within one set if both are the same."""
        dim = vectors.shape[1]
        is_same_tile = np.array_equal(lower_rows, upper_rows)
        unit_vectors = (
            _l2_normalize(vectors) @ self.axes
            if dim == len(self.axes)
            else _l2_normalize(vectors)
        )
        dim_splits = sorted({0, dim // 4, dim // 2, dim})
        suffix_norms = {
            split: np.linalg.norm(unit_vectors[:, split:], axis=1)
            for split in dim_splits
        }
        for start in range(0, len(lower_rows), _ROWS_PER_STRIP):
            left = lower_rows[start : start + _ROWS_PER_STRIP]
            right = upper_rows[start:] if is_same_tile else upper_rows
            is_candidate = (
                left[:, None] < right
                if is_same_tile
                else np.ones((len(left), len(right)), bool)
            )
            dot_products = 0.0
            for dim_start, dim_end in pairwise(dim_splits):
                dot_products += (
                    unit_vectors[left, dim_start:dim_end]
                    @ unit_vectors[right, dim_start:dim_end].T
                )
                residual_bound = np.outer(
                    suffix_norms[dim_end][left], suffix_norms[dim_end][right]
                )
                is_candidate &= (
                    dot_products + residual_bound >= self.threshold - _TOLERANCE
                )
                row_mask = is_candidate.any(axis=1)
                column_mask = is_candidate.any(axis=0)
                left, right = left[row_mask], right[column_mask]
                dot_products = dot_products[row_mask][:, column_mask]
                is_candidate = is_candidate[row_mask][:, column_mask]
                if not is_candidate.size:
                    break
            rows, columns = np.nonzero(is_candidate)
            left = left[rows]
            right = right[columns]
            is_linked = dot_products[is_candidate] >= self.threshold + _TOLERANCE
            a = vectors[left[~is_linked]]
            b = vectors[right[~is_linked]]
            is_linked[~is_linked] = (
                np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
                >= self.threshold
            )
            yield left[is_linked], right[is_linked]
