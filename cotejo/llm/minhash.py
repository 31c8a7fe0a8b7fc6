"""Group near-duplicate documents using MinHash locality-sensitive hashing (LSH) over word shingles.

Signatures use one-permutation hashing: shingle hashes are partitioned into bins and each bin keeps its minimum (Li,
Owen and Zhang, 2012). Each empty bin is densified from the first non-empty bin in its own random probe sequence
(Shrivastava, 2017). Documents that match on a whole band share a bucket, and each bucket yields a star graph of
candidate edges around one member instead of all pairs. Members left outside the bucket's largest component, the
outliers (counted in ``strays``), become the centres of additional stars. A bucket with many outliers, such as pages
built from the same template, is first split by its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    matrix_to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices,
)
from cotejo.llm.components import connected_components
from cotejo.llm.prefix_filter import build_prefix_buckets
from cotejo.llm.selection import (
    DOCUMENT_KEY,
    filter_by_ids,
    select_versioned_texts,
    exclude_ids,
)
from cotejo.llm.words import HASH_MULTIPLIER, HashedTexts, hash_whitespace_tokens, mix64
from cotejo.runtime import Stage, scratch_tables, stage

_PARITY_WORDS = 16
_MEMBERS_PER_TILE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``. With the
    defaults that is 1 in 80,000 at 0.8, and 1 in 100 million at 0.85. A bucket with more than ``most_strays`` outliers
    is split before they are compared, which affects cost but not recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 7
    most_strays: int = 64

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> HashedTexts:
        """Return the distinct shingle hashes of each text in ascending order."""
        shingles = hash_whitespace_tokens(texts).shingles(self.shingle_words)
        for start, stop in pairwise(shingles.offsets):
            shingles.values[start:stop].sort()
        text_idx = lengths_to_segment_ids(shingles.lengths)
        is_first = (np.diff(shingles.values, prepend=np.uint64(0)) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        return HashedTexts(
            shingles.values[is_first],
            lengths_to_offsets(np.bincount(text_idx[is_first], minlength=len(texts))),
        )

    def signatures(self, sets: HashedTexts) -> np.ndarray:
        """Return one MinHash signature row per set. An empty set has an all-zero signature."""
        n_bins = self.bands * self.rows
        flat_idx = lengths_to_segment_ids(sets.lengths) * n_bins + _scale_to_range(
            sets.values, n_bins
        )
        min_idx = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        values = np.zeros(len(sets.lengths) * n_bins, np.uint64)
        filled = np.zeros(len(sets.lengths) * n_bins, bool)
        values[flat_idx[min_idx]], filled[flat_idx[min_idx]] = (
            sets.values[min_idx],
            True,
        )
        empty_idx = np.flatnonzero(~filled & np.repeat(sets.lengths > 0, n_bins))
        n_attempts = 0
        while len(empty_idx):
            attempts = np.arange(
                n_attempts,
                n_attempts := n_attempts
                + max(1, min(n_attempts, 2**20 // len(empty_idx))),
            )
            probe_sequences = _scale_to_range(
                mix64((np.arange(n_bins)[:, None] << 32) + attempts), n_bins
            )
            bin_idx = empty_idx % n_bins
            probes = (empty_idx - bin_idx)[:, None] + probe_sequences[bin_idx]
            source_idx = probes[
                np.arange(len(empty_idx)), filled[probes].argmax(axis=1)
            ]
            values[empty_idx] = values[source_idx]
            empty_idx = empty_idx[~filled[source_idx]]
        return values.reshape(-1, n_bins)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key for each band of each signature."""
        bin_hashes = mix64(
            signatures
            + np.arange(signatures.shape[1], dtype=np.uint64) * HASH_MULTIPLIER
        )
        return bin_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def _scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes onto ``range(size)``, preserving their order."""
    return ((hashes >> np.uint64(32)).astype(np.int64) * size) >> 32


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in the connected component) and ``kept`` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one shingle. Null or
    blank text has no shingles and matches nothing. Every match is verified on the full shingle sets. Rows that share an
    id are a single node in one component. A row with a null id matches nothing, has no component and is kept.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as scratch:
        sketches = scratch(_compute_sketches(texts, config), "sketches")
        valid = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "parity", "buckets")
        ]
        distinct = valid.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *sketch_aggs
        )
        sets = scratch(distinct, "distinct-sets")
        representatives = sets.where("copies > 1").selectExpr(
            "digest", "doc_id AS centre"
        )
        exact_edges = valid.join(representatives, "digest").select("doc_id", "centre")

        graph = _SimilarityGraph(texts, sets, config, scratch)
        members = scratch(_get_bucket_members(sets, scratch), "bucket-members")
        groups = graph.groups_of(
            exact_edges.union(graph.confirm(graph.screen(_build_star_edges(members))))
        )
        unresolved = _find_multi_component_members(members, groups, scratch)
        if not unresolved.where(graph.is_crowded).isEmpty():
            groups, unresolved = graph.split_crowds(groups, unresolved)
        groups = graph.extend(groups, graph.stray_stars(unresolved))

        component = F.coalesce("component_id", "doc_id")
        result = sketches.join(groups, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return stage(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each group, deduplicating its repeated rows. Preserves all columns."""
    groups = find_near_duplicate_groups(docs, config)
    duplicate_ids = stage(
        groups.where("kept")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id"),
        "repeated-ids",
    )
    unique_docs = exclude_ids(
        docs, groups.where("NOT kept").select("doc_id").union(duplicate_ids)
    )
    return (
        unique_docs
        if duplicate_ids.isEmpty()
        else unique_docs.union(
            filter_by_ids(docs, duplicate_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each shingle set's size, digest, LSH buckets and shingle count parity in each of 1,024 hash bins."""
    n_bits = 64 * _PARITY_WORDS

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            sets = config.shingle_sets(batch["text"].fill_null(""))
            digests = [
                blake2b(sets.values[a:b], digest_size=16).digest()
                for a, b in pairwise(sets.offsets)
            ]
            flat_idx = lengths_to_segment_ids(sets.lengths) * n_bits + _scale_to_range(
                sets.values, n_bits
            )
            parity_bits = (
                np.bincount(flat_idx, minlength=len(batch) * n_bits).astype(np.uint8)
                & 1
            )
            parity = np.packbits(parity_bits).view(np.int64).reshape(len(batch), -1)
            buckets = config.buckets(config.signatures(sets))
            yield [
                batch["doc_id"],
                sets.lengths,
                digests,
                matrix_to_list_array(parity),
                matrix_to_list_array(buckets),
            ]

    schema = "doc_id bigint, n_shingles bigint, digest binary, parity array<bigint>, buckets array<bigint>"
    return map_batches(texts, sketch_batches, schema)


def _extract_shingle_sets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per ``DOCUMENT_KEY`` with its distinct ``shingles``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            sets = config.shingle_sets(batch["text"].fill_null(""))
            yield [
                *batch.select(DOCUMENT_KEY).columns,
                to_list_array(sets.values.view(np.int64), sets.offsets),
            ]

    return map_batches(
        select_versioned_texts(texts.distinct()),
        extract_shingles,
        "doc_id bigint, version int, shingles array<bigint>",
    )


def _get_bucket_members(sets: DataFrame, scratch: Stage) -> DataFrame:
    """Return the members of non-singleton buckets, with a pseudorandom member of each bucket as its ``centre``."""
    entries = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = entries.groupBy("bucket").agg(
        F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"),
        F.count("*").alias("size"),
    )
    return entries.join(
        scratch(centres.where("size > 1").drop("size"), "centres"), "bucket"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    return members.where("doc_id <> centre").select("doc_id", "centre").distinct()


def _with_group_id(
    rows: DataFrame, groups: DataFrame, id_col: str, group_col: str
) -> DataFrame:
    return rows.join(groups.toDF(id_col, group_col), id_col, "left").withColumn(
        group_col, F.coalesce(group_col, id_col)
    )


def _find_multi_component_members(
    members: DataFrame, groups: DataFrame, scratch: Stage
) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components.

    Each row has its ``component_id`` and its bucket's ``size``, ``largest`` component and outlier count (``strays``).
    """
    non_centres = members.where("doc_id <> centre").select("bucket", "doc_id", "centre")
    labelled = _with_group_id(non_centres, groups, "doc_id", "component_id")
    component_counts = labelled.groupBy("bucket", "component_id").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max_by("component_id", F.struct("count", "component_id")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    return scratch(
        labelled.join(
            scratch(bucket_stats.where("strays > 0"), "divided-buckets"), "bucket"
        ),
        "divided-members",
    )


def _select_size_and_parity(sets: DataFrame, id_col: str) -> DataFrame:
    return sets.select("doc_id", "n_shingles", "parity").toDF(
        id_col, f"{id_col}_size", f"{id_col}_parity"
    )


def _passes_parity_filter(config: MinHashConfig) -> Column:
    """Build a filter that rejects only pairs below the threshold: a differing parity bit implies an unshared shingle."""
    numerator, denominator = config.ratio
    hamming_sql = " + ".join(
        f"bit_count(doc_id_parity[{word}] ^ centre_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    min_diff = F.greatest(
        F.expr(hamming_sql), F.abs(F.col("doc_id_size") - F.col("centre_size"))
    )
    return min_diff * (denominator + numerator) <= (
        F.col("doc_id_size") + F.col("centre_size")
    ) * (denominator - numerator)


@dataclass(frozen=True)
class _SimilarityGraph:
    """Builds connected components from LSH buckets, using ``texts`` and sketches of their distinct shingle ``sets``."""

    texts: DataFrame
    sets: DataFrame
    method: MinHashConfig
    scratch: Stage

    @property
    def is_crowded(self) -> Column:
        """Whether a multi-component bucket is oversized, with too many outliers to build a star for each."""
        return F.col("strays") > self.method.most_strays

    def screen(self, edges: DataFrame) -> DataFrame:
        """Return the candidate edges that pass the parity filter."""
        with_parity = edges.join(
            _select_size_and_parity(self.sets, "doc_id"), "doc_id"
        ).join(_select_size_and_parity(self.sets, "centre"), "centre")
        return with_parity.where(_passes_parity_filter(self.method))

    def confirm(self, edges: DataFrame) -> DataFrame:
        """Return the candidate edges that meet the similarity threshold."""
        return _verify_candidates(edges, self.texts, self.method, self.scratch)

    def groups_of(self, links: DataFrame) -> DataFrame:
        """Return the ``component_id`` of every ``doc_id`` in ``links``."""
        return connected_components(links, self.scratch).toDF("doc_id", "component_id")

    def extend(self, groups: DataFrame, edges: DataFrame) -> DataFrame:
        """Verify the candidate edges and merge the groups they connect."""
        verified_edges = self.scratch(self.confirm(edges), "bridges")
        return (
            groups
            if verified_edges.isEmpty()
            else self.groups_of(groups.union(verified_edges))
        )

    def split_crowds(
        self, groups: DataFrame, unresolved: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split oversized buckets by rare shingles and return the updated groups and multi-component bucket members.

        Every matching pair in those buckets shares one of the new buckets. A member stays in its original bucket only
        if its new bucket is still oversized after that bucket's star edges are applied.
        """
        oversized = unresolved.where(self.is_crowded)
        ids = self.scratch(oversized.select("doc_id").distinct(), "crowded-ids")
        shingles = self.scratch(
            _extract_shingle_sets(filter_by_ids(self.texts, ids), self.method),
            "crowded-sets",
        )
        members = self.scratch(
            build_prefix_buckets(shingles, self.method.ratio, self.scratch),
            "rare-members",
        )
        star_edges = _with_group_id(
            _with_group_id(_build_star_edges(members), groups, "doc_id", "own"),
            groups,
            "centre",
            "other",
        )
        groups = self.extend(groups, self.screen(star_edges.where("own <> other")))
        rebucketed = _find_multi_component_members(members, groups, self.scratch)
        remaining = _find_multi_component_members(
            oversized.join(rebucketed.where(self.is_crowded), "doc_id", "left_semi"),
            groups,
            self.scratch,
        )
        return groups, unresolved.union(rebucketed).where(~self.is_crowded).union(
            remaining
        )

    def stray_stars(self, unresolved: DataFrame) -> DataFrame:
        """Return the candidate edges that a single star per bucket misses.

        Two members may match each other but not their centre, so each outlier becomes a centre for the members of
        other groups. Large buckets are salted into tiles, and only edges that pass the parity filter are emitted.
        """
        with_parity = self.scratch(
            unresolved.drop("centre").join(
                _select_size_and_parity(self.sets, "doc_id"), "doc_id"
            ),
            "outlines",
        )
        n_tiles = F.ceil(F.col("size") / _MEMBERS_PER_TILE)
        outliers = with_parity.where("component_id <> largest").select(
            "bucket",
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
            F.col("component_id").alias("own"),
            *[
                F.col(f"doc_id{suffix}").alias(f"centre{suffix}")
                for suffix in ("", "_size", "_parity")
            ],
        )
        pairs = with_parity.withColumn(
            "tile", F.pmod(F.xxhash64("doc_id"), n_tiles)
        ).join(outliers, ["bucket", "tile"])
        edges = pairs.where("component_id = largest OR component_id < own").where(
            _passes_parity_filter(self.method)
        )
        return edges.select("doc_id", "centre").distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: MinHashConfig, scratch: Stage
) -> DataFrame:
    """Return the edges whose exact Jaccard similarity meets the threshold, comparing word shingles, not hashes."""
    edges = scratch(candidates.select("doc_id", "centre"), "candidate-edges")
    if edges.isEmpty():
        return edges
    numerator, denominator = config.ratio

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[start:]
                        for start in range(min(config.shingle_words, len(words)))
                    )
                )
            )

        def meets_threshold(left: bytes, right: bytes) -> bool:
            left_set = get_shingles(left)
            right_set = get_shingles(right)
            overlap = len(left_set & right_set)
            return overlap > 0 and denominator * overlap >= numerator * (
                len(left_set) + len(right_set) - overlap
            )

        for batch in slices(batches):
            mask = list(
                map(
                    meets_threshold,
                    batch["centre_text"].to_pylist(),
                    batch["text"].to_pylist(),
                )
            )
            yield batch.select(["doc_id", "centre"]).filter(mask).columns

    candidate_texts = filter_by_ids(
        texts, edges.select(F.explode(F.array("doc_id", "centre")))
    )
    candidate_texts = candidate_texts.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    pairs = edges.join(candidate_texts, "doc_id").join(
        candidate_texts.toDF("centre", "centre_text"), "centre"
    )
    return map_batches(pairs, verify_pairs, "doc_id bigint, centre bigint")
