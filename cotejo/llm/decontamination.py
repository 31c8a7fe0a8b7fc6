"""Detect benchmark contamination by finding corpus passages that match benchmark items.

A window roughly the length of an item slides over each text with a stride of one word. Its SimHash (Charikar, 2002)
is matched against the item fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012), which finds all
fingerprints within a Hamming radius. A truncated or edited copy can fall outside any radius, so individual shingles
are also looked up, ensuring that no passage meeting the threshold is missed. The region around each hit is then
searched for the span with the highest exact weighted-shingle similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slices,
)
from cotejo.llm.selection import DOCUMENT_KEY, select_versioned_texts, exclude_ids
from cotejo.llm.words import HashedTexts, hash_alphanumeric_tokens, hash_ngrams
from cotejo.operators.frames import null_safe_join
from cotejo.runtime import scratch_tables, stage

# Each task holds an index in memory. Benchmarks with more text than this are sharded, with one corpus scan per shard.
BYTES_PER_INDEX = 4 * 2**20

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_BYTES_PER_SLICE = 2**20
_WINDOWS_PER_STEP = 2**12
_WINDOWS_PER_SEARCH = 2**17
_CANDIDATES_PER_STEP = 2**21
# Widens the bounds on weight sums so that rounding errors cannot prune a valid match.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class OverlapConfig:
    """Match settings. A passage matches an item if their weighted-shingle Dice similarity is at least ``threshold``.

    A passage is any contiguous sequence of words. It is a candidate if one of its 64-bit window fingerprints is within
    ``radius`` bits of one of the item's, or if it contains one of the item's highest-weight shingles, as all matches do.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11

    @property
    def least_share(self) -> float:
        """Minimum fraction of its own weight that a passage or item must share with the other to match."""
        return self.threshold / (2 - self.threshold)

    def window_sizes(self, item_sizes: np.ndarray) -> np.ndarray:
        """Round each item size down to a bucket size that is at least ``threshold`` times the original.

        Each item is indexed by all its windows of that size, so a text needs one pass per bucket, not per item length.
        """
        bucket_sizes = []
        for size in np.unique(item_sizes):
            if not bucket_sizes or bucket_sizes[-1] < self.threshold * size:
                bucket_sizes.append(size)
        return np.array(bucket_sizes, np.int64)[
            np.searchsorted(bucket_sizes, item_sizes, "right") - 1
        ]


class SlidingSimHash:
    """SimHash over sliding windows of up to ``max_size`` words, using word bigrams as features.

    The 64 per-bit prefix sums are packed into lanes of machine words. Overflow carries into adjacent lanes, but it
    cancels out when two positions are subtracted, provided the window's own counts fit in a lane.
    """

    def __init__(self, words: np.ndarray, max_size: int) -> None:
        self._lane = np.min_scalar_type(max_size)
        bits = (
            np.unpackbits(hash_ngrams(words, 2).view(np.uint8))
            .astype(self._lane, copy=False)
            .reshape(-1, 64)
        )
        self._totals = np.zeros((len(bits) + 1, 8 * self._lane.itemsize), np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=self._totals[1:])

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of every full window of ``size`` words."""
        bit_counts = (self._totals[size - 1 :] - self._totals[: 1 - size]).view(
            self._lane
        )
        return np.packbits(bit_counts > (size - 1) // 2).view(np.uint64)


def _compute_window_fingerprints(
    words: np.ndarray, sizes: list[int]
) -> list[np.ndarray]:
    """Compute the fingerprints of all windows of each size, in chunks small enough to fit in the CPU cache."""
    chunk_size = max(_WINDOWS_PER_STEP, *sizes)
    chunks = []
    for start in range(0, len(words), chunk_size):
        simhash = SlidingSimHash(
            words[start : start + chunk_size + max(sizes) - 1], max(sizes)
        )
        chunks.append([simhash.windows(size)[:chunk_size] for size in sizes])
    return [np.concatenate(chunks_for_size) for chunks_for_size in zip(*chunks)]


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Any such pair differs by at most ``radius // 4`` bits in at least one of the four blocks. Each block has a lookup
    table that indexes a fingerprint under every value within that distance of its block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        ).astype(np.uint16)
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    counts,
                    lengths_to_offsets(counts).astype(np.int32),
                    postings,
                )
            )
        self._queries_per_step = 1 + _CANDIDATES_PER_STEP // max(
            int(table[1].max()) + 1 for table in self._tables
        )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

    def near(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, stored indices and distances for pairs within the radius. May yield duplicate pairs."""
        for block, (is_occupied, counts, offsets, postings) in zip(
            self._blocks(queries), self._tables
        ):
            candidate_queries = np.flatnonzero(is_occupied.take(block))
            for start in range(0, len(candidate_queries), self._queries_per_step):
                keys = block[
                    query_indices := candidate_queries[
                        start : start + self._queries_per_step
                    ]
                ].astype(np.intp)
                sizes = counts.take(keys)
                query_indices = np.repeat(query_indices, sizes)
                stored_indices = postings.take(ranges(offsets.take(keys), sizes))
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self._stored.take(stored_indices)
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield query_indices[matches], stored_indices[matches], distances[
                    matches
                ]


class _ItemIndex:
    """Search index for one benchmark shard. ``shingle_counts`` maps each shared shingle to its number of items."""

    def __init__(
        self, items: pa.Table, shingle_counts: dict[int, int], config: OverlapConfig
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._overlap = config
        self._common, self._holders = map(
            np.array, zip(*sorted(shingle_counts.items()), (np.iinfo(np.int64).max, 1))
        )
        self._words = words = hash_alphanumeric_tokens(items["text"].combine_chunks())
        lengths = words.lengths
        eligible_items = np.flatnonzero(lengths >= max(config.shingle_words, 2))
        sizes = config.window_sizes(lengths[eligible_items])
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            item_indices = eligible_items[sizes == size]
            counts = lengths[item_indices] - size + 1
            item_words = words.values[
                ranges(words.offsets[item_indices], lengths[item_indices])
            ]
            (fingerprints,) = _compute_window_fingerprints(item_words, [size])
            index = HammingIndex(
                fingerprints[
                    ranges(lengths_to_offsets(lengths[item_indices])[:-1], counts)
                ],
                config.radius,
            )
            self._by_size[size] = index, item_indices[lengths_to_segment_ids(counts)]
        self._by_shingle = self._index_heaviest(eligible_items)

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._common, shingles)
        return 1 / np.where(
            self._common[positions] == shingles, self._holders[positions], 1
        )

    def _index_heaviest(
        self, item_indices: np.ndarray
    ) -> tuple[HammingIndex, np.ndarray]:
        """Build a prefix-filter index, omitting each item's lowest-weight shingles that together cannot yield a match."""
        counts = self._words.lengths[item_indices] - self._overlap.shingle_words + 1
        shingles = _hash_shingles(self._words.values, self._overlap)[
            ranges(self._words.offsets[item_indices], counts)
        ]
        weights = self._weights(shingles)
        segment_ids = lengths_to_segment_ids(counts)
        order = np.lexsort((weights, segment_ids))
        item_weights = np.bincount(segment_ids, weights)
        cum_weights = np.concatenate([[0], np.cumsum(weights[order])])
        item_cum_weights = (
            cum_weights[1:] - cum_weights[lengths_to_offsets(counts)[segment_ids]]
        )
        selected = order[
            item_cum_weights
            >= self._overlap.least_share * item_weights[segment_ids] - _TOLERANCE
        ]
        items, hashes = np.unique(
            [item_indices[segment_ids[selected]], shingles[selected]], axis=1
        )
        return HammingIndex(hashes.astype(np.uint64), 0), items

    def _hits(self, words: HashedTexts) -> dict[int, dict[int, list[int]]]:
        """Return the starting word offsets of candidate windows, keyed by text row and item index."""
        hits = defaultdict(lambda: defaultdict(list))
        sizes = list(self._by_size)
        shingle_size = self._overlap.shingle_words
        for start in range(0, len(words.values) if sizes else 0, _WINDOWS_PER_SEARCH):
            chunk = words.values[start : start + _WINDOWS_PER_SEARCH + max(sizes) - 1]
            pairs = [np.empty(0, np.int64)]
            windows = zip(
                sizes,
                _compute_window_fingerprints(chunk, sizes),
                self._by_size.values(),
            )
            for size, fingerprints, (index, items) in [
                *windows,
                (shingle_size, hash_ngrams(chunk, shingle_size), self._by_shingle),
            ]:
                for query_indices, stored_indices, _ in index.near(fingerprints):
                    text_ends = words.offsets[
                        np.searchsorted(words.offsets, start + query_indices, "right")
                    ]
                    pairs.append(
                        (
                            (start + query_indices) * len(self._ids)
                            + items[stored_indices]
                        )[start + query_indices + size <= text_ends]
                    )
            positions, items = np.divmod(
                np.unique(np.concatenate(pairs)), len(self._ids)
            )
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            for row, item, word_offset in np.column_stack(
                [rows, items, positions - words.offsets[rows]]
            ).tolist():
                hits[row][item].append(word_offset)
        return hits

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, float]]:
        """Return (row index, item ID, best start offset, similarity) for each matching text-item pair."""
        words = hash_alphanumeric_tokens(texts)
        config = self._overlap
        matches = []
        for row, hits_by_item in self._hits(words).items():
            shingles = _hash_shingles(
                words.values[words.offsets[row] : words.offsets[row + 1]], config
            )
            cum_weights = np.cumsum(weights := self._weights(shingles))
            for item, hits in hits_by_item.items():
                item_shingles = _hash_shingles(
                    self._words.values[
                        self._words.offsets[item] : self._words.offsets[item + 1]
                    ],
                    config,
                )
                item_weight = self._weights(item_shingles).sum()
                best_similarity = 0.0
                first_word = 0
                for region in _find_candidate_regions(
                    cum_weights,
                    np.sort(hits),
                    item_weight / config.least_share + _TOLERANCE,
                ):
                    similarity, start = _find_best_span(
                        shingles[region],
                        weights[region],
                        item_shingles,
                        item_weight,
                        config,
                    )
                    if similarity > best_similarity:
                        best_similarity = similarity
                        first_word = region.start + start
                if best_similarity >= config.threshold:
                    matches.append((row, self._ids[item], first_word, best_similarity))
        return matches


def _find_candidate_regions(
    cum_weights: np.ndarray, hits: np.ndarray, reach: float
) -> Iterator[slice]:
    """Return the slices within ``reach`` cumulative weight of each hit, merging any that overlap."""
    starts, stops = np.searchsorted(
        cum_weights, [cum_weights[hits] - reach, cum_weights[hits] + reach]
    )
    has_gap = starts[1:] > stops[:-1]
    return map(
        slice,
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )


def _find_best_span(
    shingles: np.ndarray,
    weights: np.ndarray,
    item_shingles: np.ndarray,
    item_weight: float,
    config: OverlapConfig,
) -> tuple[float, int]:
    """Return the similarity and start of the earliest best-matching span. Exact if any span meets the threshold.

    Trimming unmatched shingles from a span's ends only raises its similarity, so spans start only at matching shingles.
    """
    unique_shingles, max_occurrences = np.unique(item_shingles, return_counts=True)
    shingle_ids = np.searchsorted(unique_shingles, shingles) % len(unique_shingles)
    match_weights = np.where(unique_shingles[shingle_ids] == shingles, weights, 0)
    if match_weights.sum() < config.least_share * item_weight - _TOLERANCE:
        return 0.0, 0
    starts = np.flatnonzero(match_weights)

    # A shingle occurring n times in the item counts only in spans that start after its nth previous occurrence.
    grouped_starts = starts[np.argsort(shingle_ids[starts], kind="stable")]
    lag_indices = (
        np.arange(len(grouped_starts)) - max_occurrences[shingle_ids[grouped_starts]]
    )
    is_excess = lag_indices >= np.searchsorted(
        shingle_ids[grouped_starts], shingle_ids[grouped_starts]
    )
    nth_previous = np.full(len(shingles), -1)
    nth_previous[grouped_starts[is_excess]] = grouped_starts[lag_indices[is_excess]]

    cum_weights = np.cumsum(weights)
    cum_match_weights = np.append(0, np.cumsum(match_weights))
    stops = np.searchsorted(
        cum_weights, cum_weights[starts] + item_weight / config.least_share + _TOLERANCE
    )
    max_intersection = np.minimum(
        cum_match_weights[stops] - cum_match_weights[starts] + _TOLERANCE, item_weight
    )
    best_similarity, best_start = 0.0, 0
    for start, stop, upper_bound in zip(
        starts.tolist(),
        stops.tolist(),
        (2 * max_intersection / (item_weight + max_intersection)).tolist(),
    ):
        if upper_bound >= config.threshold and upper_bound > best_similarity:
            intersection = np.cumsum(
                match_weights[start:stop] * (nth_previous[start:stop] < start)
            )
            similarity = round(
                float(
                    np.max(
                        2
                        * intersection
                        / (item_weight + np.cumsum(weights[start:stop]))
                    )
                ),
                12,
            )
            if similarity > best_similarity:
                best_similarity, best_start = similarity, start
    return best_similarity, best_start


def _hash_shingles(words: np.ndarray, config: OverlapConfig) -> np.ndarray:
    return hash_ngrams(words, config.shingle_words).view(np.int64)


def _extract_item_shingles(items: DataFrame, config: OverlapConfig) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            shingles = hash_alphanumeric_tokens(batch["text"]).shingles(
                config.shingle_words
            )
            rows, hashes = np.unique(
                [
                    lengths_to_segment_ids(shingles.lengths),
                    shingles.values.view(np.int64),
                ],
                axis=1,
            )
            yield [batch["part"].take(rows), hashes]

    return map_batches(items, extract_shingles, "part bigint, shingle bigint")


def _search_texts(
    texts: DataFrame,
    items: pa.Table,
    shingle_counts: dict[int, int],
    config: OverlapConfig,
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = _ItemIndex(items, shingle_counts, config)
        for batch in slices(batches, _BYTES_PER_SLICE):
            if matches := index.search(batch["text"].fill_null("")):
                rows, *match_columns = map(list, zip(*matches))
                yield [*batch.select(DOCUMENT_KEY).take(rows).columns, *match_columns]

    return map_batches(
        texts,
        search_batches,
        "doc_id bigint, version int, item_id bigint, first_word int, similarity double",
    )


def _find_contaminated_passages(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig, bytes_per_index: int
) -> DataFrame:
    """Return one row for each matching document-item pair."""
    distinct_items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    with scratch_tables(texts.sparkSession) as scratch:
        items = scratch(distinct_items, "items")
        num_shards = (
            1
            + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // bytes_per_index
        )
        items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(num_shards)))
        shingles = scratch(_extract_item_shingles(items, config), "item-shingles")
        common_shingles = scratch(
            shingles.groupBy("shingle").count().where("count > 1"), "common-shingles"
        )
        shard_matches = []
        for shard in range(num_shards):
            in_shard = F.col("part") == shard
            shingle_counts = dict(
                common_shingles.join(
                    shingles.where(in_shard), "shingle", "left_semi"
                ).collect()
            )
            shard_matches.append(
                stage(
                    _search_texts(
                        texts, items.where(in_shard).toArrow(), shingle_counts, config
                    ),
                    "benchmark-passages",
                )
            )
    return reduce(DataFrame.union, shard_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    bytes_per_index: int = BYTES_PER_INDEX,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``passages`` (matched ``item_id``, offset and similarity) for each row.

    Words are alphanumeric tokens, compared case-insensitively. Shingles are weighted by inverse item frequency, which
    down-weights shared template text. Items are deduplicated by text, keeping the smallest ID. Items that are null or
    shorter than a shingle never match. If passages tie on similarity, the earliest is reported.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Results depend only on the text, so
    IDs may be null or duplicated. Other columns are ignored.
    """
    texts = select_versioned_texts(docs)
    passage = F.struct("item_id", "first_word", "similarity")
    grouped_matches = _find_contaminated_passages(
        texts, benchmark, config, bytes_per_index
    ).groupBy(*DOCUMENT_KEY)
    passages_by_doc = grouped_matches.agg(
        F.sort_array(F.collect_set(passage)).alias("passages")
    )
    return null_safe_join(
        texts.drop("text"), passages_by_doc, DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "passages IS NOT NULL AS contaminated",
        "coalesce(passages, array()) AS passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows sharing an ID (including null) are dropped together."""
    contaminated_ids = _find_contaminated_passages(
        select_versioned_texts(docs), benchmark, config, BYTES_PER_INDEX
    ).select("doc_id")
    clean_docs = exclude_ids(docs, contaminated_ids)
    return (
        clean_docs
        if contaminated_ids.where("doc_id IS NULL").isEmpty()
        else clean_docs.where("doc_id IS NOT NULL")
    )
