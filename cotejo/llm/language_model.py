"""Score texts with a neural language model trained on the corpus itself.

The most frequent tokens form the network's shortlist. All others are hashed into buckets, each with its own input and
output embeddings. A bucket's probability is split among its words in proportion to their smoothed counts, so the model
is normalised over the full vocabulary plus one unknown word per bucket. The vocabulary remains a DataFrame: only the
most frequent tokens are broadcast, and the rest are looked up with a join.

Training runs for one epoch. Shards of the corpus train in parallel from the same initial weights, and the resulting
weights are averaged (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slices,
    wrap_texts,
)
from cotejo.llm.log_bilinear import ModelConfig, LogBilinear
from cotejo.llm.words import hash_whitespace_tokens
from cotejo.runtime import scratch_tables, stage

MAX_BROADCAST_TOKENS = 2**18
TOKENS_PER_SHARD = 2**22

_BYTES_PER_SLICE = 2**22
_SHARDS_PER_SUM = 16
# Warm up on 1 in N texts first, so that the shards training on the rest move the weights in a consistent direction.
_WARM_UP = 8


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append the end-of-text token (an empty string)."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), trimmed, wrap_texts(trimmed, "", " "))
    )


@dataclass(frozen=True)
class Unigrams:
    """The ``total`` and ``distinct`` training token counts, and the most ``common`` tokens by descending ``counts``."""

    total: int
    distinct: int
    common: pa.Array
    counts: np.ndarray

    @property
    def mass(self) -> int:
        """The total count after add-one smoothing, including the unknown word."""
        return self.total + self.distinct + 1

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's 1-based frequency rank, or 0 if it is not in ``common``."""
        return pc.index_in(tokens, self.common).fill_null(-1).to_numpy() + 1

    def buckets(self, config: ModelConfig) -> int:
        """Return the number of hash buckets in use: at most one per token outside the shortlist, but at least one."""
        return max(min(self.distinct, config.tokens) - config.shortlist, 1)

    def numbers(
        self, tokens: pa.Array, ranks: np.ndarray, config: ModelConfig
    ) -> np.ndarray:
        """Return each token's id: its shortlist index, or else its hash bucket offset by the shortlist size."""
        token_ids = ranks - 1
        is_tail = (ranks == 0) | (ranks > config.shortlist)
        if is_tail.any():
            # Add a prefix so that the empty token also produces a hash.
            hashes = hash_whitespace_tokens(
                wrap_texts(tokens.filter(is_tail), "#", "")
            ).values
            token_ids[is_tail] = config.shortlist + hashes % self.buckets(config)
        return token_ids


@dataclass(frozen=True)
class TextModel:
    """A trained language model. ``vocabulary`` holds every ``token`` with its ``count``.

    ``masses`` holds, for each token id, the sum of the smoothed counts of the tokens that map to it.
    """

    vocabulary: DataFrame
    unigrams: Unigrams
    shape: ModelConfig
    weights: np.ndarray
    masses: np.ndarray


def train_text_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    tokens_per_shard: int = TOKENS_PER_SHARD,
    most_broadcast: int = MAX_BROADCAST_TOKENS,
) -> TextModel:
    """Build the vocabulary and train on every token in ``text``. Nulls count as empty; duplicates count each time.

    The weights depend on ``doc_id`` and text, not on row order or partitioning. If the input is empty, every token is
    unknown and has probability 1.
    """
    texts = docs.select("text")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, 2 * _BYTES_PER_SLICE):
            yield pc.value_counts(_tokenize(batch["text"]).flatten()).flatten()

    with scratch_tables(docs.sparkSession):
        partial_counts = map_batches(texts, count_tokens, "token string, count bigint")
        vocabulary = stage(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        total, distinct = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        top_tokens = _get_top_tokens(vocabulary, max(most_broadcast, config.tokens))
        unigrams = Unigrams(
            total,
            distinct,
            top_tokens["token"].combine_chunks(),
            top_tokens["count"].to_numpy(),
        )
        smoothed_counts = _compute_smoothed_counts(vocabulary, unigrams, config)
        weights, warmup_shards = (
            config.initial_weights(),
            total / tokens_per_shard / _WARM_UP,
        )
        # Include the id in the hash to spread duplicate texts across shards.
        keyed_texts = docs.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
        is_warmup = F.pmod("lot", F.lit(_WARM_UP)) == 0
        for split, scale in (
            (keyed_texts.where(is_warmup), 1),
            (keyed_texts.where(~is_warmup), _WARM_UP - 1),
        ):
            weights = _train_and_average(
                split,
                unigrams,
                config,
                smoothed_counts,
                weights,
                1 + int(warmup_shards * scale),
            )
    return TextModel(vocabulary, unigrams, config, weights, smoothed_counts)


def _compute_smoothed_counts(
    vocabulary: DataFrame, unigrams: Unigrams, config: ModelConfig
) -> np.ndarray:
    """Sum the vocabulary's add-one smoothed counts by token id, including one unknown word per bucket."""

    def encode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shortlist = replace(unigrams, common=unigrams.common[: config.shortlist])
        for batch in batches:
            yield [
                shortlist.numbers(
                    batch["token"], shortlist.ranks(batch["token"]), config
                ),
                batch["count"],
            ]

    encoded = map_batches(vocabulary, encode_tokens, "number int, count bigint")
    sums = (
        encoded.groupBy("number").agg(F.sum(F.col("count") + 1).alias("mass")).toArrow()
    )
    smoothed_counts = np.zeros(config.tokens, np.int64)
    smoothed_counts[sums["number"].to_numpy()] = sums["mass"].to_numpy()
    smoothed_counts[config.shortlist : config.shortlist + unigrams.buckets(config)] += 1
    return smoothed_counts


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent tokens, breaking ties alphabetically. A count histogram prunes most others first."""
    histogram = (
        vocabulary.groupBy(F.floor(F.log2("count")).alias("level")).count().collect()
    )
    levels = [
        row.level
        for row in histogram
        if sum(n for level, n in histogram if level >= row.level) >= limit
    ]
    candidates = vocabulary.where(F.floor(F.log2("count")) >= max(levels, default=0))
    return candidates.orderBy(F.desc("count"), "token").limit(limit).toArrow()


def _train_and_average(
    texts: DataFrame,
    unigrams: Unigrams,
    config: ModelConfig,
    smoothed_counts: np.ndarray,
    weights: np.ndarray,
    n_shards: int,
) -> np.ndarray:
    """Train one model per shard and average the parameters, weighted by token count, using a tree aggregation."""
    prior = smoothed_counts / smoothed_counts.sum()

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, _BYTES_PER_SLICE):
            words = (tokens := _tokenize(batch["text"])).flatten()
            token_ids = unigrams.numbers(words, unigrams.ranks(words), config).astype(
                np.min_scalar_type(config.tokens)
            )
            yield [
                batch["lot"],
                [
                    ids.tobytes()
                    for ids in np.split(token_ids, tokens.offsets.to_numpy()[1:-1])
                ],
            ]

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches).sort_by("lot")
            shard_id = table["shard"][0].as_py()
            encoded_texts = table["numbers"].to_pylist()
            token_ids = np.frombuffer(
                b"".join(encoded_texts), np.min_scalar_type(config.tokens)
            )
            model = LogBilinear(config, prior, weights, seed=shard_id)
            model.learn(
                token_ids,
                np.array([len(text) // token_ids.itemsize for text in encoded_texts]),
            )
            yield [[shard_id], [len(token_ids)], [model.weights.tobytes()]]

    def average_weights(key: tuple, table: pa.Table) -> pa.Table:
        ordered = table.sort_by("shard")
        counts = ordered["seen"].to_numpy()
        buffers = ordered["weights"].to_pylist()
        mean = sum(
            np.frombuffer(buffer, np.float32) * (n / counts.sum())
            for n, buffer in zip(counts, buffers)
        )
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "seen": [counts.sum()],
                "weights": [np.float32(mean).tobytes()],
            }
        )

    schema = "shard bigint, seen bigint, weights binary"
    encoded = map_batches(texts, encode_texts, "lot bigint, numbers binary")
    sharded = encoded.withColumn(
        "shard", F.pmod(F.hash("lot"), F.lit(n_shards))
    ).repartitionById(n_shards, "shard")
    models = map_batches(sharded, train_shard, schema)
    while n_shards > 1:
        models = models.withColumn("parent", F.expr(f"shard DIV {_SHARDS_PER_SUM}"))
        models = models.groupBy("parent").applyInArrow(average_weights, schema)
        n_shards = -(-n_shards // _SHARDS_PER_SUM)
    result = models.collect()
    return (
        np.frombuffer(result[0].weights, np.float32).reshape(weights.shape)
        if result
        else weights
    )


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, including the end-of-text token, and ``base_score`` is
    the same under an add-one smoothed unigram model. A token is known if it appeared in training. Null text is treated
    as empty, so it has only the end-of-text token. Scores depend only on the text, so ids may be null or duplicated.
    Other columns are ignored.
    """
    unigrams = model.unigrams
    config = model.shape
    weights = model.weights
    smoothed_counts = model.masses
    prior = smoothed_counts / smoothed_counts.sum()
    log_total = np.log10(unigrams.mass)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Compute both scores treating non-broadcast tokens as unknown, and emit those tokens for a later lookup."""
        network = LogBilinear(config, prior, weights)
        log_counts = np.log10(np.insert(unigrams.counts, 0, 0) + 1)
        for batch in slices(batches, _BYTES_PER_SLICE):
            words = (tokens := _tokenize(batch["text"])).flatten()
            ranks = unigrams.ranks(words)
            lengths = pc.list_value_length(tokens).to_numpy()
            token_ids = unigrams.numbers(words, ranks, config)
            base_scores = log_counts[ranks] - log_total
            scores = network.log_probabilities(
                network.contexts(token_ids, lengths), token_ids
            ) / np.log(10)
            scores += log_counts[ranks] - np.log10(smoothed_counts[token_ids])
            starts = lengths_to_offsets(lengths)[:-1]
            is_rare = ranks == 0
            rare_tokens = to_list_array(
                words.filter(is_rare),
                lengths_to_offsets(np.add.reduceat(is_rare, starts, dtype=np.int64)),
            )
            yield [
                batch["doc_id"],
                lengths,
                np.add.reduceat(base_scores, starts),
                np.add.reduceat(scores, starts),
                rare_tokens,
            ]

    schema = "doc_id bigint, n_tokens bigint, base_score double, score double, unlisted array<string>"
    partial_scores = map_batches(docs.select("doc_id", "text"), score_batches, schema)
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "draft-scores",
    )
    known_tokens = partial_scores.select(
        "row", F.explode("unlisted").alias("token")
    ).join(model.vocabulary, "token")
    # Sum in fixed point so that scores do not depend on row order.
    corrections = known_tokens.groupBy("row").agg(
        F.count("*").alias("found"),
        F.expr("sum(CAST(log10(count + 1) * 1e10 + 0.5 AS bigint)) / 1e10").alias(
            "gain"
        ),
    )
    return (
        partial_scores.withColumn("unlisted", F.size("unlisted"))
        .join(corrections, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - unlisted + coalesce(found, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )
    )
