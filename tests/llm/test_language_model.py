"""Language model tests: exact counts, gradient correctness, normalisation, and likelihood gain on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cotejo.llm.language_model import score_texts, train_text_model
from cotejo.llm.log_bilinear import ModelConfig, LogBilinear
from cotejo.llm.queries import text_likelihoods
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)

SMALL_ARCHITECTURE = ModelConfig(classes=4, class_size=8, dimensions=8, noise_samples=4)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_stats(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def get_text_stats(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(
                math.log10((count + 1) / smoothed_total) for count in token_counts
            ),
        )

    return counts.total(), get_text_stats


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.4, SMALL_ARCHITECTURE.initial_weights().shape).astype(
        np.float32
    )
    return LogBilinear(
        SMALL_ARCHITECTURE, np.pad(rng.dirichlet(np.ones(20)), (0, 12)), weights
    )


def test_probabilities_sum_to_one(network):
    for context in ([0, 5], [32, 32], [19, 3]):
        log_probs = network.log_probabilities(np.tile(context, (20, 1)), np.arange(20))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_contrastive_objective(network):
    rng = np.random.default_rng(2)
    contexts, targets, noise = (
        rng.integers(0, 20, size) for size in ((6, 2), 6, (2, 4))
    )

    def objective(weights):
        inputs, projection, classes, outputs = SMALL_ARCHITECTURE.tables(weights)
        total = 0
        for row, predicted in enumerate(inputs[contexts].reshape(6, -1) @ projection):
            for vectors, size in ((classes, 8), (outputs, 1)):
                odds = (
                    np.exp(
                        vectors[np.array([targets[row], *noise[row // 3]]) // size]
                        @ predicted
                    )
                    / 4
                )
                total += np.log(odds[0]) - np.log1p(odds).sum()
        return total

    gradient = network.gradient(contexts, targets, noise)
    for _ in range(5):
        step = rng.normal(0, 1e-6, gradient.shape)
        delta = objective(network.weights + step) - objective(network.weights - step)
        assert delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3)


def test_sample_scores_beat_unigram_baseline_on_held_out_text(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample)}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    total, get_text_stats = compute_unigram_stats(
        text for n, text in texts.items() if n not in held_out
    )
    results = text_likelihoods(spark, sample).collect()
    assert len(results) == len(texts)
    for row in results:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, total)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            get_text_stats(texts[row.doc_id]), rel=1e-11
        )
    held_out_rows = [row for row in results if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    def cycle(start, num_words):
        return [f"w{(start + step) % 12}" for step in range(num_words)]

    docs = create_texts_df(spark, [(n, " ".join(cycle(n, 500))) for n in range(1200)])
    model = train_text_model(docs, SMALL_ARCHITECTURE, tokens_per_shard=30_000)
    assert np.array_equal(
        model.weights,
        train_text_model(
            docs.repartition(5), SMALL_ARCHITECTURE, tokens_per_shard=30_000
        ).weights,
    )
    eval_rows = [
        (1, " ".join(cycle(3, 120))),
        (2, " ".join(random.Random(1).sample(cycle(3, 120), 120))),
    ]
    ordered, shuffled = (
        score_texts(create_texts_df(spark, eval_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


def test_words_outside_shortlist_are_distinguished_and_normalised(spark):
    # Synthetic vocabulary: the filler takes up the whole shortlist, and each rarer word occurs in one fixed pair.
    filler = " ".join(f"f{n}" for n in range(40))
    texts = [filler] * 3001 + [f"left{n} right{n}" for n in range(4)] * 3000
    model = train_text_model(
        create_texts_df(spark, enumerate(texts)), SMALL_ARCHITECTURE
    )
    eval_rows = [
        (shift, f"left{n} right{(n + shift) % 4}")
        for shift in range(4)
        for n in range(4)
    ]
    scores = dict(
        score_texts(create_texts_df(spark, eval_rows), model)
        .groupBy("doc_id")
        .sum("score")
        .collect()
    )
    assert scores.pop(0) > max(scores.values()) + 1

    counts = Counter(word for text in texts for word in [*text.split(), ""])
    words = pa.array(list(counts))
    token_ids = model.unigrams.numbers(
        words, model.unigrams.ranks(words), SMALL_ARCHITECTURE
    )
    known_masses = np.bincount(
        token_ids, [count + 1 for count in counts.values()], SMALL_ARCHITECTURE.tokens
    )
    assert np.array_equal(model.masses - known_masses, [0] * 16 + [1] * 16)


def test_join_and_broadcast_lookups_agree_on_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "A a É é\xa0a"),
        (5, generate_text(1, 300)),
        (5, generate_text(1, 300)),
    ]
    train_df = with_extra_columns(create_texts_df(spark, rows), "lot count score")
    rows += [(6, generate_text(2, 80_000)), (7, "never seen")]
    docs = with_extra_columns(create_texts_df(spark, rows), "row count score")
    joined, broadcast = (
        score_texts(
            docs,
            train_text_model(
                train_df, SMALL_ARCHITECTURE, most_broadcast=broadcast_limit
            ),
        )
        .orderBy("doc_id")
        .collect()
        for broadcast_limit in (0, 10**5)
    )
    _, get_text_stats = compute_unigram_stats(text for _, text in rows[:-2])
    assert len(joined) == len(rows)
    for joined_row, broadcast_row in zip(joined, broadcast):
        assert (
            joined_row.n_tokens,
            joined_row.n_known,
            joined_row.base_score,
        ) == pytest.approx(get_text_stats(dict(rows)[joined_row.doc_id]), rel=1e-10)
        assert (
            joined_row.score == pytest.approx(broadcast_row.score, rel=1e-6)
            and joined_row.score < 0
        )


def test_empty_input(spark):
    model = train_text_model(create_texts_df(spark, []), SMALL_ARCHITECTURE)
    assert score_texts(create_texts_df(spark, []), model).isEmpty()
    assert score_texts(create_texts_df(spark, [(1, "a b")]), model).first() == (
        1,
        3,
        0,
        0,
        0,
    )
