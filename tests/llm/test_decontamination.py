"""Tests for benchmark decontamination: components against brute force, and end to end with injected passages."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cotejo.llm.decontamination import (
    HammingIndex,
    OverlapConfig,
    SlidingSimHash,
    drop_contaminated,
    find_contamination,
)
from cotejo.llm.line_dedup import drop_repeated_lines
from cotejo.llm.queries import benchmark_contamination
from cotejo.llm.words import hash_ngrams
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
    replace_words,
)
from tests.support import to_multiset, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = (
        np.packbits(rng.random((4000, 64)) < radius / 64, axis=1)
        .view(np.uint64)
        .ravel()
    )
    queries = np.resize(fingerprints, 4000) ^ flip_masks
    matches = {
        pair
        for query_idx, match_idx, _ in HammingIndex(fingerprints, radius).near(queries)
        for pair in zip(query_idx, match_idx)
    }
    assert matches == set(
        map(
            tuple,
            np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
        )
    )


@pytest.mark.parametrize("size", [2, 9, 255, 256, 400])
def test_sliding_simhash_matches_per_window_computation(size):
    word_hashes = np.concatenate(
        [np.random.default_rng(1).integers(0, 50, 600), np.zeros(500)]
    ).astype(np.uint64)
    bits = (
        np.unpackbits(hash_ngrams(word_hashes, 2).view(np.uint8))
        .reshape(-1, 64)
        .astype(int)
    )
    majority_bits = [
        2 * bits[start : start + size - 1].sum(axis=0) > size - 1
        for start in range(len(word_hashes) - size + 1)
    ]
    assert np.array_equal(
        SlidingSimHash(word_hashes, size).windows(size),
        np.packbits(majority_bits).view(np.uint64),
    )


def test_window_sizes_cover_at_least_80_percent_of_item_length():
    lengths = np.arange(5, 2000)
    sizes = OverlapConfig().window_sizes(lengths)
    assert ((sizes <= lengths) & (sizes >= 0.8 * lengths)).all() and len(
        set(sizes)
    ) < 30


def test_matches_brute_force_shingle_search_on_sample_data(spark, sample):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(words[start:] for start in range(5))))

    item_shingles = {
        row["item_id"]: get_shingles(row["text"])
        for row in read_sample_rows(sample, "benchmark")
    }
    expected = {}
    for doc in read_sample_rows(sample):
        doc_shingles = get_shingles(doc["text"])
        expected[doc["doc_id"]] = ",".join(
            str(n)
            for n in sorted(item_shingles)
            if len(item_shingles[n] & doc_shingles) >= 0.8 * len(item_shingles[n])
        )
    assert (
        dict(benchmark_contamination(spark, sample).select("doc_id", "items").collect())
        == expected
    )
    assert any(expected.values())


@pytest.mark.parametrize("bytes_per_index", [6000, 10**6])
def test_detects_injected_passages(spark, bytes_per_index):
    items = [(n, generate_text(n, 12 + n)) for n in range(50)] + [
        (50, generate_text(50, 300))
    ]
    reformatted = [text.upper().replace(" ", ", ") for _, text in items]
    verbatim = [
        (n, f"{generate_text(100 + n, n)} «{text}» {generate_text(200 + n, n % 3)}")
        for n, text in enumerate(reformatted)
    ]
    edited = [
        (100 + n, f"{generate_text(n + 300, 9)} {replace_words(text, [n // 2])}")
        for n, text in items[20:]
    ]
    truncated = [
        (200 + n, text[: len(text) // 2] + generate_text(400 + n, 40))
        for n, text in items
    ]
    docs_df = create_texts_df(spark, verbatim + edited + truncated)
    result_df = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, items), bytes_per_index=bytes_per_index
    )
    passages = {
        row.doc_id: list(map(tuple, row.passages))
        for row in result_df.collect()
        if row.contaminated
    }
    assert all(passages[n] == [(n, n, 1.0)] for n, _ in verbatim)
    assert sum(n in passages for n, _ in edited) >= 0.95 * len(edited)
    assert max(passages) < 200


@pytest.mark.parametrize(
    ("sizes", "lost"), [((10, 20, 18), 0), ((20, 7, 21), 1), ((20, 18, 10), 2)]
)
def test_detects_contamination_after_line_dedup_removes_a_line(spark, sizes, lost):
    # The benchmark item and the contaminated document are synthetic.
    lines = [generate_text(n, size) for n, size in enumerate(sizes)]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, "\n".join(lines))])
    contaminated_text = "\n".join([generate_text(8, 30), *lines, generate_text(9, 30)])
    docs_df = drop_repeated_lines(
        create_texts_df(spark, [(1, lines[lost]), (2, contaminated_text)])
    )
    similarity = 2 * 33 / (44 + 37) if lost == 1 else 2 * 34 / (44 + 34)
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "inline(passages)"
    )
    assert result_df.collect() == [(2, 7, 30, pytest.approx(similarity))]
    assert drop_contaminated(docs_df, benchmark_df).collect() == [(1, lines[lost])]


def test_best_passage_matches_brute_force_span_search(spark):
    def get_shingles(words):
        return list(zip(*(words[start:] for start in range(5))))

    def perturb_words(words):
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words) + 1)
            words = (
                words[:position]
                + ["x"] * rng.randint(0, 2)
                + words[max(position + rng.randint(-6, 6), 0) :]
            )
        return words + ["y"] * rng.choice([0, 1, 70])

    def score_spans(doc_shingles, item_shingles):
        for start in (
            position
            for position, shingle in enumerate(doc_shingles)
            if shingle in item_shingles
        ):
            remaining = Counter(item_shingles)
            overlap = 0
            total = sum(
                Fraction(1, item_frequency[shingle]) for shingle in item_shingles
            )
            for shingle in doc_shingles[start:]:
                weight = Fraction(1, item_frequency[shingle] or 1)
                overlap = overlap + weight * (remaining[shingle] > 0)
                total = total + weight
                remaining[shingle] -= 1
                yield 2 * overlap / total, -start

    # Generate synthetic items (plain, templated and repetitive) and randomly perturbed copies of them.
    rng = random.Random(1)
    items = [generate_text(n, 5 + 6 * n).split() for n in range(8)]
    items += [
        f"{generate_text(20, 20)} {generate_text(21 + n, 4 * n)}".split()
        for n in range(5)
    ]
    items += [rng.choices("ab", k=20 + 5 * n) for n in range(3)] + [
        generate_text(30, 6).split() * 5
    ]
    texts = [
        perturb_words(item) + perturb_words(rng.choice([item, *items[::4]]))
        for item in items * 6
    ]
    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            similarity, negated_start = max(
                score_spans(get_shingles(text), get_shingles(item)), default=(0, 0)
            )
            if similarity >= Fraction(4, 5):
                expected[doc_id, item_id] = (
                    -negated_start,
                    pytest.approx(float(similarity)),
                )
    docs_df = create_texts_df(spark, enumerate(map(" ".join, texts)))
    result_df = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert {
        row[:2]: row[2:]
        for row in result_df.selectExpr("doc_id", "inline(passages)").collect()
    } == expected
    assert len(expected) > 100


def test_detects_truncated_copies_down_to_similarity_threshold(spark):
    # Each pair is a synthetic item's word count and the minimum prefix length that reaches a similarity of 0.8.
    sizes = [(15, 12), (19, 14), (24, 18), (31, 22), (39, 28), (49, 34)] * 20
    items = [generate_text(n, size).split() for n, (size, _) in enumerate(sizes)]
    at_threshold = [
        (n, " ".join(items[n][:min_words])) for n, (_, min_words) in enumerate(sizes)
    ]
    below_threshold = [
        (1000 + n, " ".join(items[n][: min_words - 1]))
        for n, (_, min_words) in enumerate(sizes)
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    assert to_multiset(
        drop_contaminated(
            create_texts_df(spark, at_threshold + below_threshold), benchmark_df
        )
    ) == to_multiset(below_threshold)


def test_shared_template_alone_is_not_flagged(spark):
    template = generate_text(1, 60)
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(n, f"{template} {generate_text(10 + n, 10)}") for n in range(30)],
    )
    docs_df = create_texts_df(
        spark,
        [
            (1, f"{template} {generate_text(99, 10)}"),
            (2, f"{template} {generate_text(13, 10)}"),
        ],
    )
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "passages.item_id"
    )
    assert dict(result_df.collect()) == {1: [], 2: [3]}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 20)
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [
            (4, item),
            (3, item),
            (5, None),
            (6, ""),
            (7, "yes"),
            (None, generate_text(2, 20)),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes yes yes yes yes"),
        (4, item[:60]),
        (5, item[60:]),
    ]
    contaminated_rows = [
        (None, item),
        (6, item),
        (6, item),
        (7, f"{generate_text(3, 100_000)} {item}"),
        (8, generate_text(2, 20)),
    ]
    contaminated_rows += [(9, " ".join([item] * 2000))]
    docs_df = with_extra_columns(
        create_df(
            spark, "doc_id bigint, text string", clean_rows + contaminated_rows
        ).coalesce(1),
        "version passages",
    )
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "inline(passages)"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (None, 3, 0, 1),
            *[(6, 3, 0, 1)] * 2,
            (7, 3, 100_000, 1),
            (8, None, 0, 1),
            (9, 3, 0, 1),
        ]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        (*row, "version", "passages") for row in clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_texts_df(spark, []),
        create_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 9))]),
    ).isEmpty()
    assert (
        drop_contaminated(
            create_texts_df(spark, [(1, generate_text(1, 9))]),
            create_df(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )
