"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from cotejo.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cotejo.llm.prefix_filter import build_prefix_buckets
from cotejo.llm.queries import near_duplicates
from cotejo.runtime import stage
from tests.llm.support import (
    reference_connected_components,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
    replace_words,
)
from tests.support import to_multiset, create_df

SHINGLE_SETS_SCHEMA = "doc_id bigint, version int, shingles array<bigint>"


def shingle_set(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_similar_pairs(sets):
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            yield left, right


def brute_force(rows, width):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    component_ids = reference_connected_components(sets, reference_similar_pairs(sets))
    return [(n, len(sets[n]), component_ids[n], component_ids[n] == n) for n in sets]


def generate_near_duplicates(seed, count):
    rng = random.Random(seed)
    edits = [rng.sample(range(0, 100, 8), rng.randint(0, 6)) for _ in range(count)]
    texts = [
        replace_words(generate_text(n % 6, 100), positions)
        for n, positions in enumerate(edits)
    ]
    return list(zip(rng.sample(range(1000), count), texts))


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_near_threshold(spark, width):
    rows = generate_near_duplicates(width, 150) + [
        (2000 + n, generate_text(9, 20) + " " + generate_text(100 + n, n % 7))
        for n in range(100)
    ]
    result_df = find_near_duplicate_groups(
        create_texts_df(spark, rows), MinHashConfig(shingle_words=width)
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, width))


def test_sample_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    assert to_multiset(near_duplicates(spark, sample)) == to_multiset(
        brute_force(rows, 2)
    )


def test_dissimilar_bucket_representative_preserves_components(spark):
    config = MinHashConfig(bands=1, rows=1)
    rows = generate_near_duplicates(1, 200)
    buckets = config.buckets(
        config.signatures(config.shingle_sets(pa.array([text for _, text in rows])))
    )
    bucket_by_doc = {doc_id: bucket for (doc_id, _), (bucket,) in zip(rows, buckets)}
    pairs = reference_similar_pairs(
        {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    )
    expected = reference_connected_components(
        bucket_by_doc,
        [
            (left, right)
            for left, right in pairs
            if bucket_by_doc[left] == bucket_by_doc[right]
        ],
    )
    result_df = find_near_duplicate_groups(create_texts_df(spark, rows), config)
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected


@pytest.mark.parametrize(("width", "most_strays"), [(2, 0), (5, 8)])
def test_splitting_oversized_buckets_preserves_components(spark, width, most_strays):
    pages = [
        (2000 + n, f"{generate_text(9, 100)} {generate_text(100 + n // 2, 8 + n % 29)}")
        for n in range(200)
    ]
    rows = generate_near_duplicates(width, 150) + pages
    duplicate_id_rows = [pages[0], (pages[1][0], None)]
    result_df = find_near_duplicate_groups(
        create_texts_df(spark, rows + duplicate_id_rows),
        MinHashConfig(width, most_strays=most_strays),
    )
    assert to_multiset(result_df.where("n_shingles > 0").distinct()) == to_multiset(
        brute_force(rows, width)
    )


def test_similar_sets_share_a_prefix_bucket(spark):
    rng = random.Random(3)
    sets = {
        n: set(rng.sample(range(n % 5, n % 5 + 14), rng.randint(1, 14)))
        for n in range(400)
    }
    bucketed_df = build_prefix_buckets(
        create_df(
            spark,
            SHINGLE_SETS_SCHEMA,
            [(n, 0, list(shingles)) for n, shingles in sets.items()],
        ),
        (4, 5),
        stage,
    )
    buckets = {n: set() for n in sets}
    for row in bucketed_df.collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = list(reference_similar_pairs(sets))
    assert len(pairs) > 500 and all(
        buckets[left] & buckets[right] for left, right in pairs
    )


def test_pages_sharing_only_a_template_are_not_bucketed_together(spark):
    pages = [
        (n, 0, [*range(100), *range(100 * n, 100 * n + 13)]) for n in range(1, 500)
    ]
    bucketed_df = build_prefix_buckets(
        create_df(spark, SHINGLE_SETS_SCHEMA, [*pages, (0, 0, pages[6][2][1:])]),
        (4, 5),
        stage,
    )
    assert {row.doc_id for row in bucketed_df.collect()} == {0, 7}


@pytest.mark.parametrize("words", [6, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(words):
    config = MinHashConfig(shingle_words=1)
    texts = [
        " ".join(f"w{pair}.{n + shift}" for n in range(words))
        for pair in range(100)
        for shift in (0, words // 3)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (
        signatures.all()
        and match_rates.mean() == pytest.approx(0.5, abs=0.015)
        and match_rates.std() < 0.05
    )


def test_groups_large_cluster_and_transitive_chain(spark):
    cluster = [
        (n, replace_words(generate_text(1, 200), [n % 200], f"y{n}."))
        for n in range(1500)
    ]
    chain = [
        (5000 - n, " ".join(f"c{word}" for word in range(8 * n, 8 * n + 100)))
        for n in range(60)
    ]
    result_df = (
        find_near_duplicate_groups(create_texts_df(spark, cluster + chain))
        .groupBy("component_id")
        .count()
    )
    assert to_multiset(result_df) == to_multiset([(0, 1500), (4941, 60)])


def test_edge_case_rows(spark):
    long = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One two"),
        (5, "One two"),
        (6, "one\tTWO"),
        (7, "two one"),
    ]
    rows += [(None, "one two"), (8, "É"), (9, "é"), (10, long), (11, "new " + long)]
    docs = with_extra_columns(create_texts_df(spark, rows), "kept digest centre listed")
    duplicates_df = (
        find_near_duplicate_groups(docs)
        .where("NOT kept")
        .select("doc_id", "component_id")
    )
    assert to_multiset(duplicates_df) == to_multiset([(6, 5), (11, 10)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (n,) for n in (1, 2, 3, 4, 5, 7, None, 8, 9, 10)
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).isEmpty()
