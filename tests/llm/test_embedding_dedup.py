"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from cotejo import definitions
from cotejo.llm.embedding_dedup import find_similar_vector_groups
from cotejo.llm.queries import embedding_duplicates
from tests.llm.support import (
    reference_connected_components,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import assert_tables_equal, to_multiset, run_statement, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize(("width", "tile_rows"), [(3, 40), (32, 40), (32, 4096)])
def test_matches_brute_force(spark, width, tile_rows):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(60, width)) * np.geomspace(3, 0.3, width)
    points = centroids[np.minimum(rng.integers(0, 90, 900), 59)] + rng.normal(
        0, 0.36, (900, width)
    )
    points[::10] = points[0]
    rows = [
        (int(n), points[index].tolist(), int(index % 3 > 0))
        for index, n in enumerate(rng.permutation(900))
    ]
    expected = brute_force(rows, 0.93)
    assert to_multiset(
        find_similar_vector_groups(
            create_df(spark, SCHEMA, rows).repartition(3), 0.93, tile_rows
        )
    ) == to_multiset(expected)
    assert 1 < sum(row[3] for row in expected) < 800


def test_matches_brute_force_and_reference_sql_on_sample_data(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows(sample, "embeddings")
    ]
    result_df = embedding_duplicates(spark, sample)
    assert to_multiset(result_df) == to_multiset(brute_force(rows, 0.93))
    assert_tables_equal(
        result_df,
        run_statement(
            sample,
            definitions.get_definition_sql("embedding_duplicates"),
            ["embeddings"],
        ),
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [3.0, 4.0], 0),
        (2, [0.0, 1.0], 0),
        (3, [-1e-12, 1.0], 1),
        (4, [3.0, 4.0], 1),
    ]
    result_df = find_similar_vector_groups(
        create_df(spark, SCHEMA, rows), threshold=0.8
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singleton_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    similar_rows = [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        *[(32, [1.0, 1.0], 0)] * 2,
    ]
    similar_rows += [(40, [1.0, 1.0, 0.0], 0), (41, [1.0, 1.0, 0.1], 0)]
    result_df = find_similar_vector_groups(
        with_extra_columns(
            create_df(spark, SCHEMA, singleton_rows + similar_rows), "vector kept first"
        )
    )
    expected = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        *[(32, 3, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(n, 0, n, True) for n, _, _ in singleton_rows] + expected
    )


def test_handles_empty_input(spark):
    assert find_similar_vector_groups(create_df(spark, SCHEMA, [])).isEmpty()
