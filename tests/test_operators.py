"""Tests for generic operators against worked examples and brute-force implementations."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotejo.operators import frames, reconcile, series
from cotejo.operators.bloom import BloomTable
from cotejo.operators.chains import mark_reachable, trace_to_roots
from cotejo.operators.components import with_component
from cotejo.operators.gaussian import GaussianModels
from cotejo.operators.pivot import pivot_sums
from cotejo.operators.ranking import with_global_rank
from cotejo.operators.sessions import merge_sessions, build_partial_sessions
from tests.support import to_multiset, override_settings, create_df

KEY, IDENTITY = ["fund"], ["fund", "class"]


@pytest.fixture(scope="module")
def sides(spark):
    left = {
        10: [101],
        20: [101, 501],
        40: [101, 501],
        50: [101],
        60: [101],
        70: [101],
        80: [101, 201],
    }
    right = {
        10: [101],
        30: [101],
        40: [101],
        50: [501],
        60: [101, 101],
        70: [101, 601, 601],
        80: [301],
    }
    left[None], right[None] = [None], [None, 7]
    return [
        create_df(
            spark,
            "fund int, class int",
            [
                (fund, share_class)
                for fund, classes in side.items()
                for share_class in classes
            ],
        )
        for side in (left, right)
    ]


def test_count_differences_are_null_safe_and_negate_when_sides_swap(sides):
    differences = {10: 0, 20: 2, 30: -1, 40: 1, 50: 0, 60: -1, 70: -2, 80: 1, None: -1}
    assert (
        dict(
            reconcile.compare_counts(*sides, KEY).select("fund", "diferencia").collect()
        )
        == differences
    )
    swapped_df = reconcile.compare_counts(*sides[::-1], KEY).select(
        "fund", -F.col("diferencia")
    )
    assert dict(swapped_df.collect()) == differences


def test_unmatched_rows_come_from_the_larger_side_unless_include_hidden_is_set(sides):
    differences_df = reconcile.find_mismatched_identities(
        reconcile.compare_counts(*sides, IDENTITY), KEY
    )
    default_rows = {
        "left": [(20, 101), (20, 501), (40, 501), (80, 101), (80, 201)],
        "right": [(30, 101), (70, 601), (70, 601), (None, 7)],
    }
    hidden_rows = {"left": [(50, 101)], "right": [(50, 501), (80, 301)]}
    for side, df in zip(("left", "right"), sides):
        assert to_multiset(
            reconcile.find_unmatched_rows(side, df, differences_df, IDENTITY)
        ) == to_multiset(default_rows[side])
        all_unmatched_df = reconcile.find_unmatched_rows(
            side, df, differences_df, IDENTITY, include_hidden=True
        )
        assert to_multiset(all_unmatched_df) == to_multiset(
            default_rows[side] + hidden_rows[side]
        )


def test_audit_totals(sides):
    def compute_totals(left_df, right_df):
        findings_df = reconcile.aggregate_findings_by_key(
            reconcile.compare_counts(left_df, right_df, IDENTITY), KEY
        )
        return tuple(reconcile.sum_findings(findings_df).first())

    left_df, right_df = sides
    assert compute_totals(left_df, right_df) == (11, 12, 7, 4, 5)
    assert compute_totals(left_df, left_df) == (11, 11, 0, 0, 0)
    assert compute_totals(left_df, right_df.limit(0)) == (11, 0, 8, 0, 11)
    assert compute_totals(left_df.limit(0), right_df.limit(0)) == (0, 0, 0, 0, 0)


def test_pivot_sums_duplicates_and_returns_null_for_missing_values_or_overflow(spark):
    facts = [
        (1, 1, 5),
        (1, 1, 5),
        (1, 2, None),
        (None, 2, 900),
        (None, 2, 900),
        (3, 19, 1),
        (3, None, 1),
    ]
    df = create_df(spark, "line int, code int, value decimal(4,1)", facts)
    pivoted_df = pivot_sums(df, ["line"], "code", "value", {"a": 1, "b": 2})
    assert to_multiset(pivoted_df) == to_multiset(
        [(1, Decimal(10), None), (None, None, None), (3, None, None)]
    )


def test_column_helpers(spark):
    df = create_df(spark, "Fund string, DAY date", [("300", date(2024, 1, 1))])
    assert frames.lowercase_columns(df).columns == ["fund", "day"]
    assert to_multiset(frames.cast_columns(df, {"fund": "int"})) == to_multiset(
        [(300,)]
    )
    assert to_multiset(
        frames.union_by_name([df.select("DAY"), df]).select("Fund")
    ) == to_multiset([("300",), (None,)])
    with pytest.raises(ValueError, match="fund"):
        frames.lowercase_columns(df.toDF("Fund", "FUND"))


def test_series_gaps_match_a_worked_example(spark):
    days_by_fund = {10: [1, 2, 5], 20: [2, 3, 3, 5, 6], 30: [3]}
    rows = [
        (fund, date(2024, 1, day))
        for fund, days in days_by_fund.items()
        for day in days
    ]
    df = create_df(spark, "fund int, day date", [*rows, (30, None)])
    coverage_df = series.compute_coverage(df, ["fund"], "day").select(
        "fund", "cantidad", "r_teoricos", "diferencia"
    )
    assert to_multiset(coverage_df) == to_multiset(
        [(10, 3, 5, 2), (20, 4, 5, 1), (30, 1, 1, 0)]
    )
    missing_df = series.find_missing_days(df, ["fund"], "day")
    assert to_multiset(missing_df.select("fund", F.dayofmonth("fecha"))) == to_multiset(
        [(10, 3), (10, 4), (20, 4)]
    )
    observed_df = missing_df.join(
        series.find_observed_days(df, ["fund"], "day"), "fecha"
    )
    assert to_multiset(
        observed_df.select("fund", F.dayofmonth("fecha"))
    ) == to_multiset([(10, 3)])


@pytest.mark.parametrize("length", [1, 4, 5, 17, 300])
def test_trace_to_roots_matches_sequential_traversal(spark, length):
    rng = Random(length)
    parents = {0: None, **{node: node - 1 for node in range(1, length)}}
    parents |= {1000: 1000, 1001: 1002, 1002: 1001, 1003: 1002, 1004: 5555, 1005: 1004}
    parents |= {
        node: rng.choice([None, 1003, *range(max(length - 20, 0))])
        for node in range(2000, 2100)
    }
    weights = {
        node: None if node % 290 == 289 else rng.randrange(9) for node in parents
    }

    def traverse_to_root(node):
        path = [node]
        while parents.get(path[-1]) is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if parents.get(path[-1], "unknown") is None:
            path_weights = [weights[path_node] for path_node in path]
            yield node, path[-1], len(path) - 1, (
                None if None in path_weights else sum(path_weights)
            )

    nodes_df = create_df(
        spark,
        "node bigint, parent bigint, weight bigint",
        [(n, parents[n], weights[n]) for n in parents],
    )
    assert to_multiset(trace_to_roots(nodes_df)) == to_multiset(
        row for node in parents for row in traverse_to_root(node)
    )


@pytest.mark.parametrize("stride", [1, 1000, 10**9])
def test_mark_reachable_matches_sequential_traversal(spark, stride):
    rng, successors, reachable = Random(stride), {}, set()
    for chain, length in enumerate([1, 2, 4, 5, 16, 17, 40, 400]):
        indices = [index for index in range(length) if chain == 7 or rng.random() < 0.9]
        successors |= {
            (chain, index * stride): (index + rng.choice([1, 1, 2, 3])) * stride
            for index in indices
        }
        successors[chain, length * stride] = None
        position = 0
        while (chain, position) in successors:
            reachable.add((chain, position))
            position = successors[chain, position]
    rows = [(*node, successor, node[1] == 0) for node, successor in successors.items()]
    marked_df = mark_reachable(
        create_df(
            spark, "chain int, position bigint, successor bigint, reached boolean", rows
        )
    )
    assert to_multiset(marked_df) == to_multiset(
        (*node, successor, node in reachable) for node, successor in successors.items()
    )


def test_connected_components_of_paths_stars_and_isolated_nodes(spark):
    nodes = Random(1).sample(range(-200, 200), 400)
    path = nodes[:200]
    sorted_path = sorted(nodes[200:300])
    star = sorted(nodes[300:390])
    isolated = nodes[390:]
    edges = [
        *pairwise(path),
        *pairwise(sorted_path),
        *[(star[-1], leaf) for leaf in star],
        *pairwise(path[::-1]),
    ]
    components_df = with_component(
        create_df(spark, "node bigint", zip(nodes)),
        create_df(spark, "a bigint, b bigint", edges),
    )
    expected_components = [path, sorted_path, star, *zip(isolated)]
    assert to_multiset(components_df) == to_multiset(
        (node, min(component))
        for component in expected_components
        for node in component
    )


@pytest.mark.parametrize("descending", [False, True])
def test_global_rank_across_range_partitions_with_a_hot_key(spark, descending):
    rng = Random(2)
    values = [
        (rng.choice([None, *range(30)]), rng.choice([None, "a", "B", "é"]))
        for _ in range(400)
    ]
    values += [(7, "a")] * 200

    def sort_key(row):
        return [(value is not None, value) for value in row]

    sorted_values = sorted(values, key=sort_key, reverse=descending)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_rank(
            create_df(spark, "n int, s string", values), "rank", ["n", "s"], descending
        )
        assert to_multiset(ranked_df) == to_multiset(
            (*row, sorted_values.index(row) + 1) for row in values
        )


def test_bloom_table_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    keys_df = spark.range(60_000).withColumn("hash", F.xxhash64("id"))
    BloomTable.build(keys_df.where("id < 40000"), "hash", capacity=40_000).save(
        f"{tmp_path}/filter"
    )
    absent_df = BloomTable.load(spark, f"{tmp_path}/filter").certainly_absent(
        keys_df, "hash"
    )
    min_absent_id, absent_count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_absent_id >= 40_000 and absent_count >= 0.995 * 20_000
    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("*.parquet")) < 2.5 * 40_000
    )


def test_sessionization_matches_sequential_scan(spark):
    rng, start = Random(3), datetime(2024, 1, 1)
    offsets = [
        timedelta(minutes=rng.randrange(0, 9000, 15), microseconds=rng.randrange(2))
        for _ in range(400)
    ]
    timestamps = sorted(start + offset for offset in offsets)
    sessions = [[timestamps[0]]]
    for previous, current in pairwise(timestamps):
        if current - previous > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(current)
    events_df = create_df(
        spark, "who int, at timestamp_ntz", [(1, timestamp) for timestamp in timestamps]
    )
    merged_df = merge_sessions(
        build_partial_sessions(events_df, ["who"], "at", 1800, n=F.count("*")),
        ["who"],
        1800,
        {"n": F.sum},
    )
    assert to_multiset(merged_df) == Counter(
        (1, session[0], session[-1], len(session)) for session in sessions
    )


def test_mahalanobis_matches_numpy_and_marginalises_nulls(spark, monkeypatch):
    monkeypatch.setattr("cotejo.operators.gaussian.ROWS_PER_PART", 3)
    points = (
        np.random.default_rng(4).normal(size=(500, 3))
        @ np.array([[1, 2, 0], [0, 1, 1], [0, 0, 3]])
        + 5
    )
    train_df = create_df(
        spark,
        "id int, x array<double>",
        [(0, point) for point in [*points.tolist(), [None, 9e9, 9e9]]],
    )
    gaussians = GaussianModels(width=3, noise=0.1)
    models = gaussians.moments(train_df.repartition(4), F.col("id"), "x")
    vectors = ([1.0, 2.0, 3.0], [None, 2.0, 3.0])
    expected = {(1, 3): 1400, (1, 2): 1300}
    for vector in vectors:
        observed_dims = [
            index for index, value in enumerate(vector) if value is not None
        ]
        offset = np.array(vector, dtype=float)[observed_dims] - points[
            :, observed_dims
        ].mean(axis=0)
        covariance = np.cov(points[:, observed_dims].T, bias=True) + 0.01 * np.eye(
            len(observed_dims)
        )
        expected[0, len(observed_dims)] = offset @ np.linalg.solve(covariance, offset)
    test_df = create_df(
        spark,
        "group bigint, x array<double>",
        [(n // 5, x) for n in range(6) for x in vectors],
    )
    scored_rows = gaussians.with_distances(
        test_df, "group", "x", models, fallback=[1.0] + [0.0] * 9
    ).collect()
    assert len(scored_rows) == 12 and all(
        row.distance == pytest.approx(expected[row.group, row.observed])
        for row in scored_rows
    )
