"""Match URLs against an arbitrarily large table of allow and block rules using a sort-merge range join.

Reversing the host labels turns ``www.example.net/en/a`` into ``net.example.www./en/a``. All keys under a domain, or
under a path on one host, then share a prefix, so each rule is an interval of the sorted keys and any two intervals are
either nested or disjoint. A single sweep over rules and URLs performs the join, using a stack of open intervals.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import Columns, map_batches, lengths_to_segment_ids, ranges
from cotejo.runtime import stage

_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 2**14


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host_col: str) -> Column:
    return F.reverse(F.split(host_col, r"\."))


def _build_lookup_key(labels: Column, path_col: str) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path_col)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``; a path is null, empty or starts with a slash. A rule matches its host
    and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence; ties are broken by the
    longer host, then ``block`` over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Rules without a host or a verdict are ignored, and duplicate rules have no effect.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path runs from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Results depend only on the URL, so ids may be
    null or duplicated. Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )
    urls = stage(parsed_urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    normalized_rules = rules.select(
        "verdict",
        _lowercase_host(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    valid_rules = normalized_rules.dropna().where(
        "host <> '' AND left(path, 1) IN ('', '/')"
    )

    probes = _build_probe_keys(urls, valid_rules)
    intervals = valid_rules.select(
        _build_lookup_key(_reverse_host_labels("host"), "path").alias("key"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    merged = _range_partition_and_sort(
        probes.unionByName(intervals, allowMissingColumns=True),
        _compute_range_bounds(probes),
    )
    matches = map_batches(
        merged,
        _sweep_rule_intervals,
        "row bigint, length int, host_length int, verdict string, rule string",
    )
    best_matches = matches.groupBy("row").agg(
        F.max(F.struct("length", "host_length", "verdict", "rule")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "row", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def _build_probe_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the lookup keys for each ``row``.

    A URL's own key falls within the interval of every parent domain. A path rule's interval covers only its own host,
    so the path is also probed under each parent domain whose label count is within the range of the path rules' hosts.
    """
    depth = F.size(_reverse_host_labels("host"))
    min_depth, max_depth = (
        rules.where("path <> ''").agg(F.min(depth), F.max(depth)).first()
    )
    parent_depths = F.filter(
        F.sequence(F.lit(min_depth or 0), F.lit(max_depth or 0)),
        lambda n: n.between(1, depth - 1),
    )
    exploded = urls.where("host <> ''").select(
        "*", F.explode(F.array_append(parent_depths, depth)).alias("depth")
    )
    return exploded.select(
        _build_lookup_key(
            F.slice(_reverse_host_labels("host"), 1, F.col("depth")), "path"
        ).alias("key"),
        "row",
    )


def _compute_range_bounds(probes: DataFrame) -> list[str]:
    """Sample bounds that split the probes into roughly equal partitions. A hot key may bound several partitions."""
    num_partitions = min(
        int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    sample = (
        probes.orderBy(F.xxhash64("row", "key"))
        .select("key")
        .take(num_partitions * _SAMPLES_PER_RANGE)
    )
    return sorted(row.key for row in sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_partition_and_sort(entries: DataFrame, bounds: list[str]) -> DataFrame:
    """Range-partition and sort. Rules are replicated to each partition they overlap and precede the probes they cover."""

    def get_partition_range(key: str, row_id: int | None) -> tuple[int, int]:
        first = bisect_left(bounds, key)
        if row_id is None:
            return (
                first,
                bisect_right(bounds, key, key=lambda bound: bound[: len(key)])
                - first
                + 1,
            )
        return first + row_id % (bisect_right(bounds, key) - first + 1), 1

    def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts, counts = np.array(
                list(
                    map(
                        get_partition_range,
                        batch["key"].to_pylist(),
                        batch["row"].to_pylist(),
                    )
                )
            ).T
            yield [
                *batch.take(lengths_to_segment_ids(counts)).columns,
                ranges(starts, counts),
            ]

    assigned = map_batches(
        entries, assign_partitions, entries.withColumn("range", F.lit(0)).schema
    )
    return assigned.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "key", F.asc_nulls_first("row")
    )


def _sweep_rule_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the best matching rule per probe. The stack holds the open intervals, each with the best rule covering it."""
    stack: list[tuple[str, tuple]] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist()
            for name in ("key", "row", "rule", "host_length", "verdict")
        )
        for key, row_id, rule, host_length, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row_id is None:
                best_rule = max(
                    (len(rule), host_length, verdict, rule),
                    stack[-1][1] if stack else (),
                )
                if stack and stack[-1][0] == key:
                    stack.pop()
                stack.append((key, best_rule))
            elif stack:
                matches.append((row_id, *stack[-1][1]))
        if matches:
            yield [list(column) for column in zip(*matches)]
