"""Link unmatched and quarantined portal records to their most likely warehouse rows.

This is Fellegi-Sunter (1969) probabilistic record linkage. Each field of a pair is an exact match, a fuzzy match or
a non-match. The m-probability of each agreement level is estimated from rows whose identity key is unique on both
sides. The u-probability is estimated by pairing the same portal rows with another row from their fund and month.
A level's match weight is log(m / u), and a pair's weight is the sum over its fields.

Candidate pairs are never enumerated. Agreement at any level reduces to key equality, so for each agreement pattern
that meets the weight threshold, warehouse rows are grouped by the pattern's blocking key and joined to the records.
The highest-weight pattern that finds a group gives the record's best match, with no approximation at any group size.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, product
from operator import le
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.functions.hashing import row_hash
from cotejo.functions.text import normalize_name
from cotejo.operators.frames import null_safe_join, parse_columns
from cotejo.operators.reconcile import compare_counts, pair_unique_rows
from cotejo.plans.warehouse.report import read_report
from cotejo.runtime import run_concurrently, stage
from cotejo.schemas import (
    COUNT_KEY,
    IDENTITY_KEY,
    INSTITUTION_KEY,
    PORTAL_FIELDS,
    REPORT_NAMES,
)
from cotejo.sources.tables import read_table


def _log_bucket(width: float) -> Callable[[Column], Column]:
    return lambda value: F.floor(F.asinh(value) / width)


# Maps each compared field to its fuzzy key function. Two values are a fuzzy match when their keys are equal.
FUZZY_KEY_FUNCTIONS = {
    "nombre_entidad": normalize_name,
    "vlr_unid": _log_bucket(0.0001),
    "vlr_fondo": _log_bucket(0.001),
    "num_inver": _log_bucket(0.1),
}
LEVELS = NONE, ROUGH, EXACT = range(3)

# Maps each fault type to the identity columns it makes unreliable. All other identity columns must match.
FAULT_COLUMNS = {
    "date": ("fecha_corte",),
    "fund": ("codigo_neg",),
    "institution": INSTITUTION_KEY,
    "share_class": ("tipo_participa",),
    "date_and_fund": COUNT_KEY,
}

# Match weights per field, indexed by agreement level.
Weights = dict[str, list[float]]


class AgreementPattern(NamedTuple):
    """The minimum agreement level for each field of a pair, and the total match weight."""

    weight: float
    levels: tuple[int, ...]


def build_comparison_keys(df: DataFrame) -> DataFrame:
    """Replace each compared field with ``<field>_rough`` and ``<field>_exact`` hashes, preserving nulls."""
    keys = {
        f"{field}_{level}": F.when(F.isnotnull(field), F.xxhash64(key))
        for field, fuzzy_key_fn in FUZZY_KEY_FUNCTIONS.items()
        for level, key in {
            "rough": fuzzy_key_fn(F.col(field)),
            "exact": F.col(field),
        }.items()
    }
    return df.withColumns(keys).drop(*FUZZY_KEY_FUNCTIONS)


def learn_weights(left: DataFrame, right: DataFrame) -> Weights:
    """Estimate match weights from the comparison keys of rows that match on the identity key.

    Weights are non-decreasing in agreement level. Non-matching pairs use the previous row in hash order within an
    institution, fund and month, which holds one row per day and share class. Only the level histogram is collected.
    """
    keys = [name for name in left.columns if name not in IDENTITY_KEY]
    window = Window.partitionBy(
        "codigo_neg", *INSTITUTION_KEY, F.trunc("fecha_corte", "month")
    ).orderBy(row_hash(IDENTITY_KEY))
    pairs = (
        pair_unique_rows(left, right, IDENTITY_KEY, keys)
        .withColumns({f"near_{key}": F.lag(f"left_{key}").over(window) for key in keys})
        .withColumn("has_near", F.row_number().over(window) > 1)
    )

    def agreement_levels(prefix: str) -> Column:
        cases = [
            f"CASE WHEN {prefix}_{field}_exact = right_{field}_exact THEN {EXACT} "
            f"WHEN {prefix}_{field}_rough = right_{field}_rough THEN {ROUGH} ELSE {NONE} END"
            for field in FUZZY_KEY_FUNCTIONS
        ]
        return F.expr(f"array({', '.join(cases)}) AS {prefix}_levels")

    m_counts, u_counts = Counter(), Counter()
    for m_levels, u_levels, has_near, count in (
        pairs.groupBy(agreement_levels("left"), agreement_levels("near"), "has_near")
        .count()
        .collect()
    ):
        m_counts.update(dict.fromkeys(zip(FUZZY_KEY_FUNCTIONS, m_levels), count))
        u_counts.update(
            dict.fromkeys(zip(FUZZY_KEY_FUNCTIONS, u_levels), count * has_near)
        )

    def smoothed_prob(counts: Counter, field: str, level: int) -> float:
        return (counts[field, level] + 1) / sum(counts[field, n] + 1 for n in LEVELS)

    def compute_weights(field: str) -> list[float]:
        log_ratios = [
            math.log(
                smoothed_prob(m_counts, field, n) / smoothed_prob(u_counts, field, n)
            )
            for n in reversed(LEVELS)
        ]
        return list(accumulate(log_ratios, min))[::-1]

    return {field: compute_weights(field) for field in FUZZY_KEY_FUNCTIONS}


def find_patterns_above_threshold(
    weights: Weights, min_weight: float
) -> list[AgreementPattern]:
    """Return the patterns with a weight of at least ``min_weight``, in descending order of weight."""
    patterns = [
        AgreementPattern(
            sum(
                weights[field][level]
                for field, level in zip(FUZZY_KEY_FUNCTIONS, levels)
            ),
            levels,
        )
        for levels in product(reversed(LEVELS), repeat=len(FUZZY_KEY_FUNCTIONS))
    ]
    return sorted(
        (p for p in patterns if p.weight >= min_weight), key=lambda p: -p.weight
    )


def _get_minimal_patterns(patterns: list[AgreementPattern]) -> list[AgreementPattern]:
    """Return the least strict patterns. A pair that satisfies any pattern also satisfies one of these."""
    all_levels = {pattern.levels for pattern in patterns}
    return [
        p
        for p in patterns
        if not any(all(map(le, other, p.levels)) for other in all_levels - {p.levels})
    ]


def _patterns_to_column(patterns: list[AgreementPattern]) -> Column:
    patterns_json = json.dumps([pattern._asdict() for pattern in patterns])
    return F.from_json(
        F.lit(patterns_json), "array<struct<weight: double, levels: array<int>>>"
    )


def _explode_by_fault(df: DataFrame) -> DataFrame:
    """Emit each row once per ``fault`` type, with a hash of the unaffected identity columns in ``sound``."""
    identity_hashes = [
        row_hash([name for name in IDENTITY_KEY if name not in excluded])
        for excluded in FAULT_COLUMNS.values()
    ]
    return df.select(
        "*", F.posexplode(F.array(*identity_hashes)).alias("fault", "sound")
    )


def _build_blocking_keys(
    df: DataFrame, id_col: str, patterns: list[AgreementPattern]
) -> DataFrame:
    """Build a blocking ``key`` per row, fault and ``pattern``, skipping patterns where a required field is null."""
    key_exprs = [
        f"CASE rule.levels[{index}] WHEN {EXACT} THEN {field}_exact WHEN {ROUGH} THEN {field}_rough ELSE 0 END"
        for index, field in enumerate(FUZZY_KEY_FUNCTIONS)
    ]
    return (
        df.select(
            "*", F.posexplode(_patterns_to_column(patterns)).alias("pattern", "rule")
        )
        .where(" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs))
        .selectExpr(
            id_col,
            "fault",
            "pattern",
            f"xxhash64(sound, {', '.join(key_exprs)}) AS key",
        )
    )


def find_best_matches(
    records: DataFrame, candidates: DataFrame, patterns: list[AgreementPattern]
) -> DataFrame:
    """Return the best match (``partner``) and the number of tied candidates for each ``registro_id`` with a match.

    Most unmatched rows have no candidate at all, so the few minimal patterns prefilter them before all are tried.
    Lookup tables are staged first, because Spark's size estimates ignore the fan-out from exploding blocking keys.
    """
    records = _explode_by_fault(records)
    candidates = _explode_by_fault(candidates)
    join_keys = ["fault", "pattern", "key"]
    minimal_patterns = _get_minimal_patterns(patterns)
    record_keys = _build_blocking_keys(records, "registro_id", minimal_patterns)
    candidate_keys = _build_blocking_keys(candidates, "partner", minimal_patterns)
    shared_keys = stage(
        compare_counts(candidate_keys, record_keys, join_keys).where(
            "left_count > 0 AND right_count > 0"
        ),
        "keys",
    )

    def build_filtered_keys(
        df: DataFrame, id_col: str, prefilter_keys: DataFrame
    ) -> DataFrame:
        matched_ids = (
            prefilter_keys.join(shared_keys, join_keys, "left_semi")
            .select(id_col, "fault")
            .distinct()
        )
        return _build_blocking_keys(
            df.join(matched_ids, [id_col, "fault"], "left_semi"), id_col, patterns
        )

    grouped = build_filtered_keys(candidates, "partner", candidate_keys).groupBy(
        *join_keys
    )
    blocks = stage(
        grouped.agg(
            F.min("partner").alias("partner"), F.count("*").alias("candidates")
        ),
        "groups",
    )
    matches = build_filtered_keys(records, "registro_id", record_keys).join(
        blocks.hint("merge"), join_keys
    )
    rank = F.col("pattern") * len(FAULT_COLUMNS) + F.col("fault")
    return matches.groupBy("registro_id").agg(
        F.get(_patterns_to_column(patterns), F.min("pattern"))["weight"].alias(
            "weight"
        ),
        *[
            F.min_by(name, rank).alias(name)
            for name in ("fault", "partner", "candidates")
        ],
    )


def link_records(
    report: DataFrame, raw: DataFrame, min_weight: float = 1.0
) -> DataFrame:
    """Return one row per raw record whose identity key is not in the report, with its most likely match, if any.

    Candidates are the report rows missing from the portal. ``link_probability`` assumes even prior odds for a
    candidate that differs in one part of its identity key, and is split equally among tied candidates.
    """
    spark = raw.sparkSession
    columns = [*IDENTITY_KEY, *FUZZY_KEY_FUNCTIONS]
    parsed = parse_columns(raw, PORTAL_FIELDS).withColumnsRenamed(REPORT_NAMES)
    left, right = run_concurrently(
        spark,
        [
            lambda: stage(build_comparison_keys(report.select(*columns)), "left"),
            lambda: stage(
                build_comparison_keys(parsed.select("registro_id", *columns)), "right"
            ),
        ],
    )

    def find_unmatched(df: DataFrame, other: DataFrame) -> DataFrame:
        other_keys = other.select(*IDENTITY_KEY).distinct()
        return stage(
            null_safe_join(df, other_keys, IDENTITY_KEY, "left_anti").distinct(),
            "unmatched",
        )

    weights, candidates, records = run_concurrently(
        spark,
        [
            lambda: learn_weights(left, right),
            lambda: find_unmatched(left, right),
            lambda: find_unmatched(right, left),
        ],
    )
    candidates = candidates.withColumn("partner", row_hash(IDENTITY_KEY))
    linked_keys = candidates.selectExpr(
        "partner", *[f"{name} AS linked_{name}" for name in IDENTITY_KEY]
    ).distinct()
    links = find_best_matches(
        records, candidates, find_patterns_above_threshold(weights, min_weight)
    ).join(linked_keys, "partner")
    return records.join(links, "registro_id", "left").select(
        "registro_id",
        *IDENTITY_KEY,
        F.expr("fecha_corte IS NULL OR codigo_neg IS NULL").alias("quarantined"),
        *linked_keys.columns[1:],
        F.get(F.lit(list(FAULT_COLUMNS)), "fault").alias("differs_in"),
        F.col("weight").alias("link_weight"),
        F.expr("1 / (candidates + exp(-weight))").alias("link_probability"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def probable_row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched and quarantined portal records, each with its most likely warehouse row."""
    report = read_report(spark, data_dir, [*IDENTITY_KEY, *FUZZY_KEY_FUNCTIONS])
    return link_records(report, read_table(spark, data_dir, "registros_api"))
