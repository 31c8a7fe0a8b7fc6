"""Tests for the models using held-out data, injected errors and edge-case tables."""

from datetime import date
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotejo import models
from cotejo.functions.hashing import uniform_draw
from cotejo.models import lateness, linkage
from cotejo.models.anomalies import rank_anomalies
from cotejo.models.clusters import SHARES, cluster_patterns
from cotejo.plans.calendars.schedule import read_calendar
from cotejo.plans.portal.records import read_records
from cotejo.plans.warehouse.report import read_report
from cotejo.schemas import IDENTITY_KEY, MEASURES
from cotejo.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_rows
from tests.support import to_multiset, run_sql, create_df, write_tables

NEW_YEAR = date(2024, 1, 1)
IDENTITY_SQL = ", ".join(IDENTITY_KEY)

FILINGS_SQL = """
    SELECT tipo_entidad, codigo_entidad, fecha_corte, min(publicado_en)::DATE > min(audit_date) AS is_late
    FROM open_data_normalize JOIN audit_dates USING (fecha_corte)
    WHERE tipo_entidad IS NOT NULL AND codigo_entidad IS NOT NULL GROUP BY ALL"""

VOLUMES_SQL = """
    WITH active AS (
        SELECT tipo_entidad, codigo_entidad, count(*) / 28 AS baseline,
               unnest(range(DATE '2024-01-01', DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS fecha_corte
        FROM open_data_normalize r
        WHERE r.fecha_corte BETWEEN '2023-12-04' AND '2023-12-31' AND tipo_entidad + codigo_entidad IS NOT NULL
        GROUP BY 1, 2)
    SELECT tipo_entidad, codigo_entidad, fecha_corte, count(registro_id), baseline
    FROM active LEFT JOIN open_data_normalize USING (tipo_entidad, codigo_entidad, fecha_corte) GROUP BY ALL"""


def test_saved_lateness_model_uses_the_overall_rate_for_unseen_institutions(
    spark, sample, tmp_path
):
    filings_df = lateness.label_filings(
        read_records(spark, sample), read_calendar(spark, sample)
    )
    lateness.fit(filings_df, f"{tmp_path}/model")
    unseen_df = create_df(
        spark,
        "tipo_entidad int, codigo_entidad int, es_habil boolean",
        [(-9, -9, True)],
    )
    overall_late_rate = filings_df.agg(F.avg(F.col("is_late").cast("int"))).first()[0]
    assert lateness.score(
        unseen_df, f"{tmp_path}/model"
    ).first().late_probability == pytest.approx(overall_late_rate)


def test_lateness_model_has_no_target_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_rows(seed=7)
    for record in tables["registros_api"]:
        if "2024" in (record["fecha_corte"] or ""):
            record["publicado_en"] = record["publicado_en"].replace(year=2028)
    before_df = models.late_publication_model(spark, awkward)
    after_df = models.late_publication_model(spark, write_tables(tmp_path, tables))
    assert to_multiset(before_df.drop("is_late")) == to_multiset(
        after_df.drop("is_late")
    ) and to_multiset(before_df) != to_multiset(after_df)


def assert_converged(rows, num_clusters):
    points = np.array([[row[name] for name in SHARES] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(min(num_clusters, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    for point, label in zip(points, labels):
        distances = np.linalg.norm(centroids - point, axis=1)
        assert distances[label] <= distances.min() + 0.001


@pytest.mark.parametrize("distinct", [1, 3, 4, 5, 200])
def test_clusters_are_nonempty_and_independent_of_partitioning(spark, distinct):
    points = [(0.0, 0.0, 0.0), (0.0, 0.0, 1.0), (1e-4, 0.0, 0.0), (0.0, 1e-4, 0.0)]
    points += np.random.default_rng(1).random((196, 3)).tolist()
    funds = [
        (fund_id, *point)
        for fund_id, point in enumerate(points[:distinct] + points[:1] * 500)
    ]
    patterns_df = create_df(
        spark,
        "codigo_neg bigint, gap_share double, left_share double, right_share double",
        funds,
    )
    rows = cluster_patterns(patterns_df, 4).collect()
    assert_converged(rows, 4)
    assert to_multiset(rows) == to_multiset(
        cluster_patterns(patterns_df.repartition(5), 4)
    )


def test_every_report_row_gets_an_anomaly_rank(spark, data_dir):
    rows = models.measure_anomaly_model(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        run_sql(data_dir, f"SELECT {IDENTITY_SQL} FROM fund_report")
    )
    scores = np.sort([-row.anomaly_score for row in rows])
    assert np.isfinite(scores).all()
    assert all(
        row.anomaly_rank == 1 + np.searchsorted(scores, -row.anomaly_score)
        for row in rows
    )


def test_injected_decimal_point_errors_rank_as_top_anomalies(spark, sample, tmp_path):
    # Inject synthetic errors: multiply one measure by 10 in about 1 in 200 rows.
    target_measures = ["vlr_unid", "vlr_fondo", "precio_cierre", "num_unid_d_anterior"]
    corrupted_measure = F.get(
        F.lit(target_measures), (uniform_draw(IDENTITY_KEY, seed=3) * 800).cast("int")
    )
    report_df = read_report(spark, sample, [*IDENTITY_KEY, *MEASURES]).dropna()
    report_df = report_df.withColumns(
        {
            name: F.col(name) * F.when(corrupted_measure == name, 10).otherwise(1)
            for name in target_measures
        }
    )
    ranked_rows = (
        rank_anomalies(report_df, f"{tmp_path}/model")
        .withColumn("planted", corrupted_measure)
        .collect()
    )
    corrupted_rows = [row for row in ranked_rows if row.planted]
    assert len(corrupted_rows) > 20
    assert (
        fmean(row.anomaly_rank <= 0.02 * len(ranked_rows) for row in corrupted_rows)
        >= 0.9
    )
    assert fmean(row.suspect_measure == row.planted for row in corrupted_rows) >= 0.7


def test_best_matches_equal_brute_force_pairwise_scoring(spark):
    rng = Random(5)
    fields = list(linkage.FUZZY_KEY_FUNCTIONS)
    weights = {
        field: sorted(rng.uniform(-3, 3) for _ in linkage.LEVELS) for field in fields
    }

    def generate_dataset(id_column):
        rows = [
            {
                id_column: row_id,
                **{name: rng.choice([None, 1, 2]) for name in IDENTITY_KEY},
            }
            for row_id in range(150)
        ]
        for row, field in product(rows, fields):
            value = rng.choice([None, *range(4)])
            row |= {f"{field}_exact": value, f"{field}_rough": value and value // 2}
        return rows, create_df(
            spark,
            ", ".join(f"{name} bigint" for name in rows[0]),
            [row.values() for row in rows],
        )

    def score_pair(record, candidate):
        mismatched_columns = {
            name for name in IDENTITY_KEY if record[name] != candidate[name]
        }
        if not any(
            mismatched_columns <= set(fault_columns)
            for fault_columns in linkage.FAULT_COLUMNS.values()
        ):
            return float("-inf")
        matching_columns = {
            name
            for name, value in record.items()
            if value is not None and value == candidate.get(name)
        }
        return sum(
            weights[field][len(matching_columns & {f"{field}_exact", f"{field}_rough"})]
            for field in fields
        )

    (records, records_df), (candidates, candidates_df) = generate_dataset(
        "registro_id"
    ), generate_dataset("partner")
    links = linkage.find_best_matches(
        records_df, candidates_df, linkage.find_patterns_above_threshold(weights, 4.0)
    ).collect()
    best_scores = {
        record["registro_id"]: max(
            score_pair(record, candidate) for candidate in candidates
        )
        for record in records
    }
    assert 20 < len(links) < len(records)
    assert {link.registro_id: link.weight for link in links} == {
        record_id: score for record_id, score in best_scores.items() if score >= 4.0
    }
    assert all(
        score_pair(records[link.registro_id], candidates[link.partner]) == link.weight
        for link in links
    )
