"""Tests that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

from cotejo.plans import warehouse
from cotejo.plans.reconciliation.estimates import (
    estimate_overlap,
    build_monthly_sketches,
)
from cotejo.plans.reconciliation.identities import (
    compare_fingerprints,
    compute_fingerprints,
)
from cotejo.plans.reconciliation.sides import ReconciliationSides
from cotejo.plans.warehouse.report import read_report
from cotejo.schemas import IDENTITY_KEY
from tests.support import to_multiset, run_sql

IDENTITY_SQL = ", ".join(IDENTITY_KEY)


def test_overlap_estimate_reports_zero_counts_for_an_empty_side(spark, awkward):
    report_df = read_report(spark, awkward, IDENTITY_KEY)
    overall = (
        estimate_overlap(
            build_monthly_sketches(ReconciliationSides(report_df, report_df.limit(0)))
        )
        .where("anho IS NULL")
        .first()
    )
    assert (overall.right_rows, overall.right_distinct) == (0, 0)
    assert overall.union_distinct == overall.left_distinct > 0


def test_load_delay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT ent_id, list_sort(list(trunc(epoch(cargado_en - fecha::TIMESTAMP))::BIGINT)) AS delays
        FROM insumo_entidad JOIN tiempo USING (tie_id) WHERE fecha IS NOT NULL
        GROUP BY ROLLUP (1) HAVING count(*) > 0"""
    delays_by_entity = {
        row["ent_id"]: row["delays"] for row in run_sql(data_dir, exact_sql).to_pylist()
    }
    rows = warehouse.approx_load_delay_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (ent_id, len(delays)) for ent_id, delays in delays_by_entity.items()
    )
    for ent_id, count, *values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in delays_by_entity[ent_id]
            assert (
                bisect_left(delays_by_entity[ent_id], value)
                <= (quantile + 0.005) * count
            )
            assert (
                bisect_right(delays_by_entity[ent_id], value)
                >= (quantile - 0.005) * count
            )


def test_duplicate_rows_do_not_cancel_out_in_fingerprints(spark, awkward):
    report_df = read_report(spark, awkward, IDENTITY_KEY)
    modified_df = report_df.withColumn("tipo_entidad", report_df.tipo_entidad + 1)
    comparison_df = compare_fingerprints(
        compute_fingerprints(report_df.union(report_df)),
        compute_fingerprints(modified_df.union(modified_df)),
    )
    assert {row.agrees for row in comparison_df.collect()} == {False}
