"""Tests for query plan properties that matter at scale, and for results under heavy skew without broadcast joins."""

import re
from datetime import date
from random import Random

import pytest

from cotejo.jobs import JOBS
from cotejo.plans import calendars, reconciliation, warehouse
from tests.awkward_tables import generate_edge_case_rows
from tests.support import override_settings, write_tables

SINGLE_PASS_JOBS = [
    "absent_cells",
    "allowance_false_alarms",
    "audit_totals",
    "calendar_gaps",
    "daily_audit_backfill",
    "daily_completeness",
    "entity_scorecard",
    "gap_spells",
    "identity_differences",
    "orphan_facts",
    "presence_matrix",
    "reconcile_counts",
    "share_class_gaps",
    "silent_funds",
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan, omitting initial plans replaced by adaptive execution."""
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    final_plan_lines, skip_indent = [], None
    for line in lines:
        indent = len(line) - len(line.lstrip(" :+-"))
        if skip_indent is not None and indent >= skip_indent:
            continue
        skip_indent = indent if "== Initial Plan ==" in line else None
        final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_fact_table_is_scanned_once_without_cross_joins_python_udfs_or_global_windows(
    spark, sample, name
):
    plan = get_executed_plan(JOBS[name](spark, sample))
    assert len(find_table_scans(plan, "insumo_entidad")) == 1
    assert len(find_table_scans(plan, "registros_api")) <= 1
    assert not re.search(
        r"CartesianProduct|NestedLoop|Python|InArrow|windowspecdefinition\(\S+ (ASC|DESC)",
        plan,
    )


def test_report_uses_one_shuffle(spark, sample):
    assert (
        get_executed_plan(warehouse.fund_report(spark, sample)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_report_codegen_stays_below_the_jit_method_size_limit(spark, sample, capsys):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        warehouse.fund_report(spark, sample).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("start", [date(2024, 1, 6), date(2019, 1, 6)])
def test_date_range_of_any_length_is_pushed_down_to_the_fact_scan(spark, sample, start):
    scan = find_table_scans(
        get_executed_plan(
            warehouse.fund_report(spark, sample, start, date(2024, 1, 9))
        ),
        "insumo_entidad",
    )[0]
    for condition in ("GreaterThanOrEqual", "LessThanOrEqual", "In"):
        assert re.search(rf"PushedFilters: .*{condition}\(tie_id", scan)


@pytest.mark.parametrize("name", ["absent_cells", "presence_matrix"])
def test_presence_matrix_is_built_in_parallel(spark, sample, name):
    partition_ids = (
        JOBS[name](spark, sample)
        .selectExpr("spark_partition_id() AS task")
        .toArrow()["task"]
    )
    assert len(partition_ids.unique()) == 8


def test_drill_down_filters_facts_before_joining_dimensions(spark, sample):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = get_executed_plan(
            reconciliation.missing_in_open_data(spark, sample)
        ).splitlines()
    lines_above_scan = lines[
        : lines.index(find_table_scans("\n".join(lines), "insumo_entidad")[0])
    ]
    assert re.search(
        r"\[tie_id\S+ ent_id.*LeftSemi",
        next(line for line in reversed(lines_above_scan) if "Join" in line),
    )


def test_reconcile_counts_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_executed_plan(reconciliation.reconcile_counts(spark, sample))
    assert (
        "ReadSchema: struct<fecha_corte:string,codigo_negocio:string>"
        in find_table_scans(plan, "registros_api")[0]
    )
    assert "In(nivel2, [2,3])" in find_table_scans(plan, "insumos")[0]


def test_add_business_days_does_not_shuffle(spark, sample):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            calendars.add_business_days(spark, sample)
        )


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Write edge-case tables skewed so that one identity, one fund and one term each dominate their table."""
    tables = generate_edge_case_rows(seed=11)
    rng = Random(11)
    hot_key_record = {
        **tables["registros_api"][0],
        "fecha_corte": "2024-01-09",
        "codigo_negocio": "77",
    }
    tables["registros_api"] += [
        {**hot_key_record, "registro_id": -rng.randrange(10_000)} for _ in range(30_000)
    ]
    tables["patrimonios_autonomos"] += [
        {"tipo_entidad": 30, "codigo_entidad": code, "codigo_patrimonio": 10}
        for code in range(150)
    ]
    tables["plazos"] += [
        {"plazo_id": 1000 + number, "dias": 1, "plazo_previo_id": 269}
        for number in range(10_000)
    ]
    return write_tables(tmp_path_factory.mktemp("skewed"), tables, parts=4)


FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}
