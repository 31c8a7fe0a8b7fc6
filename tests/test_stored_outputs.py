"""Tests for the files and tables that batch jobs persist as side outputs."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cotejo.functions.dates import timestamp_ntz_literal
from cotejo.plans import portal, reconciliation, series, warehouse
from cotejo.plans.warehouse.line_history import get_lines_as_of, report_line_history
from cotejo.plans.warehouse.report import pivot_lines
from cotejo.plans.warehouse.star import Warehouse
from cotejo.plans.warehouse.stored_report import refresh_report, get_report_table
from tests.support import (
    assert_matches_definition,
    assert_tables_equal,
    to_multiset,
    read_delimited_rows,
    get_file_mtimes,
    run_sql,
    write_tables,
)


def test_report_date_range_is_inclusive(spark, awkward):
    for start, end in [
        (date(2024, 1, 8), date(2024, 1, 9)),
        (None, date(2016, 1, 1)),
        (date(2030, 1, 1), None),
    ]:
        expected_sql = f"SELECT * FROM fund_report WHERE fecha_corte BETWEEN '{start or date.min}' AND '{end or date.max}'"
        assert_tables_equal(
            warehouse.fund_report(spark, awkward, start, end),
            run_sql(awkward, expected_sql),
        )


def test_valid_and_quarantined_records_add_up_to_the_input(spark, awkward, tmp_path):
    valid_df = portal.open_data_normalize(spark, awkward, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    raw_table = pq.read_table(f"{awkward}/registros_api.parquet")
    assert to_multiset(valid_df.select("registro_id")) + to_multiset(
        quarantined_df.select("registro_id")
    ) == to_multiset(raw_table.select(["registro_id"]))
    assert to_multiset(quarantined_df.drop("reason")) <= to_multiset(raw_table)
    assert {row.reason for row in quarantined_df.collect()} >= {
        "unreadable_date",
        "unreadable_fund",
    }


def test_findings_files_match_the_returned_rows(spark, awkward, empty, tmp_path):
    surplus_df = reconciliation.surplus_report(spark, awkward, f"{tmp_path}/some")
    written_rows = read_delimited_rows(tmp_path / "some/surplus")
    assert to_multiset(row.values() for row in written_rows) == to_multiset(
        map(str, row) for row in surplus_df.collect()
    )
    reconciliation.surplus_report(spark, empty, f"{tmp_path}/none")
    gaps_df = series.series_gaps(spark, empty, f"{tmp_path}/none")
    assert [part.read_text() for part in tmp_path.glob("none/*/*.csv")] == [
        "|".join(gaps_df.columns) + "\n"
    ]


def test_incomplete_pulls_are_reported_even_with_zero_records(spark, awkward, tmp_path):
    portal.paged_json_scan(spark, awkward, str(tmp_path))
    written_rows = read_delimited_rows(tmp_path / "incomplete_pulls")
    reported = [
        (int(row["consulta_id"]), int(row["record_count"])) for row in written_rows
    ]
    expected = run_sql(
        awkward, "SELECT consulta_id, record_count FROM pull_health WHERE NOT complete"
    )
    assert to_multiset(reported) == to_multiset(expected)
    assert any(record_count == 0 for _, record_count in reported)


def test_export_is_sorted_within_each_year_and_overwritten_on_rerun(
    spark, sample, awkward, tmp_path
):
    warehouse.fund_report_export(spark, sample, str(tmp_path))
    export_df = warehouse.fund_report_export(spark, awkward, str(tmp_path))
    assert_matches_definition(export_df, awkward, "fund_report_export")
    parts = sorted((tmp_path / "fund_report/anho=2023").glob("*.parquet"))
    ranks = [
        rank for part in parts for rank in pq.read_table(part)["sort_rank"].to_pylist()
    ]
    assert len(parts) > 1 and ranks == sorted(ranks)


def test_incremental_refresh_can_delete_all_rows_for_a_date_and_is_idempotent(
    spark, tmp_path
):
    def make_fact(day, attribute_id, load_day):
        loaded_at = datetime(2024, 1, load_day) if load_day else datetime.max
        return {
            "inm_id": attribute_id,
            "tie_id": day,
            "ent_id": 1,
            "valor": Decimal(7),
            "cargado_en": loaded_at,
        }

    entity_key = {"tipo_entidad": 5, "codigo_entidad": 5}
    tables = {
        "insumo_entidad": [
            make_fact(1, 2, 3),
            make_fact(1, 3, 3),
            make_fact(2, 2, 3),
            make_fact(2, 3, 3),
            make_fact(2, 3, 9),
            make_fact(2, 3, 0),
        ],
        "insumos": [
            {"inm_id": code, "tipo_informe": 77, "nivel1": 523, "nivel2": code}
            for code in (2, 3)
        ],
        "tiempo": [{"tie_id": day, "fecha": date(2024, 1, day)} for day in (1, 2)],
        "entidades": [{"ent_id": 1, **entity_key}],
        "patrimonios_autonomos": [
            {**entity_key, "subtipo_patrimonio": 7, "codigo_patrimonio": 7}
        ],
    }
    star_schema = Warehouse.read(spark, write_tables(tmp_path / "in", tables))
    report_table = get_report_table(spark, f"{tmp_path}/out")
    refresh_report(report_table, star_schema, datetime(2024, 1, 9))
    assert report_table.read().count() == 2
    refresh_report(report_table, star_schema)
    assert to_multiset(
        report_table.read().select("fecha_corte", "refreshed")
    ) == to_multiset([(date(2024, 1, 1), False)])
    mtimes_before = get_file_mtimes(tmp_path / "out")
    refresh_report(report_table, star_schema)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_line_history_supports_point_in_time_queries(spark, awkward):
    as_of = datetime(2024, 1, 3)
    snapshot = Warehouse.read(spark, awkward).with_facts_where(
        F.col("cargado_en") <= timestamp_ntz_literal(as_of)
    )
    assert to_multiset(
        get_lines_as_of(report_line_history(spark, awkward), as_of)
    ) == to_multiset(pivot_lines(snapshot))
