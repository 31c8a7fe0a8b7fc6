"""Test audit output files, failure handling, reruns and resumption."""

import json
import re
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from cotejo import cli
from cotejo.plans import audit
from cotejo.plans.audit.follow_up import ledger_table, merge_findings
from cotejo.plans.audit.history import YearlyAudit
from cotejo.plans.audit.inputs import AuditSources, portal_reader
from cotejo.plans.audit.run import run_audit
from cotejo.plans.portal.parsed import ParsedRecords
from cotejo.plans.reconciliation import surplus_report
from cotejo.plans.warehouse import fund_report
from cotejo.sources.paging import Pager
from cotejo.sources.tables import read_table
from tests.fake_sources import make_fake_portal
from tests.support import (
    to_multiset,
    read_delimited_rows,
    get_file_mtimes,
    run_sql,
    create_df,
    write_tables,
)

SATURDAY = date(2024, 1, 6)
THURSDAY = date(2024, 1, 11)
FRIDAY = date(2024, 1, 12)


@pytest.fixture(scope="module")
def sources(spark, awkward):
    return AuditSources.from_tables(spark, awkward)


def test_skipped_day_writes_no_output(sources, tmp_path):
    result = run_audit(sources, SATURDAY, str(tmp_path))
    assert (result.scope.run_mode, result.notice, list(tmp_path.iterdir())) == (
        "skip",
        None,
        [],
    )


def test_clean_rerun_overwrites_only_its_run_date(spark, sources, empty, tmp_path):
    other_run_dir = Path(run_audit(sources, date(2024, 1, 10), str(tmp_path)).folder)
    original_mtimes = get_file_mtimes(other_run_dir)
    assert not run_audit(sources, THURSDAY, str(tmp_path)).notice.clean
    rerun = run_audit(AuditSources.from_tables(spark, empty), THURSDAY, str(tmp_path))
    assert rerun.notice.clean and rerun.gap_rows is None
    assert [path.name for path in Path(rerun.folder).iterdir() if path.is_dir()] == [
        "quarantine"
    ]
    summary = read_delimited_rows(f"{rerun.folder}/Summary.txt")
    assert [(row["Cantidad"], row["Ruta"]) for row in summary] == [("0", "")] * 3
    assert get_file_mtimes(other_run_dir) == original_mtimes


def test_unreadable_source_fails_run_without_writing_summary(spark, sources, tmp_path):
    broken_sources = replace(
        sources, records=lambda start, end: spark.read.parquet(f"{tmp_path}/nowhere")
    )
    with pytest.raises(Exception, match="nowhere"):
        run_audit(broken_sources, THURSDAY, str(tmp_path))
    assert not list(tmp_path.rglob("Summary.txt"))


@pytest.fixture(scope="module")
def live_portal(awkward):
    query = """SELECT typed.fecha_corte AS day, raw.* EXCLUDE (publicado_en) FROM registros_api raw
               JOIN (SELECT DISTINCT * FROM typed_records) typed USING (registro_id) WHERE day IS NOT NULL"""
    return make_fake_portal(
        [(row.pop("day"), row) for row in run_sql(awkward, query).to_pylist()],
        largest_page=40,
    )


@pytest.mark.parametrize("broken_at", [0, 1])
def test_source_failure_on_rerun_preserves_previous_output(
    spark, sources, tmp_path, broken_at
):
    run_audit(sources, FRIDAY, str(tmp_path))
    original_mtimes = get_file_mtimes(tmp_path)
    failing_pager = Pager(
        make_fake_portal([(SATURDAY, {})] * 2, largest_page=1, broken_at=broken_at),
        pause=0,
    )
    with pytest.raises(Exception, match="refused"):
        run_audit(
            replace(sources, records=portal_reader(spark, failing_pager)),
            FRIDAY,
            str(tmp_path),
        )
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_run_preserves_completed_years_for_same_run_date(sources, tmp_path):
    yearly_audit = YearlyAudit(sources, THURSDAY, str(tmp_path))
    yearly_audit.run(through_year=2017)
    run_audit(sources, THURSDAY, str(tmp_path))
    assert yearly_audit.pending()[0].start.year == 2018


def test_surplus_report_fails_if_output_exists(spark, awkward, empty, tmp_path):
    surplus_report(spark, awkward, str(tmp_path))
    for data_dir in (awkward, empty):
        with pytest.raises(FileExistsError):
            surplus_report(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize(
    "job", [audit.scheduled_audit, audit.full_history_audit, audit.full_audit_resume]
)
def test_raw_records_are_parsed_once(spark, empty, monkeypatch, job):
    original_store, calls = ParsedRecords.store, []
    monkeypatch.setattr(
        ParsedRecords,
        "store",
        lambda *args: calls.append(args) or original_store(*args),
    )
    job(spark, empty)
    assert len(calls) == 1


def test_ledger_merge_resolves_and_reopens_findings_idempotently(spark, tmp_path):
    ledger = ledger_table(spark, str(tmp_path))
    cutoff_date = date(2024, 1, 1)
    first, second, third = (date(2024, 1, day) for day in (12, 19, 26))
    runs = {
        first: {10: 1, 20: 2, 30: 3},
        second: {10: 4, 20: 0, 40: 5},
        third: {10: 6, 20: -7},
    }
    for run_date in (first, second, third, third):
        rows = [
            (cutoff_date, fund, difference)
            for fund, difference in runs[run_date].items()
        ]
        counts_df = create_df(
            spark, "fecha_corte date, codigo_neg bigint, diferencia bigint", rows
        )
        merge_findings(ledger, counts_df, run_date)
    assert to_multiset(ledger.read().drop("fecha_corte")) == to_multiset(
        [
            (10, first, third, 3, 6, None),
            (20, first, third, 2, -7, None),
            (30, first, first, 1, 3, second),
            (40, second, second, 1, 5, third),
        ]
    )


def test_cli_audit_list_and_run_commands(spark, awkward, tmp_path, capsys):
    assert (
        cli.main(
            [
                "audit",
                f"{tmp_path}/runs",
                "--tables",
                awkward,
                "--run-date",
                "2024-01-11",
            ]
        )
        == 0
    )
    result = json.loads(capsys.readouterr().out)
    assert (
        result["run_mode"] == "daily" and Path(result["folder"], "Summary.txt").exists()
    )
    cli.main(["list"])
    assert "series_gaps" in capsys.readouterr().out
    parameters = [
        "--set",
        f"output_dir={tmp_path}/files",
        "--set",
        "run_time=2024-02-03T04:05",
    ]
    cli.main(
        ["run", "series_gaps", awkward, *parameters, "--save", f"{tmp_path}/result"]
    )
    timestamps = [
        row.fecha_proceso for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ]
    assert timestamps and timestamps == [datetime(2024, 2, 3, 4, 5)] * len(
        read_delimited_rows(tmp_path / "files/gaps")
    )


def test_cli_parses_date_lists_and_rejects_invalid_parameters(spark, awkward, tmp_path):
    date_args = ["--set", "run_dates=2024-01-05,2024-01-09"]
    cli.main(
        ["run", "findings_ledger", awkward, *date_args, "--save", f"{tmp_path}/out"]
    )
    run_dates = {
        row.first_seen for row in spark.read.parquet(f"{tmp_path}/out").collect()
    }
    assert run_dates == {date(2024, 1, 5), date(2024, 1, 9)}
    for setting in ("colour=red", "larger_side=both"):
        with pytest.raises(SystemExit, match="larger_side"):
            cli.main(["run", "surplus_report", awkward, "--set", setting])


def test_row_35_business_days_late_is_false_alarm_until_published(spark, tmp_path):
    institution = {"tipo_entidad": 5, "codigo_entidad": 7}
    monday = datetime(2024, 1, 1)
    record = {"registro_id": 1, "fecha_corte": "2024-01-01", "codigo_negocio": "10"}
    tables = {
        "tiempo": [{"tie_id": 1, "fecha": monday.date()}],
        "entidades": [{"ent_id": 1, **institution}],
        "insumos": [
            {"inm_id": code, "tipo_informe": 77, "nivel1": 523, "nivel2": code}
            for code in (2, 3)
        ],
        "patrimonios_autonomos": [
            {**institution, "subtipo_patrimonio": 10, "codigo_patrimonio": 10}
        ],
        "insumo_entidad": [
            {"inm_id": n, "tie_id": 1, "ent_id": 1, "valor": 10, "cargado_en": monday}
            for n in (2, 3)
        ],
        "registros_api": [{**record, "publicado_en": monday + timedelta(weeks=7)}],
    }
    expected = [(2024, allowance, 1, 1, 0) for allowance in range(1, 36)] + [
        (2024, 36, 0, 0, 0)
    ]
    assert to_multiset(
        audit.allowance_false_alarms(spark, write_tables(tmp_path, tables))
    ) == to_multiset(expected)
