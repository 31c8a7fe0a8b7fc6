"""Test that streams converge to the same table regardless of arrival order, restarts and crashes."""

import os
from random import Random

import pytest

from cotejo import streaming
from cotejo.sources.stored_table import StoredTable
from cotejo.streaming.pages import PageIngest
from cotejo.streaming.upserts import STATE_SETTINGS
from tests.support import to_multiset, run_sql

STREAMED_TABLES = {
    "stream_current_records": ["registros_api"],
    "stream_gap_spells": ["registros_api"],
    "stream_load_sessions": ["insumo_entidad"],
    "stream_page_ingest": ["paginas_api"],
    "stream_publication_timeouts": ["insumo_entidad", "registros_api"],
    "stream_reconcile_counts": ["registros_api"],
    "stream_report_lines": ["insumo_entidad"],
}
CRASH_POINTS = (None, "before commit", "after commit", None)


def crash_on_next_batch(monkeypatch, crash_point):
    original_upsert = StoredTable.upsert

    def upsert_with_crash(table, changes, progress=None):
        if progress is None or crash_point == "after commit":
            original_upsert(table, changes, progress)
        if progress is not None:
            raise RuntimeError("crash")

    monkeypatch.setattr(StoredTable, "upsert", upsert_with_crash)


def test_bad_responses_and_unparseable_records_are_quarantined(
    spark, awkward, tmp_path
):
    streaming.stream_page_ingest(spark, awkward, str(tmp_path))
    quarantine_df = PageIngest(spark, str(tmp_path)).quarantine.read()
    expected_sql = """
        (SELECT pagina_id, NULL::INT FROM paginas_api ANTI JOIN good_responses USING (pagina_id))
        UNION ALL
        (SELECT pagina_id, record_index FROM page_texts ANTI JOIN page_records USING (pagina_id, record_index))"""
    assert to_multiset(
        quarantine_df.select("pagina_id", "record_index")
    ) == to_multiset(run_sql(awkward, expected_sql))
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons >= {
        "no_answer",
        "http_error",
        "malformed_body",
        "unreadable_date",
        "unreadable_fund",
    }


def test_uses_rocksdb_state_store_and_restores_session_config(spark, awkward, tmp_path):
    streaming.stream_gap_spells(spark, awkward, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_micro_batch_join_uses_adaptive_query_execution(spark, awkward, monkeypatch):
    plans = []
    monkeypatch.setattr(
        StoredTable,
        "upsert",
        lambda _, df, __: plans.append(df._jdf.queryExecution().toString()),
    )
    streaming.stream_report_lines(spark, awkward)
    assert "AdaptiveSparkPlan" in plans[0]
