"""Track findings across audit runs as late data arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.reconcile import compare_counts
from cotejo.plans.calendars.schedule import (
    DAILY,
    FULL,
    AuditScope,
    read_calendar,
    get_audit_scope,
)
from cotejo.plans.reconciliation.counts import COUNTS_SCHEMA
from cotejo.plans.reconciliation.sides import read_sides
from cotejo.runtime import new_staging_path, run_concurrently, stage
from cotejo.schemas import COUNT_KEY, REPORT_NUMBER
from cotejo.sources.dated_folders import read_runs, write_run
from cotejo.sources.stored_table import StoredTable

_LEDGER_SCHEMA = (
    "fecha_corte date, codigo_neg bigint, first_seen date, last_seen date, runs_seen int, diferencia bigint, "
    "resolved_on date"
)


def ledger_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the ledger table, which has one row per date and fund whose counts ever differed in an audit."""
    return StoredTable(spark, path, _LEDGER_SCHEMA, COUNT_KEY)


def merge_findings(ledger: StoredTable, counts: DataFrame, run_date: date) -> None:
    """Upsert a run's count differences: insert new findings, update or reopen existing ones, and resolve absent ones.

    Runs must be merged in date order; a run dated on or before the last merged run is a no-op.
    """
    if ledger.has_reached(run_date.isoformat()):
        return
    run_date_lit = date_literal(run_date)
    in_current_run = F.isnotnull("found")
    findings = counts.where("diferencia <> 0").selectExpr(
        *COUNT_KEY, "diferencia AS found"
    )
    changed = (
        ledger.read()
        .join(findings, list(COUNT_KEY), "full")
        .where(in_current_run | F.isnull("resolved_on"))
    )
    updates = changed.select(
        *COUNT_KEY,
        F.coalesce("first_seen", run_date_lit).alias("first_seen"),
        F.when(in_current_run, run_date_lit)
        .otherwise(F.col("last_seen"))
        .alias("last_seen"),
        (F.coalesce("runs_seen", F.lit(0)) + in_current_run.cast("int")).alias(
            "runs_seen"
        ),
        F.coalesce("found", "diferencia").alias("diferencia"),
        F.when(~in_current_run, run_date_lit).alias("resolved_on"),
    )
    ledger.upsert(updates, run_date.isoformat())


def _compare_counts_as_of(
    spark: SparkSession, data_dir: str, scope: AuditScope, as_of: date | None
) -> DataFrame:
    sides = read_sides(
        spark, data_dir, COUNT_KEY, scope.fecha_inicio, scope.fecha_fin, as_of
    )
    return compare_counts(*sides, COUNT_KEY)


def findings_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (
        date(2024, 1, 12),
        date(2024, 1, 19),
        date(2024, 1, 26),
    ),
) -> DataFrame:
    """Track findings across weekly full audits: when each appeared, whether it persists, when it was resolved.

    Each audit sees only the data that had arrived before its run date.
    """

    def stage_findings(scope: AuditScope) -> DataFrame:
        return stage(
            _compare_counts_as_of(spark, data_dir, scope, scope.run_date).where(
                "diferencia <> 0"
            ),
            "findings",
        )

    ledger = ledger_table(spark, output_dir or new_staging_path(spark, "ledger"))
    calendar = read_calendar(spark, data_dir)
    scopes = [
        get_audit_scope(day, calendar, FULL)
        for day in sorted(run_dates)
        if not ledger.has_reached(day.isoformat())
    ]
    for scope, findings in zip(
        scopes,
        run_concurrently(spark, [partial(stage_findings, scope) for scope in scopes]),
    ):
        merge_findings(ledger, findings, scope.run_date)
    return ledger.read()


def dated_folder_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (
        date(2024, 1, 9),
        date(2024, 1, 10),
        date(2024, 1, 11),
    ),
) -> DataFrame:
    """Write each daily run's surplus findings to a dated folder, rerun the last day, and return all stored output.

    The initial runs see only data that arrived before their run date. The rerun sees all data and overwrites only
    the output for its own date.
    """
    output_dir = output_dir or new_staging_path(spark, "audits")

    def write_surplus(scope: AuditScope, as_of: date | None) -> None:
        surplus = _compare_counts_as_of(spark, data_dir, scope, as_of).where(
            "diferencia > 0"
        )
        write_run(surplus, output_dir, REPORT_NUMBER, scope.run_date)

    calendar = read_calendar(spark, data_dir)
    scopes = [get_audit_scope(day, calendar, DAILY) for day in run_dates]
    run_concurrently(
        spark, [partial(write_surplus, scope, scope.run_date) for scope in scopes]
    )
    write_surplus(scopes[-1], as_of=None)
    return read_runs(spark, output_dir, REPORT_NUMBER, COUNTS_SCHEMA)
