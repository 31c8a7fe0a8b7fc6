"""Run the audit: reconcile both sources and write the findings to a dated folder.

A run's folder, such as ``F-523/2024/01_Enero/12``, contains these pipe-delimited outputs:

* at the root, one row with the run's date, mode and date range;
* ``surplus/``: dates and funds with more rows in the warehouse, if any;
* ``missing_in_warehouse/`` and ``missing_in_open_data/``: the full rows missing from each source, if any;
* ``quarantine/``: portal records without a parseable date or fund;
* ``gaps/``: days missing from the funds' time series, in a full audit;
* ``Summary.txt``, written last, so that a failed run has none.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.frames import create_literal_df
from cotejo.plans.audit.findings import AuditMetrics, Findings
from cotejo.plans.audit.inputs import AuditSources
from cotejo.plans.audit.summary import (
    CompletionNotice,
    build_completion_notice,
    read_summary,
    write_summary,
)
from cotejo.plans.calendars.schedule import (
    DAILY,
    FULL,
    SKIP,
    AuditScope,
    get_audit_scope,
)
from cotejo.runtime import new_staging_path, run_concurrently, stage
from cotejo.schemas import REPORT_NUMBER
from cotejo.sources.dated_folders import write_run
from cotejo.sources.delimited import write_delimited

log = logging.getLogger(__name__)

# Default time of day for gap row timestamps. A fixed value keeps reruns deterministic.
RUN_HOUR = time(8)

_SCOPE_SCHEMA = "run_date date, run_mode string, fecha_inicio date, fecha_fin date"
_OUTCOME_SCHEMA = (
    f"{_SCOPE_SCHEMA}, mismatched_keys bigint, missing_left bigint, missing_right bigint, gap_rows bigint, "
    "clean boolean"
)


@dataclass(frozen=True)
class AuditOutcome:
    """The result of an audit run. A skipped run has only its scope, and only a full audit has ``gap_rows``."""

    scope: AuditScope
    folder: str | None = None
    figures: AuditMetrics | None = None
    quarantined_rows: int | None = None
    gap_rows: int | None = None
    notice: CompletionNotice | None = None

    def as_dict(self) -> dict[str, object]:
        """Return the outcome as a flat dictionary."""
        if self.figures is None:
            return self.scope._asdict()
        counts = {
            **self.figures._asdict(),
            "quarantined_rows": self.quarantined_rows,
            "gap_rows": self.gap_rows,
        }
        results = {"folder": self.folder, **counts, **asdict(self.notice)}
        return {**self.scope._asdict(), **results}


def run_audit(
    sources: AuditSources,
    run_date: date,
    output_dir: str,
    mode: str | None = None,
    run_time: datetime | None = None,
) -> AuditOutcome:
    """Run the audit scheduled for ``run_date`` (skip, daily or full), unless ``mode`` overrides the schedule.

    A rerun overwrites only its own date's folder, and only after reading all required data from both sources.
    If either read fails, the existing output is left unchanged.
    """
    spark = sources.spark
    scope = get_audit_scope(run_date, sources.calendar, mode)
    log.info("Audit planned: %s", scope)
    if scope.run_mode == SKIP:
        return AuditOutcome(scope)

    comparison = Findings.of(sources, scope)
    run_timestamp = run_time or datetime.combine(run_date, RUN_HOUR)
    findings, metrics, quarantined_rows, gaps_df = run_concurrently(
        spark,
        [
            comparison.detached,
            comparison.figures,
            comparison.quarantine().count,
            lambda: (
                stage(comparison.gaps(run_timestamp), "gaps")
                if scope.run_mode == FULL
                else None
            ),
        ],
    )

    folder = write_run(
        create_literal_df(spark, [scope._asdict()], _SCOPE_SCHEMA),
        output_dir,
        REPORT_NUMBER,
        run_date,
    )
    discrepancies = {
        f"{folder}/surplus": findings.surplus() if metrics.surplus_keys else None,
        f"{folder}/missing_in_warehouse": (
            findings.missing_in_warehouse() if metrics.missing_left else None
        ),
        f"{folder}/missing_in_open_data": (
            findings.missing_in_open_data() if metrics.missing_right else None
        ),
    }
    outputs = {
        **discrepancies,
        f"{folder}/quarantine": findings.quarantine(),
        f"{folder}/gaps": gaps_df,
    }
    run_concurrently(
        spark,
        [
            partial(write_delimited, df, path)
            for path, df in outputs.items()
            if df is not None
        ],
    )
    paths = [None if df is None else path for path, df in discrepancies.items()]
    write_summary(
        spark,
        folder,
        [metrics.mismatched_keys, metrics.missing_left, metrics.missing_right],
        paths,
    )
    log.info("Audit finished in %s: %s", folder, metrics)
    gap_rows = None if gaps_df is None else gaps_df.count()
    return AuditOutcome(
        scope,
        folder,
        metrics,
        quarantined_rows,
        gap_rows,
        build_completion_notice(spark, folder),
    )


def _read_summary_with_metrics(
    spark: SparkSession, outcome: AuditOutcome, *metric_names: str
) -> DataFrame:
    outcome_dict = outcome.as_dict()
    extra_cols = {
        name: date_literal(outcome_dict[name]) for name in ("fecha_inicio", "fecha_fin")
    }
    extra_cols |= {
        name: F.lit(outcome_dict[name]).cast("bigint") for name in metric_names
    }
    return (
        read_summary(spark, outcome.folder)
        .withColumns(extra_cols)
        .select("observacion", "cantidad", *extra_cols, "ruta")
    )


def daily_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2024, 1, 11),
    parsed_dir: str | None = None,
) -> DataFrame:
    """Reconcile the daily window of ``run_date``, write the discrepancy files and return the summary.

    Reusing ``parsed_dir`` every day makes runs incremental: each reads only new portal files and its own month.
    """
    sources = AuditSources.from_tables(spark, data_dir, parsed_dir)
    return _read_summary_with_metrics(
        spark,
        run_audit(
            sources, run_date, output_dir or new_staging_path(spark, "audits"), DAILY
        ),
    )


def full_history_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2024, 1, 12),
) -> DataFrame:
    """Reconcile all history as of ``run_date``, detect time series gaps, write all files and return the summary."""
    sources = AuditSources.from_tables(spark, data_dir)
    outcome = run_audit(
        sources, run_date, output_dir or new_staging_path(spark, "audits"), FULL
    )
    return _read_summary_with_metrics(
        spark, outcome, "left_rows", "right_rows", "gap_rows"
    )


def scheduled_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = date(2024, 1, 6),
    last_run: date = date(2024, 1, 12),
) -> DataFrame:
    """Call :func:`run_audit` for each day of a range, as a scheduler would, and return one outcome per day."""
    sources, output_dir = AuditSources.from_tables(
        spark, data_dir
    ), output_dir or new_staging_path(spark, "audits")
    days = [
        first_run + timedelta(days=offset)
        for offset in range((last_run - first_run).days + 1)
    ]
    if active_scopes := [
        scope
        for day in days
        if (scope := get_audit_scope(day, sources.calendar)).run_mode != SKIP
    ]:
        sources = sources.for_runs_within(
            min(scope.fecha_inicio for scope in active_scopes),
            active_scopes[-1].fecha_fin,
        )
    outcomes = run_concurrently(
        spark, [partial(run_audit, sources, day, output_dir) for day in days], at_once=7
    )
    return create_literal_df(
        spark, [outcome.as_dict() for outcome in outcomes], _OUTCOME_SCHEMA
    )
