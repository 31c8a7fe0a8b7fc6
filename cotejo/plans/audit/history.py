"""Metrics-only historical audits: a full audit that is resumable by year, and a backfill of all daily runs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.frames import create_literal_df
from cotejo.operators.periods import Period, periods_between
from cotejo.operators.reconcile import (
    FINDING_METRICS,
    compare_counts,
    aggregate_findings_by_key,
    sum_findings,
)
from cotejo.plans.audit.inputs import AuditSources, select_record_identities
from cotejo.plans.calendars.schedule import (
    FULL,
    read_calendar,
    get_audit_scope,
    with_audit_date,
    with_daily_window,
)
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.runtime import new_staging_path, run_concurrently
from cotejo.schemas import COUNT_KEY, IDENTITY_KEY, REPORT_NUMBER
from cotejo.sources.write_once import WriteOnceOutput

_FINDINGS_SCHEMA = (
    "fecha_corte date, codigo_neg bigint, tipo_entidad int, codigo_entidad int, tipo_participa int, "
    "left_count bigint, right_count bigint"
)


class YearlyAudit:
    """A full-history audit for one run date, checkpointed by calendar year.

    Each year's findings contain the mismatched identities with their counts, plus one row per day with a null fund
    that totals the matching identities. They are stored separately from the dated folders, which a rerun overwrites.
    """

    def __init__(self, sources: AuditSources, run_date: date, output_dir: str):
        self.sources = sources
        self.folder = f"{output_dir}/F-{REPORT_NUMBER}-by-year/{run_date}"
        scope = get_audit_scope(run_date, sources.calendar, FULL)
        self.years = periods_between(scope.fecha_inicio, scope.fecha_fin)

    def pending(self) -> list[Period]:
        """Return the years that have not been completed."""
        return [year for year in self.years if not self._store(year).finished]

    def run(self, through_year: int | None = None, max_concurrency: int = 5) -> None:
        """Audit the pending years, oldest first, optionally stopping after ``through_year``."""
        years_to_run = [
            year
            for year in self.pending()
            if through_year is None or year.start.year <= through_year
        ]
        run_concurrently(
            self.sources.spark,
            [partial(self._audit, year) for year in years_to_run],
            max_concurrency,
        )

    def findings(self) -> DataFrame:
        """Read the stored findings for all years. Raise ``RuntimeError`` if any year is still pending."""
        if pending_years := self.pending():
            raise RuntimeError(
                f"The audit of {pending_years[0].start.year} is not finished."
            )
        folders = [self._store(year).folder for year in self.years]
        return self.sources.spark.read.schema(_FINDINGS_SCHEMA).parquet(*folders)

    def figures(self) -> DataFrame:
        """Compute one row of metrics per year from the stored findings, including years with no data."""
        years = create_literal_df(
            self.sources.spark,
            [
                {"anho": start.year, "fecha_inicio": start, "fecha_fin": end}
                for start, end in self.years
            ],
            "anho int, fecha_inicio date, fecha_fin date",
        )
        totals = sum_findings(
            aggregate_findings_by_key(self.findings(), COUNT_KEY),
            F.year("fecha_corte").alias("anho"),
        )
        return years.join(totals, "anho", "left").fillna(0, FINDING_METRICS)

    def _store(self, year: Period) -> WriteOnceOutput:
        return WriteOnceOutput(
            self.sources.spark, f"{self.folder}/{year.start}_{year.end}"
        )

    def _audit(self, year: Period) -> None:
        left = self.sources.report(*year).identities()
        right = select_record_identities(self.sources.records(*year))
        mismatch_key_exprs = [
            f"if(diferencia <> 0, {name}, NULL) AS {name}" for name in IDENTITY_KEY[1:]
        ]
        findings = (
            compare_counts(left, right, IDENTITY_KEY)
            .selectExpr("fecha_corte", *mismatch_key_exprs, "left_count", "right_count")
            .groupBy(*IDENTITY_KEY)
            .agg(
                F.sum("left_count").alias("left_count"),
                F.sum("right_count").alias("right_count"),
            )
        )
        self._store(year).write(findings)


def backfill_daily_metrics(
    sides: ReconciliationSides, calendar: BusinessCalendar
) -> DataFrame:
    """Compute the metrics for every daily run.

    Daily windows are contiguous and do not overlap, so each cut-off date maps directly to one run.
    """
    findings = aggregate_findings_by_key(
        compare_counts(*sides, IDENTITY_KEY), COUNT_KEY
    )
    run_metrics = sum_findings(
        with_audit_date(findings, "run_date", F.col("fecha_corte"), calendar),
        "run_date",
    )
    return with_daily_window(run_metrics, calendar).select(
        "run_date", "fecha_inicio", "fecha_fin", *FINDING_METRICS
    )


def full_audit_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2024, 1, 12),
    stop_after: int | None = 2019,
) -> DataFrame:
    """Run the full-history audit through the year ``stop_after``, resume it, and return the metrics per year.

    The resumed run recovers its progress from the output folder alone, as it would after a crash.
    """
    sources = AuditSources.from_tables(spark, data_dir)
    output_dir = output_dir or new_staging_path(spark, "audits")
    scope = get_audit_scope(run_date, sources.calendar, FULL)
    sources = sources.for_runs_within(scope.fecha_inicio, scope.fecha_fin)
    YearlyAudit(sources, run_date, output_dir).run(through_year=stop_after)
    resumed = YearlyAudit(sources, run_date, output_dir)
    resumed.run()
    return resumed.figures()


def daily_audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily audit metrics for every historical run date, in one pass over each side."""
    return backfill_daily_metrics(
        read_sides(spark, data_dir, IDENTITY_KEY), read_calendar(spark, data_dir)
    )
