"""Audit findings for a range of cut-off dates, as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.operators.reconcile import aggregate_findings_by_key, sum_findings
from cotejo.plans.audit.inputs import (
    AuditSources,
    PrebuiltReport,
    ReportSource,
    select_record_identities,
)
from cotejo.plans.calendars.schedule import FULL, AuditScope
from cotejo.plans.portal.parsed import ParsedRecords
from cotejo.plans.reconciliation import missing
from cotejo.plans.reconciliation.sides import ReconciliationSides
from cotejo.plans.series.gaps import find_gaps
from cotejo.runtime import run_concurrently, stage
from cotejo.schemas import COUNT_KEY


class AuditMetrics(NamedTuple):
    """Row counts per side and finding counts per type. A key is a (cut-off date, fund) pair."""

    left_rows: int
    right_rows: int
    mismatched_keys: int
    missing_left: int
    missing_right: int
    surplus_keys: int


@dataclass(frozen=True)
class Findings:
    """Both sides of an audit run and their staged differences, from which each output is derived."""

    report: ReportSource
    identities: DataFrame
    records: ParsedRecords
    differences: DataFrame

    @classmethod
    def of(cls, sources: AuditSources, scope: AuditScope) -> Findings:
        """Read the run's date range from both sources and reconcile them.

        A daily window is a small fraction of the source data, so it is filtered once and staged in full. A
        full-history run stages only the report's identity columns, since few complete rows will be needed.
        """
        start = scope.fecha_inicio
        end = scope.fecha_fin
        is_full_history = scope.run_mode == FULL

        def read_warehouse_side() -> tuple[ReportSource, DataFrame]:
            report = sources.report(start, end)
            if is_full_history:
                return report, stage(report.identities(), "identities")
            staged_report = PrebuiltReport(stage(report.rows(), "report"))
            return staged_report, staged_report.identities()

        (report, identities), records = run_concurrently(
            sources.spark, [read_warehouse_side, lambda: sources.records(start, end)]
        )
        differences = missing.stage_differences(
            ReconciliationSides(identities, select_record_identities(records))
        )
        return cls(report, identities, records, differences)

    def detached(self) -> Findings:
        """Return these findings with the required warehouse rows staged, isolating them from source failures."""
        if isinstance(self.report, PrebuiltReport):
            return self
        report_rows = self.report.rows(missing.get_affected_filings(self.differences))
        return replace(self, report=PrebuiltReport(stage(report_rows, "report")))

    def figures(self) -> AuditMetrics:
        """Compute the audit metrics. Matching identities are counted only on the left, as both counts are equal."""
        surplus_keys = F.count_if(F.col("left_rows") > F.col("right_rows"))
        totals = sum_findings(
            aggregate_findings_by_key(self.differences, COUNT_KEY),
            surplus_keys=surplus_keys,
        )
        mismatch_totals, left_rows = run_concurrently(
            totals.sparkSession, [totals.first, self.identities.count]
        )
        right_rows = left_rows - mismatch_totals.left_rows + mismatch_totals.right_rows
        return AuditMetrics(
            **{
                **mismatch_totals.asDict(),
                "left_rows": left_rows,
                "right_rows": right_rows,
            }
        )

    def surplus(self) -> DataFrame:
        """Return row counts for each date and fund with more rows in the warehouse than in the portal."""
        surplus_keys = self.differences.where("key_difference > 0").selectExpr(
            *COUNT_KEY, "key_difference AS diferencia"
        )
        counts = (
            self.identities.join(surplus_keys.distinct(), list(COUNT_KEY))
            .groupBy(*COUNT_KEY, "diferencia")
            .count()
        )
        return counts.selectExpr(
            *COUNT_KEY,
            "count AS left_count",
            "count - diferencia AS right_count",
            "diferencia",
        )

    def missing_in_warehouse(self) -> DataFrame:
        """Return the typed portal records that are missing from the warehouse."""
        return missing.find_missing_from_warehouse(
            self.records.typed(), self.differences
        )

    def missing_in_open_data(self) -> DataFrame:
        """Return the full report rows that are missing from the portal."""
        report_rows = self.report.rows(missing.get_affected_filings(self.differences))
        return missing.find_missing_from_portal(report_rows, self.differences)

    def quarantine(self) -> DataFrame:
        """Return the raw records that may belong to the date range but whose date or fund cannot be parsed."""
        return self.records.unreadable()

    def gaps(self, run_time: datetime) -> DataFrame:
        """Return the days missing from each fund's time series in the warehouse, within the date range."""
        return find_gaps(self.identities, run_time)
