"""Readers that load the two sides of an audit from Parquet tables, a SQL database or the live portal.

A reader takes the first and last cut-off date of a run and returns a snapshot, so the run's metrics and detail rows
stay consistent even if the source changes mid-run. The warehouse's Parquet files are listed once, and all other
sources are staged in the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.frames import cast_columns
from cotejo.operators.periods import Unit
from cotejo.plans.calendars.schedule import read_calendar
from cotejo.plans.portal.parsed import ParsedRecords
from cotejo.plans.warehouse.report import REPORT_TYPES, build_report
from cotejo.plans.warehouse.star import DIMENSION_TABLES, REPORT_CELLS_FILTER, Warehouse
from cotejo.runtime import stage
from cotejo.schemas import IDENTITY_KEY, PORTAL_FIELDS, REPORT_NAMES, TABLE_SCHEMAS
from cotejo.sources.jdbc import Database
from cotejo.sources.paging import Pager
from cotejo.sources.portal import fetch_slices
from cotejo.sources.tables import read_table, stream_table


class ReportSource(Protocol):
    """A source of fund report rows for a date range."""

    def identities(self) -> DataFrame:
        """Return the identity columns of every row."""

    def rows(self, filings: DataFrame | None = None) -> DataFrame:
        """Return full rows: all of them, or at least those for the cut-off dates and institutions in ``filings``."""


@dataclass(frozen=True)
class PivotedReport:
    """A report built from the warehouse fact table, pivoting only the facts that are needed."""

    warehouse: Warehouse

    def identities(self) -> DataFrame:
        return build_report(self.warehouse, IDENTITY_KEY)

    def rows(self, filings: DataFrame | None = None) -> DataFrame:
        return build_report(
            self.warehouse if filings is None else self.warehouse.of_filings(filings)
        )


@dataclass(frozen=True)
class PrebuiltReport:
    """A report backed by a table that already has all 31 report columns."""

    table: DataFrame

    def identities(self) -> DataFrame:
        return self.table.select(*IDENTITY_KEY)

    def rows(self, filings: DataFrame | None = None) -> DataFrame:
        return self.table


ReportReader = Callable[[date, date], ReportSource]
RecordsReader = Callable[[date, date], ParsedRecords]


def star_schema_reader(
    spark: SparkSession, database: Database, schema: str, unit: Unit = "year"
) -> ReportReader:
    """Return a reader that loads the five warehouse tables from a database schema and pivots them in Spark.

    The fact table read is partitioned by calendar period.
    """
    facts_subquery = (
        f"(SELECT f.inm_id, f.tie_id, f.ent_id, f.valor, d.fecha FROM {schema}.insumo_entidad f "
        f"JOIN {schema}.tiempo d ON d.tie_id = f.tie_id "
        f"WHERE f.inm_id IN (SELECT inm_id FROM {schema}.insumos WHERE {REPORT_CELLS_FILTER})) dated_facts"
    )

    def cast_and_stage(table: str, df: DataFrame) -> DataFrame:
        fields = [
            field
            for field in StructType.fromDDL(TABLE_SCHEMAS[table])
            if field.name in df.columns
        ]
        return stage(
            cast_columns(
                df, {field.name: field.dataType.simpleString() for field in fields}
            ),
            table,
        )

    def read_dimension(table: str) -> DataFrame:
        columns = ", ".join(StructType.fromDDL(TABLE_SCHEMAS[table]).names)
        return cast_and_stage(
            table, database.query(spark, f"SELECT {columns} FROM {schema}.{table}")
        )

    def read_report(start: date, end: date) -> ReportSource:
        facts = cast_and_stage(
            "insumo_entidad",
            database.read_slices(spark, facts_subquery, "fecha", start, end, unit),
        )
        return PivotedReport(Warehouse(facts, *map(read_dimension, DIMENSION_TABLES)))

    return read_report


def report_view_reader(
    spark: SparkSession, database: Database, view: str, unit: Unit = "year"
) -> ReportReader:
    """Return a reader that loads the prebuilt report from a database table or view, partitioned by calendar period."""

    def read_report(start: date, end: date) -> ReportSource:
        report_rows = database.read_slices(spark, view, "fecha_corte", start, end, unit)
        return PrebuiltReport(stage(cast_columns(report_rows, REPORT_TYPES), "report"))

    return read_report


def table_reader(spark: SparkSession, data_dir: str) -> RecordsReader:
    """Return a reader that filters the raw portal table to a date range. Each call requires a full table scan."""
    return lambda *date_range: ParsedRecords.store(
        read_table(spark, data_dir, "registros_api"), *date_range
    )


def portal_reader(
    spark: SparkSession, pager: Pager, unit: Unit = "year"
) -> RecordsReader:
    """Return a reader that paginates through the live portal, partitioned by calendar period."""
    return lambda *date_range: ParsedRecords.store(
        fetch_slices(spark, pager, PORTAL_FIELDS, *date_range, unit), *date_range
    )


@dataclass(frozen=True)
class AuditSources:
    """An audit's business calendar and the readers for its two sides."""

    calendar: BusinessCalendar
    report: ReportReader
    records: RecordsReader

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the sources belong to."""
        return self.calendar.spark

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, parsed_dir: str | None = None
    ) -> AuditSources:
        """Create sources that read both sides and the holidays from the Parquet tables in ``data_dir``.

        If ``parsed_dir`` is set, portal records are persisted there by month across runs, so each run scans only
        new raw files. This requires the raw table to be append-only: existing files must never change.
        """

        def read_report(start: date, end: date) -> ReportSource:
            return PivotedReport(Warehouse.read(spark, data_dir).between(start, end))

        if parsed_dir:
            read_records = ParsedRecords.catch_up(
                stream_table(spark, data_dir, "registros_api"), parsed_dir
            ).between
        else:
            read_records = table_reader(spark, data_dir)
        return cls(read_calendar(spark, data_dir), read_report, read_records)

    def for_runs_within(self, start: date, end: date) -> AuditSources:
        """Eagerly load the portal records once, so multiple runs can each read their months from that snapshot."""
        return replace(self, records=self.records(start, end).between)


def select_record_identities(records: ParsedRecords) -> DataFrame:
    """Select the identity columns of the typed records, renamed to match the report schema."""
    return records.typed().withColumnsRenamed(REPORT_NAMES).select(*IDENTITY_KEY)
