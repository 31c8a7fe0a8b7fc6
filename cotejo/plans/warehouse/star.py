"""The warehouse's star schema: one fact per reported cell, three dimensions and the fund registry."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import filter_date_range
from cotejo.runtime import stage
from cotejo.schemas import INSTITUTION_KEY, REPORT_KIND, REPORT_NUMBER
from cotejo.sources.tables import read_table

DIMENSION_TABLES = ("insumos", "tiempo", "entidades", "patrimonios_autonomos")
REPORT_CELLS_FILTER = f"nivel1 = {REPORT_NUMBER} AND tipo_informe = {REPORT_KIND}"


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables.

    Cells, institutions and the registry grow with the data, so they are broadcast only when small enough.
    """

    facts: DataFrame
    cells: DataFrame
    days: DataFrame
    institutions: DataFrame
    registry: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Read the warehouse tables from ``data_dir``."""
        return cls(
            *[
                read_table(spark, data_dir, name)
                for name in ("insumo_entidad", *DIMENSION_TABLES)
            ]
        )

    def between(self, start: date | None, end: date | None) -> Warehouse:
        """Filter to cut-off dates from ``start`` to ``end`` inclusive; ``None`` means unbounded."""
        if start is None and end is None:
            return self
        return self._with_days(filter_date_range(self.days, "fecha", start, end))

    def on_dates(self, dates: DataFrame) -> Warehouse:
        """Filter to the cut-off dates in a single-column DataFrame."""
        return self._with_days(
            self.days.join(dates.toDF("fecha"), "fecha", "left_semi")
        )

    def of_filings(self, filings: DataFrame) -> Warehouse:
        """Filter facts to the (cut-off date, institution) pairs in ``filings``.

        The pairs are resolved to surrogate keys, so facts are filtered before the dimension joins widen them.
        """
        with_day_ids = filings.join(
            self.days.selectExpr("tie_id", "fecha AS fecha_corte"), "fecha_corte"
        )
        keys = (
            with_day_ids.join(self.institutions, list(INSTITUTION_KEY))
            .select("tie_id", "ent_id")
            .distinct()
        )
        return replace(
            self,
            facts=self.facts.join(stage(keys, "filings"), keys.columns, "left_semi"),
        )

    def _with_days(self, days: DataFrame) -> Warehouse:
        """Restrict the date dimension and the facts to ``days``.

        Facts have no date column, so the day ids are inlined as literals to enable predicate pushdown. The number
        of ids collected is bounded by the calendar.
        """
        ids = [row.tie_id for row in days.select("tie_id").collect()]
        if not ids:
            return replace(self, days=days, facts=self.facts.where("false"))
        predicate = f"tie_id BETWEEN {min(ids)} AND {max(ids)} AND tie_id IN ({', '.join(f'{id_}L' for id_ in ids)})"
        return replace(self, days=days, facts=self.facts.where(predicate))

    def with_facts_where(self, condition: Column) -> Warehouse:
        """Filter facts by ``condition``, such as an upper bound on load time."""
        return replace(self, facts=self.facts.where(condition))

    def report_cells(self, attributes: Collection[int] | None = None) -> DataFrame:
        """Return the fund report's cells, optionally limited to ``attributes``."""
        cells = self.cells.where(REPORT_CELLS_FILTER)
        return (
            cells
            if attributes is None
            else cells.where(F.col("nivel2").isin(sorted(attributes)))
        )

    def report_facts(self, attributes: Collection[int] | None = None) -> DataFrame:
        """Join facts to :meth:`report_cells` and the date dimension (``fecha_corte``)."""
        days = self.days.withColumnRenamed("fecha", "fecha_corte")
        return self.facts.join(self.report_cells(attributes), "inm_id").join(
            days, "tie_id"
        )

    def line_facts(self, attributes: Collection[int] | None = None) -> DataFrame:
        """Join :meth:`report_facts` to the institution dimension, completing the star join."""
        return self.report_facts(attributes).join(self.institutions, "ent_id")
