"""Build the daily fund report (the left side of the reconciliation) from warehouse facts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.labels import label_by_range, decode
from cotejo.functions.parsing import try_cast_exact_integer
from cotejo.operators.pivot import pivot_sums
from cotejo.plans.warehouse.star import Warehouse
from cotejo.schemas import AMOUNT_TYPE, ATTRIBUTES, INSTITUTION_KEY, MEASURES, OWN_LINE

_LINE_KEY_TYPES = {
    "fecha_corte": "date",
    "anno": "int",
    "nombre_mes": "string",
    "tipo_entidad": "int",
    "nombre_tipo_entidad": "string",
    "codigo_entidad": "int",
    "nombre_entidad": "string",
    "nivel4": "bigint",
}
LINE_KEY = tuple(_LINE_KEY_TYPES)
LINE_KEY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _LINE_KEY_TYPES.items()
)
REGISTRY_KEY = (*INSTITUTION_KEY, "subtipo_patrimonio", "codigo_neg")
REPORT_TYPES = {
    "fecha_corte": "date",
    "tipo_entidad": "int",
    "nombre_tipo_entidad": "string",
    "codigo_entidad": "int",
    "nombre_entidad": "string",
    "tipo_patrimonio": "int",
    "nombre_tipo_patrimonio": "string",
    "subtipo_patrimonio": "int",
    "estado": "int",
    "descrip_estado": "string",
    "cerrado": "int",
    "descrip_cerrado": "string",
    "fecha_hasta_trans": "date",
    "estado_real": "string",
    "codigo_neg": "bigint",
    "princ_compar": "int",
    "tipo_participa": "int",
    "descrip_tip_pat": "string",
    **dict.fromkeys(MEASURES, AMOUNT_TYPE),
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_TYPES.items())

# Maps each code column in the report to its source attribute.
_CODE_ATTRIBUTES = {
    "tipo_patrimonio": "tipo_neg",
    "subtipo_patrimonio": "sbtipo_neg",
    "codigo_neg": "codigo_neg",
    "princ_compar": "princ_compar",
    "tipo_participa": "tipo_participa",
}

_LABEL_COLUMNS = {"descrip_estado", "descrip_cerrado", "estado_real", "descrip_tip_pat"}

# Labels for the registry's status and closed flag, and the investor type for each share class range.
ACTIVE, CLOSED = "Activo", "Cerrado"
STATUS_LABELS = {1: ACTIVE, 2: "Liquidación", 3: "Inactivo"}
CLOSED_LABELS = {0: ACTIVE, 1: CLOSED}
INVESTOR_TYPES = {
    (100, 399): "Clientes inversionistas",
    (400, 499): "Inversionistas institucionales y/o profesionales",
    (500, 599): "Clientes inversionistas",
    (600, 699): "Cuentas omnibus",
    (700, 799): "Otros inversionistas",
    (800, 899): "Otros tipos de participaciones",
}


def investor_type(share_class: Column) -> Column:
    """Map a share class to its investor type, or ``NA`` outside the known ranges."""
    return label_by_range(share_class, INVESTOR_TYPES, "NA")


def status_on(as_of: Column, last_reporting_date: Column) -> Column:
    """Label a fund as closed if ``as_of`` is after its last reporting date, if any, and as active otherwise."""
    return F.when(as_of > last_reporting_date, CLOSED).otherwise(ACTIVE)


def pivot_lines(warehouse: Warehouse) -> DataFrame:
    """Pivot facts into one row per filed line with its 18 attributes."""
    return pivot_sums(warehouse.line_facts(), LINE_KEY, "nivel2", "valor", ATTRIBUTES)


def build_typed_lines(
    warehouse: Warehouse, columns: Collection[str], keep_blank: bool = False
) -> DataFrame:
    """Build the lines that have a cut-off date, with the codes and measures in ``columns`` cast to report types.

    Other attributes are filtered out before the pivot, so a job that needs only key columns skips 5/6 of the facts.
    Lines with none of the requested attributes are also dropped, unless ``keep_blank`` is set.
    """
    codes = {
        name: source for name, source in _CODE_ATTRIBUTES.items() if name in columns
    }
    measures = [name for name in MEASURES if name in columns]
    attributes = {name: ATTRIBUTES[name] for name in [*codes.values(), *measures]}
    facts = warehouse.line_facts(None if keep_blank else attributes.values()).where(
        "fecha_corte IS NOT NULL"
    )
    casts = [
        try_cast_exact_integer(F.col(source), REPORT_TYPES[name]).alias(name)
        for name, source in codes.items()
    ]
    return pivot_sums(facts, LINE_KEY, "nivel2", "valor", attributes).select(
        *LINE_KEY, *casts, *measures
    )


def get_registered_funds(warehouse: Warehouse) -> DataFrame:
    """Return the registry with its fund code renamed to match the report, for joining on ``REGISTRY_KEY``."""
    return warehouse.registry.withColumnRenamed("codigo_patrimonio", "codigo_neg")


def build_report(
    warehouse: Warehouse, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Build the fund report with the given columns. The projection does not affect which rows are returned.

    Each line yields one row per matching registry row: none for an unregistered fund, several for a duplicate
    registry key. Institutions' own lines are excluded.
    """
    funds = get_registered_funds(warehouse).where(f"codigo_neg <> {OWN_LINE}")
    if _LABEL_COLUMNS.isdisjoint(columns):
        return (
            build_typed_lines(warehouse, {*columns, *REGISTRY_KEY})
            .join(funds, list(REGISTRY_KEY))
            .select(*columns)
        )
    fund_labels = {
        "descrip_estado": decode(F.col("estado"), STATUS_LABELS),
        "descrip_cerrado": decode(F.col("cerrado"), CLOSED_LABELS),
    }
    line_labels = {
        "estado_real": status_on(F.col("fecha_corte"), F.col("fecha_hasta_trans")),
        "descrip_tip_pat": investor_type(F.col("tipo_participa")),
    }
    lines = build_typed_lines(warehouse, {*columns, *REGISTRY_KEY, "tipo_participa"})
    return (
        lines.join(funds.withColumns(fund_labels), list(REGISTRY_KEY))
        .withColumns(line_labels)
        .select(*columns)
    )


def read_report(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Read the warehouse in ``data_dir`` and build the fund report with the given columns."""
    return build_report(Warehouse.read(spark, data_dir), columns)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per filed line, before the registry join drops or duplicates rows.

    Duplicate facts are summed, even for codes. Institutions' own lines, unregistered funds and undated lines are kept.
    """
    return pivot_lines(Warehouse.read(spark, data_dir))


def fund_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the 31-column daily fund report, optionally limited to an inclusive range of cut-off dates."""
    return build_report(Warehouse.read(spark, data_dir).between(start, end))
