"""Data quality checks for facts and lines that the report build would silently drop or distort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.pivot import pivot_counts
from cotejo.plans.warehouse.report import LINE_KEY
from cotejo.plans.warehouse.star import Warehouse
from cotejo.schemas import ATTRIBUTES


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Find foreign keys with no matching dimension row, in a single pass over the facts."""
    dimensions = {
        "insumos": (warehouse.cells, "inm_id"),
        "tiempo": (warehouse.days, "tie_id"),
        "entidades": (warehouse.institutions, "ent_id"),
    }
    facts = warehouse.facts
    for name, (table, key) in dimensions.items():
        facts = facts.join(table.selectExpr(key, f"true AS in_{name}"), key, "left")
    orphans = facts.where(" OR ".join(f"in_{name} IS NULL" for name in dimensions))
    missing_keys = [
        F.when(F.isnull(f"in_{name}"), F.col(key)).alias(name)
        for name, (_, key) in dimensions.items()
    ]
    return (
        orphans.unpivot(
            ["valor", "cargado_en"], missing_keys, "dimension", "missing_id"
        )
        .where("missing_id IS NOT NULL")
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.try_sum("valor").alias("valor_total"),
            F.min("cargado_en").alias("first_loaded"),
            F.max("cargado_en").alias("last_loaded"),
        )
    )


def find_defective_lines(warehouse: Warehouse) -> DataFrame:
    """Find lines that do not have exactly one value for each attribute."""
    counts = pivot_counts(
        warehouse.line_facts(), LINE_KEY, "nivel2", "valor", ATTRIBUTES
    )

    def build_codes_expr(count_condition: str) -> str:
        code_exprs = [
            f"if({name} {count_condition}, '{number}', NULL)"
            for name, number in ATTRIBUTES.items()
        ]
        return f"concat_ws(',', {', '.join(code_exprs)})"

    return counts.where(" OR ".join(f"{name} <> 1" for name in ATTRIBUTES)).selectExpr(
        *LINE_KEY,
        f"{build_codes_expr('= 0')} AS absent_codes",
        f"{build_codes_expr('> 1')} AS repeated_codes",
        f"{' + '.join(ATTRIBUTES)} AS fact_count",
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, per missing id, the facts that the star join drops because they have no matching dimension row."""
    return find_orphan_keys(Warehouse.read(spark, data_dir))


def defective_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines with missing attributes, which the pivot leaves null, or duplicate attributes, which it sums."""
    return find_defective_lines(Warehouse.read(spark, data_dir))
