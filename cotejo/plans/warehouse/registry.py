"""Fund registry checks: unmatched keys, duplicate keys and institutions linked by shared funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.components import with_component
from cotejo.operators.frames import null_safe_join
from cotejo.plans.warehouse.report import (
    REGISTRY_KEY,
    build_typed_lines,
    get_registered_funds,
)
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import stage
from cotejo.schemas import INSTITUTION_KEY, OWN_LINE
from cotejo.sources.tables import read_table

# Pack an institution's type and code into one bigint that preserves their sort order.
_NODE_ID_EXPR = f"shiftleft(bigint(tipo_entidad), 32) | (codigo_entidad + {2**31})"


def _decode_node_id(node: str, type_alias: str, code_alias: str) -> list[str]:
    return [
        f"int(shiftright({node}, 32)) AS {type_alias}",
        f"int(pmod({node}, {2**32}) - {2**31}) AS {code_alias}",
    ]


def find_unregistered_keys(warehouse: Warehouse) -> DataFrame:
    """Find join keys that occur in lines but not in the registry, classified by their closest partial match."""
    registry = get_registered_funds(warehouse)
    unmatched = (
        build_typed_lines(warehouse, REGISTRY_KEY, keep_blank=True)
        .where(f"codigo_neg IS DISTINCT FROM {OWN_LINE}")
        .groupBy(*REGISTRY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min("fecha_corte").alias("fecha_minima"),
            F.max("fecha_corte").alias("fecha_maxima"),
        )
        .join(registry, list(REGISTRY_KEY), "left_anti")
    )
    partial_keys = {
        "other_subtype": [*INSTITUTION_KEY, "codigo_neg"],
        "other_entity": ["codigo_neg"],
    }
    for reason, columns in partial_keys.items():
        registered_keys = (
            registry.select(*columns).distinct().withColumn(reason, F.lit(reason))
        )
        unmatched = unmatched.join(registered_keys, columns, "left")
    incomplete = F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in REGISTRY_KEY)),
        "incomplete_key",
    )
    reason = F.coalesce(incomplete, *partial_keys, F.lit("unknown_fund"))
    return unmatched.select(
        *REGISTRY_KEY,
        reason.alias("reason"),
        "line_count",
        "fecha_minima",
        "fecha_maxima",
    )


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Find duplicate registry keys.

    Lines and registry rows are counted separately and the counts multiplied, which avoids a join fan-out.
    """
    registry = get_registered_funds(warehouse).dropna(subset=list(REGISTRY_KEY))
    duplicates = (
        registry.groupBy(*registry.columns)
        .count()
        .groupBy(*REGISTRY_KEY)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .where("copies > 1")
    )
    lines = build_typed_lines(warehouse, REGISTRY_KEY).where(
        f"codigo_neg <> {OWN_LINE}"
    )
    line_counts = lines.groupBy(*REGISTRY_KEY).agg(F.count("*").alias("lines"))
    return duplicates.join(line_counts, list(REGISTRY_KEY), "left").selectExpr(
        *INSTITUTION_KEY,
        "subtipo_patrimonio",
        "codigo_neg AS codigo_patrimonio",
        "copies",
        "variants",
        "coalesce(lines, 0) * copies AS report_rows",
        "coalesce(lines, 0) * (copies - 1) AS extra_rows",
    )


def group_by_shared_funds(registry: DataFrame) -> DataFrame:
    """Find the connected components of institutions that share funds.

    Each holder of a fund is linked to the holder with the smallest node id rather than to every other holder, so a
    fund with n holders needs only n edges.
    """
    listings = registry.dropna(subset=list(INSTITUTION_KEY)).selectExpr(
        f"{_NODE_ID_EXPR} AS node", "codigo_patrimonio AS fund"
    )
    holdings = listings.where(f"fund <> {OWN_LINE}")
    first_holders = holdings.groupBy("fund").agg(F.min("node").alias("first_holder"))
    edges = null_safe_join(holdings, first_holders, ["fund"]).select(
        "node", "first_holder"
    )
    # Count each fund only for its first holder, so that summing gives a group's distinct fund count.
    institutions = (
        listings.selectExpr("node", "0L AS funds")
        .union(first_holders.selectExpr("first_holder", "1L"))
        .groupBy("node")
        .agg(F.sum("funds").alias("funds"))
    )
    members = stage(with_component(institutions, edges), "members")
    groups = members.groupBy("component").agg(
        F.count("*").alias("group_size"), F.sum("funds").alias("group_funds")
    )
    return null_safe_join(members, groups, ["component"]).selectExpr(
        *_decode_node_id("node", *INSTITUTION_KEY),
        *_decode_node_id("component", "group_type", "group_code"),
        "group_size",
        "group_funds",
    )


def unregistered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds whose filed lines are dropped from the report because no registry row matches.

    ``reason`` is ``incomplete_key``, ``other_subtype``, ``other_entity`` or ``unknown_fund``.
    """
    return find_unregistered_keys(Warehouse.read(spark, data_dir))


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate registry keys and count the extra report rows they cause, which appear as false differences."""
    return find_duplicate_keys(Warehouse.read(spark, data_dir))


def entity_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions linked by shared fund codes, identifying each group by its smallest institution key.

    Counts are compared per fund regardless of the managing institution, so a group must be audited as a whole.
    """
    return group_by_shared_funds(read_table(spark, data_dir, "patrimonios_autonomos"))
