"""Build a change feed that the publisher can apply to sync the portal with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join, union_by_name
from cotejo.plans.portal.records import VERSION_ORDER
from cotejo.plans.reconciliation.sides import build_portal_side
from cotejo.plans.warehouse.report import read_report
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import IDENTITY_KEY, OWN_LINE, PUBLISHED_MEASURES
from cotejo.sources.delimited import write_delimited
from cotejo.sources.tables import read_table


def propose_repairs(report_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Propose an ``insert``, ``update`` or ``delete`` per discrepancy, or ``review`` if report values conflict.

    Both sides are aggregated together to one row per identity. The portal records are scanned again only to find
    superseded versions to delete, so callers should stage ``records_df``.
    """
    measures = F.struct(*PUBLISHED_MEASURES)
    filed_df = report_df.select(*IDENTITY_KEY, measures.alias("filed"))
    published_df = records_df.select(
        *IDENTITY_KEY,
        F.struct(*VERSION_ORDER, measures.alias("figures")).alias("record"),
    )
    identities_df = (
        union_by_name([filed_df, published_df])
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.max("filed").alias("filed"),
            F.max("record").alias("latest"),
            (F.min("filed") != F.max("filed")).alias("contradictory"),
            (F.min("record.registro_id") != F.max("record.registro_id")).alias(
                "republished"
            ),
        )
    )
    action = (
        F.when(F.col("contradictory"), "review")
        .when(F.isnull("latest"), "insert")
        .when(F.isnull("filed"), "delete")
        .when(F.col("filed") != F.col("latest.figures"), "update")
    )
    actions_df = stage(
        identities_df.withColumn("action", action).where(
            "action IS NOT NULL OR republished"
        ),
        "repairs",
    )
    latest_repairs_df = actions_df.where("action IS NOT NULL").selectExpr(
        *IDENTITY_KEY,
        "if(action IN ('update', 'delete'), latest.registro_id, NULL) AS registro_id",
        "action AS repair_action",
        *[
            f"if(action IN ('insert', 'update'), filed.{name}, NULL) AS {name}"
            for name in PUBLISHED_MEASURES
        ],
    )
    republished_df = actions_df.where(
        "republished AND contradictory IS NOT TRUE"
    ).select(*IDENTITY_KEY, "latest")
    superseded_df = null_safe_join(
        records_df,
        republished_df,
        IDENTITY_KEY,
        also=F.expr("registro_id <> latest.registro_id"),
    )
    superseded_deletes_df = superseded_df.selectExpr(
        *IDENTITY_KEY, "registro_id", "'delete' AS repair_action"
    ).distinct()
    return union_by_name([latest_repairs_df, superseded_deletes_df])


def portal_repair_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the changes needed to sync the portal with the warehouse to ``<output_dir>/repairs``.

    The changes are not applied.
    """
    columns = [*IDENTITY_KEY, *PUBLISHED_MEASURES]
    records_df = build_portal_side(
        read_table(spark, data_dir, "registros_api"), [*columns, *VERSION_ORDER]
    )
    fund_records_df = stage(records_df.where(f"codigo_neg <> {OWN_LINE}"), "records")
    feed_df = stage(
        propose_repairs(read_report(spark, data_dir, columns), fund_records_df), "feed"
    )
    write_delimited(
        feed_df, f"{output_dir or new_staging_path(spark, 'findings')}/repairs"
    )
    return feed_df
