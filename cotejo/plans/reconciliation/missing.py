"""Find, classify and backfill rows that exist on only one side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join, latest_per_key, union_by_name
from cotejo.operators.reconcile import (
    Side,
    compare_counts,
    find_mismatched_identities,
    is_side,
    find_unmatched_rows,
    side_counts,
    union_sides,
)
from cotejo.plans.portal.records import VERSION_ORDER, read_records, with_lookup_columns
from cotejo.plans.reconciliation.sides import (
    PORTAL_NAMES,
    ReconciliationSides,
    build_portal_side,
    read_sides,
)
from cotejo.plans.warehouse.report import (
    REGISTRY_KEY,
    build_report,
    build_typed_lines,
    read_report,
    get_registered_funds,
)
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import stage
from cotejo.schemas import (
    COUNT_KEY,
    IDENTITY_KEY,
    INSTITUTION_KEY,
    OWN_LINE,
    REPORT_NAMES,
)
from cotejo.sources.tables import read_table

# Missing-row causes in priority order. A cause applies if no report row matches on its join keys.
_JOIN_KEYS_BY_CAUSE = {
    "day_absent": ("fecha_corte",),
    "fund_day_absent": COUNT_KEY,
    "class_absent": (*COUNT_KEY, "tipo_participa"),
}


def stage_differences(sides: ReconciliationSides) -> DataFrame:
    """Stage the mismatched identities. If the result is small, full rows can be looked up without a shuffle."""
    return stage(
        find_mismatched_identities(compare_counts(*sides, IDENTITY_KEY), COUNT_KEY),
        "differences",
    )


def get_affected_filings(differences_df: DataFrame) -> DataFrame:
    """Return the dates and institutions :func:`find_missing_from_portal` needs in full, usually a small subset."""
    return differences_df.where("kind = 'left_only' AND NOT hidden").select(
        "fecha_corte", *INSTITUTION_KEY
    )


def find_missing_from_portal(
    report_df: DataFrame, differences_df: DataFrame
) -> DataFrame:
    """Find report rows missing from the portal, for dates and funds where the warehouse has more rows."""
    return with_lookup_columns(
        find_unmatched_rows("left", report_df, differences_df, IDENTITY_KEY),
        "codigo_neg",
    )


def find_missing_from_warehouse(
    records_df: DataFrame, differences_df: DataFrame
) -> DataFrame:
    """Find parsed portal records missing from the warehouse, for dates and funds where the portal has more rows."""
    missing_df = find_unmatched_rows(
        "right",
        records_df.withColumnsRenamed(REPORT_NAMES),
        differences_df,
        IDENTITY_KEY,
    )
    return with_lookup_columns(
        missing_df.withColumnsRenamed(PORTAL_NAMES), "codigo_negocio"
    )


def classify_missing_identities(
    warehouse: Warehouse, portal_df: DataFrame
) -> DataFrame:
    """Assign a ``cause`` to every portal identity missing from the report, scanning each side once."""
    registered_df = (
        get_registered_funds(warehouse)
        .where(f"codigo_neg <> {OWN_LINE}")
        .select(*REGISTRY_KEY)
        .distinct()
    )
    lines_df = build_typed_lines(warehouse, {*IDENTITY_KEY, *REGISTRY_KEY}).join(
        registered_df.withColumn("reported", F.lit(True)), list(REGISTRY_KEY), "left"
    )
    combined_df = union_sides(
        lines_df,
        portal_df.withColumn("reported", F.lit(False)),
        [*IDENTITY_KEY, "reported"],
    )
    counts_df = stage(
        combined_df.groupBy(*IDENTITY_KEY).agg(
            *side_counts(), (F.count_if("reported") > 0).alias("reported")
        ),
        "identities",
    )
    missing_df = counts_df.where("right_count > 0 AND NOT reported")
    cause_exprs = []
    for cause, join_keys in _JOIN_KEYS_BY_CAUSE.items():
        reported_keys_df = (
            counts_df.where("reported")
            .select(*join_keys)
            .distinct()
            .withColumn(f"not_{cause}", F.lit(True))
        )
        missing_df = null_safe_join(missing_df, reported_keys_df, join_keys, "left")
        cause_exprs.append(F.when(F.isnull(f"not_{cause}"), cause))
    exclusion_cause = F.when(F.col("codigo_neg") == OWN_LINE, "excluded_fund").when(
        F.col("left_count") > 0, "unregistered"
    )
    return missing_df.select(
        *IDENTITY_KEY,
        "right_count",
        F.coalesce(exclusion_cause, *cause_exprs, F.lit("other_entity")).alias("cause"),
    )


def find_miscoded_pairs(sides: ReconciliationSides) -> DataFrame:
    """Pair unmatched identities from opposite sides with the same fund and fund value, at most one day apart.

    Rows are deduplicated first and the date is an equi-join key, so the join produces no pairs to discard.
    """
    values_df = stage(
        union_sides(*sides, [*IDENTITY_KEY, "vlr_fondo"]).distinct(), "values"
    )

    def get_unmatched(side: Side) -> DataFrame:
        side_df = values_df.where(is_side(side))
        other_keys_df = values_df.where(~is_side(side)).select(*IDENTITY_KEY)
        return null_safe_join(
            side_df, other_keys_df, IDENTITY_KEY, "left_anti"
        ).selectExpr(
            "codigo_neg",
            "vlr_fondo",
            f"fecha_corte AS {side}_date",
            f"tipo_entidad AS {side}_type",
            f"codigo_entidad AS {side}_code",
            f"tipo_participa AS {side}_class",
        )

    left_df = get_unmatched("left")
    right_df = get_unmatched("right")
    candidates_df = left_df.selectExpr(
        "*", "explode(sequence(left_date - 1, left_date + 1)) AS right_date"
    )
    return candidates_df.join(
        right_df, ["codigo_neg", "vlr_fondo", "right_date"]
    ).select(*left_df.columns, *right_df.columns[2:])


def consolidate_report(
    report_df: DataFrame, records_df: DataFrame, differences_df: DataFrame
) -> DataFrame:
    """Union the report with the latest record of each portal-only identity."""
    fund_records_df = records_df.withColumnsRenamed(REPORT_NAMES).where(
        f"codigo_neg <> {OWN_LINE}"
    )
    portal_only_df = find_unmatched_rows(
        "right", fund_records_df, differences_df, IDENTITY_KEY, include_hidden=True
    )
    latest_df = latest_per_key(portal_only_df, IDENTITY_KEY, VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    combined_df = union_by_name(
        [
            report_df.withColumn("side", F.lit("left")),
            latest_df.withColumn("side", F.lit("right")),
        ]
    )
    return combined_df.select(
        *[name for name in combined_df.columns if name != "side"], "side"
    )


def missing_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full portal rows missing from the warehouse, for dates and funds where the portal has more rows."""
    differences_df = stage_differences(read_sides(spark, data_dir, IDENTITY_KEY))
    return find_missing_from_warehouse(read_records(spark, data_dir), differences_df)


def missing_in_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full report rows missing from the portal, for dates and funds where the warehouse has more rows."""
    differences_df = stage_differences(read_sides(spark, data_dir, IDENTITY_KEY))
    report_df = build_report(
        Warehouse.read(spark, data_dir).of_filings(get_affected_filings(differences_df))
    )
    return find_missing_from_portal(report_df, differences_df)


def missing_row_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the portal identities missing from the report by cause.

    An identity may be an institution's own line (``excluded_fund``), be dropped by the registry join
    (``unregistered``), be filed by another institution (``other_entity``), or have no data loaded for its day,
    fund-day or share class.
    """
    portal_df = build_portal_side(
        read_table(spark, data_dir, "registros_api"), IDENTITY_KEY
    )
    return classify_missing_identities(Warehouse.read(spark, data_dir), portal_df)


def miscoded_row_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched rows that are likely the same record published with the wrong date, institution or class."""
    return find_miscoded_pairs(
        read_sides(spark, data_dir, [*IDENTITY_KEY, "vlr_fondo"])
    )


def consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single history by backfilling the warehouse report with rows found only in the portal."""
    differences_df = stage_differences(read_sides(spark, data_dir, IDENTITY_KEY))
    return consolidate_report(
        read_report(spark, data_dir), read_records(spark, data_dir), differences_df
    )
