"""Compare the sides by identity key, exposing differences that offset each other in aggregate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.hashing import row_hash
from cotejo.functions.labels import decode
from cotejo.operators.reconcile import (
    compare_counts,
    find_mismatched_identities,
    union_sides,
)
from cotejo.plans.portal.records import read_records
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.plans.warehouse.report import CLOSED, read_report
from cotejo.schemas import (
    COUNT_KEY,
    IDENTITY_KEY,
    INSTITUTION_KEY,
    PUBLISHED_MEASURES,
    REPORT_NAMES,
)

FUND_MONTH_KEY = ("codigo_neg", "anho", "mes")

# Scorecard grain for each grouping ID of the rollup over type, code and year.
_GRAINS = {0b000: "year", 0b001: "entity", 0b011: "type", 0b111: "all"}


def find_duplicates(sides: ReconciliationSides) -> DataFrame:
    """Find duplicate identities within each side, counting their rows and distinct sets of measure values."""
    combined_df = union_sides(*sides, [*IDENTITY_KEY, *PUBLISHED_MEASURES])
    return (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .groupBy("side", *IDENTITY_KEY)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .where("copies > 1")
    )


def score_agreement(sides: ReconciliationSides) -> DataFrame:
    """Count matched and unmatched identities per institution, year and fund, then roll up the counts."""
    fund_counts_df = (
        compare_counts(*sides, IDENTITY_KEY)
        .groupBy(*INSTITUTION_KEY, F.year("fecha_corte").alias("anho"), "codigo_neg")
        .agg(
            F.expr("count_if(left_count > 0 AND right_count > 0) AS both_sides"),
            F.expr("count_if(right_count = 0) AS only_left"),
            F.expr("count_if(left_count = 0) AS only_right"),
        )
    )
    unmatched_count = F.col("only_left") + F.col("only_right")
    scores_df = fund_counts_df.rollup(*INSTITUTION_KEY, "anho").agg(
        decode(F.grouping_id(), _GRAINS).alias("grain"),
        F.sum("both_sides").alias("matched"),
        F.sum("only_left").alias("left_only"),
        F.sum("only_right").alias("right_only"),
        F.count_distinct("codigo_neg").alias("fund_count"),
        F.count_distinct(F.when(unmatched_count > 0, F.col("codigo_neg"))).alias(
            "affected_funds"
        ),
        (F.sum("both_sides") / F.sum(F.col("both_sides") + unmatched_count)).alias(
            "match_rate"
        ),
    )
    return scores_df.select(
        "grain", *[name for name in scores_df.columns if name != "grain"]
    )


def compute_fingerprints(rows: DataFrame) -> DataFrame:
    """Compute the row count and ``digest`` per fund-month for one side, independently of the other.

    The digest covers the exact sums of two 64-bit hashes of every identity. Sums are order-independent and can be
    merged across tasks, and unlike XOR they do not cancel out pairs of duplicates.
    """
    hash_sums = [
        F.sum(row_hash(IDENTITY_KEY, seed).cast("decimal(20,0)")) for seed in (1, 2)
    ]
    return rows.groupBy(
        "codigo_neg",
        F.year("fecha_corte").alias("anho"),
        F.month("fecha_corte").alias("mes"),
    ).agg(
        F.count("*").alias("rows"),
        F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256).alias("digest"),
    )


def compare_fingerprints(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join two :func:`compute_fingerprints` results and flag whether their digests match."""
    left_df = left_df.toDF(*FUND_MONTH_KEY, "left_rows", "left_digest")
    right_df = right_df.toDF(*FUND_MONTH_KEY, "right_rows", "right_digest")
    return left_df.join(right_df, list(FUND_MONTH_KEY), "full").selectExpr(
        *FUND_MONTH_KEY,
        "coalesce(left_rows, 0) AS left_rows",
        "coalesce(right_rows, 0) AS right_rows",
        "left_digest",
        "right_digest",
        "left_digest <=> right_digest AS agrees",
    )


def find_filings_after_closure(report_df: DataFrame, portal_df: DataFrame) -> DataFrame:
    """Count post-closure report rows per fund and end date, and how many of their days are also in the portal."""
    filing_key = [*INSTITUTION_KEY, "codigo_neg", "fecha_corte"]
    daily_counts_df = (
        report_df.where(F.col("estado_real") == CLOSED)
        .groupBy(*filing_key, "fecha_hasta_trans")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("cerrado") == 0).alias("open_rows"),
        )
    )
    published_df = (
        portal_df.select(*filing_key).distinct().withColumn("published", F.lit(True))
    )
    return (
        daily_counts_df.join(published_df, filing_key, "left")
        .groupBy(*INSTITUTION_KEY, "codigo_neg", "fecha_hasta_trans")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("day_count"),
            F.min("fecha_corte").alias("fecha_minima"),
            F.max("fecha_corte").alias("fecha_maxima"),
            F.count("published").alias("published_days"),
            (F.sum("open_rows") > 0).alias("flagged_open"),
        )
    )


def identity_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identities with mismatched counts, flagged ``hidden`` if the standard audit would not report them."""
    return find_mismatched_identities(
        compare_counts(*read_sides(spark, data_dir, IDENTITY_KEY), IDENTITY_KEY),
        COUNT_KEY,
    )


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identities duplicated within a side. Duplicates affect counts but are never reported as missing rows."""
    return find_duplicates(
        read_sides(spark, data_dir, [*IDENTITY_KEY, *PUBLISHED_MEASURES])
    )


def entity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates per institution and year, with subtotals per institution and type, and a grand total."""
    return score_agreement(read_sides(spark, data_dir, IDENTITY_KEY))


def slice_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both sides' fund-month fingerprints, so that an audit only needs to scan the slices that differ."""
    return compare_fingerprints(
        *map(compute_fingerprints, read_sides(spark, data_dir, IDENTITY_KEY))
    )


def reports_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds that filed after their registry end date, and how many of those days were published."""
    report_df = read_report(
        spark,
        data_dir,
        [*COUNT_KEY, *INSTITUTION_KEY, "estado_real", "cerrado", "fecha_hasta_trans"],
    )
    portal_df = read_records(spark, data_dir, *INSTITUTION_KEY).withColumnsRenamed(
        REPORT_NAMES
    )
    return find_filings_after_closure(report_df, portal_df)
