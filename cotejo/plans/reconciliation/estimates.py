"""Low-cost approximate comparisons for datasets that are too large to join or too costly to colocate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.hashing import row_hash, uniform_draw
from cotejo.operators.bloom import BloomTable
from cotejo.operators.reconcile import compare_counts, is_side, union_sides
from cotejo.plans.portal.records import read_records
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.plans.warehouse.report import read_report
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import COUNT_KEY, IDENTITY_KEY, PORTAL_IDENTITY_KEY

# HyperLogLog sketches have 2**14 registers: at most 16 KB each, for a standard error of 0.8%.
SKETCH_BITS = 14


def build_monthly_sketches(sides: ReconciliationSides) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of the identities for each side and month."""
    return (
        union_sides(*sides, IDENTITY_KEY)
        .groupBy(
            "side",
            F.year("fecha_corte").alias("anho"),
            F.month("fecha_corte").alias("mes"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(row_hash(IDENTITY_KEY), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_overlap(sketches_df: DataFrame) -> DataFrame:
    """Merge the monthly sketches into estimates per year and overall (null ``anho``)."""

    def estimate_distinct(condition: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(condition, F.col("sketch")), True)
        )

    sides = ("left", "right")
    return sketches_df.rollup("anho").agg(
        *[
            F.sum(F.when(is_side(side), F.col("rows")).otherwise(0)).alias(
                f"{side}_rows"
            )
            for side in sides
        ],
        *[estimate_distinct(is_side(side)).alias(f"{side}_distinct") for side in sides],
        estimate_distinct(F.lit(True)).alias("union_distinct"),
    )


def write_identity_bloom_filter(report_df: DataFrame, path: str) -> None:
    """Write a Bloom filter of the report's identities (about two bytes each), sized by an approximate count."""
    hashes_df = stage(
        report_df.select(row_hash(IDENTITY_KEY).alias("identity")), "hashes"
    )
    approx_count = hashes_df.agg(F.approx_count_distinct("identity")).first()[0]
    BloomTable.build(
        hashes_df, "identity", capacity=approx_count + approx_count // 8
    ).save(path)


def find_missing_by_bloom_filter(records_df: DataFrame, path: str) -> DataFrame:
    """Count the parsed portal records for each identity that is definitely not in the stored Bloom filter."""
    hashed_df = records_df.select(
        *PORTAL_IDENTITY_KEY, row_hash(PORTAL_IDENTITY_KEY).alias("identity")
    )
    missing_df = BloomTable.load(records_df.sparkSession, path).certainly_absent(
        hashed_df, "identity"
    )
    return missing_df.groupBy(*PORTAL_IDENTITY_KEY).agg(
        F.count("*").alias("right_count")
    )


def reconcile_sample(sides: ReconciliationSides, rate: float, seed: int) -> DataFrame:
    """Compare exact counts for a sample of dates and funds. Each side is filtered separately, before the shuffle."""
    in_sample = uniform_draw(COUNT_KEY, seed) < rate
    return compare_counts(
        sides.left.where(in_sample), sides.right.where(in_sample), COUNT_KEY
    )


def approx_side_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct identities in each side and in their union, using stored monthly sketches."""
    sketches_df = build_monthly_sketches(read_sides(spark, data_dir, IDENTITY_KEY))
    path = f"{output_dir or new_staging_path(spark, 'overlap')}/monthly_sketches"
    sketches_df.write.parquet(path)
    return estimate_overlap(spark.read.schema(sketches_df.schema).parquet(path))


def approx_missing_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find portal identities missing from the warehouse, using only a stored Bloom filter of the warehouse.

    Every identity returned is missing, but about one in 500 missing identities goes undetected.
    """
    path = f"{output_dir or new_staging_path(spark, 'screen')}/warehouse_identities"
    write_identity_bloom_filter(read_report(spark, data_dir, IDENTITY_KEY), path)
    return find_missing_by_bloom_filter(
        read_records(spark, data_dir, *PORTAL_IDENTITY_KEY), path
    )


def sampled_audit(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Spot-check the full history by reconciling the same deterministic sample of dates and funds on both sides."""
    return reconcile_sample(read_sides(spark, data_dir, COUNT_KEY), rate, seed)
