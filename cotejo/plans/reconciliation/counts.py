"""Compare row counts per cut-off date and fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import format_day_first, date_code_key, days_spanned
from cotejo.functions.labels import count_comparison_label, decode
from cotejo.operators.reconcile import (
    Side,
    compare_counts,
    aggregate_findings_by_key,
    union_sides,
    sum_findings,
)
from cotejo.operators.series import streaks
from cotejo.plans.reconciliation.sides import read_sides
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import COUNT_KEY, IDENTITY_KEY, PUBLISHED_MEASURES
from cotejo.sources.delimited import write_delimited_if_nonempty

# Labels for the mismatch flag.
MISMATCH_LABELS = {0: "Sin Diferencia", 1: "Diferencia"}

COUNTS_SCHEMA = "fecha_corte date, codigo_neg bigint, left_count bigint, right_count bigint, diferencia bigint"


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' row counts and their difference per date and fund, matching ``COUNTS_SCHEMA``."""
    return compare_counts(*read_sides(spark, data_dir, COUNT_KEY), COUNT_KEY)


def label_counts(counts_df: DataFrame) -> DataFrame:
    """Add the lookup key, mismatch flag and verdict labels to the counts."""
    mismatch_flag = (F.col("diferencia") != 0).cast("int")
    return counts_df.select(
        *COUNT_KEY,
        date_code_key(F.col("fecha_corte"), F.col("codigo_neg")).alias("clave"),
        "left_count",
        "right_count",
        "diferencia",
        mismatch_flag.alias("mismatch"),
        decode(mismatch_flag, MISMATCH_LABELS).alias("validacion"),
        count_comparison_label("left_count", "right_count").alias("observacion"),
    )


def summarize_verdicts(counts_df: DataFrame) -> DataFrame:
    """Aggregate totals per verdict, treating a zero count as a missing side rather than a lower count."""
    nullable_counts_df = counts_df.selectExpr(
        "nullif(left_count, 0) AS left_count", "nullif(right_count, 0) AS right_count"
    )
    return nullable_counts_df.groupBy(
        count_comparison_label("left_count", "right_count").alias("observacion")
    ).agg(
        F.count("*").alias("key_count"),
        F.coalesce(F.sum("left_count"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum("right_count"), F.lit(0)).alias("right_rows"),
    )


def find_mismatch_streaks(counts_df: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which the same side has more rows for a fund."""
    larger_side = F.when(F.col("diferencia") > 0, "left").otherwise("right")
    mismatches_df = counts_df.where("diferencia <> 0").withColumn(
        "larger_side", larger_side
    )
    return streaks(
        mismatches_df,
        ["codigo_neg", "larger_side"],
        "fecha_corte",
        diferencia=F.sum("diferencia"),
    ).select(
        "codigo_neg",
        "fecha_inicio",
        "fecha_fin",
        days_spanned("fecha_inicio", "fecha_fin").alias("day_count"),
        "larger_side",
        "diferencia",
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse and portal row counts per cut-off date and fund, with a mismatch flag and verdict."""
    return label_counts(read_counts(spark, data_dir))


def count_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per verdict, distinguishing funds missing from a side from funds with fewer rows."""
    return summarize_verdicts(read_counts(spark, data_dir))


def surplus_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    larger_side: Side = "left",
) -> DataFrame:
    """List the dates and funds with more rows in the warehouse, writing any found to ``<output_dir>/surplus``.

    Pass ``larger_side="right"`` to list those with more rows in the portal instead.
    """
    predicate = {"left": "diferencia > 0", "right": "diferencia < 0"}[larger_side]
    surplus_df = stage(read_counts(spark, data_dir).where(predicate), "surplus")
    write_delimited_if_nonempty(
        surplus_df, f"{output_dir or new_staging_path(spark, 'findings')}/surplus"
    )
    return surplus_df.withColumn("fecha_corte", format_day_first(F.col("fecha_corte")))


def mismatch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each fund's daily count mismatches into runs of consecutive days that differ in the same direction."""
    return find_mismatch_streaks(read_counts(spark, data_dir))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' rows for every date and fund with a count mismatch, so analysts can drill down.

    Unlike the missing-row reports, this also shows mismatches caused by duplicates.
    """
    columns = [*IDENTITY_KEY, *PUBLISHED_MEASURES]
    mismatches_df = stage(
        read_counts(spark, data_dir).where("diferencia <> 0"), "mismatches"
    )
    combined_df = union_sides(*read_sides(spark, data_dir, columns), columns)
    return combined_df.join(mismatches_df, list(COUNT_KEY)).select(
        "side", *columns, "diferencia"
    )


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of audit totals over all source data, without writing any files."""
    identity_counts_df = compare_counts(
        *read_sides(spark, data_dir, IDENTITY_KEY), IDENTITY_KEY
    )
    return sum_findings(aggregate_findings_by_key(identity_counts_df, COUNT_KEY))
