"""Compare measures and names, since matching row counts do not guarantee matching data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.text import normalize_name
from cotejo.operators.reconcile import Side, pair_unique_rows, side_counts, union_sides
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.plans.warehouse.report import investor_type
from cotejo.schemas import (
    COUNT_KEY,
    IDENTITY_KEY,
    INSTITUTION_KEY,
    OWN_LINE,
    PUBLISHED_MEASURES,
)


def compare_measures(sides: ReconciliationSides) -> DataFrame:
    """Return one row per mismatched measure, for identities with exactly one row on each side."""
    paired_df = pair_unique_rows(*sides, IDENTITY_KEY, PUBLISHED_MEASURES)
    stack_args = ", ".join(
        f"'{name}', left_{name}, right_{name}" for name in PUBLISHED_MEASURES
    )
    unpivot_expr = f"stack({len(PUBLISHED_MEASURES)}, {stack_args}) AS (measure_name, left_value, right_value)"
    return (
        paired_df.selectExpr(*IDENTITY_KEY, unpivot_expr)
        .where("left_value IS DISTINCT FROM right_value")
        .withColumn("diferencia", F.col("left_value") - F.col("right_value"))
    )


def compare_names(sides: ReconciliationSides) -> DataFrame:
    """Find pairs of institution names that differ between the sides on the same day.

    Names are deduplicated per institution and day on each side before the join.
    """
    join_keys = ["fecha_corte", *INSTITUTION_KEY]
    left_df, right_df = (
        df.select(*join_keys, F.col("nombre_entidad").alias(f"{side}_name")).distinct()
        for side, df in sides._asdict().items()
    )
    mismatches_df = (
        left_df.join(right_df, join_keys)
        .where("left_name IS DISTINCT FROM right_name")
        .groupBy(*INSTITUTION_KEY, "left_name", "right_name")
        .agg(
            F.count("*").alias("day_count"),
            F.min("fecha_corte").alias("fecha_minima"),
            F.max("fecha_corte").alias("fecha_maxima"),
        )
    )
    mismatch_kind = (
        F.when(F.isnull("left_name") | F.isnull("right_name"), "absent")
        .when(
            normalize_name(F.col("left_name")) == normalize_name(F.col("right_name")),
            "cosmetic",
        )
        .otherwise("different")
    )
    return mismatches_df.select(
        *INSTITUTION_KEY,
        "left_name",
        "right_name",
        mismatch_kind.alias("kind"),
        "day_count",
        "fecha_minima",
        "fecha_maxima",
    )


def sum_fund_values(sides: ReconciliationSides) -> DataFrame:
    """Compute each side's row count and total fund value per cut-off date and investor type."""

    def sum_for_side(side: Side) -> Column:
        return F.expr(
            f"CAST(coalesce(sum(vlr_fondo) FILTER (WHERE side = '{side}'), 0) AS decimal(38,6))"
        )

    return (
        union_sides(*sides, ["fecha_corte", "tipo_participa", "vlr_fondo"])
        .groupBy(
            "fecha_corte",
            investor_type(F.col("tipo_participa")).alias("descrip_tip_pat"),
        )
        .agg(
            *side_counts("rows"),
            sum_for_side("left").alias("left_total"),
            sum_for_side("right").alias("right_total"),
        )
        .withColumn(
            "diferencia",
            (F.col("left_total") - F.col("right_total")).cast("decimal(38,6)"),
        )
    )


def measure_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List differences in unit value, fund value and investor count between matched rows, with zero tolerance."""
    return compare_measures(
        read_sides(spark, data_dir, [*IDENTITY_KEY, *PUBLISHED_MEASURES])
    )


def name_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List institution name mismatches, classified as ``cosmetic``, ``different`` or ``absent``."""
    return compare_names(
        read_sides(spark, data_dir, ["fecha_corte", *INSTITUTION_KEY, "nombre_entidad"])
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total fund value per cut-off date and investor type, excluding institutions' own lines."""
    left_df, right_df = read_sides(
        spark, data_dir, [*COUNT_KEY, "tipo_participa", "vlr_fondo"]
    )
    return sum_fund_values(
        ReconciliationSides(left_df, right_df.where(f"codigo_neg <> {OWN_LINE}"))
    )
