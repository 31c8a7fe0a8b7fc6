"""Warehouse load latency and late-arriving facts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import wall_clock_seconds_between
from cotejo.operators.business_days import BusinessCalendar
from cotejo.plans.calendars.schedule import (
    FULL_AUDIT_WEEKDAY,
    read_calendar,
    with_audit_date,
)
from cotejo.plans.warehouse.star import Warehouse

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size takes about 50 KB and has a rank error below 0.2%.
SKETCH_SIZE = 2048


def find_late_filings(warehouse: Warehouse, calendar: BusinessCalendar) -> DataFrame:
    """Find the cut-off dates and institutions with facts loaded after their audit date."""
    enriched = replace(
        warehouse,
        days=with_audit_date(warehouse.days, "audit_date", F.col("fecha"), calendar),
    )
    late_filings = (
        enriched.report_facts()
        .groupBy("fecha_corte", "ent_id", "audit_date")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_if(F.to_date("cargado_en") > F.col("audit_date")).alias(
                "late_count"
            ),
            F.max("cargado_en").alias("last_loaded"),
        )
        .where("late_count > 0")
    )
    return calendar.with_next_open(
        late_filings, "review_date", F.to_date("last_loaded"), FULL_AUDIT_WEEKDAY
    )


def estimate_load_delays(warehouse: Warehouse) -> DataFrame:
    """Estimate load delay quantiles with one KLL sketch per institution, merging the sketches for the overall row."""
    delays = warehouse.facts.join(
        warehouse.days.where("fecha IS NOT NULL"), "tie_id"
    ).select(
        "ent_id",
        wall_clock_seconds_between(F.col("fecha"), F.col("cargado_en")).alias("delay"),
    )
    sketches = delays.groupBy("ent_id").agg(
        F.count("*").alias("facts"),
        F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch"),
    )
    merged = F.kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    return sketches.rollup("ent_id").agg(
        F.sum("facts").alias("fact_count"),
        *[
            F.kll_sketch_get_quantile_bigint(merged, F.lit(rank)).alias(name)
            for name, rank in DELAY_QUANTILES.items()
        ],
    )


def late_warehouse_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filings that changed after their daily audit, with the first Friday audit that covers all their facts."""
    return find_late_filings(
        Warehouse.read(spark, data_dir), read_calendar(spark, data_dir)
    )


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the seconds from cut-off to load, per institution and overall (null ``ent_id``).

    Use these to check whether the audit schedule allows enough time for facts to load.
    """
    return estimate_load_delays(Warehouse.read(spark, data_dir))
