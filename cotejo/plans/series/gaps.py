"""Detect gaps in each fund's time series. A fund is expected to report on every calendar day while active."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal, days_spanned, timestamp_ntz_literal
from cotejo.operators import series
from cotejo.operators.business_days import BusinessCalendar
from cotejo.plans.calendars.schedule import read_calendar
from cotejo.plans.reconciliation.sides import ReconciliationSides, read_sides
from cotejo.plans.warehouse.report import read_report
from cotejo.runtime import new_staging_path
from cotejo.schemas import COUNT_KEY, SHARE_CLASS_KEY
from cotejo.sources.delimited import read_delimited, write_delimited

FUND = ("codigo_neg",)


def find_gaps(report_df: DataFrame, run_time: datetime) -> DataFrame:
    """Find each fund's missing days on which another fund reported, and add the run timestamp."""
    missing_days_df = series.find_missing_days(report_df, FUND, "fecha_corte")
    gaps_df = missing_days_df.join(
        series.find_observed_days(report_df, FUND, "fecha_corte"), "fecha", "left_semi"
    )
    return gaps_df.select(
        *missing_days_df.columns, timestamp_ntz_literal(run_time).alias("fecha_proceso")
    )


def find_calendar_gaps(
    sides: ReconciliationSides, calendar: BusinessCalendar
) -> DataFrame:
    """Find all missing days per fund in the warehouse, with the portal's row count for each."""
    observed_days_df = series.find_observed_days(
        sides.left, FUND, "fecha_corte"
    ).withColumn("observed", F.lit(True))
    portal_counts_df = sides.right.groupBy(
        *FUND, F.col("fecha_corte").alias("fecha")
    ).count()
    missing_days_df = series.find_missing_days(sides.left, FUND, "fecha_corte")
    enriched_df = missing_days_df.join(observed_days_df, "fecha", "left").join(
        portal_counts_df, [*FUND, "fecha"], "left"
    )
    return calendar.with_flag(enriched_df, "es_habil", F.col("fecha")).selectExpr(
        *FUND,
        "fecha",
        "observed IS TRUE AS observed",
        "es_habil",
        "coalesce(count, 0) AS right_count",
    )


def rank_gap_intervals(report_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Compute the length of each fund's gap intervals and rank them, longest first."""
    intervals_df = series.spells(report_df, FUND, "fecha_corte").select(
        *FUND,
        "fecha_inicio",
        "fecha_fin",
        days_spanned("fecha_inicio", "fecha_fin").alias("calendar_days"),
    )
    durations_df = calendar.with_count(
        intervals_df, "business_days", F.col("fecha_inicio"), F.date_add("fecha_fin", 1)
    )
    rank_window = Window.partitionBy(*FUND).orderBy(
        F.desc("calendar_days"), "fecha_inicio"
    )
    return durations_df.withColumn("spell_rank", F.row_number().over(rank_window))


def find_class_gaps(report_df: DataFrame) -> DataFrame:
    """Find the days on which a share class is missing although its fund filed."""
    class_days_df = series.distinct_series_days(
        report_df, SHARE_CLASS_KEY, "fecha_corte"
    )
    fund_days_df = class_days_df.groupBy(
        *FUND, F.col("fecha_corte").alias("fecha")
    ).agg(F.count("tipo_participa").alias("classes_present"))
    missing_days_df = series.find_missing_days(
        class_days_df.where("tipo_participa IS NOT NULL"),
        SHARE_CLASS_KEY,
        "fecha_corte",
    )
    return missing_days_df.join(fund_days_df, [*FUND, "fecha"]).select(
        *SHARE_CLASS_KEY, "fecha", "fecha_minima", "fecha_maxima", "classes_present"
    )


def find_stale_funds(report_df: DataFrame) -> DataFrame:
    """Find funds whose latest filing is before both their end date and the report's latest cut-off date."""
    end_date = F.coalesce("fecha_hasta_trans", date_literal(date.max)).alias("end_date")
    latest_filings_df = report_df.groupBy(*FUND).agg(
        F.max(F.struct("fecha_corte", end_date)).alias("last")
    )
    max_cutoff_date = latest_filings_df.agg(F.max("last.fecha_corte")).scalar()
    return (
        latest_filings_df.select(
            *FUND,
            F.col("last.fecha_corte").alias("fecha_maxima"),
            F.least("last.end_date", max_cutoff_date).alias("due_until"),
        )
        .withColumn("silent_days", F.datediff("due_until", "fecha_maxima"))
        .where("silent_days > 0")
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's first and last report dates and its observed, expected and missing day counts."""
    return series.compute_coverage(
        read_report(spark, data_dir, COUNT_KEY), FUND, "fecha_corte"
    )


def series_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 1, 12, 8),
) -> DataFrame:
    """Find the days missing from each fund's warehouse series and write them to ``<output_dir>/gaps``.

    Days on which no fund reported are treated as outages and excluded; ``calendar_gaps`` includes them.
    """
    gaps_df = find_gaps(read_report(spark, data_dir, COUNT_KEY), run_time)
    path = f"{output_dir or new_staging_path(spark, 'findings')}/gaps"
    write_delimited(gaps_df, path)
    return read_delimited(spark, path, gaps_df.schema)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fund's missing days, including days no fund reported, and whether the portal could backfill them."""
    return find_calendar_gaps(
        read_sides(spark, data_dir, COUNT_KEY), read_calendar(spark, data_dir)
    )


def gap_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fund's gap intervals with their length in calendar and business days, ranked longest first."""
    return rank_gap_intervals(
        read_report(spark, data_dir, COUNT_KEY), read_calendar(spark, data_dir)
    )


def share_class_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a fund filed but omitted a share class, which fund-level gap detection misses."""
    return find_class_gaps(
        read_report(spark, data_dir, ["fecha_corte", *SHARE_CLASS_KEY])
    )


def silent_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds that stopped filing while the registry still expected reports, leaving a trailing gap."""
    return find_stale_funds(
        read_report(spark, data_dir, [*COUNT_KEY, "fecha_hasta_trans"])
    )
