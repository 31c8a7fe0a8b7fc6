"""Due dates and compliance for the business-day deadlines given to institutions (``plazos``)."""

from __future__ import annotations

from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import days_spanned
from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.chains import trace_to_roots
from cotejo.operators.periods import split_ranges
from cotejo.plans.calendars.schedule import read_calendar, build_statutory_calendar
from cotejo.sources.tables import read_table

# A year has 260 to 262 weekdays and at most 18 statutory holidays.
_FEWEST_OPEN_DAYS, _MOST_OPEN_DAYS = 242, 262


def _valid_term_days(min_days: int = 0) -> Column:
    return F.when(F.col("dias") >= min_days, F.col("dias").cast("bigint"))


def with_due_date(terms_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Add ``vencimiento``: ``fecha`` rolled forward, plus ``dias`` business days; null if ``dias`` is negative."""
    return calendar.with_shift(
        terms_df, "vencimiento", F.col("fecha"), _valid_term_days()
    )


def build_calendar_for_terms(terms_df: DataFrame) -> BusinessCalendar:
    """Build a statutory calendar for all years the terms span, ignoring terms certain to end after the year 9999."""
    year = F.year("fecha")
    in_range_df = terms_df.where(
        _valid_term_days() <= (MAXYEAR + 1 - year) * _MOST_OPEN_DAYS
    )
    first_year, last_year = in_range_df.agg(
        F.min(year), F.max(year + F.floor(_valid_term_days() / _FEWEST_OPEN_DAYS) + 1)
    ).first()
    return build_statutory_calendar(
        terms_df.sparkSession, first_year or 0, last_year or 0
    )


def score_compliance(terms_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Count open, on-time and late terms per institution and due year. Delays are business days past the due date."""
    due_date = F.col("vencimiento")
    closed_date = F.col("fecha_cierre")
    due_dates_df = with_due_date(terms_df, calendar).where(due_date.isNotNull())
    overruns_df = calendar.with_count(
        due_dates_df, "overrun", F.date_add(due_date, 1), F.date_add(closed_date, 1)
    )
    delay = F.when(closed_date > due_date, F.col("overrun")).otherwise(0)
    return overruns_df.groupBy("ent_id", F.year(due_date).alias("anho")).agg(
        F.count("*").alias("term_count"),
        F.count_if(closed_date.isNull()).alias("open_count"),
        F.count_if(closed_date <= due_date).alias("on_time_count"),
        F.count_if(closed_date > due_date).alias("late_count"),
        F.sum(delay).alias("total_delay"),
        F.max(delay).alias("max_delay"),
    )


def resolve_extension_chains(
    terms_df: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Resolve the root, depth and due date of every term in its extension chain.

    In business-day ordinals, a due date is a cumulative sum: the root's start ordinal plus the days along the chain.
    """
    start_ordinal = F.when(F.isnull("plazo_previo_id"), F.col("ordinal")).otherwise(0)
    nodes_df = calendar.with_ordinal(terms_df, "ordinal", F.col("fecha")).select(
        F.col("plazo_id").alias("node"),
        F.col("plazo_previo_id").alias("parent"),
        (start_ordinal + _valid_term_days()).alias("weight"),
    )
    resolved_df = calendar.with_day(
        trace_to_roots(nodes_df), "vencimiento", F.col("total")
    ).selectExpr(
        "node AS plazo_id", "root AS root_id", "int(depth) AS depth", "vencimiento"
    )
    return terms_df.select("plazo_id").join(resolved_df, "plazo_id", "left")


def add_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's due date: its start date, rolled forward to a business day, plus its business days."""
    terms_df = read_table(spark, data_dir, "plazos").select("plazo_id", "fecha", "dias")
    return with_due_date(terms_df, read_calendar(spark, data_dir))


def statutory_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's due date using rule-based statutory holidays instead of the internal calendar."""
    terms_df = read_table(spark, data_dir, "plazos").select("plazo_id", "fecha", "dias")
    return with_due_date(terms_df, build_calendar_for_terms(terms_df))


def subtract_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract ``dias`` business days from each term's date. The result is null unless ``dias`` is at least 1."""
    terms_df = read_table(spark, data_dir, "plazos").select("plazo_id", "fecha", "dias")
    return read_calendar(spark, data_dir).with_shift(
        terms_df, "fecha_previa", F.col("fecha"), -_valid_term_days(1)
    )


def deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report met and missed deadlines and the delay in business days, per institution and year."""
    return score_compliance(
        read_table(spark, data_dir, "plazos"), read_calendar(spark, data_dir)
    )


def deadline_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute due dates along extension chains, where each extension starts from its parent term's due date.

    A term whose chain leads to a cycle or a missing parent has a null root, depth and due date.
    """
    return resolve_extension_chains(
        read_table(spark, data_dir, "plazos"), read_calendar(spark, data_dir)
    )


def year_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each term's range from start date to closing date by calendar year, as is done for long extractions."""
    periods_df = split_ranges(
        read_table(spark, data_dir, "plazos"), F.col("fecha"), F.col("fecha_cierre")
    )
    return periods_df.select(
        "plazo_id",
        F.year("fecha_inicio").alias("anho"),
        "fecha_inicio",
        "fecha_fin",
        days_spanned("fecha_inicio", "fecha_fin").alias("calendar_days"),
    )
