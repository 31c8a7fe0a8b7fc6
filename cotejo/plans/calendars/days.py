"""Calendar tables shared by audits and deadlines."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import (
    date_serial,
    format_day_first,
    format_compact_date,
    month_label,
)
from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.holidays import holidays_of
from cotejo.plans.calendars.schedule import read_dimension_dates, read_calendar


def get_statutory_holidays(dates_df: DataFrame) -> DataFrame:
    """Return the statutory holidays for each year in ``fecha`` and its adjacent years."""
    years_df = dates_df.selectExpr(
        "explode(sequence(year(fecha) - 1, year(fecha) + 1)) AS anho"
    )
    return holidays_of(years_df.where(F.col("anho").between(MINYEAR, MAXYEAR)), "anho")


def build_date_dimension(dates_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return each ``fecha`` with its business-day flag, ordinal from the earliest date, date parts and labels."""
    day = F.col("fecha")
    min_ordinal_df = calendar.with_ordinal(
        dates_df.agg(F.min(day).alias("fecha")), "ordinal", day
    ).select("ordinal")
    enriched_df = calendar.with_ordinal(
        calendar.with_flag(dates_df, "es_habil", day), "ordinal", day
    )
    return enriched_df.select(
        day,
        "es_habil",
        (F.col("ordinal") - min_ordinal_df.scalar())
        .cast("int")
        .alias("business_ordinal"),
        F.year(day).alias("anho"),
        F.month(day).alias("mes"),
        F.dayofmonth(day).alias("dia"),
        F.weekday(day).alias("dia_semana"),
        date_serial(day).alias("fecha_num"),
        format_day_first(day).alias("fecha_texto"),
        format_compact_date(day).alias("sello"),
        month_label(day).alias("mes_etiqueta"),
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based statutory holidays for each year in the time dimension and its adjacent years."""
    return get_statutory_holidays(read_dimension_dates(spark, data_dir))


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with its business-day flag and ordinal, date parts, serial number and folder labels."""
    return build_date_dimension(
        read_dimension_dates(spark, data_dir), read_calendar(spark, data_dir)
    )
