"""Derive a holiday table from yearly rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.functions.dates import easter_sunday


@dataclass(frozen=True)
class HolidayRules:
    """Holidays defined by a fixed (month, day), the Monday on or after a (month, day), or an offset from Easter Sunday."""

    fixed: tuple[tuple[int, int], ...] = ()
    moved_to_monday: tuple[tuple[int, int], ...] = ()
    from_easter: tuple[int, ...] = ()


# The statutory holidays of Colombia (Law 51 of 1983).
COLOMBIA = HolidayRules(
    fixed=((1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25)),
    moved_to_monday=((1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11)),
    from_easter=(-3, -2, 43, 64, 71),
)


def holidays_of(
    years: DataFrame, year_col: str, rules: HolidayRules = COLOMBIA
) -> DataFrame:
    """Return one row per holiday (``fecha``) in the given years, with the number of matching rules in ``rule_count``."""
    year = F.col(year_col)

    def make_date(month: int, day: int) -> Column:
        return F.make_date(year, F.lit(month), F.lit(day))

    dates = [
        *[make_date(*month_day) for month_day in rules.fixed],
        *[
            F.next_day(F.date_sub(make_date(*month_day), 1), "Mon")
            for month_day in rules.moved_to_monday
        ],
        *[F.date_add("easter", offset) for offset in rules.from_easter],
    ]
    easter_dates = (
        years.select(year_col)
        .where(year.isNotNull())
        .distinct()
        .withColumn("easter", easter_sunday(year))
    )
    return (
        easter_dates.select(year_col, F.explode(F.array(*dates)).alias("fecha"))
        .groupBy("fecha", year_col)
        .agg(F.count("*").cast("int").alias("rule_count"))
    )
