"""Business-day arithmetic on DataFrames.

Every date has an *ordinal*: the number of business days before it since 0001-01-01. Counting business days is
then a subtraction, and shifting a date is an addition. Weekends are handled by a formula. Holidays are handled by
a lookup table with one row per weekday from the first holiday to the last. That table cannot exceed the 2.6
million weekdays of the years 1 to 9999, whatever the data, so it is broadcast and the input is never shuffled.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.frames import create_literal_df

FRIDAY = 4

# 0001-01-01 is a Monday and 9999-12-31 a Friday.
_LAST_WEEKDAY = (date.max - date.min).days // 7 * 5 + FRIDAY


def _weekdays_before(day: Column) -> Column:
    return F.floor(F.datediff(day, date_literal(date.min)) / 7) * 5 + F.least(
        F.weekday(day), F.lit(5)
    )


def _weekday_at(index: Column) -> Column:
    days = (index + F.floor(index / 5) * 2).cast("int")
    return F.when(
        index.between(0, _LAST_WEEKDAY), F.date_add(date_literal(date.min), days)
    )


def _clip(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


class BusinessCalendar:
    """A Monday-to-Friday calendar that excludes the dates in a holiday table, which is read once.

    Duplicate holidays and holidays on weekends are ignored. In years that the table does not cover, only
    weekends are excluded. Each ``with_`` method adds one column, which is null if the input is null or the result
    falls outside the years 1 to 9999.
    """

    def __init__(self, holidays: DataFrame, date_col: str = "fecha"):
        self.spark = holidays.sparkSession
        weekday_holidays = holidays.where(
            f"weekday(`{date_col}`) <= {FRIDAY} AND year(`{date_col}`) BETWEEN 1 AND 9999"
        )
        self.holidays = sorted(
            day for (day,) in weekday_holidays.select(date_col).distinct().collect()
        )
        self._closed = [int(np.busday_count(date.min, day)) for day in self.holidays]
        self._first, self._last = (
            (self._closed[0] - 1, self._closed[-1] + 1) if self._closed else (0, 0)
        )

    def shift(self, day: date, offset: int) -> date:
        """Shift a single date, such as a run date, using the same rules as :meth:`with_shift`."""
        return np.busday_offset(
            day, offset, roll="forward", holidays=self.holidays
        ).item()

    def with_flag(self, df: DataFrame, output_col: str, day: Column) -> DataFrame:
        """Add a flag indicating whether ``day`` is a business day."""
        is_business_day = (F.weekday(day) <= FRIDAY) & ~F.col("_holiday")
        return self._look_up(df, output_col, _weekdays_before(day), is_business_day)

    def with_ordinal(self, df: DataFrame, output_col: str, day: Column) -> DataFrame:
        """Add the ordinal of ``day``. A non-business day has the same ordinal as the next business day."""
        weekday_index = _weekdays_before(day)
        return self._look_up(
            df, output_col, weekday_index, weekday_index - F.col("_holidays_before")
        )

    def with_day(self, df: DataFrame, output_col: str, ordinal: Column) -> DataFrame:
        """Add the business day that has the given ordinal."""
        clipped = _clip(ordinal, self._first, self._last - len(self._closed))
        joined = df.join(
            self._weekdays.where("NOT _holiday"),
            F.expr("_weekday - _holidays_before") == clipped,
            "left",
        )
        return joined.select(
            *df.columns,
            _weekday_at(ordinal + F.col("_holidays_before")).alias(output_col),
        )

    def with_shift(
        self, df: DataFrame, output_col: str, day: Column, offset: Column | int
    ) -> DataFrame:
        """Add the result of rolling ``day`` forward to a business day and shifting it by ``offset`` business days.

        In a week without holidays, Saturday plus 1 is Tuesday and Saturday minus 1 is Friday.
        """
        numbered = self.with_ordinal(df, "_ordinal", day)
        return self.with_day(numbered, output_col, F.col("_ordinal") + offset).drop(
            "_ordinal"
        )

    def with_count(
        self, df: DataFrame, output_col: str, start: Column, stop: Column
    ) -> DataFrame:
        """Add the business-day count from ``start`` (inclusive) to ``stop`` (exclusive); negative if reversed."""
        numbered = self.with_ordinal(
            self.with_ordinal(df, "_start", start), "_stop", stop
        )
        return numbered.select(
            *df.columns, F.expr("int(_stop - _start)").alias(output_col)
        )

    def with_next_open(
        self, df: DataFrame, output_col: str, day: Column, weekday: int
    ) -> DataFrame:
        """Add the first business day strictly after ``day`` that falls on ``weekday`` (Monday is 0)."""
        next_open = {}
        for holiday in reversed(self._closed):
            next_open[holiday] = next_open.get(holiday + 5, holiday + 5)
        lookup_rows = [
            {"_closed": holiday, "_reopens": open_day}
            for holiday, open_day in next_open.items()
        ]
        next_index = _weekdays_before(F.date_add(day, 1))
        candidate = next_index + F.pmod(weekday - next_index, F.lit(5))
        lookup = F.broadcast(
            create_literal_df(
                self.spark, lookup_rows, "_closed bigint, _reopens bigint"
            )
        )
        joined = df.join(lookup, F.col("_closed") == candidate, "left")
        return joined.select(
            *df.columns,
            _weekday_at(F.coalesce("_reopens", candidate)).alias(output_col),
        )

    @cached_property
    def _weekdays(self) -> DataFrame:
        """Prior holiday counts for each weekday from just before the first holiday to just after the last."""
        bounds = zip([self._first, *self._closed], [*self._closed, self._last + 1])
        intervals = [
            {"passed": holiday_count, "start": start, "stop": stop}
            for holiday_count, (start, stop) in enumerate(bounds)
        ]
        weekdays = (
            create_literal_df(
                self.spark, intervals, "passed int, start bigint, stop bigint"
            )
            .selectExpr("*", "explode(sequence(start, stop - 1)) AS _weekday")
            .selectExpr("*", "passed > 0 AND _weekday = start AS _holiday")
            .selectExpr(
                "_weekday", "_holiday", "passed - int(_holiday) AS _holidays_before"
            )
        )
        return F.broadcast(weekdays)

    def _look_up(
        self, df: DataFrame, output_col: str, weekday: Column, value: Column
    ) -> DataFrame:
        joined = df.join(
            self._weekdays,
            F.col("_weekday") == _clip(weekday, self._first, self._last),
            "left",
        )
        return joined.select(*df.columns, value.alias(output_col))
