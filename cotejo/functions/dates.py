"""Date arithmetic and formatting for audit files. All functions are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd/MM/yyyy"

# Epoch for spreadsheet serial dates.
SERIAL_DATE_EPOCH = date(1899, 12, 30)

# Spanish month names used in output directory names.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
MONTH_LABELS = tuple(
    f"{number:02d}_{name}" for number, name in enumerate(MONTH_NAMES, start=1)
)


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def wall_clock_seconds_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock seconds from ``start`` (date or local timestamp) to ``end`` (local timestamp)."""
    return (end - start.cast("timestamp_ntz")).cast("bigint")


def date_serial(day: Column) -> Column:
    """Convert a date to its spreadsheet serial number, e.g. 2024-01-01 to 45292."""
    return F.datediff(day, date_literal(SERIAL_DATE_EPOCH))


def date_code_key(day: Column, code: Column) -> Column:
    """Concatenate the serial date and a code into the key that users look up findings by."""
    return F.concat(date_serial(day).cast("string"), code.cast("string"))


def format_day_first(day: Column) -> Column:
    """Format a date as ``31/01/2024``."""
    return F.date_format(day, DAY_FIRST_FORMAT)


def format_compact_date(day: Column) -> Column:
    """Format a date as ``20240131``."""
    return F.date_format(day, "yyyyMMdd")


def month_label(day: Column) -> Column:
    """Format a date's month as ``01_Enero``."""
    return F.get(F.lit(list(MONTH_LABELS)), F.month(day) - 1)


def days_spanned(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive. Reversed or null bounds produce no rows."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, using Gauss's lunar formula."""
    metonic_year = year % 19
    century = F.floor(year / 100)
    moon_offset = (
        19 * metonic_year
        + 15
        + century
        - F.floor(century / 4)
        - F.floor((8 * century + 13) / 25)
    ) % 30
    days_after_equinox = moon_offset - F.floor((metonic_year + 11 * moon_offset) / 319)
    return F.next_day(
        F.date_add(
            F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
        ),
        "Sun",
    )
