"""Strict parsers for string columns. Invalid values become null instead of raising.

Spark's casts are too permissive (``1e3``, ``+5``, ``2024``), so each value is validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T|\z)"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_INTEGER_PATTERN = r"\A[0-9]++(?:\.0++)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_date(text: Column) -> Column:
    """Parse ``2024-01-05`` (optionally followed by ``T`` and any suffix) or ``5/1/2024``. Invalid dates become null."""
    text = F.trim(text)
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10))
        .when(
            text.rlike(_DAY_FIRST_DATE_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an unsigned integer such as ``5``, ``005`` or ``5.0`` as ``data_type``."""
    text = F.trim(text)
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1)
    ).try_cast(data_type)


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a plain decimal such as ``-12.5``, rounding half up to the scale of ``data_type``."""
    text = F.trim(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``date``, ``int``, ``bigint`` or ``decimal(p,s)``; ``string`` returns it unchanged."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    raise ValueError(f"No strict reader for type {data_type!r}.")


def try_cast_exact_integer(value: Column, data_type: str) -> Column:
    """Cast a decimal to the integer type ``data_type``, returning null if it has a fractional part or overflows."""
    int_value = value.try_cast(data_type)
    return F.when(int_value == value, int_value)
