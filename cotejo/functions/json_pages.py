"""Parse response bodies that are expected to be a JSON array of flat records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of body"
_FRACTIONAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)


def page_size(body: Column) -> Column:
    """Return the record count, or null unless the entire body is a JSON array of objects.

    ``from_json`` accepts a single object as an array and ignores content after the first value. To reject both, the
    body is parsed as the first of two arrays, and the second holds a sentinel that must be parsed intact.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(f',[{{"{_END_SENTINEL}":"yes"}}]]'))
    parsed = F.from_json(
        wrapped, f"array<array<struct<`{_END_SENTINEL}`: string>>>", _STRICT_JSON
    )

    def size_if_valid(arrays: Column) -> Column:
        records = F.get(arrays, 0)
        sentinel = F.get(F.get(arrays, 1), 0)
        is_valid = (
            (F.array_size(arrays) == 2)
            & (sentinel[_END_SENTINEL] == "yes")
            & F.forall(records, F.isnotnull)
        )
        return F.when(is_valid, F.array_size(records))

    return F.transform(F.array(parsed), size_if_valid)[0]


def parse_page_records(body: Column, fields: Collection[str]) -> Column:
    """Parse a valid body into an array of maps from original field name to string value.

    Strings are decoded and other values keep their JSON text. Spark would parse ``12345678901.25`` as a double
    and render it as ``1.234567890125E10``, so fractional numbers in ``fields`` are quoted before parsing.
    """
    unquoted_fraction_pattern = (
        rf'("(?i:{"|".join(fields)})"\s*+:\s*+)({_FRACTIONAL_NUMBER_PATTERN})'
    )
    has_fraction = body.rlike(r'"\s*+:\s*+-?[0-9]++[.eE]')
    quoted_body = F.when(
        has_fraction, F.regexp_replace(body, unquoted_fraction_pattern, '$1"$2"')
    ).otherwise(body)
    return F.from_json(quoted_body, "array<map<string, string>>", _STRICT_JSON)


def explode_record_entries(record: Column) -> Column:
    """Generate one row with a record's lowercased keys (``names``) and values (``texts``) for :func:`field_text`."""
    names = F.reverse(F.transform(F.map_keys(record), F.lower)).alias("names")
    return F.inline(
        F.array(F.struct(names, F.reverse(F.map_values(record)).alias("texts")))
    )


def field_text(name: str) -> Column:
    """Look up a field's string value in the output of :func:`explode_record_entries`, or null if it is missing.

    If several keys match case-insensitively, the last one is used.
    """
    return F.expr(f"get(texts, int(array_position(names, '{name}')) - 1) AS `{name}`")


def page_field_types(body: Column) -> Column:
    """Return the fields of each record in a valid body as ``(name, kind)``, where kind is null, string or other.

    Every JSON string is first prefixed with a single quote so that ``"5"`` and ``5`` remain distinct after parsing.
    """
    tagged_body = F.regexp_replace(body, r'"((?:[^"\\]++|\\.)*+")', "\"'$1")
    records = F.from_json(tagged_body, "array<map<string, string>>", _STRICT_JSON)

    def classify_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("'"), "string")
            .otherwise("other")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"), json_type.alias("kind")
        )

    return F.transform(
        records, lambda record: F.transform(F.map_entries(record), classify_field)
    )
