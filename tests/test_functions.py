"""Tests for column expressions using hand-picked values. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from cotejo.functions import dates
from cotejo.functions.hashing import row_hash, uniform_draw
from cotejo.functions.json_pages import (
    field_text,
    page_field_types,
    parse_page_records,
    page_size,
    explode_record_entries,
)
from cotejo.functions.labels import count_comparison_label, decode
from cotejo.functions.parsing import try_cast_exact_integer, parse_as
from cotejo.functions.text import normalize_name
from cotejo.plans.warehouse.report import STATUS_LABELS, investor_type, status_on
from tests.support import override_settings, create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in ``cases`` to its expected value."""

    def assert_cases(column_fn, input_type, cases):
        df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_date_parsing_accepts_only_valid_iso_or_day_first_dates(check):
    valid = [
        "2024-01-05",
        " 2024-01-05T00:00:00.000 ",
        "2024-01-05T\nx",
        "5/1/2024",
        "05/01/2024",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-1-5",
        "2024-01-05 00:00",
        "2024-01-05\n",
        "2023-02-29",
        "1/13/2024",
        "5/1/24",
    ]
    cases = {
        **dict.fromkeys(valid, date(2024, 1, 5)),
        **dict.fromkeys([*invalid, "0000-01-01"]),
    }
    check(
        lambda text: parse_as(text, "date"),
        "string",
        {**cases, "1/1/0001": date.min, "9999-12-31": date.max},
    )


def test_integer_parsing_accepts_only_unsigned_whole_numbers_in_range(check):
    invalid = [
        None,
        "",
        "-5",
        "+5",
        "5.",
        "5.5",
        "5.01",
        "1e3",
        "\t5",
        "5\n",
        "٥",
        "2147483648",
    ]
    cases = {
        **dict.fromkeys(["5", "005", " 5 ", "5.0", "5.000", "0" * 50 + "5"], 5),
        **dict.fromkeys(invalid),
    }
    check(
        lambda text: parse_as(text, "int"), "string", {**cases, "2147483647": 2**31 - 1}
    )


def test_decimals_are_rounded_half_up_once(check):
    cases = {
        "-12.5 ": Decimal("-12.5"),
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.0000004" + "9" * 50: Decimal(0),
        "9" * 22 + ".999999": Decimal("9" * 22 + ".999999"),
        **dict.fromkeys(["9" * 22 + ".9999995", ".5", "5.", "$ 12,5", "1e3", "NaN"]),
    }
    check(lambda text: parse_as(text, "decimal(28,6)"), "string", cases)


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse_as(F.lit("x"), "boolean")


def test_exact_integer_cast_returns_null_on_truncation_or_overflow(check):
    cases = {
        Decimal(-7): -7,
        Decimal("7.000001"): None,
        Decimal(2**31): None,
        Decimal(2**64 + 7): None,
        None: None,
    }
    check(lambda number: try_cast_exact_integer(number, "int"), "decimal(28,6)", cases)


def test_date_labels(check):
    day = date(2024, 1, 1)
    check(
        dates.date_serial,
        "date",
        {date(1900, 1, 1): 2, date(2016, 1, 1): 42370, day: 45292, None: None},
    )
    check(
        lambda value: dates.date_code_key(value, F.lit(77)),
        "date",
        {day: "4529277", None: None},
    )
    check(
        dates.month_label,
        "date",
        {day: "01_Enero", date(2023, 12, 31): "12_Diciembre", None: None},
    )
    check(dates.format_day_first, "date", {date(2024, 3, 2): "02/03/2024"})
    check(dates.format_compact_date, "date", {date(2024, 3, 2): "20240302"})


def test_easter_matches_dateutil(check):
    check(
        dates.easter_sunday, "int", {year: easter(year) for year in range(1583, 4100)}
    )


def test_wall_clock_seconds_ignore_daylight_saving(spark, check):
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        cases = {
            datetime(2024, 3, 10, 2, 30): 9000,
            datetime(2024, 3, 11): 86400,
            datetime(2024, 3, 9, 23, 59): -60,
        }
        check(
            lambda timestamp: dates.wall_clock_seconds_between(
                dates.date_literal(date(2024, 3, 10)), timestamp
            ),
            "timestamp_ntz",
            cases,
        )


def test_report_labels(check):
    check(
        lambda code: decode(code, STATUS_LABELS),
        "int",
        {2: "Liquidación", 4: None, None: None},
    )
    investor_type_cases = {
        **dict.fromkeys([None, 99, 900], "NA"),
        **dict.fromkeys([100, 399, 500, 599], "Clientes inversionistas"),
        **dict.fromkeys([400, 499], "Inversionistas institucionales y/o profesionales"),
        **dict.fromkeys([600, 699], "Cuentas omnibus"),
        **dict.fromkeys([700, 799], "Otros inversionistas"),
        **dict.fromkeys([800, 899], "Otros tipos de participaciones"),
    }
    check(investor_type, "int", investor_type_cases)
    status_cases = {
        date(2024, 1, 4): "Cerrado",
        date(2024, 1, 5): "Activo",
        None: "Activo",
    }
    check(
        lambda end_date: status_on(dates.date_literal(date(2024, 1, 5)), end_date),
        "date",
        status_cases,
    )


def test_count_comparison_labels(spark):
    expected_labels = {
        (None, 1): "Validar a",
        (1, None): "Validar b",
        (2, 2): "sin Diferencia",
        (3, 2): "El campo a tiene mas registros que el b",
        (2, 3): "El campo b tiene mas registros que el a",
        (None, None): "evaluar",
    }
    rows = (
        create_df(spark, "a bigint, b bigint", expected_labels)
        .select("a", "b", count_comparison_label("a", "b"))
        .collect()
    )
    assert {(a, b): label for a, b, label in rows} == expected_labels


def test_normalize_name_lowercases_and_strips_accents_and_spaces(check):
    check(
        normalize_name,
        "string",
        {"Ñandú  S.A. ": "nandus.a.", "Ñandú": "nandu", "Øre\t": "øre\t", None: None},
    )


def test_hashes_distinguish_null_positions_and_draws_are_uniform(spark):
    df = create_df(
        spark,
        "a int, b int",
        [(None, 5), (5, None), (5, 5), (None, None), (5, 0), (5, 1)],
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 6
    draws_df = spark.range(20_000).select(uniform_draw(["id"], seed=1).alias("draw"))
    low, mean, high = draws_df.agg(F.min("draw"), F.avg("draw"), F.max("draw")).first()
    assert 0 <= low and high < 1 and mean == pytest.approx(0.5, abs=0.01)


def test_page_size_requires_a_valid_json_array_of_objects(check):
    non_page_json = ["null", "{}", "[1]", "[null]", "[[]]", "[{},2]"]
    invalid = [
        *non_page_json,
        None,
        "",
        "[]]",
        "[],[]",
        "[{}] x",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    check(
        page_size,
        "string",
        {" []\n": 0, '[{},{"a":[{"b":1,"b":2}]}]': 2, **dict.fromkeys(invalid)},
    )


def test_field_lookup_is_case_insensitive_and_preserves_text(spark):
    body = r"""[{"A": "x", "a": " y\n", "b": 12345678901.250, "c": 1},
                {"a": null, "B": [1, true]}, {"b": "\"b\":1.50"}]"""
    records_df = create_df(spark, "body string", [(body,)]).select(
        F.explode(parse_page_records(F.col("body"), ["a", "b"]))
    )
    fields = (
        records_df.select(explode_record_entries(F.col("col")))
        .select(field_text("a"), field_text("b"))
        .collect()
    )
    assert fields == [
        (" y\n", "12345678901.250"),
        (None, "[1,true]"),
        (None, '"b":1.50'),
    ]


def test_field_types_distinguish_strings_from_numbers(check):
    fields = [
        ("a", "string"),
        ("A", "other"),
        ("b", "null"),
        ('"', "string"),
        ("c", "other"),
    ]
    check(
        page_field_types,
        "string",
        {'[{"a":"5","A":5,"b":null,"\\"":"","c":{"d":"e"}},{}]': [fields, []]},
    )
