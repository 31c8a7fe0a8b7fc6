"""Test business calendar operators against NumPy, plain Python loops and hand-computed examples."""

from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.holidays import holidays_of
from cotejo.plans.calendars import statutory_due_dates
from cotejo.plans.calendars.schedule import (
    FULL,
    AuditScope,
    plan_audits,
    get_audit_scope,
)
from tests.support import (
    assert_matches_definition,
    to_multiset,
    create_df,
    write_tables,
)

DAYS = [date(2023, 11, 20) + timedelta(offset) for offset in range(110)]
OFFSETS = [-300, -11, -2, -1, 0, 1, 2, 5, 300]
HOLIDAY_SETS = {
    "none": [],
    "weekend only": [date(2024, 1, 6)],
    "one": [date(2024, 1, 5)],
    "runs and repeats": [
        *DAYS[28:47],
        *DAYS[30:33],
        date(2024, 1, 12),
        date(2024, 2, 2),
        date(2024, 2, 5),
    ],
    "centuries apart": [date(1700, 1, 1), date(2024, 1, 8), date(2400, 1, 3)],
}


def make_calendar(spark, holidays):
    return BusinessCalendar(
        create_df(spark, "fecha date", [(day,) for day in [*holidays, None]])
    )


@pytest.fixture(scope="module")
def statutory(spark):
    return BusinessCalendar(
        holidays_of(create_df(spark, "year int", [(2023,), (2024,)]), "year")
    )


@pytest.mark.parametrize("holidays", HOLIDAY_SETS.values(), ids=HOLIDAY_SETS)
def test_business_day_arithmetic_matches_numpy(spark, holidays):
    calendar = make_calendar(spark, holidays)
    day = F.col("day")
    offset = F.col("offset")
    df = create_df(spark, "day date, offset int", product(DAYS, OFFSETS))
    df = calendar.with_flag(df, "open", day)
    df = calendar.with_shift(df, "shifted", day, offset)
    df = calendar.with_count(df, "counted", day, F.date_add(day, F.abs(offset)))
    df = calendar.with_next_open(df, "friday", day, weekday=4)
    assert to_multiset(df) == to_multiset(
        (
            day,
            offset,
            bool(np.is_busday(day, holidays=holidays)),
            np.busday_offset(day, offset, roll="forward", holidays=holidays).item(),
            int(np.busday_count(day, day + timedelta(abs(offset)), holidays=holidays)),
            np.busday_offset(
                day + timedelta(1), 0, roll="forward", weekmask="Fri", holidays=holidays
            ).item(),
        )
        for day, offset in product(DAYS, OFFSETS)
    )


def test_shift_returns_null_for_null_inputs_and_out_of_range_dates(spark):
    cases = [
        (None, 1, None),
        (DAYS[0], None, None),
        (date.max, 0, date.max),
        (date.max, 1, None),
        (date(1, 1, 2), -1, date.min),
        (date(1, 1, 2), -2, None),
        (DAYS[0], 2**31 - 1, None),
        (DAYS[0], -(2**31), None),
    ]
    df = create_df(spark, "day date, offset int", [case[:2] for case in cases])
    assert to_multiset(
        make_calendar(spark, DAYS[:3]).with_shift(
            df, "shifted", F.col("day"), F.col("offset")
        )
    ) == to_multiset(cases)


def test_statutory_holidays(spark):
    holidays = holidays_of(
        create_df(spark, "year int", [(2024,), (2024,), (2025,), (None,)]), "year"
    ).collect()
    expected_2024 = """01-01 01-08 03-25 03-28 03-29 05-01 05-13 06-03 06-10
                 07-01 07-20 08-07 08-19 10-14 11-04 11-11 12-08 12-25"""
    assert (
        sorted(f"{row.fecha:%m-%d}" for row in holidays if row.year == 2024)
        == expected_2024.split()
    )
    assert [(row.fecha, row.rule_count) for row in holidays if row.rule_count > 1] == [
        (date(2025, 6, 30), 2)
    ]


def test_audit_scopes_match_known_examples(statutory):
    scopes = [
        (date(2024, 1, 4), "daily", date(2023, 12, 30), date(2024, 1, 2)),
        (date(2024, 1, 5), "full", date(2016, 1, 1), date(2024, 1, 3)),
        (date(2024, 1, 6), "skip", None, None),
        (date(2024, 1, 8), "skip", None, None),
        (date(2024, 1, 11), "daily", date(2024, 1, 6), date(2024, 1, 9)),
        (date(2024, 3, 27), "daily", date(2024, 3, 22), date(2024, 3, 22)),
        (date(2024, 3, 29), "skip", None, None),
        (date(2024, 4, 3), "daily", date(2024, 3, 28), date(2024, 4, 1)),
    ]
    assert [get_audit_scope(scope[0], statutory) for scope in scopes] == scopes


def test_get_audit_scope_matches_plan_audits(spark, statutory):
    plan_df = plan_audits(create_df(spark, "run_date date", zip(DAYS)), statutory)
    assert to_multiset(plan_df.select(*AuditScope._fields)) == to_multiset(
        get_audit_scope(day, statutory) for day in DAYS
    )


def test_mode_override_forces_full_audit_on_holiday_friday(statutory):
    assert get_audit_scope(date(2024, 3, 29), statutory, FULL)[1:] == (
        "full",
        date(2016, 1, 1),
        date(2024, 3, 26),
    )
    with pytest.raises(ValueError, match="weekly"):
        get_audit_scope(date(2024, 3, 29), statutory, "weekly")


def test_daily_windows_have_no_gaps_or_overlaps(spark, statutory):
    plan_df = plan_audits(
        create_df(spark, "run_date date", [(day,) for day in DAYS]), statutory
    )
    windows = sorted(
        plan_df.where("run_mode <> 'skip'")
        .select("window_start", "window_end")
        .collect()
    )
    assert all(
        later.window_start == earlier.window_end + timedelta(1)
        for earlier, later in pairwise(windows)
    )


def test_statutory_due_dates_match_known_examples(spark, tmp_path):
    expected = {
        (date(2024, 3, 27), 1): date(2024, 4, 1),
        (date(2024, 3, 28), 1): date(2024, 4, 2),
        (date(2025, 6, 27), 1): date(2025, 7, 1),
        (date(2025, 6, 30), 0): date(2025, 7, 1),
        (date(2025, 12, 31), 1): date(2026, 1, 2),
        (date.min, 0): date(1, 1, 2),
        (date.max, 0): date.max,
        (date.max, 1): None,
    }
    deadlines = [
        {"plazo_id": n, "fecha": day, "dias": days}
        for n, (day, days) in enumerate([*expected, (date.min, 2_000_000)])
    ]
    data_dir = write_tables(tmp_path, {"plazos": deadlines})
    result_df = statutory_due_dates(spark, data_dir)
    assert (
        expected.items()
        <= {
            (row.fecha, row.dias): row.vencimiento for row in result_df.collect()
        }.items()
    )
    assert_matches_definition(result_df, data_dir, "statutory_due_dates")
