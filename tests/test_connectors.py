"""Tests for the paginated portal and SQL database sources."""

import io
import json
from datetime import date, timedelta
from decimal import Decimal
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from cotejo.sources import paging
from cotejo.sources.paging import HttpPortalClient, Pager, PortalError
from cotejo.sources.portal import fetch_slices
from tests.fake_sources import make_fake_portal
from tests.support import to_multiset

START, END = date(2022, 12, 30), date(2024, 1, 2)
DAYS = [
    date(year, 12, 29) + timedelta(offset)
    for year in (2022, 2023)
    for offset in (0, 1, 2, 2, 3, 4, 5)
]
RECORDS = [(day, {"Id": number, "dia": str(day)}) for number, day in enumerate(DAYS)]


def get_year_bounds(day):
    return max(START, day.replace(month=1, day=1)), min(
        END, day.replace(month=12, day=31)
    )


def test_pagination_continues_after_short_pages_and_fetches_each_record_once(spark):
    fetched_df = fetch_slices(
        spark,
        Pager(make_fake_portal(RECORDS, largest_page=2)),
        ["id", "absent"],
        START,
        END,
    )
    assert to_multiset(fetched_df) == to_multiset(
        (str(n), None, *get_year_bounds(day))
        for n, day in enumerate(DAYS)
        if START <= day <= END
    )


def test_large_slice_is_fetched_once_and_decoded_in_parallel(spark, tmp_path):
    def fetch_page(start, end, offset, limit):
        with (tmp_path / ("task" if TaskContext.get() else "caller")).open("a") as log:
            print(offset, limit, file=log)
        return json.dumps(
            [
                {"id": number}
                for number in range(250_000)[offset : offset + min(limit, 60_000)]
            ]
        )

    fetched_df = fetch_slices(
        spark, Pager(fetch_page), ["id"], date(2023, 1, 1), date(2023, 12, 31)
    )
    rows = fetched_df.selectExpr(
        "int(id) AS id", "spark_partition_id() AS task"
    ).toArrow()
    assert (
        sorted(rows["id"].to_pylist()) == list(range(250_000))
        and len(rows["task"].unique()) == 8
    )
    assert (tmp_path / "caller").read_text() == "0 1\n"
    expected_requests = [
        f"{offset} 10000000"
        for offset in (0, 60_000, 120_000, 180_000, 240_000, 250_000)
    ]
    assert (tmp_path / "task").read_text().splitlines() == expected_requests


def test_monthly_slices_fetch_the_same_records(spark):
    fetched_df = fetch_slices(
        spark,
        Pager(make_fake_portal(RECORDS, 100), limit=1),
        ["dia"],
        START,
        END,
        unit="month",
    )
    assert to_multiset(fetched_df.select("dia")) == to_multiset(
        (str(day),) for day in DAYS if START <= day <= END
    )


@pytest.mark.parametrize("end", [date(2000, 6, 1), date(1999, 1, 1)])
def test_empty_fetch_preserves_columns(spark, end):
    fetched_df = fetch_slices(
        spark, Pager(make_fake_portal(RECORDS, 2)), ["id"], date(2000, 1, 1), end
    )
    assert (fetched_df.columns, fetched_df.count()) == (
        ["id", "slice_start", "slice_end"],
        0,
    )


def test_unavailable_portal_fails_fast_on_the_driver(spark):
    with pytest.raises(PortalError, match="offset 0"):
        fetch_slices(
            spark,
            Pager(make_fake_portal(RECORDS, 2, broken_at=0), pause=0),
            ["id"],
            START,
            END,
        )


def test_error_on_second_page_fails_the_job(spark):
    fetched_df = fetch_slices(
        spark,
        Pager(make_fake_portal(RECORDS, 2, broken_at=2), pause=0),
        ["id"],
        START,
        END,
    )
    with pytest.raises(Exception, match="offset 2: refused"):
        fetched_df.count()


def test_malformed_responses_are_retried():
    # Synthetic malformed response bodies, followed by a valid one.
    malformed = [
        '[{"a": ',
        '{"error": true}',
        "[1]",
        "",
        "[{},]",
        "[{}] x",
        "[{} {}]",
        "[]]",
        ",{}]",
        "[{}, null]",
    ]
    bodies = iter([*malformed, b' [ {"a": "]"} ,\n{}]\n', "[ ]"])
    assert list(
        Pager(lambda *_: next(bodies), attempts=11, pause=0).pages(START, END)
    ) == [['{"a": "]"}', "{}"]]


def test_json_numbers_preserve_their_original_text(spark):
    def fetch_page(start, end, offset, limit):
        return "[]" if offset else '[{"a": 1.50, "A": 12345678901.250, "b": true}]'

    fetched_df = fetch_slices(spark, Pager(fetch_page), ["a", "b", "c"], START, START)
    assert to_multiset(fetched_df) == to_multiset(
        [("12345678901.250", "true", None, START, START)]
    )


def test_http_client_requests_full_days_in_a_stable_order(monkeypatch):
    requests = []
    monkeypatch.setattr(
        paging,
        "urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(b"[]"),
    )
    assert (
        HttpPortalClient("https://portal.invalid/funds.json")(START, END, 40, 20)
        == b"[]"
    )
    assert parse_qs(urlsplit(requests[0].full_url).query) == {
        "$where": [
            "fecha_corte >= '2022-12-30T00:00:00' AND fecha_corte < '2024-01-03T00:00:00'"
        ],
        "$order": [":id"],
        "$offset": ["40"],
        "$limit": ["20"],
    }


@pytest.fixture(scope="module")
def stored_rows():
    return [(day, "Año ", Decimal("1234567890123456789012.123456")) for day in DAYS] + [
        (START, None, None)
    ]
