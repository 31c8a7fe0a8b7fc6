"""Offset-based pagination over a JSON source. This is the part of a portal fetch that runs on executors."""

from __future__ import annotations

import json
import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark import cloudpickle

# Pickle this module by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes (start date, inclusive end date, offset, limit) and returns a JSON array of records in a stable order.
PageSource = Callable[[date, date, int, int], str | bytes]

_PUNCTUATION = re.compile(r"[ \t\r\n]*([\[,\]]?)[ \t\r\n]*")


class PortalError(RuntimeError):
    """Raised when a portal request still fails after all retries."""


@dataclass(frozen=True)
class HttpPortalClient:
    """HTTP client for an open-data endpoint that accepts ``$where``, ``$order``, ``$offset`` and ``$limit``."""

    url: str
    date_field: str = "fecha_corte"
    order: str = ":id"
    timeout: float = 300.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, start: date, end: date, offset: int, limit: int) -> bytes:
        end_exclusive = end + timedelta(days=1)
        where = f"{self.date_field} >= '{start}T00:00:00' AND {self.date_field} < '{end_exclusive}T00:00:00'"
        query = urlencode(
            {"$where": where, "$order": self.order, "$offset": offset, "$limit": limit}
        )
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        with urlopen(
            Request(request_url, headers=dict(self.headers)), timeout=self.timeout
        ) as response:
            return response.read()


@dataclass(frozen=True)
class Pager:
    """Fetches pages from a source, trying each up to ``attempts`` times with exponential backoff."""

    source: PageSource
    limit: int = 10_000_000
    attempts: int = 4
    pause: float = 1.0

    def page(self, start: date, end: date, offset: int, limit: int) -> list[str]:
        """Fetch one page and return each record's raw JSON. A malformed body counts as a failed attempt."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                body = self.source(start, end, offset, limit)
                return _split_json_array(
                    body if isinstance(body, str) else body.decode("utf-8-sig")
                )
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
        raise PortalError(
            f"No answer for {start} to {end} at offset {offset}: {last_error}"
        ) from last_error

    def pages(self, start: date, end: date) -> Iterator[list[str]]:
        """Yield the pages of a date range from offset 0. Only an empty page ends pagination, not a partial one."""
        offset = 0
        while records := self.page(start, end, offset, self.limit):
            yield records
            offset += len(records)


def _split_json_array(body: str) -> list[str]:
    """Split a JSON array of objects into its elements, preserving their original text."""
    records = []
    raw_decode = json.JSONDecoder().raw_decode
    delimiter = _PUNCTUATION.match(body)
    while delimiter[1] == ("," if records else "[") and body.startswith(
        "{", delimiter.end()
    ):
        _, end = raw_decode(body, delimiter.end())
        records.append(body[delimiter.end() : end])
        delimiter = _PUNCTUATION.match(body, end)
    if "".join(body[delimiter.start() :].split()) != ("]" if records else "[]"):
        raise ValueError("the body is not a JSON array of records")
    return records
