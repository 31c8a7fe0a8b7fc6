"""In-process fake data sources for tests. No server is started and no port is opened."""

from __future__ import annotations

import json
import os
import uuid
from datetime import date
from cotejo.sources.paging import PageSource


def make_fake_portal(
    records: list[tuple[date, dict]], largest_page: int, broken_at: int | None = None
) -> PageSource:
    """Return a page source over dated records that caps pages at `largest_page` and fails at offset `broken_at`."""

    def fetch_page(start: date, end: date, offset: int, limit: int) -> str:
        if offset == broken_at:
            raise ConnectionError("refused")
        matching_records = [record for day, record in records if start <= day <= end]
        return json.dumps(matching_records[offset : offset + min(limit, largest_page)])

    return fetch_page
