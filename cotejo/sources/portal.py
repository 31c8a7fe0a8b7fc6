"""Fetch a date range from a paginated JSON portal in parallel."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.json_pages import (
    field_text,
    parse_page_records,
    explode_record_entries,
)
from cotejo.operators.periods import Unit, periods_between
from cotejo.runtime import get_shuffle_partitions
from cotejo.schemas import PORTAL_FIELDS
from cotejo.sources.paging import Pager

_RECORDS_PER_BODY = 500


def explode_records(
    pages: DataFrame, keep_cols: Sequence[str], fields: Collection[str] = PORTAL_FIELDS
) -> DataFrame:
    """Explode valid bodies (``cuerpo``) to one row per record: ``keep_cols``, ``record_index`` and string fields."""
    records = F.posexplode(parse_page_records(F.col("cuerpo"), fields)).alias(
        "record_index", "record"
    )
    entries = pages.select(*keep_cols, records).select(
        *keep_cols, "record_index", explode_record_entries(F.col("record"))
    )
    return entries.select(*keep_cols, "record_index", *map(field_text, fields))


def fetch_slices(
    spark: SparkSession,
    pager: Pager,
    fields: Collection[str],
    start: date,
    end: date,
    unit: Unit = "year",
) -> DataFrame:
    """Fetch the records dated ``start`` through ``end``: ``fields`` as strings, ``slice_start`` and ``slice_end``.

    One record is requested eagerly, so an unreachable portal fails before any task starts. Each calendar slice is then
    paginated by one task, from offset 0 until an empty page; a finer ``unit`` gives more parallelism. A task holds one
    page at a time and only splits it into smaller JSON arrays, which are repartitioned across the cluster for parsing.
    A retried task refetches its whole slice, and every action on the result fetches the data again.
    """
    pager.page(start, end, 0, 1)
    periods = [tuple(period) for period in periods_between(start, end, unit)]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_start, slice_end in (
            periods[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            for page in pager.pages(slice_start, slice_end):
                for chunk_start in range(0, len(page), _RECORDS_PER_BODY):
                    body = f"[{','.join(page[chunk_start : chunk_start + _RECORDS_PER_BODY])}]"
                    yield pa.record_batch(
                        {
                            "slice_start": [slice_start],
                            "slice_end": [slice_end],
                            "cuerpo": [body],
                        }
                    )

    slice_ids = spark.range(len(periods), numPartitions=max(len(periods), 1))
    bodies = slice_ids.mapInArrow(
        fetch_partition, "slice_start date, slice_end date, cuerpo string"
    )
    bounds = ["slice_start", "slice_end"]
    return explode_records(
        bodies.repartition(get_shuffle_partitions(spark)), bounds, fields
    ).select(*fields, *bounds)
