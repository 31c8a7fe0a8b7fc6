"""Filter rows by key while avoiding shuffles of long texts and skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.runtime import Stage

MOST_IDS_BROADCAST = 2_000_000

DOCUMENT_KEY = ("doc_id", "version")


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``. The version is a content hash that distinguishes texts with the same id."""
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_lookup = ids.toDF("listed")
    if id_lookup.count() <= MOST_IDS_BROADCAST:
        id_lookup = F.broadcast(id_lookup)
    return docs.join(id_lookup, docs["doc_id"] == id_lookup["listed"], how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the single-column ``ids``, which is counted first and so should be staged.

    A small id table is broadcast to avoid shuffling the texts; a large one uses a shuffle join.
    """
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents that ``filter_by_ids`` drops, including those with a null id."""
    return _join_ids(docs, ids, "left_anti")


def find_rows_with_duplicate_keys(
    rows: DataFrame, key: str, stage: Stage, reference: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once in ``reference``, which defaults to ``rows``.

    Keys are counted by partial aggregation and staged, so that adaptive query execution can split a skewed join key.
    """
    counts = (rows if reference is None else reference).groupBy(key).count()
    return rows.join(
        stage(counts.where("count > 1").select(key), "shared-keys"), key, "left_semi"
    )


def apply_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that operates on ``input_cols`` and return only the original columns of ``docs``."""
    aliases = [
        name if name in input_cols else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
