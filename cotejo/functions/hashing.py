"""Deterministic multi-column hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[Column | str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes ``(null, 5)`` from ``(5, null)``."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(column) for column in columns])


def uniform_draw(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the column values and the seed."""
    return F.shiftrightunsigned(row_hash(columns, seed), 11) / float(2**53)
