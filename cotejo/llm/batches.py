"""Run NumPy and Arrow kernels over a text column in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a kernel's working arrays to fit in the CPU cache.
BYTES_PER_SLICE = 2**18
_BYTES_PER_ROW = 64
_BYTES_PER_BATCH = 2**21
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about 2 MB for jobs run in this context. Rows are never split.

    By default Spark sends up to 10,000 rows or 64 MB per batch. Each task holds several copies of a batch, in Python
    and off-heap, where Spark can neither track nor spill them.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, _BYTES_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def slices(
    batches: Iterable[pa.RecordBatch], size: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``text``."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // size, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields lists of columns, converting them to the types in ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run_kernel, spark_schema)


def with_arrow_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    kernel_factory: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: str,
    size: int = BYTES_PER_SLICE,
) -> DataFrame:
    """Add columns computed by a kernel from ``input_cols``. Each task builds its kernel with ``kernel_factory``.

    Existing columns with the same names are replaced, and all others pass through.
    """
    added_schema = StructType.fromDDL(schema)
    base_df = rows.drop(*added_schema.names)
    aliased_df = base_df.toDF(
        *[
            name if name in input_cols else f"_{index}"
            for index, name in enumerate(base_df.columns)
        ]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        kernel = None
        for batch in slices(batches, size) if "text" in input_cols else batches:
            kernel = kernel or kernel_factory()
            yield [*batch.columns, *kernel(batch)]

    return map_batches(
        aliased_df, append_columns, StructType([*aliased_df.schema, *added_schema])
    ).toDF(*base_df.columns, *added_schema.names)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
