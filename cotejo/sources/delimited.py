"""Read and write pipe-delimited UTF-8 files with a header, the export format for findings.

A field containing a pipe, a quote or a line break is double-quoted, with embedded quotes doubled. All values
round-trip unchanged, except that empty strings are read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotejo.functions.dates import DAY_FIRST_FORMAT
from cotejo.sources import files

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": DAY_FIRST_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable (one task reads the whole file), so cap the file size.
ROWS_PER_FILE = 1_000_000


def write_delimited(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of delimited files. An empty DataFrame produces a header-only file."""
    rows.write.mode(mode).options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def write_delimited_if_nonempty(rows: DataFrame, path: str) -> str | None:
    """Write ``rows`` and return ``path``, or write nothing and return None if ``rows`` is empty.

    Raises ``FileExistsError`` in either case if ``path`` exists, so stale output is never mistaken for the result of
    this call. Stage ``rows`` first if it is expensive to compute.
    """
    if files.exists(rows.sparkSession, path):
        raise FileExistsError(path)
    if rows.isEmpty():
        return None
    write_delimited(rows, path)
    return path


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a file, or a directory recursively. A header or value that does not match the schema fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, recursiveFileLookup=True)
