"""Shared test helpers for sample data, DuckDB queries, and order-independent table comparison."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotejo import definitions
from cotejo.operators.frames import create_literal_df
from cotejo.schemas import TABLE_SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to a single Parquet file; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, list[dict]], parts: int = 1
) -> str:
    """Write each input table as a single Parquet file or a directory of part files; omitted tables are empty."""
    for name, part in product(TABLE_SCHEMAS, range(parts)):
        path = data_dir / f"{name}.parquet"
        write_rows(
            path / f"{part}.parquet" if parts > 1 else path,
            name,
            rows_by_table.get(name, [])[part::parts],
        )
    return str(data_dir)


def read_delimited_rows(path: Path | str) -> list[dict[str, str]]:
    """Read rows from a pipe-delimited file or directory without Spark."""
    csv.field_size_limit(2**30)
    rows = []
    for part in (
        sorted(Path(path).glob("*.csv")) if Path(path).is_dir() else [Path(path)]
    ):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter="|")
    return rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_statement(
    data_dir: str, statement: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return pa.table(connection.sql(statement))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query that may reference the library's SQL definitions as tables."""
    return run_statement(data_dir, definitions.expand_query(sql))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = to_multiset(table)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} absent: {missing[:3]}"


def assert_matches_definition(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a DataFrame matches the result of the named SQL definition."""
    assert_tables_equal(
        actual, run_statement(data_dir, definitions.get_definition_sql(name))
    )


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
