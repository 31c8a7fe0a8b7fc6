"""Outputs filed by report and run date, as in ``F-523/2024/01_Enero/11``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotejo.functions.dates import MONTH_LABELS
from cotejo.functions.parsing import parse_date, parse_integer
from cotejo.sources.delimited import read_delimited, write_delimited

# Capture groups: run folder, report number, year, month and day. Accepts forward slashes and backslashes.
_RUN_FOLDER_PATTERN = (
    r"(F-([0-9]+)[/\\]([0-9]{4})[/\\]([0-9]{2})_[^/\\]+[/\\]([0-9]{2}))[/\\][^/\\]+\z"
)


def get_run_folder(root: str, report_number: int, run_date: date) -> str:
    """Return the output folder for a report and run date."""
    return f"{root}/F-{report_number}/{run_date.year:04d}/{MONTH_LABELS[run_date.month - 1]}/{run_date.day:02d}"


def parse_run_path(path: Column) -> dict[str, Column]:
    """Extract the report number (``formato``), ``run_date`` and relative ``folder`` from a file path.

    ``formato`` and ``run_date`` are null if the file is not in a run folder.
    """
    folder, report_number, *date_parts = [
        F.regexp_extract(path, _RUN_FOLDER_PATTERN, group) for group in range(1, 6)
    ]
    return {
        "formato": parse_integer(report_number, "int"),
        "run_date": parse_date(F.concat_ws("-", *date_parts)),
        "folder": folder,
    }


def write_run(df: DataFrame, root: str, report_number: int, run_date: date) -> str:
    """Write ``df`` to the run folder and return the folder's path.

    A rerun overwrites that date's output, even if ``df`` is empty. Other dates are unaffected.
    """
    folder = get_run_folder(root, report_number, run_date)
    write_delimited(df, folder, mode="overwrite")
    return folder


def read_runs(
    spark: SparkSession, root: str, report_number: int, schema: StructType | str
) -> DataFrame:
    """Read all runs of a report written by :func:`write_run`, adding ``run_date`` and ``folder`` columns."""
    df = read_delimited(spark, f"{root}/F-{report_number}", schema)
    run_columns = parse_run_path(F.col("_metadata.file_path"))
    return df.select(
        run_columns["run_date"].alias("run_date"),
        run_columns["folder"].alias("folder"),
        "*",
    )
