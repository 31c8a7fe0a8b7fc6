"""Parse past audit summary files (``resumenes``) to derive completion notices and find missed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.functions.dates import explode_date_range
from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.frames import latest_per_key
from cotejo.plans.audit.summary import SUMMARY_FILE, SUMMARY_HEADER
from cotejo.plans.calendars.schedule import read_calendar, with_daily_window
from cotejo.sources.dated_folders import parse_run_path
from cotejo.sources.tables import read_table

RUN_KEY = ("formato", "run_date")

# A field is either double-quoted, with inner quotes escaped by doubling, or ends at the next pipe or line ending.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")(?:[^|\r\n]++|\r(?!\n))*+'
_COUNT_PATTERN = r'[0-9]++(?:\.0)?|"[0-9]++(?:\.0)?"'
_LINE_END_PATTERN = r"(?:\r?\n)"
_RECORD_PATTERN = (
    rf"{_LINE_END_PATTERN}++({_FIELD_PATTERN})\|({_COUNT_PATTERN})\|({_FIELD_PATTERN})"
)
_HEADER_PATTERN = r"\|".join(f'(?i:{name}|"{name}")' for name in SUMMARY_HEADER)
_VALID_SUMMARY_PATTERN = rf"\A﻿?{_LINE_END_PATTERN}*+{_HEADER_PATTERN}(?:{_RECORD_PATTERN}){{3}}{_LINE_END_PATTERN}*+\z"


def _extract_field_values(content: Column, group_index: int) -> Column:
    """Extract the unquoted values of one field from every record of a valid summary."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), group_index), unquote
    )


def read_summary_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary files under an audit output folder into the ``resumenes`` table schema."""
    files_df = spark.read.format("binaryFile").load(
        output_dir, pathGlobFilter=SUMMARY_FILE, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(path) AS archivo_id",
        "path AS ruta",
        "string(content) AS contenido",
        "CAST(modificationTime AS timestamp_ntz) AS escrito_en",
    )


def derive_notices(summaries_df: DataFrame) -> DataFrame:
    """Return one notice per report and run date, parsed from the latest summary in that run's folder."""
    summary_files_df = summaries_df.where(
        F.col("ruta").rlike(rf"[/\\]\Q{SUMMARY_FILE}\E\z")
    )
    runs_df = summary_files_df.withColumns(parse_run_path(F.col("ruta"))).dropna(
        subset=list(RUN_KEY)
    )
    order_cols = ["escrito_en", "archivo_id"]
    latest_df = latest_per_key(
        runs_df.select(*RUN_KEY, "contenido", *order_cols), RUN_KEY, order_cols
    )

    content = F.when(
        F.col("contenido").rlike(_VALID_SUMMARY_PATTERN), F.col("contenido")
    )
    counts = F.transform(
        _extract_field_values(F.col("content"), 2),
        lambda text: F.regexp_extract(text, "0*([0-9]+)", 1),
    )
    parsed_df = latest_df.select(*RUN_KEY, content.alias("content")).select(
        *RUN_KEY,
        _extract_field_values(F.col("content"), 1).alias("labels"),
        counts.alias("counts"),
        _extract_field_values(F.col("content"), 3).alias("paths"),
    )
    mismatch_count = F.get("counts", 0)
    has_mismatches = mismatch_count != "0"
    metrics = F.zip_with(
        "labels", "counts", lambda label, count: F.concat_ws(": ", label, count)
    )
    return parsed_df.select(
        *RUN_KEY,
        F.when(has_mismatches, "differences")
        .when(~has_mismatches, "clean")
        .otherwise("unreadable")
        .alias("outcome"),
        mismatch_count.try_cast("bigint").alias("mismatched_keys"),
        F.when(has_mismatches, F.array_join(metrics, "; ")).alias("figures"),
        F.when(has_mismatches, F.size(F.array_remove("paths", ""))).alias(
            "attachments"
        ),
    )


def find_missed_runs(notices_df: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Find business days with a missing or unreadable notice between each report's first and last notice."""
    next_notice_date = F.lead("run_date").over(
        Window.partitionBy("formato").orderBy("run_date")
    )
    intervals_df = notices_df.select(
        "formato",
        "outcome",
        F.col("run_date").alias("noticed"),
        F.coalesce(F.date_sub(next_notice_date, 1), "run_date").alias("until"),
    )
    candidates_df = (
        intervals_df.withColumn(
            "run_date", explode_date_range(F.col("noticed"), F.col("until"))
        )
        .selectExpr(*RUN_KEY, "if(run_date > noticed, 'absent', outcome) AS reason")
        .where("reason IN ('absent', 'unreadable')")
    )
    missed_df = (
        calendar.with_flag(candidates_df, "due", F.col("run_date"))
        .where("due")
        .drop("due")
    )
    return with_daily_window(missed_df, calendar)


def audit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's notice: ``clean``, ``unreadable``, or ``differences`` with metrics and attachments.

    A valid summary has the header and exactly three records, each with an integer count.
    """
    return derive_notices(read_table(spark, data_dir, "resumenes"))


def missed_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business days with no valid audit summary, each with the cut-off window to backfill."""
    return find_missed_runs(
        audit_notices(spark, data_dir), read_calendar(spark, data_dir)
    )
