"""Maintain a current-state table of the portal's data, with one row per identity key."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join, latest_per_key
from cotejo.plans.portal.pulls import Pulls
from cotejo.plans.portal.records import VERSION_ORDER, read_records, parse_records
from cotejo.runtime import new_staging_path, run_concurrently, stage
from cotejo.schemas import PORTAL_IDENTITY_KEY, PORTAL_TYPED_SCHEMA
from cotejo.sources.stored_table import StoredTable
from cotejo.sources.tables import read_table


def get_current_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the current-state table. Each row's ``merge_action`` is ``kept``, ``inserted`` or ``updated``."""
    schema = f"{PORTAL_TYPED_SCHEMA}, version_at timestamp_ntz, merge_action string"
    return StoredTable(spark, path, schema, PORTAL_IDENTITY_KEY)


def initialize_table(table: StoredTable, records_df: DataFrame) -> None:
    """Initialize the table with the latest version of each typed record, unless it already exists."""
    if not table.exists:
        latest_df = latest_per_key(records_df, PORTAL_IDENTITY_KEY, VERSION_ORDER)
        table.upsert(
            latest_df.withColumns(
                {"version_at": F.col("publicado_en"), "merge_action": F.lit("kept")}
            )
        )


def merge_pulls(table: StoredTable, pulls: Pulls) -> None:
    """Upsert the records of complete pulls into the table, skipping incomplete pulls.

    A record replaces a stored row only if it is strictly newer, so the merge is idempotent.
    """
    records_df = parse_records(pulls.records().where("complete"))
    latest_df = stage(
        latest_per_key(
            records_df, PORTAL_IDENTITY_KEY, ["recibido_en", "consulta_id", "posicion"]
        ),
        "changes",
    )
    existing_df = table.lookup(latest_df).select(
        *PORTAL_IDENTITY_KEY, F.col("version_at").alias("stored_at")
    )
    changes_df = null_safe_join(
        latest_df, existing_df, PORTAL_IDENTITY_KEY, "left"
    ).where("stored_at IS NULL OR recibido_en > stored_at")
    action = F.when(F.isnull("stored_at"), "inserted").otherwise("updated")
    table.upsert(
        changes_df.withColumns(
            {"version_at": F.col("recibido_en"), "merge_action": action}
        )
    )


def open_data_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer pulls into a stored copy of the portal's records, inserting new rows and applying corrections.

    Each merge lists the incomplete pulls it skipped in ``<output_dir>/held_back/<merge timestamp>``.
    """
    table = get_current_table(spark, output_dir or new_staging_path(spark, "current"))
    records_df = read_records(spark, data_dir)
    responses_df = read_table(spark, data_dir, "paginas_api")
    _, pulls = run_concurrently(
        spark,
        [
            lambda: initialize_table(table, records_df),
            lambda: Pulls.follow(responses_df),
        ],
    )
    report_path = (
        f"{table.path}/held_back/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
    )
    run_concurrently(
        spark,
        [
            lambda: pulls.report_incomplete(report_path),
            lambda: merge_pulls(table, pulls),
        ],
    )
    return table.read()
