"""Streaming jobs over the records published by the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import days_spanned
from cotejo.operators.frames import latest_per_key
from cotejo.plans.portal.records import VERSION_ORDER, parse_records
from cotejo.runtime import Stage, new_staging_path
from cotejo.schemas import PORTAL_IDENTITY_KEY, PORTAL_TYPED_SCHEMA
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from cotejo.sources.tables import stream_table
from cotejo.streaming.upserts import UpsertStream

_CURRENT_SCHEMA = (
    f"registro_id bigint, {PORTAL_TYPED_SCHEMA}, publicado_en timestamp_ntz, version_count bigint, "
    "first_published timestamp_ntz"
)
_GAP_INTERVALS_SCHEMA = (
    "codigo_negocio bigint, fecha_inicio date, fecha_fin date, calendar_days int"
)


def track_current_records(raw_df: DataFrame, path: str) -> UpsertStream:
    """Maintain a table at ``path`` with the latest version per identity key, from a stream of raw records.

    The output table serves as the state. A second table stores each record ID with the batch it first appeared in, so
    duplicate deliveries are not counted as versions, while the records of a batch replayed after a failure still are.
    """
    table = StoredTable(raw_df.sparkSession, path, _CURRENT_SCHEMA, PORTAL_IDENTITY_KEY)
    ids_table = StoredTable(
        raw_df.sparkSession,
        f"{path}/ids",
        "registro_id bigint, batch bigint",
        ["registro_id"],
    )

    def compute_changes(records: DataFrame, stage: Stage) -> DataFrame:
        batch_id = table.progress + 1 if table.exists else 0
        seen_ids = ids_table.read().where(F.col("batch") < batch_id)
        new_df = stage(
            records.distinct().join(seen_ids, "registro_id", "left_anti"), "new-records"
        )
        ids_table.upsert(new_df.withColumn("batch", F.lit(batch_id)))
        versions = new_df.selectExpr("*", "1L AS versions", "publicado_en AS first")
        existing = table.lookup(new_df).withColumnsRenamed(
            {"version_count": "versions", "first_published": "first"}
        )
        aggs = {"version_count": F.sum("versions"), "first_published": F.min("first")}
        return latest_per_key(
            versions.unionByName(existing), PORTAL_IDENTITY_KEY, VERSION_ORDER, **aggs
        )

    return UpsertStream(parse_records(raw_df), table, compute_changes)


def track_gap_intervals(raw_df: DataFrame, path: str) -> UpsertStream:
    """Maintain a table at ``path`` with each fund's current gap intervals, from a stream of raw records.

    The state per fund is its set of distinct dates, which is bounded by the calendar rather than the record count.
    When a fund receives records, its gaps are recomputed from that set and replace the stored ones.
    """
    days = (
        parse_records(raw_df)
        .groupBy("codigo_negocio")
        .agg(F.sort_array(F.collect_set("fecha_corte")).alias("days"))
    )

    def compute_gaps(funds: DataFrame, _: Stage) -> DataFrame:
        candidate_gaps = funds.selectExpr(
            "*", "posexplode(days) AS (place, day)"
        ).selectExpr(
            "codigo_negocio",
            "day + 1 AS fecha_inicio",
            "get(days, place + 1) - 1 AS fecha_fin",
        )
        # The open-ended interval after a fund's last date is not a gap. It becomes a tombstone, which deletes the
        # stored rows of a fund with no remaining gaps.
        return candidate_gaps.where(
            "fecha_fin IS NULL OR fecha_inicio <= fecha_fin"
        ).withColumns(
            {
                "calendar_days": days_spanned("fecha_inicio", "fecha_fin"),
                TOMBSTONE_COLUMN: F.isnull("fecha_fin"),
            }
        )

    return UpsertStream(
        days,
        StoredTable(
            raw_df.sparkSession, path, _GAP_INTERVALS_SCHEMA, ["codigo_negocio"]
        ),
        compute_gaps,
    )


def stream_current_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each portal record, handling duplicates, republished records and late data."""
    raw_df = stream_table(spark, data_dir, "registros_api")
    return track_current_records(
        raw_df, output_dir or new_staging_path(spark, "current")
    ).catch_up()


def stream_gap_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gaps in each fund's published time series, updated as late records shrink, split or close them."""
    raw_df = stream_table(spark, data_dir, "registros_api")
    return track_gap_intervals(
        raw_df, output_dir or new_staging_path(spark, "spells")
    ).catch_up()
