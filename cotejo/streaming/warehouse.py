"""Streaming jobs over the facts being loaded into the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import union_by_name
from cotejo.operators.pivot import pivot_sums
from cotejo.operators.sessions import merge_sessions, build_partial_sessions
from cotejo.plans.warehouse.report import LINE_KEY, LINE_KEY_SCHEMA
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import Stage, new_staging_path
from cotejo.schemas import AMOUNT_TYPE, ATTRIBUTES, TOTAL_TYPE
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from cotejo.sources.tables import stream_table
from cotejo.streaming.upserts import UpsertStream

# A load session ends after more than this many seconds of inactivity.
SESSION_GAP_SECONDS = 30 * 60

_LINES_SCHEMA = ", ".join(
    [
        LINE_KEY_SCHEMA,
        *(f"{name} {TOTAL_TYPE}" for name in ATTRIBUTES),
        "fact_count bigint, last_loaded timestamp_ntz",
    ]
)
_SESSIONS_SCHEMA = (
    "ent_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, fact_count bigint, "
    "fecha_minima date, fecha_maxima date"
)


def stream_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the warehouse with a streaming fact table; the other tables are static."""
    return replace(
        Warehouse.read(spark, data_dir),
        facts=stream_table(spark, data_dir, "insumo_entidad"),
    )


def track_report_lines(warehouse: Warehouse, path: str) -> UpsertStream:
    """Maintain a table at ``path`` with streamed facts pivoted into report lines, rewriting only the affected lines.

    Dimensions are joined per micro-batch, where adaptive query execution can handle skewed keys, and the batch's sums
    are added to the stored totals. Totals use a wider type than amounts, since a later fact can cancel out an overflow.
    """
    table = StoredTable(warehouse.facts.sparkSession, path, _LINES_SCHEMA, LINE_KEY)

    def compute_changes(facts: DataFrame, stage: Stage) -> DataFrame:
        aggs = {"fact_count": F.count("*"), "last_loaded": F.max("cargado_en")}
        joined = replace(warehouse, facts=facts).line_facts()
        increments = pivot_sums(
            joined, LINE_KEY, "nivel2", "valor", ATTRIBUTES, TOTAL_TYPE, **aggs
        )
        if not table.exists:
            return increments
        increments = stage(increments, "line-increments")
        sums = [F.sum(name).alias(name) for name in (*ATTRIBUTES, "fact_count")]
        combined = increments.unionByName(table.lookup(increments))
        return combined.groupBy(*LINE_KEY).agg(
            *sums, F.max("last_loaded").alias("last_loaded")
        )

    return UpsertStream(warehouse.facts, table, compute_changes)


def finalize_lines(stored_lines: DataFrame) -> DataFrame:
    """Cast the totals to the amount type (null on overflow) and flag lines with no null attributes as ``complete``."""
    lines = stored_lines.withColumns(
        {name: F.col(name).try_cast(AMOUNT_TYPE) for name in ATTRIBUTES}
    )
    return lines.withColumn(
        "complete", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES))
    )


def track_load_sessions(
    warehouse: Warehouse, path: str, gap: int = SESSION_GAP_SECONDS
) -> UpsertStream:
    """Maintain a table at ``path`` with each institution's load sessions.

    A late fact can merge two old sessions, which ``session_window`` could only handle by emitting every session on
    every trigger. Instead, the output table serves as the state: each batch is merged with its institutions' stored
    sessions that fall within ``gap`` seconds of its time range.
    """
    table = StoredTable(
        warehouse.facts.sparkSession,
        path,
        _SESSIONS_SCHEMA,
        ["ent_id", "session_start"],
    )
    merge_funcs = {"fact_count": F.sum, "fecha_minima": F.min, "fecha_maxima": F.max}

    def compute_changes(facts: DataFrame, stage: Stage) -> DataFrame:
        aggs = {
            "fact_count": F.count("*"),
            "fecha_minima": F.min("fecha"),
            "fecha_maxima": F.max("fecha"),
        }
        partial_sessions = build_partial_sessions(
            facts.join(warehouse.days, "tie_id", "left"),
            ["ent_id"],
            "cargado_en",
            gap,
            **aggs,
        )
        if not table.exists:
            return merge_sessions(partial_sessions, ["ent_id"], gap, merge_funcs)
        partial_sessions = stage(partial_sessions, "pieces")
        time_bounds = partial_sessions.groupBy(F.col("ent_id").alias("loader")).agg(
            F.expr(f"min(session_start) - INTERVAL {gap:d} SECONDS AS earliest"),
            F.expr(f"max(session_end) + INTERVAL {gap:d} SECONDS AS latest"),
        )
        overlap_condition = F.expr(
            "ent_id = loader AND session_end >= earliest AND session_start <= latest"
        )
        candidate_sessions = table.read().join(
            time_bounds, overlap_condition, "left_semi"
        )
        merged = merge_sessions(
            partial_sessions.unionByName(candidate_sessions),
            ["ent_id"],
            gap,
            merge_funcs,
        )
        return union_by_name(
            [merged, candidate_sessions.withColumn(TOMBSTONE_COLUMN, F.lit(True))]
        )

    return UpsertStream(
        warehouse.facts.select("ent_id", "tie_id", "cargado_en"), table, compute_changes
    )


def stream_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally pivot incoming facts into wide report lines, even when a line's cells arrive weeks apart."""
    path = output_dir or new_staging_path(spark, "lines")
    return finalize_lines(
        track_report_lines(stream_warehouse(spark, data_dir), path).catch_up()
    )


def stream_load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group incoming facts into load sessions per institution, with each session's range of cut-off dates."""
    path = output_dir or new_staging_path(spark, "sessions")
    return track_load_sessions(stream_warehouse(spark, data_dir), path).catch_up()
