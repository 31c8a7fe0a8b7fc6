"""Ingest portal responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import latest_per_key, union_by_name
from cotejo.plans.portal.pulls import (
    HTTP_OK,
    PAGE_KEY,
    RESPONSE_ORDER,
    response_record_count,
)
from cotejo.plans.portal.records import parse_records, get_quarantined_records
from cotejo.runtime import Stage, new_staging_path, run_concurrently
from cotejo.schemas import PORTAL_FIELDS, PORTAL_TYPED_SCHEMA
from cotejo.sources.portal import explode_records
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from cotejo.sources.tables import stream_table
from cotejo.streaming.upserts import UpsertStream

_RESPONSE_SCHEMA = (
    "consulta_id bigint, desplazamiento bigint, record_index int, pagina_id bigint"
)
_RECORDS_SCHEMA = f"{_RESPONSE_SCHEMA}, {PORTAL_TYPED_SCHEMA}"
_QUARANTINE_SCHEMA = f"{_RESPONSE_SCHEMA}, reason string, raw string"
_PAGES_SCHEMA = "consulta_id bigint, desplazamiento bigint, recibido_en timestamp_ntz, pagina_id bigint"


def _build_quarantine_rows(
    invalid_responses: DataFrame, raw_df: DataFrame
) -> DataFrame:
    status = F.col("estado_http")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status == HTTP_OK, "malformed_body")
        .otherwise("http_error")
    )
    responses = invalid_responses.withColumns(
        {"reason": reason, "raw": F.col("cuerpo")}
    )
    return union_by_name(
        [
            responses,
            get_quarantined_records(raw_df).withColumn(
                "raw", F.to_json(F.struct(*PORTAL_FIELDS))
            ),
        ]
    )


class PageIngest:
    """Ingests a stream of responses into three tables under ``path``.

    ``records`` holds the typed records of the latest valid response per pull and offset. ``quarantine`` holds each
    invalid response and unparseable record, with its raw payload and rejection reason. ``pages`` tracks the current
    response at each offset, even an empty one, so that an older response arriving out of order is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records = StoredTable(spark, f"{path}/records", _RECORDS_SCHEMA, PAGE_KEY)
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, ["pagina_id"]
        )
        self.pages = StoredTable(spark, f"{path}/pages", _PAGES_SCHEMA, PAGE_KEY)

    def stream(self, responses: DataFrame) -> UpsertStream:
        """Build the stream that populates the tables."""
        return UpsertStream(responses, self.records, self._changes)

    def _changes(self, responses: DataFrame, stage: Stage) -> DataFrame:
        """Upsert ``quarantine`` and ``pages``, and return the changes for ``records``, which is committed last.

        Both upserts are idempotent, so the batch can safely be replayed after a failure.
        """
        counts = stage(
            responses.select(
                *PAGE_KEY, *RESPONSE_ORDER, response_record_count().alias("size")
            ),
            "sizes",
        )
        latest = self._winners(counts.where("size IS NOT NULL").drop("size"))
        bodies = responses.join(latest, "pagina_id", "left_semi")
        raw_df = stage(explode_records(bodies, [*PAGE_KEY, "pagina_id"]), "records")
        rejected = _build_quarantine_rows(
            responses.join(counts.where("size IS NULL"), "pagina_id", "left_semi"),
            raw_df,
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.upsert(rejected),
                lambda: self.pages.upsert(latest),
            ],
        )
        return union_by_name(
            [parse_records(raw_df), latest.withColumn(TOMBSTONE_COLUMN, F.lit(True))]
        )

    def _winners(self, valid_responses: DataFrame) -> DataFrame:
        """Return the latest response per page key, unless a newer one is already stored.

        On a replay, this includes the responses that the batch itself already stored.
        """
        existing = self.pages.lookup(valid_responses).select(
            *PAGE_KEY, F.struct(*RESPONSE_ORDER).alias("standing")
        )
        latest = latest_per_key(valid_responses, PAGE_KEY, RESPONSE_ORDER).join(
            existing, list(PAGE_KEY), "left"
        )
        return latest.where(
            F.isnull("standing") | (F.struct(*RESPONSE_ORDER) >= F.col("standing"))
        ).drop("standing")


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming responses into a table of typed records, quarantining invalid responses and records."""
    ingest = PageIngest(spark, output_dir or new_staging_path(spark, "pages"))
    return ingest.stream(stream_table(spark, data_dir, "paginas_api")).catch_up()
