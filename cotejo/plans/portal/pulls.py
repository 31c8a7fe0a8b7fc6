"""Validate and parse the stored responses (``paginas_api``) of paginated pulls from the portal API.

A response is *valid* if its status is 200 and its body is a JSON array of objects. The *page* at an offset is the
latest valid response for it. A pull is traversed from offset 0, advancing by the number of records received, until
it reaches an empty page, which makes it *complete*, or an offset without a page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.json_pages import page_field_types, page_size
from cotejo.operators.chains import mark_reachable
from cotejo.operators.frames import latest_per_key
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import PORTAL_FIELDS
from cotejo.sources.delimited import write_delimited
from cotejo.sources.portal import explode_records
from cotejo.sources.tables import read_table

HTTP_OK = 200
PAGE_KEY = ("consulta_id", "desplazamiento")
RESPONSE_ORDER = ("recibido_en", "pagina_id")


def response_record_count() -> Column:
    """Return the number of records in a response, or null if the response is invalid."""
    return F.when(F.col("estado_http") == HTTP_OK, page_size(F.col("cuerpo")))


@dataclass(frozen=True)
class Pulls:
    """API responses, plus one metadata row per pull and offset that flags whether it is reachable from offset 0.

    The traversal uses only these narrow rows. Response bodies are read again when records are requested.
    """

    responses: DataFrame
    offsets: DataFrame

    @classmethod
    def follow(cls, responses_df: DataFrame) -> Pulls:
        """Select the page at each offset and traverse each pull from offset 0."""
        sizes_df = responses_df.select(
            *PAGE_KEY, *RESPONSE_ORDER, response_record_count().alias("size")
        )
        offsets_df = latest_per_key(
            sizes_df.withColumn("good", F.isnotnull("size")),
            PAGE_KEY,
            ["good", *RESPONSE_ORDER],
            responses=F.count("*"),
            failures=F.count_if(~F.col("good")),
        )
        nodes_df = offsets_df.selectExpr(
            "consulta_id AS chain",
            "desplazamiento AS position",
            "if(size > 0, try_add(desplazamiento, size), NULL) AS successor",
            "desplazamiento = 0 AS reached",
            "pagina_id",
            "size",
            "responses",
            "failures",
        )
        reachability_df = mark_reachable(stage(nodes_df, "offsets"))
        return cls(
            responses_df, reachability_df.withColumnRenamed("chain", "consulta_id")
        )

    def health(self) -> DataFrame:
        """Return one row per pull with its counts, a completeness flag and, if incomplete, the resume offset."""
        is_complete = "count_if(reached AND size = 0) > 0"
        record_count = "coalesce(sum(size) FILTER (WHERE reached), 0)"
        agg_exprs = [
            "sum(responses) AS response_count",
            "sum(failures) AS failed_count",
            "count_if(reached AND size > 0) AS page_count",
            f"{record_count} AS record_count",
            "count(size) FILTER (WHERE NOT reached) AS stray_pages",
            f"{is_complete} AS complete",
            f"if({is_complete}, NULL, {record_count}) AS resume_offset",
        ]
        return self.offsets.groupBy("consulta_id").agg(*map(F.expr, agg_exprs))

    def report_incomplete(self, path: str) -> None:
        """Write the health metrics of every incomplete pull, including those with no records."""
        write_delimited(self.health().where("NOT complete"), path)

    def records(self) -> DataFrame:
        """Return the raw records of reachable pages, each with its position (``posicion``) in its pull."""
        reachable_df = self.offsets.where("reached AND size > 0")
        complete_df = self.offsets.where("reached AND size = 0").selectExpr(
            "consulta_id", "true AS complete"
        )
        pages_df = self.responses.join(reachable_df, "pagina_id", "left_semi").join(
            complete_df, "consulta_id", "left"
        )
        return explode_records(
            pages_df, [*PAGE_KEY, "complete", "recibido_en"]
        ).selectExpr(
            "consulta_id",
            "desplazamiento + record_index AS posicion",
            "complete IS TRUE AS complete",
            "recibido_en",
            *PORTAL_FIELDS,
        )


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """Count each field's occurrences, name case variants and JSON types across the records of valid responses.

    Records are pre-aggregated by schema (their list of field names and types), since a portal has few distinct ones.
    """
    valid_df = responses_df.where(response_record_count().isNotNull())
    record_schemas_df = valid_df.select(
        F.explode(page_field_types(F.col("cuerpo"))).alias("shape")
    )
    schema_counts_df = stage(record_schemas_df.groupBy("shape").count(), "shapes")
    fields_df = schema_counts_df.selectExpr(
        "count",
        "transform(shape, field -> lower(field.name)) AS names",
        "posexplode(shape) AS (place, field)",
    ).selectExpr(
        "count",
        "field.*",
        "names[place] AS field_name",
        "array_position(names, names[place]) = place + 1 AS first",
    )

    def sum_counts_if(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    profile_df = fields_df.groupBy("field_name").agg(
        sum_counts_if("first").alias("present_count"),
        *[
            sum_counts_if(f"kind = '{kind}'").alias(f"{kind}_count")
            for kind in ("null", "string", "other")
        ],
        F.count_distinct("name").alias("spellings"),
    )
    absent_count = schema_counts_df.agg(F.sum("count")).scalar() - F.col(
        "present_count"
    )
    return profile_df.select(
        "field_name",
        "present_count",
        absent_count.alias("absent_count"),
        *profile_df.columns[2:],
    )


def paged_json_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the raw records of all stored pulls, flagged by whether their pull is complete.

    Incomplete pulls are listed in ``<output_dir>/incomplete_pulls``.
    """
    pulls = Pulls.follow(read_table(spark, data_dir, "paginas_api"))
    pulls.report_incomplete(
        f"{output_dir or new_staging_path(spark, 'pulls')}/incomplete_pulls"
    )
    return pulls.records()


def pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's failures, record count, completeness and resume offset as a pre-audit check."""
    return Pulls.follow(read_table(spark, data_dir, "paginas_api")).health()


def api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the portal's fields to detect schema drift early: added or dropped fields and name or type changes."""
    return profile_fields(read_table(spark, data_dir, "paginas_api"))
