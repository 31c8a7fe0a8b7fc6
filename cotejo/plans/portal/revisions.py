"""Detect measures that changed when the portal republished a record, which row counts cannot reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.operators.frames import null_safe_join
from cotejo.operators.histories import Histories
from cotejo.plans.portal.records import VERSION_ORDER, read_records
from cotejo.runtime import stage
from cotejo.schemas import AMOUNT_TYPE, PORTAL_FIELDS, PORTAL_IDENTITY_KEY

_AMOUNT_FIELDS = [
    name for name, data_type in PORTAL_FIELDS.items() if data_type == AMOUNT_TYPE
]


def find_revisions(records_df: DataFrame) -> DataFrame:
    """Return one row per parsed record and measure that changed from the previous version of the same identity.

    A partial aggregation first finds the identities whose measures changed, so only those need to be sorted.
    """
    staged_df = stage(records_df, "records")
    amounts = F.struct(*_AMOUNT_FIELDS)
    revised_keys_df = (
        staged_df.groupBy(*PORTAL_IDENTITY_KEY)
        .agg((F.min(amounts) != F.max(amounts)).alias("revised"))
        .where("revised")
    )
    versions_df = stage(
        null_safe_join(
            staged_df, revised_keys_df, PORTAL_IDENTITY_KEY, "left_semi"
        ).distinct(),
        "versions",
    )
    histories = Histories.of(
        versions_df, PORTAL_IDENTITY_KEY, VERSION_ORDER
    ).with_number("version_number")
    paired_df = histories.with_neighbour(
        "previous", F.struct(*VERSION_ORDER, *_AMOUNT_FIELDS)
    ).rows.where("version_number > 1")
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in _AMOUNT_FIELDS
    )
    unpivoted_df = paired_df.selectExpr(
        *PORTAL_IDENTITY_KEY,
        "version_number",
        "registro_id",
        "publicado_en",
        "previous.registro_id AS previous_id",
        "previous.publicado_en AS previous_published",
        f"stack({len(_AMOUNT_FIELDS)}, {stack_args}) AS (measure_name, old_value, new_value)",
    )
    return unpivoted_df.where("old_value IS DISTINCT FROM new_value").selectExpr(
        "*", "new_value - old_value AS diferencia"
    )


def portal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the identities that the portal republished with different values, and the change in each measure."""
    return find_revisions(
        read_records(
            spark, data_dir, *PORTAL_IDENTITY_KEY, *VERSION_ORDER, *_AMOUNT_FIELDS
        )
    )
