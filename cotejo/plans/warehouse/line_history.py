"""SCD Type 2 history of filed lines, used to reproduce the input of a past audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import timestamp_ntz_literal
from cotejo.operators.histories import Histories, add_ignoring_nulls
from cotejo.operators.pivot import pivot_sums
from cotejo.plans.warehouse.report import LINE_KEY
from cotejo.plans.warehouse.star import Warehouse
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import AMOUNT_TYPE, ATTRIBUTES, TOTAL_TYPE


def build_line_history(warehouse: Warehouse) -> DataFrame:
    """Build one row per line and version of its 18 attribute sums.

    A version is valid from its load time (inclusive) until the next change (exclusive).
    """
    loads = pivot_sums(
        warehouse.line_facts(),
        [*LINE_KEY, "cargado_en"],
        "nivel2",
        "valor",
        ATTRIBUTES,
        TOTAL_TYPE,
    )
    sum_columns = {f"earlier_{name}": F.col(name) for name in ATTRIBUTES}
    history = Histories.of(stage(loads, "loads"), LINE_KEY, ["cargado_en"])
    cumulative = history.with_sums_before({**sum_columns, "earlier_loads": F.lit(1)})
    old_totals = [F.col(name).try_cast(AMOUNT_TYPE) for name in sum_columns]
    new_totals = [
        add_ignoring_nulls(F.col(name), delta).try_cast(AMOUNT_TYPE)
        for name, delta in sum_columns.items()
    ]
    changes = cumulative.where(
        F.isnull("earlier_loads") | (F.array(*old_totals) != F.array(*new_totals))
    )
    versions = changes.with_number("version_number").with_neighbour(
        "valid_to", F.col("cargado_en"), following=True
    )
    return versions.rows.select(
        *LINE_KEY,
        "version_number",
        F.col("cargado_en").alias("valid_from"),
        "valid_to",
        *[total.alias(name) for name, total in zip(ATTRIBUTES, new_totals)],
    )


def get_lines_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the lines, covering facts loaded at or before ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    is_valid = (F.col("valid_from") <= as_of_ts) & (
        F.isnull("valid_to") | (as_of_ts < F.col("valid_to"))
    )
    return versions.where(is_valid).select(*LINE_KEY, *ATTRIBUTES)


def report_line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each filed line, with its load-time validity range, to ``<output_dir>/line_history``."""
    versions = build_line_history(Warehouse.read(spark, data_dir))
    path = f"{output_dir or new_staging_path(spark, 'history')}/line_history"
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)
