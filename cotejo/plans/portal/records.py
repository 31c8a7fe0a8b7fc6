"""Parse and validate the raw portal records, which form the right side of the audit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal, date_serial, date_code_key
from cotejo.functions.parsing import parse_as
from cotejo.operators.frames import alias_columns, parse_columns
from cotejo.runtime import new_staging_path
from cotejo.schemas import PORTAL_FIELDS
from cotejo.sources.delimited import read_delimited, write_delimited
from cotejo.sources.tables import read_table

# Records missing these fields cannot be counted, so they are quarantined.
_REQUIRED_FIELDS = ("fecha_corte", "codigo_negocio")

# Sort key for the versions of a record; the highest value is the latest version.
VERSION_ORDER = ("publicado_en", "registro_id")


def _parse_field(field: str) -> Column:
    return parse_as(F.col(field), PORTAL_FIELDS[field])


def quarantine_reason() -> Column:
    """Return the reason for quarantining a raw record, or null if its required fields are valid."""
    invalid_date, invalid_fund = (
        _parse_field(field).isNull() for field in _REQUIRED_FIELDS
    )
    date_reason = F.when(invalid_fund, "unreadable_date_and_fund").otherwise(
        "unreadable_date"
    )
    return F.when(invalid_date, date_reason).when(invalid_fund, "unreadable_fund")


def get_quarantined_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw records that :func:`parse_records` drops, with a ``reason`` column added."""
    return raw_df.withColumn("reason", quarantine_reason()).where("reason IS NOT NULL")


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the portal fields present in ``raw_df``, dropping records without a valid date and fund.

    The required fields are parsed inside a generator to block predicate pushdown, so each is parsed once
    instead of again for every downstream filter on it.
    """
    other_columns = [name for name in raw_df.columns if name not in _REQUIRED_FIELDS]
    parsed_required = F.inline(
        F.array(
            F.struct(*[_parse_field(name).alias(name) for name in _REQUIRED_FIELDS])
        )
    )
    valid_df = raw_df.select(*other_columns, parsed_required).where(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS)
    )
    optional_types = {
        name: PORTAL_FIELDS[name] for name in other_columns if name in PORTAL_FIELDS
    }
    return parse_columns(valid_df, optional_types).select(*raw_df.columns)


def filter_in_range_or_undated(raw_df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep raw records whose date is within the range or cannot be parsed.

    As in :func:`parse_records`, a generator prevents the date from being parsed again for each predicate.
    """
    dated_df = raw_df.withColumn(
        "_day", F.explode(F.array(_parse_field("fecha_corte")))
    )
    return dated_df.where(
        F.isnull("_day") | F.col("_day").between(date_literal(start), date_literal(end))
    ).drop("_day")


def with_lookup_columns(df: DataFrame, fund_column: str) -> DataFrame:
    """Add the columns used to sort and look up findings: month, year, date serial and ``clave``."""
    cutoff_date = F.col("fecha_corte")
    return df.withColumns(
        {
            "mes": F.month(cutoff_date),
            "anho": F.year(cutoff_date),
            "fecha_num": date_serial(cutoff_date),
            "clave": date_code_key(cutoff_date, F.col(fund_column)),
        }
    )


def read_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and parse the portal records. If ``columns`` are given, select only those plus date and fund."""
    raw_df = read_table(spark, data_dir, "registros_api")
    return parse_records(
        raw_df.select(*dict.fromkeys([*_REQUIRED_FIELDS, *columns]))
        if columns
        else raw_df
    )


def find_parse_failures(raw_df: DataFrame) -> DataFrame:
    """Return one row per record and non-string field that is null, blank or malformed."""
    fields = [
        name for name, data_type in PORTAL_FIELDS.items() if data_type != "string"
    ]
    checked_df = raw_df.select(
        "registro_id",
        *fields,
        *[_parse_field(name).isNull().alias(f"{name}_fails") for name in fields],
    )
    failed_values = [
        F.when(F.col(f"{name}_fails"), F.array(name)).alias(name) for name in fields
    ]
    is_quarantined = F.greatest(*[f"{name}_fails" for name in _REQUIRED_FIELDS]).alias(
        "quarantined"
    )
    failures_df = checked_df.unpivot(
        ["registro_id", is_quarantined], failed_values, "field_name", "text"
    ).where("text IS NOT NULL")
    # The raw value is wrapped in an array to distinguish a null input from a field that parsed successfully.
    raw_value = F.col("text")[0]
    reason = (
        F.when(raw_value.isNull(), "absent")
        .when(F.trim(raw_value) == "", "blank")
        .otherwise("malformed")
    )
    rejects_df = failures_df.select(
        "registro_id",
        "field_name",
        *alias_columns({"raw_value": raw_value, "reason": reason}),
        "quarantined",
    )
    return rejects_df.distinct()


def open_data_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the portal records and add the audit's lookup columns.

    Records without a valid date or fund are written unparsed to ``<output_dir>/quarantine``, with the reason.
    """
    raw_df = read_table(spark, data_dir, "registros_api")
    get_quarantined_records(raw_df).write.parquet(
        f"{output_dir or new_staging_path(spark, 'normalize')}/quarantine"
    )
    return with_lookup_columns(parse_records(raw_df), "codigo_negocio")


def open_data_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every portal value that fails to parse, so that the publisher can correct it."""
    return find_parse_failures(read_table(spark, data_dir, "registros_api"))


def delimited_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw portal records as pipe-delimited files and read them back."""
    raw_df = read_table(spark, data_dir, "registros_api")
    path = f"{output_dir or new_staging_path(spark, 'exchange')}/registros_api"
    write_delimited(raw_df, path)
    return read_delimited(spark, path, raw_df.schema)
