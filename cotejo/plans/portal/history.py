"""Fund name history and publication lag, derived from the portal's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.frames import latest_per_key
from cotejo.plans.calendars.schedule import GRACE_PERIOD_DAYS, read_calendar
from cotejo.plans.portal.records import VERSION_ORDER, read_records
from cotejo.schemas import INSTITUTION_KEY, OWN_LINE, PORTAL_IDENTITY_KEY


def build_name_history(records_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of fund names, deduplicating to one row per fund and day before windowing."""
    names_df = records_df.where(
        f"nombre_patrimonio <> '' AND codigo_negocio <> {OWN_LINE}"
    ).select("codigo_negocio", "fecha_corte", "nombre_patrimonio", *VERSION_ORDER)
    daily_df = latest_per_key(
        names_df, ["codigo_negocio", "fecha_corte"], VERSION_ORDER
    )
    date_window = Window.partitionBy("codigo_negocio").orderBy("fecha_corte")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    name_changes_df = daily_df.withColumns(
        {
            "unchanged": F.lag("nombre_patrimonio")
            .over(date_window)
            .eqNullSafe(F.col("nombre_patrimonio")),
            "days_left": F.count("*").over(full_window)
            - F.row_number().over(date_window)
            + 1,
        }
    ).where("NOT unchanged")
    return name_changes_df.select(
        "codigo_negocio",
        F.col("fecha_corte").alias("valid_from"),
        F.date_sub(F.lead("fecha_corte").over(date_window), 1).alias("valid_to"),
        "nombre_patrimonio",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
            "day_count"
        ),
    )


def compute_publication_lag(
    records_df: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Aggregate the lag in business days from cut-off to first publication, per institution and month.

    The exact median is computed from a histogram of lags, which avoids sorting all the records in a group.
    """
    first_seen_df = records_df.groupBy(*PORTAL_IDENTITY_KEY).agg(
        F.to_date(F.min("publicado_en")).alias("published")
    )
    lags_df = calendar.with_count(
        first_seen_df,
        "lag",
        F.col("fecha_corte"),
        F.greatest("published", "fecha_corte"),
    )
    group_cols = [*INSTITUTION_KEY, "anho", "mes"]
    histogram_df = (
        lags_df.withColumns(
            {"anho": F.year("fecha_corte"), "mes": F.month("fecha_corte")}
        )
        .groupBy(*group_cols, "lag")
        .count()
    )
    lag, count = F.col("lag"), F.col("count")
    lag_window = Window.partitionBy(*group_cols).orderBy(lag)
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram_df.withColumn(
            "past_half",
            F.sum(count).over(lag_window) * 2 >= F.sum(count).over(full_window),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("identity_count"),
            F.sum(F.when(lag > GRACE_PERIOD_DAYS, count).otherwise(0)).alias(
                "late_count"
            ),
            (F.sum(lag * count) / F.sum(count)).alias("mean_lag"),
            F.min(F.when(F.col("past_half"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def fund_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's names with their validity periods, since the warehouse report has no fund name."""
    return build_name_history(
        read_records(spark, data_dir, "nombre_patrimonio", *VERSION_ORDER)
    )


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publication lag in business days against the grace period, per institution and month."""
    records_df = read_records(spark, data_dir, *PORTAL_IDENTITY_KEY, "publicado_en")
    return compute_publication_lag(records_df, read_calendar(spark, data_dir))
