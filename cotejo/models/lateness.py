"""Predict which institutions' filings reach the portal after their daily audit, to separate late from missing data.

The model is a hierarchical beta-binomial. Each institution's late rate is shrunk towards the global rate, more strongly
the fewer filings it has. Separate rates are then estimated for business days and for non-business days, whose filings
back up over weekends, and both are shrunk towards the institution's rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import date_literal
from cotejo.operators.business_days import BusinessCalendar
from cotejo.operators.frames import create_literal_df
from cotejo.plans.calendars.schedule import read_calendar, with_audit_date
from cotejo.plans.portal.records import read_records
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import INSTITUTION_KEY

# Prior weights, as pseudo-counts of filings: the global rate smooths each institution's, which smooths each day type's.
_GLOBAL_WEIGHT = 2
_INSTITUTION_WEIGHT = 40

_MODEL_SCHEMA = "tipo_entidad int, codigo_entidad int, business_day_rate double, closed_day_rate double"


def label_filings(records: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return one row per institution and cut-off date, labelled late if first published after its audit date."""
    filings = (
        records.dropna(subset=list(INSTITUTION_KEY))
        .groupBy(*INSTITUTION_KEY, "fecha_corte")
        .agg(F.to_date(F.min("publicado_en")).alias("published"))
    )
    audited = with_audit_date(filings, "audited", F.col("fecha_corte"), calendar)
    return calendar.with_flag(audited, "es_habil", F.col("fecha_corte")).selectExpr(
        *INSTITUTION_KEY,
        "fecha_corte",
        "es_habil",
        "(published > audited) IS TRUE AS is_late",
    )


def fit(filings: DataFrame, path: str) -> None:
    """Fit and save per-institution late rates from labelled filings, plus a null-key fallback for unseen institutions."""
    counts = filings.groupBy(*INSTITUTION_KEY).agg(
        F.count("*").alias("filings"),
        F.count_if("is_late").alias("late"),
        F.count_if("es_habil").alias("business_filings"),
        F.count_if(F.col("es_habil") & F.col("is_late")).alias("business_late"),
    )
    global_rate = filings.agg(F.avg(F.col("is_late").cast("int"))).first()[0] or 0.0
    institution_rate = (F.col("late") + _GLOBAL_WEIGHT * global_rate) / (
        F.col("filings") + _GLOBAL_WEIGHT
    )

    def estimate_rate(late_expr: str, total_expr: str) -> Column:
        return (F.expr(late_expr) + _INSTITUTION_WEIGHT * institution_rate) / (
            F.expr(total_expr) + _INSTITUTION_WEIGHT
        )

    rates = counts.select(
        *INSTITUTION_KEY,
        estimate_rate("business_late", "business_filings").alias("business_day_rate"),
        estimate_rate("late - business_late", "filings - business_filings").alias(
            "closed_day_rate"
        ),
    )
    fallback_rates = {"business_day_rate": global_rate, "closed_day_rate": global_rate}
    rates.unionByName(
        create_literal_df(filings.sparkSession, [fallback_rates], _MODEL_SCHEMA)
    ).write.parquet(path)


def score(filings: DataFrame, path: str) -> DataFrame:
    """Add ``late_probability`` from a saved model, using only the institution and ``es_habil`` as features."""
    model = filings.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    fallback_rate = (
        model.where("tipo_entidad IS NULL").select("business_day_rate").scalar()
    )
    probability = F.coalesce(
        F.expr("if(es_habil, business_day_rate, closed_day_rate)"), fallback_rate
    )
    with_rates = filings.join(model, list(INSTITUTION_KEY), "left")
    return with_rates.select(*filings.columns, probability.alias("late_probability"))


def late_publication_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Fit on filings before ``split_date``, save the model, and predict the late probability of the remaining filings."""
    records = read_records(spark, data_dir, *INSTITUTION_KEY, "publicado_en")
    filings = stage(label_filings(records, read_calendar(spark, data_dir)), "filings")
    path = f"{output_dir or new_staging_path(spark, 'models')}/lateness"
    is_train = F.col("fecha_corte") < date_literal(split_date)
    fit(filings.where(is_train), path)
    return score(filings.where(~is_train), path).drop("es_habil")
