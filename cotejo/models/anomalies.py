"""Model the joint distribution of the 13 measures per share class, and rank report rows by anomaly score.

Stock measures are log-scaled and flows are normalised by fund size. On those scales the accounting identities, such as
closing price = units × unit value, are approximately linear, so a covariance matrix captures them and the
Mahalanobis distance detects a row that violates one even when each individual value looks plausible.

A global model is first fitted to all rows, then refitted with outliers excluded. Each share class of each fund then
gets its own model, fitted to its inliers. The global model acts as a prior with the weight of a few rows, so short
series are shrunk towards it while long series are dominated by their own data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.hashing import row_hash
from cotejo.operators.frames import create_literal_df
from cotejo.operators.gaussian import GaussianModels
from cotejo.operators.ranking import with_global_rank
from cotejo.plans.warehouse.report import read_report
from cotejo.runtime import new_staging_path, stage
from cotejo.schemas import FLOWS, IDENTITY_KEY, MEASURES, SHARE_CLASS_KEY

# Rows above this squared distance are excluded from training. Under the model, about 1 row in 10**8 exceeds it.
OUTLIER_DISTANCE = 65.0

# The noise floor keeps deviations of about 2% from scoring as anomalous.
_GAUSSIANS = GaussianModels(width=len(MEASURES), noise=0.02)
_PRIOR_ROWS = 10.0
_MODEL_SCHEMA = "series bigint, moments array<double>"


def with_features(report: DataFrame) -> DataFrame:
    """Return each row's identity key, ``series`` and ``features`` (one per measure, null if the measure is null)."""
    fund_size = F.greatest(F.abs("precio_cierre"), F.abs("vlr_fondo"), F.lit(1)).cast(
        "double"
    )
    percent_of_fund = {
        name: 100 * F.col(name).cast("double") / fund_size for name in FLOWS
    }
    features = F.array(*[F.asinh(percent_of_fund.get(name, name)) for name in MEASURES])
    return report.select(
        *IDENTITY_KEY,
        row_hash(SHARE_CLASS_KEY).alias("series"),
        features.alias("features"),
    )


def _fit_global_model(
    features: DataFrame, near: list[float] | None = None
) -> list[float]:
    """Compute the moments of all rows, or only the inliers of the ``near`` model, scaled to the prior weight."""
    global_stats = _GAUSSIANS.moments(
        features, F.lit(0), "features", near, OUTLIER_DISTANCE
    ).first()
    moments = (
        global_stats.moments
        if global_stats
        else [1.0] + [0.0] * (len(MEASURES) * (len(MEASURES) + 3) // 2)
    )
    return [value * _PRIOR_ROWS / moments[0] for value in moments]


def fit(features: DataFrame, path: str) -> None:
    """Fit and save one model per ``series``, plus a fallback model with a null key for unseen series."""
    prior = _fit_global_model(features, near=_fit_global_model(features))
    # Rebalancing co-locates each series' rows to reduce the number of partial matrices, but still splits skewed series.
    rebalanced = (
        features.select("series", "features")
        .hint("rebalance", "series")
        .sortWithinPartitions("series")
    )
    series_moments = _GAUSSIANS.moments(
        rebalanced, F.col("series"), "features", prior, OUTLIER_DISTANCE
    )
    smoothed = series_moments.select(
        "group", F.zip_with("moments", F.lit(prior), lambda x, y: x + y)
    )
    create_literal_df(features.sparkSession, [{"moments": prior}], _MODEL_SCHEMA).union(
        smoothed
    ).write.parquet(path)


def score(features: DataFrame, path: str) -> DataFrame:
    """Score feature rows with the saved models.

    ``anomaly_score`` is the distance normalised by the number of non-null measures, so about 1 for a typical row.
    ``suspect_measure`` is the measure least consistent with the others.
    """
    models = features.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    fallback = models.where("series IS NULL").first().moments
    distances = _GAUSSIANS.with_distances(
        features, "series", "features", models.where("series IS NOT NULL"), fallback
    )
    return distances.select(
        *IDENTITY_KEY,
        F.expr("round(sqrt(greatest(distance, 0) / greatest(observed, 1)), 6)").alias(
            "anomaly_score"
        ),
        F.when(F.col("observed") > 0, F.get(F.lit(list(MEASURES)), "culprit")).alias(
            "suspect_measure"
        ),
        F.col("observed").alias("measures_present"),
    )


def rank_anomalies(report: DataFrame, path: str) -> DataFrame:
    """Fit, save and apply the models; ``anomaly_rank`` 1 is the most anomalous row."""
    features = stage(with_features(report), "features")
    fit(features, path)
    return with_global_rank(
        stage(score(features, path), "scores"),
        "anomaly_rank",
        ["anomaly_score"],
        descending=True,
    )


def measure_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each report row's anomaly score and rank, with the measure most likely to be wrong."""
    path = f"{output_dir or new_staging_path(spark, 'models')}/measures"
    return rank_anomalies(
        read_report(spark, data_dir, [*IDENTITY_KEY, *MEASURES]), path
    )
