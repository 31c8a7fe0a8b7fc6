"""Cluster funds by their reporting gaps and row count mismatches, so that follow-up can be done per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.functions.dates import days_spanned
from cotejo.plans.reconciliation.counts import read_counts
from cotejo.runtime import stage

SHARES = ("gap_share", "left_share", "right_share")

_POINTS_PER_TASK = 250_000
_SEEDS = range(20)


def reporting_patterns(counts: DataFrame) -> DataFrame:
    """Compute the share of days in each fund's date range with no rows, more on the left, and more on the right."""
    total_days = days_spanned(F.min("fecha_corte"), F.max("fecha_corte"))
    return counts.groupBy("codigo_neg").agg(
        ((total_days - F.count("*")) / total_days).alias("gap_share"),
        (F.count_if(F.col("diferencia") > 0) / total_days).alias("left_share"),
        (F.count_if(F.col("diferencia") < 0) / total_days).alias("right_share"),
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*SHARES))


def _fit(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with the next seed in the rare case of an empty cluster."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            maxIter=200,
            tol=1e-4,
            solver="row",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No seed gave {num_clusters} groups.")


def cluster_patterns(patterns: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``, numbered by ascending severity. The cluster count is capped at the number of distinct points.

    Funds with identical features are deduplicated into one weighted point. Points are partitioned and sorted by value,
    so the seeded initialisation, and therefore the result, does not depend on the input partitioning.
    """
    patterns = stage(patterns, "patterns")
    points = patterns.groupBy(*SHARES).count()
    num_points = points.count()
    if min(num_points, num_clusters) < 2:
        return patterns.withColumn("cluster_id", F.lit(0))
    partitioned = points.repartition(
        num_points // _POINTS_PER_TASK + 2, *SHARES
    ).sortWithinPartitions(*SHARES)
    model = _fit(
        partitioned.withColumn("features", _feature_vector()),
        min(num_points, num_clusters),
    )
    severities = [(center.sum(), *center) for center in model.clusterCenters()]
    cluster_ids = F.lit([sorted(severities).index(severity) for severity in severities])
    predictions = model.transform(patterns.withColumn("features", _feature_vector()))
    return predictions.select(
        *patterns.columns, F.get(cluster_ids, "prediction").alias("cluster_id")
    )


def fund_reporting_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each fund's shares of gap days and mismatched days, with its k-means cluster."""
    return cluster_patterns(
        reporting_patterns(read_counts(spark, data_dir)), num_clusters
    )
