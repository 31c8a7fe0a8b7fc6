"""Multivariate normal models of a feature vector, stored as moment matrices.

The moment matrix of a set of rows is the sum of the outer products of ``z`` with itself, where ``z`` is 1 followed by
the features. It holds their count, sums and sums of products, so it can be merged by addition and yields their mean
and covariance. Only its upper triangle is stored, as an array.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PART = 100_000


@dataclass(frozen=True)
class GaussianModels:
    """Gaussian models for vectors of ``width`` features.

    ``noise`` is a standard deviation that regularises the covariance, keeping it invertible for collinear features.
    """

    width: int
    noise: float

    def moments(
        self,
        df: DataFrame,
        group: Column,
        features_col: str,
        reference_model: Sequence[float] | None = None,
        max_distance: float = np.inf,
    ) -> DataFrame:
        """Compute the ``moments`` for each integer ``group``, skipping vectors with missing values.

        With a ``reference_model``, vectors whose squared Mahalanobis distance from it exceeds ``max_distance`` are
        excluded. Partial matrices are computed per batch and summed element-wise, so a group may span any number of
        tasks. With many groups, cluster the rows by group first.
        """

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            upper = np.triu_indices(self.width + 1)
            for batch in batches:
                batch = batch.sort_by("group")
                values = self._matrix(batch[features_col])
                valid = ~np.isnan(values).any(axis=1)
                if reference_model is not None:
                    mean, (precision,) = self._fit(
                        np.array(reference_model), np.ones((1, self.width), bool)
                    )
                    valid &= ((values - mean) @ precision * (values - mean)).sum(
                        axis=1
                    ) <= max_distance
                if valid.any():
                    groups, starts = np.unique(
                        batch["group"].to_numpy()[valid], return_index=True
                    )
                    blocks = np.split(
                        np.insert(values[valid], 0, 1.0, axis=1), starts[1:]
                    )
                    yield pa.record_batch(
                        {"group": groups, "moments": [(z.T @ z)[upper] for z in blocks]}
                    )

        partials = df.select(
            group.cast("bigint").alias("group"), features_col
        ).mapInArrow(compute_partial_moments, "group bigint, moments array<double>")
        cells = (
            partials.select("group", F.posexplode("moments"))
            .groupBy("group", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        return cells.groupBy("group").agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("moments")
        )

    def with_distances(
        self,
        df: DataFrame,
        group_col: str,
        features_col: str,
        models: DataFrame,
        fallback: Sequence[float],
    ) -> DataFrame:
        """Replace each feature vector with its distance from its group's model. Nulls are marginalised out.

        ``df`` must be staged. ``models`` has ``group_col`` and ``moments``; groups without a model use ``fallback``.
        Adds the squared Mahalanobis ``distance``, the number of features ``observed``, and ``culprit``, the index of
        the feature worst predicted by the others. Large groups are salted. Each salted group receives one copy of
        the model and inverts its covariance once per null pattern.
        """

        def score_group(table: pa.Table, model: pa.Table) -> pa.Table:
            values = (
                table[features_col]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, self.width)
            )
            observed = ~np.isnan(values)
            patterns, pattern_ids = np.unique(observed, axis=0, return_inverse=True)
            mean, precisions = self._fit(
                np.array(model["moments"][0].as_py() if len(model) else fallback),
                patterns,
            )
            residuals = np.where(observed, values - mean, 0.0)
            weighted = np.empty_like(values)
            for i, precision in enumerate(precisions):
                weighted[pattern_ids == i] = residuals[pattern_ids == i] @ precision.T
            worst_feature = np.argmax(
                weighted**2 / np.einsum("nii->ni", precisions)[pattern_ids], axis=1
            )
            scores = [
                (residuals * weighted).sum(axis=1),
                observed.sum(axis=1, dtype=np.int32),
                worst_feature.astype(np.int32),
            ]
            return pa.table(
                [*table.select(passthrough_schema.names).columns, *scores],
                names=output_schema.names,
            )

        passthrough_schema = df.drop(features_col).schema
        output_schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("distance double, observed int, culprit int"),
            ]
        )
        salt_counts = df.groupBy(group_col).agg(
            F.ceil(F.count("*") / ROWS_PER_PART).alias("_parts")
        )
        large_groups = salt_counts.where("_parts > 1")
        num_salts = F.expr("coalesce(_parts, 1)")
        numbered = df.withColumn("_part", F.monotonically_increasing_id()).join(
            large_groups, group_col, "left"
        )
        salted = numbered.withColumn("_part", F.col("_part") % num_salts).drop("_parts")
        salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_part")
        salted_models = models.join(large_groups, group_col, "left").select(
            group_col, salt, "moments"
        )
        return (
            salted.groupBy(group_col, "_part")
            .cogroup(salted_models.groupBy(group_col, "_part"))
            .applyInArrow(score_group, output_schema)
        )

    @staticmethod
    def _matrix(vectors: pa.Array) -> np.ndarray:
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )

    def _fit(
        self, moments: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the model's mean and a precision matrix for each pattern of observed features."""
        indices = np.zeros((self.width + 1, self.width + 1), dtype=int)
        indices[np.triu_indices(self.width + 1)] = np.arange(len(moments))
        averages = (moments / moments[0])[np.maximum(indices, indices.T)]
        mean = averages[0, 1:]
        covariances = (averages[1:, 1:] - np.outer(mean, mean)) * (
            patterns[:, :, None] & patterns[:, None, :]
        )
        return mean, np.linalg.inv(covariances + self.noise**2 * np.eye(self.width))
