"""Principal component analysis (PCA) and dimensionality reduction for customer value segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketlens.functions.matrices import to_matrix
from basketlens.functions.vectors import project_vector
from basketlens.operators.common.small import create_local_dataframe, sum_over_batches
from basketlens.operators.features.scaling import ScalerModel, fit_robust_scaler

EXPLAINED_VARIANCE = 0.95

# Variance below this fraction of the mean square is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Projection:
    """Fitted PCA model: feature means, axes in descending order of variance, and explained variance ratios."""

    means: Sequence[float]
    axes: Sequence[Sequence[float]]
    shares: Sequence[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Project the ``vector`` column onto the principal axes, without whitening."""
        return df.withColumn("vector", project_vector("vector", self.means, self.axes))

    def leading(self, num_components: int) -> "Projection":
        """Return a projection with only the first ``num_components`` components."""
        return Projection(
            self.means, self.axes[:num_components], self.shares[:num_components]
        )

    def loadings(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return one loading per component and feature, with individual and cumulative explained variance ratios."""
        rows = [
            (
                index + 1,
                feature,
                loading,
                self.shares[index],
                sum(self.shares[: index + 1]),
            )
            for index, axis in enumerate(self.axes)
            for feature, loading in zip(features, axis, strict=True)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "component INT, feature STRING, loading DOUBLE, variance_share DOUBLE, cumulative_share DOUBLE",
        )


def fit_projection(
    df: DataFrame, num_features: int, explained: float = EXPLAINED_VARIANCE
) -> Projection:
    """Fit PCA, keeping the fewest components whose cumulative explained variance ratio exceeds ``explained``.

    The covariance matrix is computed in a single pass. Each axis is oriented so that its
    largest-magnitude loading is positive. Zero-variance input yields no components. The input should
    be roughly centred, as it is after scaling, to avoid losing precision in the cross products.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), to_matrix(batch["vector"])])
        return (augmented.T @ augmented).ravel()

    gram = sum_over_batches(
        df.select("vector"), compute_gram_matrix, (num_features + 1) ** 2
    ).reshape(num_features + 1, -1)
    moments = gram / max(gram[0, 0], 1)
    means = moments[0, 1:].tolist()
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    if np.trace(covariance) <= _VARIANCE_TOLERANCE * np.trace(moments[1:, 1:]):
        return Projection(means, [], [])

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variance_ratios = np.maximum(eigenvalues[::-1], 0) / np.trace(covariance)
    num_components = (
        int(np.searchsorted(np.cumsum(variance_ratios), explained, side="right")) + 1
    )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:num_components]
    ]
    return Projection(
        means,
        [axis.tolist() for axis in axes],
        variance_ratios[:num_components].tolist(),
    )


@dataclass(frozen=True)
class ReducedSpace:
    """Fitted pipeline of robust scaling followed by PCA, reusable on any set of customers."""

    scaling: ScalerModel
    projection: Projection

    @classmethod
    def fit(
        cls, df: DataFrame, num_features: int, explained: float = EXPLAINED_VARIANCE
    ) -> "ReducedSpace":
        """Fit the scaler and PCA from unscaled feature vectors."""
        scaler = fit_robust_scaler(df, num_features)
        return cls(scaler, fit_projection(scaler.apply(df), num_features, explained))

    def place(self, df: DataFrame) -> DataFrame:
        """Return ``(customer_id, vector)`` in the reduced space, or no rows if there are no components."""
        projected_df = self.projection.apply(self.scaling.apply(df)).select(
            "customer_id", "vector"
        )
        return projected_df.filter(lit(len(self.projection.axes) > 0))
