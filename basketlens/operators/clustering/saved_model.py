"""Parquet persistence for a segmentation model together with its scaler and projection."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.clustering.dbscan import DensityModel
from basketlens.operators.clustering.kmeans import KMeansModel
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.projection import Projection, ReducedSpace
from basketlens.operators.features.scaling import ScalerModel
from basketlens.operators.features.value import with_feature_vector
from basketlens.sources.snapshots import SnapshotStore

_PARAMETERS_SCHEMA = (
    "features ARRAY<STRING>, medians ARRAY<DOUBLE>, ranges ARRAY<DOUBLE>, means ARRAY<DOUBLE>, "
    "axes ARRAY<ARRAY<DOUBLE>>, shares ARRAY<DOUBLE>, centres ARRAY<ARRAY<DOUBLE>>, segments ARRAY<INT>, radius DOUBLE"
)


@dataclass(frozen=True)
class SegmentModel:
    """The fitted preprocessing and clustering model needed to label customers from their unscaled features."""

    features: tuple[str, ...]
    space: ReducedSpace
    clusters: KMeansModel | DensityModel

    def label(self, features: DataFrame) -> DataFrame:
        """Return ``(customer_id, segment)`` for a DataFrame with the model's feature columns, without refitting."""
        points = self.space.place(with_feature_vector(features, self.features))
        return self.clusters.label(points).select("customer_id", "segment")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``. The previous snapshot stays current until the new one is fully written."""
        scaler = self.space.scaling
        projection = self.space.projection
        space_params = (
            self.features,
            scaler.centres,
            scaler.spreads,
            projection.means,
            projection.axes,
            projection.shares,
        )
        if isinstance(self.clusters, KMeansModel):
            tables = {}
            cluster_params = (
                self.clusters.centres.tolist(),
                self.clusters.segments.tolist(),
                None,
            )
        else:
            tables = {"core_points": self.clusters.core_points}
            cluster_params = (None, None, self.clusters.radius)
        tables["parameters"] = create_local_dataframe(
            spark, [(*space_params, *cluster_params)], _PARAMETERS_SCHEMA
        )
        SnapshotStore(spark, path).publish("fit", tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load the latest model saved at ``path``."""
        snapshot = SnapshotStore(spark, path).current()
        row = snapshot.table("parameters").first()
        if row.centres is None:
            cluster_model = DensityModel(snapshot.table("core_points"), row.radius)
        else:
            cluster_model = KMeansModel(
                np.array(row.centres), np.array(row.segments, dtype=np.int32)
            )
        space = ReducedSpace(
            ScalerModel(row.medians, row.ranges),
            Projection(row.means, row.axes, row.shares),
        )
        return cls(tuple(row.features), space, cluster_model)
