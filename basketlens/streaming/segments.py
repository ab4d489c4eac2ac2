"""Incrementally update customer preference clusters as transactions arrive."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.clustering.kmeans import (
    KMeansFit,
    KMeansModel,
    refit_kmeans,
    fit_each,
)
from basketlens.operators.clustering.seeding import Sites
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.preferences import (
    RFM_FEATURES,
    aggregate_purchase_lines,
    build_features_from_lines,
    purchase_lines,
)
from basketlens.operators.features.scaling import ScalerModel, fit_standard_scaler
from basketlens.plans.customer_value_table import MAX_PARTS
from basketlens.plans.preference_analysis import CLUSTERS
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint
from basketlens.sources.snapshots import SnapshotStore
from basketlens.streaming.runs import STREAM_LOAD, start_foreach_batch

_CENTROIDS_SCHEMA = (
    "cluster_no INT, feature STRING, centre DOUBLE, mean DOUBLE, deviation DOUBLE"
)


class SegmentRefresh:
    """Maintains per-customer totals and centroids in one snapshot, from which cluster labels are derived.

    Each micro-batch appends totals for its own customers without rewriting the rest; the parts are compacted
    once there are ``MAX_PARTS``. The scaler is refit on the new totals, and k-means is warm-started from the
    stored centroids and run to convergence. Centroids are stored unscaled and keyed by feature name, so they
    stay valid when the scaling changes or new categories appear. Cluster IDs are stable. Only the first batch
    with enough customers fits from scratch; until then the labels are null.
    """

    _NAME = "segment_refresh"

    def __init__(
        self,
        transactions: DataFrame,
        products: DataFrame,
        output_dir: str,
        clusters: int = CLUSTERS,
    ):
        self._transactions = transactions
        self._products = products
        self._output_dir = output_dir
        self._clusters = clusters
        self._store = SnapshotStore(
            transactions.sparkSession, f"{output_dir}/{self._NAME}"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, it processes all available data and then stops."""
        return start_foreach_batch(
            self._transactions, self._refresh, self._output_dir, self._NAME, interval
        )

    def segments(self) -> DataFrame:
        """Return each customer's RFM, ``cluster_no``, and ``previous_cluster_no`` from before the last batch."""
        snapshot = self._store.current()
        totals = snapshot.accumulated("totals")
        previous_totals = totals.filter(col("batch") < snapshot.loads[STREAM_LOAD])
        current_df, previous_df = run_concurrently(
            snapshot.spark,
            lambda: _assign_segments(totals, snapshot.table("centres")),
            lambda: _assign_segments(
                previous_totals, snapshot.table("previous_centres")
            ),
        )
        return current_df.join(
            previous_df.selectExpr("customer_id", "cluster_no AS previous_cluster_no"),
            "customer_id",
            "left",
        )

    def centres(self) -> DataFrame:
        """Return the unscaled ``centre`` per cluster and feature, with the feature's mean and standard deviation."""
        return self._store.current().table("centres")

    def _refresh(self, transactions: DataFrame, batch_id: int) -> None:
        spark = transactions.sparkSession
        previous = self._store.latest()
        if previous is not None and previous.holds(STREAM_LOAD, batch_id):
            return
        new_totals = _aggregate_batch(
            purchase_lines(transactions, self._products), batch_id
        )
        extend = previous is not None and len(previous.folders) < MAX_PARTS
        if previous is not None and not extend:
            new_totals = new_totals.unionByName(
                _aggregate_batch(previous.accumulated("totals"), batch_id - 1)
            )
        new_totals = checkpoint(new_totals)
        features = build_features_from_lines(
            new_totals.unionByName(previous.accumulated("totals"))
            if extend
            else new_totals
        )
        scaler = fit_standard_scaler(features.points)
        points = scaler.apply(features.points)

        previous_centroid_rows = (
            [] if previous is None else previous.table("centres").collect()
        )
        model = (
            refit_kmeans(
                points,
                _model_from_centroid_rows(
                    previous_centroid_rows, features.names, scaler
                ),
            )
            if previous_centroid_rows
            else self._first_model(points)
        )
        centroid_rows = (
            []
            if model is None
            else _model_to_centroid_rows(model, features.names, scaler)
        )
        tables = {
            "totals": new_totals,
            "centres": create_local_dataframe(spark, centroid_rows, _CENTROIDS_SCHEMA),
            "previous_centres": create_local_dataframe(
                spark, previous_centroid_rows, _CENTROIDS_SCHEMA
            ),
        }
        self._store.publish(STREAM_LOAD, tables, batch_id, extend=extend)

    def _first_model(self, points: DataFrame) -> KMeansModel | None:
        model = fit_each(Sites.of(points), [self._clusters]).get(self._clusters)
        return None if model is None else KMeansFit.of(model, points).model


def _aggregate_batch(lines: DataFrame, batch_id: int) -> DataFrame:
    return aggregate_purchase_lines(lines).withColumn(
        "batch", lit(batch_id).cast("bigint")
    )


def _assign_segments(totals: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each customer's RFM and nearest cluster, using the scaling parameters stored with the centroids."""
    features = build_features_from_lines(totals)
    centroid_rows = centres.collect()
    labelled_df = features.points.withColumn("segment", lit(None).cast("int"))
    if centroid_rows:
        feature_stats = {
            row.feature: (row.mean, row.deviation) for row in centroid_rows
        }
        scaler = ScalerModel(*zip(*(feature_stats[name] for name in features.names)))
        labelled_df = _model_from_centroid_rows(
            centroid_rows, features.names, scaler
        ).label(scaler.apply(features.points))
    return labelled_df.select(
        "customer_id", *RFM_FEATURES, col("segment").alias("cluster_no")
    )


def _model_to_centroid_rows(
    model: KMeansModel, feature_names: Sequence[str], scaler: ScalerModel
) -> list[tuple]:
    return [
        (int(cluster_id), feature, scaled_value * stddev + mean, mean, stddev)
        for cluster_id, centroid in zip(model.segments, model.centres)
        for feature, scaled_value, mean, stddev in zip(
            feature_names, centroid, scaler.centres, scaler.spreads, strict=True
        )
    ]


def _model_from_centroid_rows(
    rows: Sequence[Row], feature_names: Sequence[str], scaler: ScalerModel
) -> KMeansModel:
    """Rebuild a model by scaling the stored centroids. Features for new categories default to zero before scaling."""
    centroid_values = {(row.cluster_no, row.feature): row.centre for row in rows}
    cluster_ids = sorted({row.cluster_no for row in rows})
    centroids = np.array(
        [
            [
                centroid_values.get((cluster_id, feature), 0.0)
                for feature in feature_names
            ]
            for cluster_id in cluster_ids
        ]
    )
    return KMeansModel(
        (centroids - scaler.centres) / scaler.spreads,
        np.array(cluster_ids, dtype=np.int32),
    )
