"""Check the invariants of queries that have no SQL equivalent on generated and messy tables."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketlens.queries import features, segments
from tests import brute_force
from tests.brute_force import assert_clusters_converged, collect_by_customer
from tests.compare import assert_same_rows, run_sql


def test_principal_components_and_coordinates(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, unscaled = brute_force.value_features(input_dir)
        pca = brute_force.RobustPca(unscaled)
        loadings = result_of(features.pca_variance, input_dir)
        np.testing.assert_allclose(loadings["loading"], pca.axes.ravel(), atol=1e-9)
        np.testing.assert_allclose(loadings["variance_share"], pca.shares.repeat(9))
        np.testing.assert_allclose(
            loadings["cumulative_share"], pca.shares.cumsum().repeat(9)
        )
        coordinates = [
            (ids[i], j + 1, float(x))
            for (i, j), x in np.ndenumerate(pca.place(unscaled))
        ]
        assert_same_rows(result_of(features.prepare_features, input_dir), coordinates)

    on_both_shops(check)


def test_preference_clusters(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, _, unscaled = brute_force.preference_features(input_dir)
        points = brute_force.standardize(unscaled)
        actual = collect_by_customer(
            result_of(segments.kmeans_segments, input_dir), ids
        )
        assert_clusters_converged(points, actual["cluster_no"], 3)
        np.testing.assert_allclose(
            actual["davies_bouldin"],
            brute_force.davies_bouldin(points, actual["cluster_no"]),
        )

    on_both_shops(check)


def test_profiles_and_category_mix_match_kmeans_clusters(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, feature_names, unscaled = brute_force.preference_features(input_dir)
        labels = np.array(
            collect_by_customer(result_of(segments.kmeans_segments, input_dir), ids)[
                "cluster_no"
            ]
        )
        sizes = np.bincount(labels)
        sums = dict(zip(feature_names, unscaled.T @ np.eye(3)[labels]))

        metrics = [sums[name] / sizes for name in ("recency", "frequency", "monetary")]
        metrics.append(sums["monetary"] / sums["frequency"])
        segment_names = ["Frequent Buyers"] * 3
        segment_names[occasional_label := metrics[1].argmin()] = "Occasional Shoppers"
        segment_names[
            np.where(np.arange(3) == occasional_label, -np.inf, metrics[3]).argmax()
        ] = "High-Spenders"
        assert_same_rows(
            result_of(segments.segment_profiles, input_dir),
            zip(range(3), segment_names, sizes.tolist(), *metrics),
        )

        categories = [name for name in feature_names if name.startswith("category:")]
        units = np.array([sums[name] for name in categories])
        shares = units / units.sum(axis=0)
        lifts = shares / (units.sum(axis=1) / units.sum())[:, None]
        expected_mix = [
            (k, categories[c][9:], int(units[c, k]), shares[c, k], lifts[c, k])
            for c, k in np.ndindex(units.shape)
        ]
        assert_same_rows(
            result_of(segments.segment_category_mix, input_dir), expected_mix
        )

    on_both_shops(check)


def test_segment_map_bins_clusters_on_first_two_principal_components(
    result_of, on_both_shops
):
    def check(input_dir: str) -> None:
        ids, _, unscaled = brute_force.preference_features(input_dir)
        labels = collect_by_customer(
            result_of(segments.kmeans_segments, input_dir), ids
        )["cluster_no"]
        points = brute_force.standardize(unscaled)
        axes = [
            axis * np.sign(max(axis, key=abs))
            for axis in np.linalg.svd(points, full_matrices=False).Vh[:2]
        ]
        bin_counts = Counter(
            zip(labels, *(np.floor(4 * points @ axis) / 4 for axis in axes))
        )
        assert_same_rows(
            result_of(segments.segment_map, input_dir),
            [(*key, count) for key, count in bin_counts.items()],
        )

    on_both_shops(check)


def test_demographic_clusters(result_of, on_both_shops):
    profiles_sql = """
        SELECT customer_id, min(region) AS region,
               floor(epoch((SELECT max(transaction_date) FROM shop_transactions) - min(signup_date)) / 86400) AS days
        FROM shop_customers GROUP BY customer_id HAVING count(signup_date) > 0"""

    def check(input_dir: str) -> None:
        profiles = {
            row["customer_id"]: row
            for row in run_sql(profiles_sql, input_dir).to_pylist()
        }
        buyer_ids, _, unscaled = brute_force.preference_features(input_dir)
        ids = [customer_id for customer_id in buyer_ids if customer_id in profiles]
        actual = collect_by_customer(
            result_of(segments.demographic_segments, input_dir), ids
        )
        assert actual["region"] == [
            profiles[customer_id]["region"] for customer_id in ids
        ]
        assert actual["tenure_days"] == [
            profiles[customer_id]["days"] for customer_id in ids
        ]
        one_hot_regions = [
            np.equal(np.array(actual["region"], dtype=object), region)
            for region in set(actual["region"]) - {None}
        ]
        feature_matrix = np.column_stack(
            [unscaled[np.isin(buyer_ids, ids)], actual["tenure_days"], *one_hot_regions]
        )
        assert_clusters_converged(
            brute_force.standardize(feature_matrix), actual["cluster_no"], 3
        )

    on_both_shops(check)


def test_kmeans_restarts_select_low_cost_fit(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, points = brute_force.reduced_points(input_dir)
        actual = collect_by_customer(
            result_of(segments.kmeans_restarts, input_dir), ids
        )
        assert_clusters_converged(points, actual["cluster_no"], 3)
        np.testing.assert_allclose(
            actual["within_ss"], brute_force.within_ss(points, actual["cluster_no"])
        )
        assert actual["within_ss"][0] <= 1.1 * brute_force.kmeans_cost(points, 3)

    on_both_shops(check)


def test_cluster_sweep_and_elbow_curve(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, points = brute_force.reduced_points(input_dir)
        sweep = result_of(segments.cluster_sweep, input_dir).to_pydict()
        curve = result_of(segments.elbow_curve, input_dir).to_pydict()
        ks = np.arange(2, 11)
        costs = np.array(sweep["within_ss"])
        total_ss = (points**2).sum()
        assert sweep["k"] == curve["k"] == ks.tolist()
        assert all(
            cost <= 1.15 * brute_force.kmeans_cost(points, k)
            for k, cost in zip(ks, costs)
        )
        np.testing.assert_allclose(
            sweep["calinski_harabasz"],
            (total_ss - costs) / (ks - 1) / (costs / (len(ids) - ks)),
        )
        assert np.flatnonzero(sweep["is_best"]).tolist() == [
            np.argmax(sweep["silhouette"])
        ]

        k3_labels = collect_by_customer(
            result_of(segments.kmeans_restarts, input_dir), ids
        )["cluster_no"]
        assert sweep["silhouette"][1] == pytest.approx(
            brute_force.silhouette_scores(points, k3_labels).mean()
        )
        assert sweep["davies_bouldin"][1] == pytest.approx(
            brute_force.davies_bouldin(points, k3_labels)
        )

        assert curve["bend"] == pytest.approx([None, *np.diff(costs, 2), None])
        assert np.flatnonzero(curve["is_elbow"]).tolist() == [
            1 + np.diff(costs, 2).argmax()
        ]

    on_both_shops(check)


def test_dbscan_matches_brute_force(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, points = brute_force.reduced_points(input_dir)
        assert_same_rows(
            result_of(segments.dbscan, input_dir), zip(ids, *brute_force.dbscan(points))
        )

    on_both_shops(check)


def test_model_selection_between_kmeans_and_dbscan(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        ids, points = brute_force.reduced_points(input_dir)
        actual = collect_by_customer(result_of(segments.auto_segments, input_dir), ids)
        [best_fit] = (
            result_of(segments.cluster_sweep, input_dir)
            .filter(pc.field("is_best"))
            .to_pylist()
        )
        dbscan_labels, _ = brute_force.dbscan(points)
        dbscan_score = (
            brute_force.silhouette_scores(points, dbscan_labels).mean()
            if len(set(dbscan_labels)) > 1
            else -1
        )

        assert set(actual["chosen_k"]) == {best_fit["k"]}
        np.testing.assert_allclose(actual["kmeans_silhouette"], best_fit["silhouette"])
        np.testing.assert_allclose(actual["dbscan_silhouette"], dbscan_score)
        assert best_fit["silhouette"] > dbscan_score
        assert set(actual["chosen_model"]) == {"kmeans"}
        assert_clusters_converged(points, actual["segment"], best_fit["k"])
        assert brute_force.silhouette_scores(
            points, actual["segment"]
        ).mean() == pytest.approx(best_fit["silhouette"])

        approx_result = collect_by_customer(
            result_of(segments.auto_segments_approx, input_dir), ids
        )
        exact_score = brute_force.silhouette_scores(
            points, approx_result["segment"]
        ).mean()
        np.testing.assert_allclose(
            approx_result["estimated_silhouette"], exact_score, atol=0.02
        )
        assert exact_score >= best_fit["silhouette"] - 0.04

    on_both_shops(check)


def test_value_profiles_match_selected_segments(result_of, messy_dir):
    ids, unscaled = brute_force.value_features(messy_dir)
    labels = np.array(
        collect_by_customer(result_of(segments.auto_segments_approx, messy_dir), ids)[
            "segment"
        ]
    )
    recency, frequency, total_spend, order_value, *_, clv = brute_force.cluster_means(
        unscaled, labels
    ).T
    segment_ids, sizes = np.unique(labels, return_counts=True)
    expected = zip(
        segment_ids.tolist(),
        sizes.tolist(),
        total_spend * sizes,
        recency,
        frequency,
        order_value,
        clv,
    )
    assert_same_rows(result_of(segments.value_segment_profiles, messy_dir), expected)


def test_fixed_k_segments_skip_cluster_sweep(result_of, messy_dir):
    fixed_k_result = result_of(segments.fixed_k_segments, messy_dir)
    restarts_result = result_of(segments.kmeans_restarts, messy_dir)
    assert set(fixed_k_result["chosen_k"].to_pylist()) == {3}
    assert_same_rows(
        fixed_k_result.select(["customer_id", "segment"]),
        restarts_result.select(["customer_id", "cluster_no"]),
    )


def test_saved_model_labels_current_customers_without_refitting(
    result_of, on_both_shops, tmp_path_factory
):
    def check(input_dir: str) -> None:
        transactions = pq.read_table(f"{input_dir}/shop_transactions.parquet")
        train_dir = tmp_path_factory.mktemp("earlier")
        cutoff = pc.max(transactions["transaction_date"]).as_py() - timedelta(days=90)
        pq.write_table(
            transactions.filter(pc.field("transaction_date") < cutoff),
            train_dir / "shop_transactions.parquet",
        )
        (train_ids, train_features), (current_ids, current_features) = map(
            brute_force.value_features, (str(train_dir), input_dir)
        )
        pca = brute_force.RobustPca(train_features)
        result = result_of(segments.apply_saved_segments, input_dir)

        assert set(
            collect_by_customer(result, sorted({*train_ids, *current_ids}))[
                "chosen_model"
            ]
        ) == {"kmeans"}
        train_labels = collect_by_customer(
            result.filter(pc.field("in_earlier")), train_ids
        )["earlier_segment"]
        current_labels = collect_by_customer(
            result.filter(pc.field("in_current")), current_ids
        )["current_segment"]
        assert_clusters_converged(
            pca.place(train_features), train_labels, len(set(train_labels))
        )
        centroids = brute_force.cluster_means(pca.place(train_features), train_labels)
        assert (
            np.mean(
                brute_force.pairwise_distances(
                    pca.place(current_features), centroids
                ).argmin(axis=1)
                == current_labels
            )
            >= 0.99
        )

    on_both_shops(check)
