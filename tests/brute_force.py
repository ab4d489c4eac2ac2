"""Brute-force reference implementations using full distance matrices. Rows are ordered by id."""

import numpy as np
import pyarrow as pa

from basketlens.queries import features_sql
from tests.compare import run_sql


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def cosine_similarities(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1)
    norms[norms == 0] = 1
    return points @ points.T / np.outer(norms, norms)


def top_k_matches(
    ids: list, scores: np.ndarray, allowed: np.ndarray | bool = True, count: int = 3
) -> list[tuple]:
    """Return each id's top ``count`` matches among the allowed pairs as ``(id, rank, match id, score)``."""
    allowed = allowed & ~np.eye(len(ids), dtype=bool)
    rows = []
    for i, row_id in enumerate(ids):
        order = np.argsort(-scores[i].round(9), kind="stable")
        rows += [
            (row_id, rank, ids[j], float(scores[i, j]))
            for rank, j in enumerate(order[allowed[i, order]][:count], 1)
        ]
    return rows


def dbscan(
    points: np.ndarray, radius: float = 0.5, min_neighbours: int = 5
) -> tuple[list[int], list[str]]:
    """Return the DBSCAN cluster labels and point types (core, border or noise)."""
    adjacency = pairwise_distances(points, points) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] == -1:
            members = adjacency[start]
            while (
                expanded := adjacency[members & is_core].any(axis=0)
            ).sum() > members.sum():
                members = expanded
            labels[members & (labels == -1)] = labels.max() + 1
    return (
        labels.tolist(),
        np.where(is_core, "core", np.where(labels >= 0, "border", "noise")).tolist(),
    )


def silhouette_scores(points: np.ndarray, labels) -> np.ndarray:
    labels, distances = np.asarray(labels), pairwise_distances(points, points)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (n_other_members := (labels == label).sum() - 1) > 0:
            a = distances[i, labels == label].sum() / n_other_members
            b = min(
                distances[i, labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def cluster_means(points: np.ndarray, labels) -> np.ndarray:
    return np.array(
        [
            points[np.asarray(labels) == label].mean(axis=0)
            for label in np.unique(labels)
        ]
    )


def within_ss(points: np.ndarray, labels) -> float:
    _, cluster_ids = np.unique(labels, return_inverse=True)
    return float(((points - cluster_means(points, labels)[cluster_ids]) ** 2).sum())


def davies_bouldin(points: np.ndarray, labels) -> float:
    _, cluster_ids = np.unique(labels, return_inverse=True)
    means = cluster_means(points, labels)
    scatter = np.bincount(
        cluster_ids, np.linalg.norm(points - means[cluster_ids], axis=1)
    ) / np.bincount(cluster_ids)
    distances = pairwise_distances(means, means)
    return float(
        (np.add.outer(scatter, scatter) / np.where(distances > 0, distances, np.inf))
        .max(axis=1)
        .mean()
    )


def kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten standard k-means++ runs."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
        ):
            centroids = cluster_means(points, labels)
        costs.append(within_ss(points, labels))
    return min(costs)


def assert_clusters_converged(points: np.ndarray, labels, k: int) -> None:
    """Assert k clusters, numbered by first appearance, with at least 99% of points assigned to the nearest centroid."""
    assert list(dict.fromkeys(labels)) == list(range(k))
    distances = pairwise_distances(points, cluster_means(points, labels))
    assert (
        np.mean(
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-12
        )
        >= 0.99
    )


def standardize(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(axis=0)) / np.where(
        np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), np.inf
    )


class RobustPca:
    """Robust scaling followed by PCA using singular value decomposition."""

    def __init__(self, features: np.ndarray):
        q1, self.median, q3 = np.quantile(features, [0.25, 0.5, 0.75], axis=0)
        self.spread = np.where(q3 > q1, q3 - q1, 1)
        self.mean = ((features - self.median) / self.spread).mean(axis=0)
        _, singular, axes = np.linalg.svd(
            (features - self.median) / self.spread - self.mean, full_matrices=False
        )
        variance_ratios = singular**2 / (singular**2).sum()
        n_components = int((np.cumsum(variance_ratios) <= 0.95).sum()) + 1
        self.shares = variance_ratios[:n_components]
        self.axes = np.array(
            [axis * np.sign(max(axis, key=abs)) for axis in axes[:n_components]]
        )

    def place(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.median) / self.spread - self.mean) @ self.axes.T


def value_features(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the customer ids and the nine unscaled value features, computed with SQL."""
    table = run_sql(features_sql.COMPLETE_VALUE_FEATURES, data_dir).sort_by(
        "customer_id"
    )
    return table["customer_id"].to_pylist(), np.column_stack(table.columns[1:]).astype(
        float
    )


def reduced_points(data_dir: str) -> tuple[list[str], np.ndarray]:
    ids, features = value_features(data_dir)
    return ids, RobustPca(features).place(features)


def preference_features(data_dir: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return the customer ids, feature names and unscaled preference features, computed with SQL."""
    table = run_sql(features_sql.PREFERENCE_FEATURES, data_dir)
    table = table.sort_by([("customer_id", "ascending"), ("feature", "ascending")])
    ids, names = (
        table[column].unique().to_pylist() for column in ("customer_id", "feature")
    )
    return ids, names, table["raw_value"].to_numpy().reshape(len(ids), len(names))


def collect_by_customer(result: pa.Table, ids: list[str]) -> dict[str, list]:
    """Return the result's columns sorted by customer id, asserting exactly one row for each of ``ids``."""
    columns = result.sort_by("customer_id").to_pydict()
    assert columns["customer_id"] == ids
    return columns
