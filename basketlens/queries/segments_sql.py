"""DuckDB reference SQL for the clustering evaluation metrics of the purchase-frequency bands."""

from basketlens.operators.features.value import VALUE_FEATURES
from basketlens.queries.features_sql import COMPLETE_VALUE_FEATURES, VALUE_POINTS

_MEAN = f"[{', '.join(f'avg(vector[{i + 1}])' for i in range(len(VALUE_FEATURES)))}]"

_BANDS = f"""
    points AS MATERIALIZED (
        SELECT customer_id, vector, CASE WHEN frequency < 2 THEN 0 WHEN frequency < 10 THEN 1 ELSE 2 END AS band
        FROM {VALUE_POINTS} JOIN ({COMPLETE_VALUE_FEATURES}) USING (customer_id)
    ),
    bands AS (SELECT band, count(*) AS size, {_MEAN} AS mean FROM points GROUP BY band),
    overall AS (
        SELECT count(*) AS n, count(DISTINCT band) AS k, k BETWEEN 2 AND n - 1 AS is_scored, {_MEAN} AS centre
        FROM points
    )"""

BAND_SILHOUETTES = f"""
    WITH {_BANDS},
    distances AS (
        SELECT p.customer_id, q.band = p.band AS is_own, avg(list_distance(p.vector, q.vector)) AS distance
        FROM points p JOIN points q ON p.customer_id <> q.customer_id GROUP BY p.customer_id, p.band, q.band
    ), scores AS (
        SELECT band, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b,
               CASE WHEN (SELECT is_scored FROM overall) THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END
                   AS score
        FROM points LEFT JOIN distances USING (customer_id) GROUP BY customer_id, band
    )
    SELECT band, count(*) AS customer_count, avg(score) AS band_silhouette,
           (SELECT avg(score) FROM scores) AS silhouette
    FROM scores GROUP BY band"""

BAND_CALINSKI_HARABASZ = f"""
    WITH {_BANDS},
    inside AS (
        SELECT coalesce(sum(list_distance(vector, mean) ** 2), 0) AS within_ss FROM points JOIN bands USING (band)
    ),
    across AS (SELECT coalesce(sum(size * list_distance(mean, centre) ** 2), 0) AS between_ss FROM bands, overall)
    SELECT n AS customer_count, k::INT AS band_count, within_ss, between_ss,
           CASE WHEN NOT is_scored THEN NULL WHEN within_ss < 1e-20 THEN 1
                ELSE (between_ss / (k - 1)) / (within_ss / (n - k)) END AS calinski_harabasz
    FROM overall, inside, across"""

BAND_DAVIES_BOULDIN = f"""
    WITH {_BANDS},
    scattered AS (
        SELECT band, size, mean, avg(list_distance(vector, mean)) AS scatter
        FROM points JOIN bands USING (band) GROUP BY band, size, mean
    )
    SELECT a.band, a.size AS customer_count, a.scatter,
           CASE WHEN is_scored
                THEN coalesce(max((a.scatter + b.scatter) / nullif(list_distance(a.mean, b.mean), 0)), 0)
           END AS worst_ratio,
           avg(worst_ratio) OVER () AS davies_bouldin
    FROM scattered a, scattered b, overall GROUP BY a.band, a.size, a.scatter, is_scored"""
