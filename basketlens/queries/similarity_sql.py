"""DuckDB reference SQL for the lookalike queries, using brute-force pairwise scoring."""

from basketlens.queries.features_sql import (
    HIGH_VALUE_CUSTOMERS,
    VALUE_POINTS,
    build_preference_features_sql,
    build_preferences_sql,
)
from basketlens.queries.shared_sql import TRANSACTIONS, elapsed_days_sql


def _build_preference_points_sql(source: str) -> str:
    return f"""(
        SELECT customer_id, list(scaled_value ORDER BY feature) AS vector
        FROM {build_preference_features_sql(source)} GROUP BY customer_id
    )"""


def _build_pairwise_scores_sql(points: str) -> str:
    return f"""(
        WITH points AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM {points})
        SELECT a.customer_id, b.customer_id AS similar_customer_id,
               coalesce(list_dot_product(a.vector, b.vector) / nullif(a.length * b.length, 0), 0) AS similarity_score
        FROM points a JOIN points b ON a.customer_id <> b.customer_id
    )"""


def _best(scores: str, count: int = 3) -> str:
    return f"""
        SELECT customer_id,
               row_number()
                   OVER (PARTITION BY customer_id ORDER BY round(similarity_score, 9) DESC, similar_customer_id)
                   ::INT AS match_rank,
               * EXCLUDE (customer_id)
        FROM {scores} QUALIFY match_rank <= {count}"""


_PREFERENCE_POINTS = _build_preference_points_sql(TRANSACTIONS)
_PREFERENCE_SCORES = _build_pairwise_scores_sql(_PREFERENCE_POINTS)
_MEETS_THRESHOLD = "round(similarity_score, 9) >= 0.5"

LOOKALIKES = _best(_PREFERENCE_SCORES)

_PROFILE_POINTS = f"""(
    WITH bought AS {build_preference_features_sql(TRANSACTIONS)},
    profiles AS (
        SELECT customer_id, min(region) AS region,
               {elapsed_days_sql("min(signup_date)", "(SELECT max(transaction_date) FROM shop_transactions)")} AS tenure
        FROM shop_customers SEMI JOIN bought USING (customer_id) GROUP BY customer_id HAVING count(signup_date) > 0
    ),
    unscaled AS (
        SELECT customer_id, feature, raw_value FROM bought SEMI JOIN profiles USING (customer_id)
        UNION ALL SELECT customer_id, 'tenure', tenure FROM profiles
        UNION ALL SELECT customer_id, 'region:' || name, (region IS NOT DISTINCT FROM name)::INT
                  FROM profiles, (SELECT DISTINCT region AS name FROM profiles WHERE region IS NOT NULL)
    )
    SELECT customer_id, list(if(spread > 1e-12 * abs(mean), (raw_value - mean) / spread, 0) ORDER BY feature) AS vector
    FROM unscaled
    JOIN (SELECT feature, avg(raw_value) AS mean, stddev_pop(raw_value) AS spread FROM unscaled GROUP BY feature)
        USING (feature)
    GROUP BY customer_id
)"""

PROFILE_LOOKALIKES = _best(_build_pairwise_scores_sql(_PROFILE_POINTS))

GOOD_VALUE_LOOKALIKES = _best(
    f"(SELECT * FROM {_build_pairwise_scores_sql(VALUE_POINTS)} WHERE {_MEETS_THRESHOLD})"
)

FIRST_LOOKALIKES = f"SELECT * FROM ({LOOKALIKES}) QUALIFY dense_rank() OVER (ORDER BY customer_id) <= 20"

REGIONAL_LOOKALIKES = _best(f"""(
    WITH regions AS (SELECT customer_id, min(region) AS region FROM shop_customers GROUP BY customer_id)
    SELECT s.*, a.region
    FROM {_PREFERENCE_SCORES} s
    JOIN regions a ON a.customer_id = s.customer_id
    JOIN regions b ON b.customer_id = s.similar_customer_id
    WHERE a.region = b.region AND {_MEETS_THRESHOLD}
)""")

SIMILARITY_REACH = f"""
    SELECT customer_id, count(*) FILTER ({_MEETS_THRESHOLD}) AS similar_count, avg(similarity_score) AS mean_similarity
    FROM {VALUE_POINTS} LEFT JOIN {_build_pairwise_scores_sql(VALUE_POINTS)} USING (customer_id) GROUP BY customer_id"""

PURCHASE_SCORES = """(
    WITH bought AS (
        SELECT customer_id, product_id, sum(quantity)::DOUBLE AS units,
               sqrt(sum(units * units) OVER (PARTITION BY customer_id)) AS length
        FROM shop_transactions WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id
    )
    SELECT a.customer_id, b.customer_id AS similar_customer_id,
           sum(a.units * b.units) / any_value(a.length * b.length) AS similarity_score
    FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
    GROUP BY a.customer_id, b.customer_id HAVING sum(a.units * b.units) > 0
)"""

PURCHASE_MATCHES = _best(PURCHASE_SCORES)

_SCORES_AGAINST_SEEDS = f"""(
    WITH seeds AS (SELECT customer_id FROM ({HIGH_VALUE_CUSTOMERS}))
    SELECT * FROM {_PREFERENCE_SCORES} WHERE customer_id NOT IN (FROM seeds) AND similar_customer_id IN (FROM seeds)
)"""

EXPANDED_AUDIENCE = f"""
    SELECT customer_id, similar_customer_id AS seed_customer_id, similarity_score,
           row_number() OVER (ORDER BY round(similarity_score, 9) DESC, customer_id) AS audience_rank
    FROM ({_best(_SCORES_AGAINST_SEEDS, count=1)})"""

LOOKALIKE_OFFERS = f"""
    WITH purchases AS (SELECT * FROM shop_transactions WHERE product_id IS NOT NULL AND quantity > 0)
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY supporters DESC, units DESC, product_id)::INT
               AS offer_rank,
           product_id, supporters, units
    FROM (SELECT m.customer_id, p.product_id, count(DISTINCT p.customer_id)::INT AS supporters,
                 sum(quantity)::BIGINT AS units
          FROM ({LOOKALIKES}) m JOIN purchases p ON p.customer_id = m.similar_customer_id
          GROUP BY m.customer_id, p.product_id)
    ANTI JOIN purchases USING (customer_id, product_id)
    QUALIFY offer_rank <= 3"""

LOOKALIKE_GROUPS = f"""
    WITH RECURSIVE matches AS MATERIALIZED ({LOOKALIKES}),
    links AS (
        SELECT customer_id, similar_customer_id FROM matches
        INTERSECT SELECT similar_customer_id, customer_id FROM matches
    ), reached AS (
        SELECT customer_id, customer_id AS member FROM {_PREFERENCE_POINTS}
        UNION SELECT r.customer_id, l.similar_customer_id FROM reached r JOIN links l ON l.customer_id = r.member
    )
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id"""

_HOLDOUT_CUTOFF = (
    "(SELECT max(transaction_date) - INTERVAL 90 DAY FROM shop_transactions)"
)
_TRAIN_TRANSACTIONS = (
    f"(SELECT * FROM {TRANSACTIONS} WHERE transaction_date < {_HOLDOUT_CUTOFF})"
)
_HOLDOUT_TRANSACTIONS = (
    f"(SELECT * FROM {TRANSACTIONS} WHERE transaction_date >= {_HOLDOUT_CUTOFF})"
)

HOLDOUT_ACCURACY = f"""
    WITH favourites AS (
        SELECT customer_id, category FROM {build_preferences_sql(_HOLDOUT_TRANSACTIONS)} WHERE units > 0
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, category) = 1
    ), pairs AS (
        SELECT match_rank, a.category = b.category AS is_hit
        FROM ({_best(_build_pairwise_scores_sql(_build_preference_points_sql(_TRAIN_TRANSACTIONS)))}) m
        JOIN favourites a ON a.customer_id = m.customer_id
        JOIN favourites b ON b.customer_id = m.similar_customer_id
    ), shares AS (SELECT count(*) / sum(count(*)) OVER () AS share FROM favourites GROUP BY category)
    SELECT range::INT AS match_rank, count(is_hit) AS pair_count, count(*) FILTER (is_hit) AS hit_count,
           hit_count / nullif(pair_count, 0) AS hit_rate, (SELECT sum(share * share) FROM shares) AS chance_rate
    FROM range(1, 4) LEFT JOIN pairs ON pairs.match_rank = range GROUP BY range"""
