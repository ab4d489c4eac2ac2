"""Top-k cosine similarity search per customer, without scoring all pairs.

For unit vectors, a higher cosine means a shorter distance. The first pass searches each customer's own cell.
The k-th match found there bounds the distance to any better match, and a second pass searches only the cells
within that radius. Tasks return a few matches per customer, never the full score matrix. The
approximate search also prunes cells that can provably improve a match only slightly.

Matches are ranked by score rounded to nine decimal places and then by id, so that tie-breaking
does not depend on floating-point error. A zero vector scores 0 against every vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    xxhash64,
)

from basketlens.functions.matrices import (
    CHUNK_ENTRIES,
    encode,
    group_members,
    row_slices,
    to_matrix,
)
from basketlens.functions.vectors import l2_normalize
from basketlens.operators.spatial.cells import (
    MAX_DISTANCE,
    iter_selected_row_batches,
    split_into_leaves,
)
from basketlens.operators.spatial.index import PointIndex, get_id_type
from basketlens.runtime.workspace import checkpoint

SCORE_DECIMALS = 9
MIN_COSINE_SCORE = -1.0

# Maximum number of customers that ``find_top_matches_broadcast`` ships with its tasks.
MAX_BROADCAST_CUSTOMERS = 5_000

# Within a task, a match is encoded as one exactly representable double: its rounded score scaled to an
# integer, times this span, plus a tie-breaker that is greater for a lower id.
_ID_SPAN = 2.0**22

# The score error of an approximate match against the exact match at the same rank is capped by both
# this absolute value and this fraction of its own gap to a perfect score.
MAX_APPROX_ERROR = 0.01
_APPROX_ERROR_FRACTION = 0.5

# The cosine of unit vectors within this distance is guaranteed to round to 1.
_PERFECT_MATCH_DISTANCE = (0.99 * 10.0**-SCORE_DECIMALS) ** 0.5


@dataclass(frozen=True)
class MatchRule:
    """Search settings: matches per customer, minimum score, and an optional column that must be equal.

    If ``exact`` is false, some matches may be slightly suboptimal, but their reported scores are still exact.
    """

    count: int = 3
    min_score: float = MIN_COSINE_SCORE
    within: str | None = None
    exact: bool = True

    def __post_init__(self) -> None:
        if self.count < 1 or not MIN_COSINE_SCORE <= self.min_score <= 1:
            raise ValueError(
                "A search needs at least one match per customer, and a least score from -1 to 1."
            )

    def reach(self, kth_scores: np.ndarray) -> np.ndarray:
        """Return each customer's search radius. No approximation applies until a customer has enough matches."""
        allowed_error = (
            0
            if self.exact
            else np.minimum(MAX_APPROX_ERROR, _APPROX_ERROR_FRACTION * (1 - kth_scores))
        )
        return _max_distance_for_score(
            kth_scores + allowed_error * (kth_scores > self.min_score)
        )


def rank_matches(scored_pairs: DataFrame, top_k: int) -> DataFrame:
    """Rank each customer's ``(similar_customer_id, similarity_score)`` rows and keep the best ``top_k``."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.round("similarity_score", SCORE_DECIMALS).desc(), "similar_customer_id"
    )
    return (
        scored_pairs.filter(col("customer_id") != col("similar_customer_id"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("match_rank"),
            *scored_pairs.drop("customer_id").columns,
        )
        .filter(col("match_rank") <= top_k)
    )


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, rule: MatchRule
) -> DataFrame:
    """Find the top matches for each query point among the candidates, excluding self-matches."""
    index, query_index = _build_indexes(queries, candidates, rule)

    def search(routed_probes: DataFrame) -> DataFrame:
        return index.visit(
            routed_probes,
            _TileSearch(rule),
            _build_match_schema(queries, rule),
            query_index.size,
        )

    probes = _with_score_threshold(query_index.rows, rule).withColumnRenamed(
        "cell", "own_cell"
    )
    first_pass = rank_matches(
        search(probes.withColumn("cells", array("own_cell"))), rule.count
    )
    if index.cells is None:
        return first_pass

    first_pass = checkpoint(first_pass)
    kth_scores = first_pass.filter(col("match_rank") == rule.count).select(
        "customer_id", "similarity_score"
    )
    updated_probes = (
        probes.join(kth_scores, "customer_id", "left")
        .withColumn(
            "floor", coalesce(F.round("similarity_score", SCORE_DECIMALS), "floor")
        )
        .drop("similarity_score")
    )
    # Each cell keeps a bitmask of its groups, so a customer in a rare group can skip cells without that group.
    group_bit = (
        expr(f"shiftleft(1L, pmod(hash(`{rule.within}`), 63))")
        if rule.within
        else lit(1)
    )
    group_mask_agg = (bit_or(group_bit), 0) if rule.within else None
    plan_fn = partial(_plan_second_pass, rule, index.id_order())
    second_pass = search(
        index.route(
            updated_probes.withColumn("group_bit", group_bit), plan_fn, group_mask_agg
        ).drop("group_bit")
    )
    return rank_matches(
        first_pass.drop("match_rank").unionByName(second_pass), rule.count
    )


def find_top_matches_broadcast(
    queries: DataFrame, candidates: DataFrame, rule: MatchRule
) -> DataFrame:
    """Like ``find_top_matches``, but broadcast a small set of queries to avoid shuffling the candidates."""
    probes = (
        _with_score_threshold(_to_unit_vectors(queries, rule), rule)
        .limit(MAX_BROADCAST_CUSTOMERS + 1)
        .toArrow()
    )
    if not 0 < len(probes) <= MAX_BROADCAST_CUSTOMERS:
        return find_top_matches(queries, candidates, rule)
    search = _TileSearch(rule)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from search(probes, pa.table(batch)).to_batches()

    return rank_matches(
        _to_unit_vectors(candidates, rule).mapInArrow(
            search_batches, _build_match_schema(queries, rule)
        ),
        rule.count,
    )


def _plan_second_pass(
    rule: MatchRule,
    id_order: np.ndarray,
    probes: pa.RecordBatch,
    near: np.ndarray,
    far: np.ndarray,
    groups: np.ndarray | None,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Select the cells, other than each probe's own, that could contain a better match."""
    is_other_cell = np.arange(len(id_order)) != probes["own_cell"].to_numpy()[:, None]
    cell_mask = is_other_cell & (
        near <= rule.reach(probes["floor"].to_numpy())[:, None]
    )
    if groups is not None:
        cell_mask &= (probes["group_bit"].to_numpy()[:, None] & groups) != 0
    elif rule.count < len(id_order):
        # After scaling, one outlier account can make all other customers perfect matches. Ties break by id,
        # so a probe can skip any cell ranked after enough cells that contain only perfect matches.
        perfect_cell_ranks = np.where(
            far <= _PERFECT_MATCH_DISTANCE, id_order, len(id_order)
        )
        cell_mask &= (
            id_order
            <= np.partition(perfect_cell_ranks, rule.count, axis=1)[:, [rule.count]]
        )
    return probes, cell_mask


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search within one tile. Keeps one extra match per probe, since one may be a self-match."""

    rule: MatchRule

    def __call__(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("customer_id")
        probe_vectors = to_matrix(probes["vector"])
        point_vectors = to_matrix(points["vector"])
        thresholds = probes["floor"].to_numpy()
        pairs = [np.empty((2, 0), dtype=np.int64)]
        for probe_rows, point_rows in self._groups(probes, points):
            left, right = self._best(
                probe_vectors[probe_rows],
                point_vectors[point_rows],
                thresholds[probe_rows],
            )
            pairs.append(np.stack([probe_rows[left], point_rows[right]]))
        left, right = np.hstack(pairs)
        scores = np.empty(len(left))
        for chunk in row_slices(len(left), probe_vectors.shape[1], CHUNK_ENTRIES):
            scores[chunk] = (
                probe_vectors[left[chunk]] * point_vectors[right[chunk]]
            ).sum(axis=1)
        matches = {
            "customer_id": probes["customer_id"].take(left),
            "similar_customer_id": points["customer_id"].take(right),
            "similarity_score": np.clip(scores, -1, 1),
        }
        if self.rule.within:
            matches[self.rule.within] = probes[self.rule.within].take(left)
        return pa.table(matches)

    def _groups(
        self, probes: pa.Table, points: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the probe and point row indices of each group within which matches are allowed."""
        if self.rule.within is None:
            return [(np.arange(len(probes)), np.arange(len(points)))]
        groups, codes_by_side = encode(
            probes[self.rule.within], points[self.rule.within]
        )
        members = zip(*(group_members(codes, len(groups)) for codes in codes_by_side))
        return [
            (probe_rows, point_rows)
            for probe_rows, point_rows in members
            if len(probe_rows) and len(point_rows)
        ]

    def _best(
        self,
        probe_vectors: np.ndarray,
        point_vectors: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and point indices of the top matches, searching the nearest leaf and then those in range."""
        top_k = self.rule.count + 1
        score_scale = 10.0**SCORE_DECIMALS
        # Each row is sorted ascending and starts with sentinels that any match meeting the threshold replaces.
        top_keys = np.repeat(
            np.rint(thresholds * score_scale)[:, None] * _ID_SPAN, top_k, axis=1
        )

        def update_top_k(probe_rows: np.ndarray, leaf_rows: np.ndarray) -> None:
            candidate_keys = np.rint(
                probe_vectors[probe_rows] @ point_vectors[leaf_rows].T * score_scale
            ) * _ID_SPAN + (_ID_SPAN - 1 - leaf_rows)
            merged_keys = np.partition(
                np.hstack([top_keys[probe_rows], candidate_keys]),
                len(leaf_rows),
                axis=1,
            )
            top_keys[probe_rows] = np.sort(merged_keys[:, len(leaf_rows) :], axis=1)

        def get_kth_scores(rows: slice | np.ndarray) -> np.ndarray:
            return np.floor(top_keys[rows, 0] / _ID_SPAN) / score_scale

        # Most leaves in range contain no better match, so prefilter in float32, which is twice as fast.
        probes_f32 = probe_vectors.astype(np.float32)
        points_f32 = point_vectors.astype(np.float32)
        f32_tolerance = (probe_vectors.shape[1] + 2) * np.finfo(np.float32).eps

        leaves, members = split_into_leaves(point_vectors)
        for rows, lower_bounds, _ in leaves.bounds(probe_vectors):
            nearest_mask = _nearest_cell_mask(lower_bounds)
            for leaf_rows, is_nearest in zip(members, nearest_mask.T):
                for probe_rows in iter_selected_row_batches(
                    rows, is_nearest, len(leaf_rows)
                ):
                    update_top_k(probe_rows, leaf_rows)
            search_radii = self.rule.reach(get_kth_scores(rows))
            for leaf_rows, in_range in zip(
                members, ((lower_bounds <= search_radii[:, None]) & ~nearest_mask).T
            ):
                for probe_rows in iter_selected_row_batches(
                    rows, in_range, len(leaf_rows)
                ):
                    max_scores = (probes_f32[probe_rows] @ points_f32[leaf_rows].T).max(
                        axis=1
                    )
                    update_top_k(
                        probe_rows[
                            max_scores >= get_kth_scores(probe_rows) - f32_tolerance
                        ],
                        leaf_rows,
                    )

        tie_breakers = (top_keys % _ID_SPAN).astype(np.int64)
        return (
            np.nonzero(tie_breakers)[0],
            int(_ID_SPAN) - 1 - tie_breakers[tie_breakers > 0],
        )


def _to_unit_vectors(points: DataFrame, rule: MatchRule) -> DataFrame:
    columns = ["customer_id", l2_normalize("vector").alias("vector")]
    return (
        points.select(*columns, rule.within).dropna(subset=[rule.within])
        if rule.within
        else points.select(*columns)
    )


def _with_score_threshold(probes: DataFrame, rule: MatchRule) -> DataFrame:
    return probes.withColumn("floor", lit(float(rule.min_score)))


def _build_indexes(
    queries: DataFrame, candidates: DataFrame, rule: MatchRule
) -> tuple[PointIndex, PointIndex]:
    """Index the pruned candidates and the query points as unit vectors, using the same cells."""
    candidate_index = PointIndex.build(_to_unit_vectors(candidates, rule))
    query_index = (
        candidate_index
        if queries is candidates
        else candidate_index.alongside(_to_unit_vectors(queries, rule))
    )
    if candidate_index.cells is None:
        return candidate_index, query_index
    # Among duplicate candidates, only the lowest ids can be selected. Spark applies the limit before the
    # shuffle, and the hash lets the sort avoid comparing whole vectors.
    dedup_window = Window.partitionBy(
        xxhash64("vector"), *candidate_index.rows.drop("customer_id").columns
    )
    ranked_candidates = candidate_index.rows.withColumn(
        "copy", row_number().over(dedup_window.orderBy("customer_id"))
    )
    return (
        candidate_index.thinned(
            ranked_candidates.filter(col("copy") <= rule.count + 1).drop("copy")
        ),
        query_index,
    )


def _build_match_schema(queries: DataFrame, rule: MatchRule) -> str:
    group_field = (
        f", `{rule.within}` {queries.schema[rule.within].dataType.simpleString()}"
        if rule.within
        else ""
    )
    return f"customer_id {get_id_type(queries)}, similar_customer_id {get_id_type(queries)}, similarity_score DOUBLE{group_field}"


def _nearest_cell_mask(near: np.ndarray) -> np.ndarray:
    return np.arange(near.shape[1]) == near.argmin(axis=1)[:, None]


def _max_distance_for_score(scores: np.ndarray) -> np.ndarray:
    """Return the maximum distance between two unit vectors whose cosine rounds to at least the score.

    A customer with too few matches and no minimum score gets ``MAX_DISTANCE``, so all non-empty cells are searched.
    """
    return np.where(
        scores > MIN_COSINE_SCORE,
        np.sqrt(np.maximum(2 - 2 * (scores - 10.0**-SCORE_DECIMALS), 0)),
        MAX_DISTANCE,
    )
