"""Blockwise search for the top-k candidate pairs between query baskets and all other baskets.

Products are indexed by descending popularity. A basket's *prefix norm* at a product is the L2 norm of its
vector up to that product, including popular products. Two baskets' overlap up to that point adds at most the
product of their prefix norms to the score, so long posting lists (a product's buyers) are scanned only while
that bound is large enough.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.functions.matrices import encode
from basketlens.operators.similarity.best_sellers import SCORE_TOLERANCE

# Target number of (basket, product) entries per block.
BLOCK_ENTRIES = 1_000_000

# The unscanned part of a score stays this far below the lower bound. Any positive margin gives the same matches.
_MARGIN = 0.1

# Number of multiplications per vectorized batch.
_PAIRS_PER_BATCH = 2**16

# Composite sort keys pack either (basket, product) or (product, quantized prefix norm).
_PRODUCTS = 2**38
_QUANTIZATION_LEVELS = 2**20

# Bloom filter slots per basket entry. Each product sets one slot, which rules out most absent products.
_MARKS = 8


def contending_terms(
    held: pa.Table, passing: Iterator[pa.Table], matches: int, block_entries: int
) -> pa.Table:
    """Return ``(number, partner, term, unknown)`` for pairs that could reach the lower bound, including self-pairs.

    ``unknown`` bounds the magnitude of the popular products' contribution to the score. A negative term is reported
    whenever that contribution alone could reach the lower bound, so that the pair's score is not overestimated.
    """
    searches = [
        _CandidateSearch(baskets, matches)
        for baskets in _rebatch_tables([held], block_entries)
    ]
    for baskets in _rebatch_tables(passing, block_entries):
        baskets = baskets.sort_by("customer_id")
        candidate_block, (_, [popular_codes]) = _Block(baskets), encode(
            baskets["popular_hash"]
        )
        for search in searches:
            search.meet(candidate_block, popular_codes)
    return pa.concat_tables([search.terms() for search in searches])


class _Block:
    """Basket entries stored as a forward index and as posting lists sorted by descending prefix norm."""

    def __init__(self, baskets: pa.Table):
        self.number = baskets["number"].to_numpy()
        self.popular_length = baskets["popular_length"].to_numpy()
        self.sizes = (
            pc.list_value_length(baskets["products"]).to_numpy().astype(np.int64)
        )
        self.starts, basket_idx = np.cumsum(self.sizes) - self.sizes, np.repeat(
            np.arange(len(baskets)), self.sizes
        )
        products = pc.list_flatten(baskets["products"]).to_numpy()
        self.keys = basket_idx * _PRODUCTS + products
        self.weights = (
            pc.list_flatten(baskets["quantities"]).to_numpy()
            / baskets["length"].to_numpy()[basket_idx]
        )
        self.marks = np.zeros(_MARKS * len(products), dtype=bool)
        self.marks[self._mark(basket_idx, products)] = True

        cum_squares = np.append(0, np.cumsum(self.weights**2))
        prefix_norms = np.sqrt(
            cum_squares[1:]
            + (self.popular_length**2 - cum_squares[self.starts])[basket_idx]
            + SCORE_TOLERANCE
        )
        posting_keys = products * _QUANTIZATION_LEVELS + _quantize_prefixes(
            prefix_norms
        )
        order = np.argsort(posting_keys)
        self.list_keys, self.buyers, self.list_weights = (
            posting_keys[order],
            basket_idx[order],
            self.weights[order],
        )

    def dots(
        self, baskets: np.ndarray, other: "_Block", other_baskets: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's dot product by looking up this block's products in the paired basket of ``other``."""
        dot_products = np.zeros(len(baskets))
        for batch in _slice_by_cost(self.sizes[baskets]):
            pair_idx, entry_idx = _expand_ranges(
                self.starts[baskets[batch]], self.sizes[baskets[batch]]
            )
            other_basket = other_baskets[batch][pair_idx]
            product = self.keys[entry_idx] & (_PRODUCTS - 1)
            filter_hits = np.flatnonzero(
                other.marks[other._mark(other_basket, product)]
            )
            lookup_keys = other_basket[filter_hits] * _PRODUCTS + product[filter_hits]
            positions = np.searchsorted(other.keys[:-1], lookup_keys)
            terms = (
                self.weights[entry_idx[filter_hits]]
                * other.weights[positions]
                * (other.keys[positions] == lookup_keys)
            )
            dot_products[batch] = np.bincount(
                pair_idx[filter_hits], terms, batch.stop - batch.start
            )
        return dot_products

    def _mark(self, baskets: np.ndarray, products: np.ndarray) -> np.ndarray:
        return _MARKS * self.starts[baskets] + products % (_MARKS * self.sizes[baskets])


class _CandidateSearch:
    """Search state for one query block: its candidates and score lower bounds, which tighten with each block."""

    def __init__(self, baskets: pa.Table, matches: int):
        self.ours = _Block(baskets)
        self.count = matches + 1
        self.is_new = True
        self.floors, self.best = baskets["floor"].to_numpy().copy(), np.zeros(
            (len(baskets), self.count)
        )
        self.found = [
            np.empty(0, dtype) for dtype in (np.int64, np.int64, float, float)
        ]

    def meet(self, candidate_block: _Block, popular_codes: np.ndarray) -> None:
        """Process a candidate block sorted by customer id. Equal popular subvectors must have equal ``popular_codes``."""
        block_join = _BlockJoin(self.ours, candidate_block)
        sample_scores = self.best.copy()
        chunks = [self.found]
        for query, _, term, popular_bound in block_join.promising(
            (self.floors <= 0) | self.is_new, self.count
        ):
            self._raise_floors(sample_scores, query, term - popular_bound)
        for query, candidate, term, popular_bound in block_join.reaching(
            self.floors - SCORE_TOLERANCE
        ):
            self._raise_floors(self.best, query, term - popular_bound)
            upper_bound = np.maximum(term, 0) + popular_bound
            selected = np.flatnonzero(
                upper_bound >= self.floors[query] - SCORE_TOLERANCE
            )
            # Candidates with the same term and popular subvector tie, so only the lowest ids can be selected.
            tie_keys = (
                np.where(
                    popular_bound[selected] > 0, popular_codes[candidate[selected]], -1
                ),
                term[selected],
                query[selected],
            )
            order = np.lexsort(tie_keys)
            selected = selected[order]
            lowers_score = (term[selected] < 0) & (popular_bound[selected] > 0)
            within_tie_limit = (
                _positions_within_runs(*(key[order] for key in tie_keys)) < self.count
            )
            selected = selected[
                lowers_score | (within_tie_limit & (upper_bound[selected] > 0))
            ]
            chunks.append(
                [
                    query[selected],
                    candidate_block.number[candidate[selected]],
                    term[selected],
                    popular_bound[selected],
                ]
            )
        query, _, term, popular_bound = columns = [
            np.concatenate(column) for column in zip(*chunks)
        ]
        is_candidate = (
            np.maximum(term, 0) + popular_bound >= self.floors[query] - SCORE_TOLERANCE
        )
        self.found, self.is_new = [column[is_candidate] for column in columns], False

    def terms(self) -> pa.Table:
        query, candidate, term, popular_bound = self.found
        return pa.table(
            {
                "number": self.ours.number[query],
                "partner": candidate,
                "term": term,
                "unknown": popular_bound,
            }
        )

    def _raise_floors(
        self, top_scores: np.ndarray, query: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new candidates' minimum scores into the ascending rows of ``top_scores`` and tighten the lower bounds."""
        rows = np.flatnonzero(scores >= self.floors[query])
        rows = rows[_argsort_by_query_and_score(query[rows], scores[rows])]
        ranks = _positions_within_runs(query[rows])
        rows = rows[ranks < self.count]
        ranks = ranks[ranks < self.count]
        updated = query[rows[ranks == 0]]
        new_scores = np.zeros((len(updated), self.count))
        new_scores[np.cumsum(ranks == 0) - 1, ranks] = scores[rows]
        top_scores[updated] = np.sort(
            np.hstack([top_scores[updated], new_scores]), axis=1
        )[:, self.count :]
        self.floors[updated] = np.maximum(self.floors[updated], top_scores[updated, 0])


class _BlockJoin:
    """Join of a query block's entries to a candidate block's posting lists by product.

    Pairs are yielded as ``(query, candidate, term, popular_bound)``, sorted, with each query's pairs in one batch.
    """

    def __init__(self, query_block: _Block, candidate_block: _Block):
        self.ours = query_block
        self.theirs = candidate_block
        self.lists = (
            query_block.list_keys // _QUANTIZATION_LEVELS * _QUANTIZATION_LEVELS
        )
        self.starts = np.searchsorted(candidate_block.list_keys, self.lists)

    def promising(
        self, query_mask: np.ndarray, top_k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a few pairs from the head of each posting list to initialize the selected queries' lower bounds."""
        lengths = self._lengths(np.where(query_mask, 0, np.inf))
        for query, candidate, terms in self._read(np.minimum(lengths, top_k)):
            order = _argsort_by_query_and_score(query, terms)
            selected = order[_positions_within_runs(query[order]) < 3 * top_k]
            yield self._scored(query[selected], candidate[selected])

    def reaching(self, lower_bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a superset of the pairs that share a long-tail product and could reach the query's lower bound."""
        unscanned_bounds = np.maximum(lower_bounds - _MARGIN, 0)
        for query, candidate, terms in self._read(self._lengths(unscanned_bounds)):
            # Hash collisions are safe because they can only increase a pair's upper bound.
            slots = (query * len(self.theirs.number) + candidate) & (
                4 * _PAIRS_PER_BATCH - 1
            )
            scanned_bound = np.bincount(slots, np.maximum(terms, 0))[slots]
            residual_bound = np.maximum(
                unscanned_bounds[query],
                self.ours.popular_length[query] * self.theirs.popular_length[candidate],
            )
            selected = np.flatnonzero(
                scanned_bound + residual_bound >= lower_bounds[query]
            )
            yield self._scored(query[selected], candidate[selected])

    def _lengths(self, thresholds: np.ndarray) -> np.ndarray:
        """Count the postings in each list for which the product of the prefix norms reaches the query's threshold."""
        prefix_norms = 1 - (self.ours.list_keys - self.lists) / _QUANTIZATION_LEVELS
        min_norms = thresholds[self.ours.buyers] / prefix_norms
        rows = np.flatnonzero(min_norms <= 1)
        lengths = np.zeros(len(min_norms), dtype=np.int64)
        ends = np.searchsorted(
            self.theirs.list_keys,
            self.lists[rows] + _quantize_prefixes(min_norms[rows]),
            side="right",
        )
        lengths[rows] = ends - self.starts[rows]
        return lengths

    def _read(
        self, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(query, candidate, term)`` per product, scanning the first ``lengths`` postings of each list."""
        query_block = self.ours
        candidate_block = self.theirs
        rows = np.flatnonzero(lengths)
        queries, rows = np.divmod(
            np.sort(query_block.buyers[rows] * len(lengths) + rows), len(lengths)
        )
        starts = self.starts[rows]
        lengths = lengths[rows]
        weights = query_block.list_weights[rows]
        for query_slice in _slice_by_cost(np.bincount(queries, lengths)):
            batch = slice(
                *np.searchsorted(queries, [query_slice.start, query_slice.stop])
            )
            row, posting_idx = _expand_ranges(starts[batch], lengths[batch])
            yield queries[batch][row], candidate_block.buyers[posting_idx], weights[
                batch
            ][row] * candidate_block.list_weights[posting_idx]

    def _scored(
        self, query: np.ndarray, candidate: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        query_block = self.ours
        candidate_block = self.theirs
        pair_keys = np.sort(query * len(candidate_block.number) + candidate)
        query, candidate = np.divmod(
            pair_keys[_positions_within_runs(pair_keys) == 0],
            len(candidate_block.number),
        )
        query_is_smaller = query_block.sizes[query] < candidate_block.sizes[candidate]
        term = np.empty(len(query))
        term[query_is_smaller] = query_block.dots(
            query[query_is_smaller], candidate_block, candidate[query_is_smaller]
        )
        term[~query_is_smaller] = candidate_block.dots(
            candidate[~query_is_smaller], query_block, query[~query_is_smaller]
        )
        return (
            query,
            candidate,
            term,
            query_block.popular_length[query]
            * candidate_block.popular_length[candidate],
        )


def _rebatch_tables(tables: Iterable[pa.Table], entries: int) -> Iterator[pa.Table]:
    """Rebatch baskets into tables of approximately ``entries`` entries each."""
    buffer, remaining = [], entries
    for table in tables:
        while len(table):
            ends = np.cumsum(pc.list_value_length(table["products"]).to_numpy())
            row_count = np.searchsorted(ends[:-1], remaining) + 1
            buffer.append(table[:row_count])
            table = table[row_count:]
            remaining = remaining - ends[row_count - 1]
            if remaining <= 0:
                yield pa.concat_tables(buffer)
                buffer, remaining = [], entries
    if buffer:
        yield pa.concat_tables(buffer)


def _argsort_by_query_and_score(query: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return indices that sort by query, then by descending score (up to rounding). Scores must be in [-1, 1]."""
    return np.argsort(4 * query - scores)


def _quantize_prefixes(prefix_norms: np.ndarray) -> np.ndarray:
    """Quantize prefix norms to integer levels, rounding the norms up. Level 0 is the largest norm."""
    return (
        ((1 - prefix_norms) * _QUANTIZATION_LEVELS)
        .clip(0, _QUANTIZATION_LEVELS - 1)
        .astype(np.int64)
    )


def _positions_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    rows = np.arange(len(keys[0]))
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return rows - np.maximum.accumulate(rows * is_run_start)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges into two arrays: each element's range index and its position."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, (starts + lengths - np.cumsum(lengths))[range_idx] + np.arange(
        len(range_idx)
    )


def _slice_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices that each cost about ``_PAIRS_PER_BATCH``, excluding their last element."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // _PAIRS_PER_BATCH, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(costs)])
