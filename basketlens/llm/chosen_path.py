"""Random trees and recall estimates for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is represented by its MinHash signature. A tree node samples signature positions by hashing its
own ID, and routes each set to the children identified by its MinHash values at those positions. Two sets
with Jaccard similarity s collide at a sampled position with probability s. A node samples 1 / threshold
positions on average, so a pair at the threshold shares one node per tree at each depth in expectation,
while less similar pairs are eventually separated.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from basketlens.llm.batches import splitmix64, expand_counts

NUM_MINHASHES = 256

_SALTS = splitmix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64))
_MULTIPLIERS = (_SALTS | 1).astype(np.uint32)
_SHINGLE_BATCH_SIZE = 512

# The sketch filter's false negative rate is about 2e-6 at the threshold, and far lower for more similar pairs.
_SKETCH_DEVIATIONS = 5


class ChosenPathForest(NamedTuple):
    """A forest sized so that a pair at ``threshold`` shares a node at ``max_depth`` with probability ``recall``.

    Nearly all pairs are compared close to the roots, where the miss probability is much lower.
    """

    threshold: float = 0.75
    recall: float = 0.999
    max_depth: int = 8
    seed: int = 0

    def trees(self) -> int:
        """Return the number of trees needed to reach the target recall."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        num_trees = 1
        while self.miss_chance(num_trees, self.max_depth) > 1 - self.recall:
            num_trees += 1
        return num_trees

    def miss_chance(self, num_trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no node at the given depth."""
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (NUM_MINHASHES - match_counts)
        )
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            miss_prob = 1 - match_counts / NUM_MINHASHES * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return float(pmf @ (1 - survival_prob) ** num_trees)

    def roots(self) -> np.ndarray:
        """Return the root node ID of each tree."""
        seed_hash = splitmix64(np.array([self.seed], np.int64).view(np.uint64))
        return splitmix64(seed_hash + np.arange(self.trees(), dtype=np.uint64))

    def branch(
        self, rows: np.ndarray, nodes: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route sets, given as ``rows`` of ``signatures``, from their current nodes to child nodes."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        parents, branch_indices = expand_counts(
            int(min_branches) + (splitmix64(~nodes) / 2.0**64 < extra_branch_prob)
        )
        branch_hashes = splitmix64(
            nodes[parents] + _SALTS[branch_indices % NUM_MINHASHES]
        )
        return rows[parents], splitmix64(
            branch_hashes ^ signatures[rows[parents], branch_hashes % NUM_MINHASHES]
        )

    def may_be_similar(self, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that could reach the threshold, given set sizes and 1-bit MinHash sketches."""
        match_prob = (1 + self.threshold) / 2
        min_match_rate = match_prob - _SKETCH_DEVIATIONS * math.sqrt(
            match_prob * (1 - match_prob) / NUM_MINHASHES
        )
        signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
        large_enough = sizes[:, None] >= np.floor(self.threshold * sizes)
        return (
            (signs @ signs.T >= (2 * min_match_rate - 1) * NUM_MINHASHES)
            & large_enough
            & large_enough.T
        )

    def are_similar(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the pairs of non-empty sets whose exact Jaccard similarity reaches the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return ratio.denominator * intersections >= ratio.numerator * (
            sizes[:, None] + sizes - intersections
        )


def compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return ``NUM_MINHASHES`` hashes per set, each identifying its minimum under a different random permutation."""
    min_hashes = np.full((len(sets), NUM_MINHASHES), 2**32 - 1, np.uint32)
    for signature, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                np.uint32
            )
            np.minimum(signature, (batch * _MULTIPLIERS).min(axis=0), out=signature)
    return splitmix64(min_hashes + _SALTS)


def connected_groups(adjacency: np.ndarray) -> list[np.ndarray]:
    """Return the node indices of each connected component of size two or more in a symmetric adjacency matrix."""
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    components = []
    while unvisited.any():
        component = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        components.append(np.flatnonzero(component))
    return components


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of membership matrices.

    Elements that belong to exactly the same sets are collapsed into one weighted column.
    """
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    elements, element_indices = np.unique(np.concatenate(sets), return_inverse=True)
    membership_hashes = np.zeros(len(elements), np.uint64)
    np.add.at(
        membership_hashes,
        element_indices,
        splitmix64(np.arange(1, len(sets) + 1, dtype=np.uint64))[set_indices],
    )
    _, columns, weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    columns = columns[element_indices]
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), 1024):
        in_block = (columns >= start) & (columns < start + 1024)
        membership = np.zeros((len(sets), len(weights[start : start + 1024])))
        membership[set_indices[in_block], columns[in_block] - start] = 1
        intersections += (membership * weights[start : start + 1024]) @ membership.T
    return intersections
