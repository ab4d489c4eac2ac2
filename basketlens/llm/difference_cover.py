"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np

from basketlens.llm.batches import run_start_mask


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a sequence of positive integers, sorted by the first ``depth`` symbols.

    Ranks cover three times as many symbols at each level, so the recursion ends after log3(depth) levels
    however repetitive the input is. A depth equal to the input length gives the full suffix array.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, size + 2) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Add an empty sentinel suffix when needed to separate the mod-1 and mod-2 halves of the sample.
    padding = int(size % 3 == 1)
    sample = np.concatenate([np.arange(1, size + padding, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    if depth > 3:
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(run_start_mask(triples[order]))
        if ranks[order[-1]] < len(sample):
            order = build_suffix_array(ranks, -(-depth // 3))
    return _merge_unsampled_suffixes(
        text, pairs, sample[order], order < (size + 2) // 3
    )[padding:]


def _merge_unsampled_suffixes(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray, is_mod1: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted ``sample``.

    Advancing a mod-0 and a mod-1 suffix by one position gives two sampled suffixes, as does advancing a
    mod-0 and a mod-2 suffix by two. A comparison therefore needs only one or two symbols and a rank, and
    two binary searches give each suffix's position in the output.
    """
    ranks = np.zeros(len(text), np.int64)
    scale = len(sample) + 1
    ranks[sample] = np.arange(1, scale)
    one_symbol_keys = text[:-1] * scale + ranks[1:]
    two_symbol_keys = pairs[:-1] * scale + ranks[2:]
    mod1_suffixes = sample[is_mod1]
    mod2_suffixes = sample[~is_mod1]
    mod0_suffixes = sample[np.sort(one_symbol_keys[mod1_suffixes - 1]) % scale - 1] - 1
    num_smaller = np.searchsorted(
        one_symbol_keys[mod1_suffixes], one_symbol_keys[mod0_suffixes]
    )
    num_smaller += np.searchsorted(
        two_symbol_keys[mod2_suffixes], two_symbol_keys[mod0_suffixes]
    )

    # Suffixes that tie up to the full depth may be in any order; the running maximum keeps their positions distinct.
    is_mod0 = np.zeros(len(sample) + len(mod0_suffixes), bool)
    is_mod0[np.maximum.accumulate(num_smaller) + np.arange(len(mod0_suffixes))] = True
    merged = np.empty(len(is_mod0), np.int64)
    merged[is_mod0], merged[~is_mod0] = mod0_suffixes, sample
    return merged
