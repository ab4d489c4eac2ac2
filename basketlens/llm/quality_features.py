"""Surface-level text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.llm.batches import run_start_mask
from basketlens.llm.stop_words import STOP_WORDS
from basketlens.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    hash_strings,
    shingle_hashes,
)

# Each character class yields one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~",
    "markup": "|<>{}[]\\/_=",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "stop_words",
    "distinct_words",
    "repeated_phrases",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text in a chunk. Empty texts yield all zeros."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    lines = TokenizedTexts(texts, b"\r\n")
    vocabulary, word_ids = words.encoded()
    hashes = hash_strings(vocabulary)[word_ids]
    lengths = words.ends - words.starts
    shingles, shingle_counts = shingle_hashes(hashes, words.counts, 4)
    is_stop_word = pc.is_in(vocabulary, pa.array(STOP_WORDS, vocabulary.type)).to_numpy(
        zero_copy_only=False
    )
    has_terminal_punctuation = np.isin(
        np.frombuffer(lines.data, np.uint8)[lines.ends - 1], list(b".!?\"'")
    )
    ratios = {
        **{
            name: (count, np.diff(words.bounds))
            for name, count in zip(_CHARACTER_CLASSES, _count_character_classes(words))
        },
        "words": (words.counts, 1),
        "word_length": (words.per_text(lengths), words.counts),
        "short_words": (words.per_text(lengths <= 2), words.counts),
        "long_words": (words.per_text(lengths >= 15), words.counts),
        "stop_words": (words.per_text(is_stop_word[word_ids]), words.counts),
        "distinct_words": (_count_distinct_hashes(hashes, words.counts), words.counts),
        "repeated_phrases": (
            shingle_counts - _count_distinct_hashes(shingles, shingle_counts),
            shingle_counts,
        ),
        "words_per_line": (words.counts, lines.counts),
        "repeated_lines": (
            lines.counts - _count_distinct_hashes(lines.hashes(), lines.counts),
            lines.counts,
        ),
        "finished_lines": (lines.per_text(has_terminal_punctuation), lines.counts),
    }
    return np.column_stack(
        [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in FEATURES]
    )


def _count_character_classes(words: TokenizedTexts) -> list[np.ndarray]:
    class_ids = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    positions_by_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    return [
        np.diff(np.searchsorted(positions, words.bounds))
        for positions in positions_by_class
    ]


def _count_distinct_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count distinct hashes per text in a single sort by packing the text index into each key's high bits."""
    keys = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << 48 | hashes >> 16
    )
    return np.bincount(
        (keys[run_start_mask(keys)] >> 48).astype(np.int64), minlength=len(counts)
    )
