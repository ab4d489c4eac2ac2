"""Tests for text tokenization, shingling and chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.batches import iter_chunks
from basketlens.llm.words import WHITE_SPACE, TokenizedTexts, shingle_sets
from tests.llm.texts import lower_ascii, split_on_space

TEXTS_STRATEGY = st.lists(st.text("aAbÉ😀  \n", max_size=30), min_size=1, max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokens_respect_text_boundaries_and_map_to_code_point_offsets(texts):
    tokens = TokenizedTexts(pa.array(["sliced off", *texts])[1:], WHITE_SPACE)
    expected = [
        (row, word) for row, text in enumerate(texts) for word in split_on_space(text)
    ]
    indices = np.arange(len(expected))
    assert tokens.strings().to_pylist() == [lower_ascii(word) for _, word in expected]
    assert [
        (row, texts[row][start:end])
        for row, start, end in zip(*tokens.locate(indices, indices + 1))
    ] == expected


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    tokenized = [split_on_space(lower_ascii(text)) for text in texts]
    unhashed = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}
        for words in tokenized
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 3)]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_chunking_yields_each_text_once_without_splitting():
    texts = ["x" * size for size in (0, 5000, 10, 10, 3000, 0)]
    chunks = list(iter_chunks(pa.array(texts), 2000))
    assert (
        len(chunks) > 1
        and [text for chunk in chunks for text in chunk.to_pylist()] == texts
    )
