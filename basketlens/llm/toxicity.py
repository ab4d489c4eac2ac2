"""Detect toxic passages as the maximal scoring segments of a text.

Every word has a log-odds score. One linear scan finds all maximal segments, so a toxic passage scores the
same however much clean text surrounds it. An extreme-value model, fitted on the clean examples,
identifies segments that score higher than expected by chance for the text's length and combines them into
a single evidence score. Platt scaling converts that score into a probability.
"""

import math
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct, xxhash64

from basketlens.llm.batches import map_text_chunks, lengths_to_offsets
from basketlens.llm.columns import with_struct_fields
from basketlens.llm.examples import MAX_EXAMPLES, join_labelled_texts, sample_labels
from basketlens.llm.logistic import fit_platt_scaling, sigmoid
from basketlens.llm.maximal_segments import (
    ExtremeValues,
    Segment,
    find_maximal_segments,
)
from basketlens.llm.near_duplicates import cluster_near_duplicates
from basketlens.llm.toxic_terms import Lexicon, Priors, TermCounts, count_terms
from basketlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, group_structs_by_text
from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

# Scores are summed in fixed point with this resolution, so that a text's result does not depend on its batch.
_SCORE_UNIT = 2**-20

_PREDICTION_SCHEMA = """score DOUBLE, evidence DOUBLE,
    passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE, expected: DOUBLE>>"""


class ToxicityModel(NamedTuple):
    """A fitted lexicon, the null distribution of segment scores, and the Platt scaling coefficients."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 200_000,
    priors: Priors = Priors(),
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    The corpus is read once. Repeated rows, exact duplicates and confirmed near-duplicates count once;
    otherwise every word of a heavily duplicated text would look toxic. Calibration uses leave-one-out scores.
    With no examples, every text scores 0.5; with only one class, scores are close to that label.
    """
    sampled = join_labelled_texts(
        documents, sample_labels(labels, label_column, max_examples)
    )
    examples = _deduplicate_examples(sampled)
    counts = count_terms(examples, max_terms)
    scored_examples = _leave_one_out_segments(examples, counts, priors)
    clean_examples = [example for example in scored_examples if not example["label"]]
    null_model = ExtremeValues.fit(
        [score for example in clean_examples for score in example["scores"]],
        sum(example["tokens"] for example in clean_examples),
    )
    evidence = np.array(
        [
            null_model.evidence(example["scores"], example["tokens"])
            for example in scored_examples
        ]
    )
    calibration = fit_platt_scaling(
        np.log1p(evidence), np.array([example["label"] for example in scored_examples])
    )
    return ToxicityModel(counts.lexicon(priors), null_model, *calibration)


def toxicity(
    text: Column | str, model: ToxicityModel, max_expected: float = 0.05
) -> Column:
    """Return a struct column with a text's ``score`` (0 to 1), ``evidence`` and significant ``passages``.

    A passage has ``start`` and ``end`` in code points, its summed ``log_odds``, and an E-value, ``expected``:
    the expected number of passages scoring at least as high in a clean text of the same length. Passages with
    an E-value above ``max_expected`` are omitted. Null and empty texts have zero evidence and the lowest score.
    """

    def score_chunk(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        evidence, significant = np.zeros(len(texts)), []
        for row, segments in _find_segments(words, model.lexicon).items():
            num_tokens = int(words.counts[row])
            scores = _segment_scores(segments)
            evidence[row] = model.chance.evidence(scores, num_tokens)
            for segment, score in zip(segments, scores):
                if (
                    expected := math.exp(-model.chance.surprise(score, num_tokens))
                ) <= max_expected:
                    significant.append((segment.start, segment.end, score, expected))
        first_words, end_words, log_odds, expected = (
            np.array(significant).reshape(-1, 4).T
        )
        rows, starts, ends = words.locate(
            first_words.astype(int), end_words.astype(int)
        )
        return {
            "score": sigmoid(model.intercept + model.slope * np.log1p(evidence)),
            "evidence": evidence,
            "passages": group_structs_by_text(
                rows,
                len(texts),
                start=starts,
                end=ends,
                log_odds=log_odds,
                expected=expected,
            ),
        }

    return map_text_chunks(text, score_chunk, _PREDICTION_SCHEMA)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_expected: float = 0.05
) -> DataFrame:
    """Add the fields of ``toxicity`` to every row, without a shuffle."""
    return with_struct_fields(documents, toxicity("text", model, max_expected))


def _find_segments(words: TokenizedTexts, lexicon: Lexicon) -> dict[int, list[Segment]]:
    """Return the maximal segments of each text that has any, using prefix sums to skip non-positive scores."""
    scores = np.rint(lexicon.scores(words) / _SCORE_UNIT).astype(np.int64)
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    rows = np.searchsorted(words.firsts, positive_indices, "right") - 1
    seeds = np.column_stack(
        [
            rows,
            positive_indices,
            positive_indices + 1,
            prefix_sums[positive_indices],
            prefix_sums[positive_indices + 1],
        ]
    ).tolist()
    return {
        row: find_maximal_segments(Segment(*seed[1:]) for seed in row_seeds)
        for row, row_seeds in groupby(seeds, itemgetter(0))
    }


def _segment_scores(segments: list[Segment]) -> list[float]:
    return [(segment.high - segment.low) * _SCORE_UNIT for segment in segments]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the first ``(doc_id, label, text)`` per label and cluster of confirmed exact or near-duplicates."""
    distinct = examples.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id"))
    # Use a surrogate key, since different texts that share an id would otherwise form one cluster.
    keyed = checkpoint(
        distinct.withColumn("key", xxhash64("label", "text")), free_shuffles=True
    )
    clusters = cluster_near_duplicates(
        keyed.selectExpr("key AS doc_id", "text")
    ).withColumnRenamed("doc_id", "key")
    grouped = keyed.drop("text").join(clusters, "key").groupBy("label", "component_id")
    representatives = grouped.agg(min_by("key", struct("doc_id", "key")).alias("key"))
    duplicates, num_duplicates = checkpoint_with_aggregates(
        keyed.select("key").join(representatives, "key", "anti"),
        "count(*)",
        free_shuffles=True,
    )
    deduplicated = salted_join(
        keyed, duplicates, "key", "anti", lookup_rows=num_duplicates, largest_key_rows=1
    )
    return deduplicated.select("doc_id", "label", "text")


def _leave_one_out_segments(
    examples: DataFrame, counts: TermCounts, priors: Priors
) -> list[dict]:
    """Return each example's ``label``, ``tokens`` and segment ``scores``, using leave-one-out term counts."""
    lexicons = {
        name: counts.lexicon(priors, label)
        for label, name in enumerate(("if_clean", "if_toxic"))
    }

    def score_chunk(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        segments = {
            name: _find_segments(words, lexicon) for name, lexicon in lexicons.items()
        }
        scores = {
            name: [
                _segment_scores(segments[name].get(row, []))
                for row in range(len(texts))
            ]
            for name in segments
        }
        return {"tokens": words.counts, **scores}

    schema = "tokens BIGINT, if_clean ARRAY<DOUBLE>, if_toxic ARRAY<DOUBLE>"
    result_struct = expr(
        "struct(label, tokens, if(label = 1, if_toxic, if_clean) AS scores)"
    )
    scored = with_struct_fields(examples, map_text_chunks("text", score_chunk, schema))
    results = scored.groupBy("doc_id").agg(F.max(result_struct).alias("trial"))
    return results.select("doc_id", "trial.*").toArrow().sort_by("doc_id").to_pylist()
