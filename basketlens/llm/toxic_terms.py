"""Build a toxicity lexicon from term log-odds under a mixture of two Dirichlet priors.

A term is a word or a word prefix, so that unseen forms of a known insult also match. Under the neutral
prior a term is distributed over toxic and clean documents at about the base rate, and under the
toxic prior it is heavily skewed towards toxic documents. Terms better explained by the toxic prior get
their posterior log-odds. All others share a small negative background score, which keeps noise from the
long tail of rare words out of the sums.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from basketlens.llm.batches import iter_chunks, run_start_mask
from basketlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from basketlens.runtime.workspace import checkpoint_with_aggregates

STEM_LENGTHS = (4, 5, 6, 7)

# Cap the background score so that distant passages are not merged, even with a very small lexicon.
_MAX_BACKGROUND_LOG_ODDS = -0.005


class Priors(NamedTuple):
    """Hyperparameters of the mixture prior over terms.

    The strengths are the Dirichlet concentrations, in documents. ``toxic_terms`` is the fraction of terms
    that are toxic, and ``lift`` is the factor by which a typical toxic term raises the odds.
    """

    ordinary_strength: float = 20.0
    toxic_strength: float = 5.0
    toxic_terms: float = 0.001
    lift: float = 30.0


class Lexicon(NamedTuple):
    """Log-odds of the toxic terms, with a background score for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scores(self, words: TokenizedTexts) -> np.ndarray:
        """Score each word by the maximum log-odds of its terms."""
        vocabulary, token_ids = words.encoded()
        score_table = np.append(self.log_odds, self.background)
        term_indices = pc.index_in(
            pa.concat_arrays(_extract_terms(vocabulary)), self.terms
        ).fill_null(len(self.terms))
        return (
            score_table[term_indices.to_numpy()]
            .reshape(1 + len(STEM_LENGTHS), -1)
            .max(axis=0)[token_ids]
        )


class TermCounts(NamedTuple):
    """Toxic and clean document frequencies of each candidate term, with totals over all words."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int

    def lexicon(self, priors: Priors, held_out_label: int | None = None) -> Lexicon:
        """Build the lexicon, optionally with leave-one-out counts for an example labelled ``held_out_label``."""
        toxic = self.toxic - (held_out_label == 1)
        clean = np.maximum(self.clean - (held_out_label == 0), 0)
        base_odds = (self.toxic_total + 1) / (self.clean_total + 1)
        neutral_loglik, neutral_mean = _posterior(
            toxic, clean, base_odds, priors.ordinary_strength
        )
        toxic_loglik, toxic_mean = _posterior(
            toxic, clean, base_odds * priors.lift, priors.toxic_strength
        )
        component_log_odds = (
            toxic_loglik
            - neutral_loglik
            + math.log(priors.toxic_terms / (1 - priors.toxic_terms))
        )
        posterior_mean = (
            neutral_mean
            + (toxic_mean - neutral_mean) * (1 + np.tanh(component_log_odds / 2)) / 2
        )
        log_odds = np.log(posterior_mean / (1 - posterior_mean) / base_odds)
        is_toxic = (component_log_odds > 0) & (log_odds > 0)
        is_toxic_word = is_toxic & ~pc.ends_with(self.terms, "*").to_numpy(
            zero_copy_only=False
        )
        background = math.log1p(-toxic[is_toxic_word].sum() / (self.toxic_total + 1))
        return Lexicon(
            self.terms.filter(is_toxic),
            log_odds[is_toxic],
            min(background, _MAX_BACKGROUND_LOG_ODDS),
        )


def count_terms(examples: DataFrame, max_terms: int) -> TermCounts:
    """Count terms in ``(label, text)`` rows and collect the top ``max_terms`` overrepresented in toxic documents."""
    counts, toxic_total, clean_total = checkpoint_with_aggregates(
        examples.select("label", "text")
        .mapInArrow(_count_terms_in_batches, "term STRING, toxic BIGINT, clean BIGINT")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        *[
            f"coalesce(sum(if(endswith(term, '*'), 0, {label})), 0)"
            for label in ("toxic", "clean")
        ],
    )
    base_odds = (toxic_total + 1) / (clean_total + 1)
    candidates = counts.filter(
        (col("toxic") > 2) & (col("toxic") > 3 * base_odds * col("clean"))
    )
    top_terms = candidates.orderBy(desc("toxic"), "term").limit(max_terms).toArrow()
    terms = top_terms["term"].combine_chunks().cast(pa.large_string())
    return TermCounts(
        terms,
        top_terms["toxic"].to_numpy(),
        top_terms["clean"].to_numpy(),
        toxic_total,
        clean_total,
    )


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the lowercased words, followed by one array of ``*``-suffixed stems per stem length."""
    lowered = pc.utf8_lower(vocabulary)
    return [
        lowered,
        *(
            pc.utf8_replace_slice(lowered, length, 2**31, "*")
            for length in STEM_LENGTHS
        ),
    ]


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                terms, doc_counts = _document_frequencies(
                    TokenizedTexts(texts, NOT_ALPHANUMERIC)
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": doc_counts * label,
                        "clean": doc_counts * (1 - label),
                    }
                )


def _document_frequencies(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    vocabulary, token_ids = words.encoded()
    terms = pa.concat_arrays(_extract_terms(vocabulary)).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)[:, token_ids]
    doc_term_pairs = np.sort((words.owners() << 32 | term_ids).ravel())
    counts = np.bincount(
        doc_term_pairs[run_start_mask(doc_term_pairs)] & 0xFFFFFFFF,
        minlength=len(terms.dictionary),
    )
    return terms.dictionary.cast(pa.string()), counts


def _posterior(
    toxic: np.ndarray, clean: np.ndarray, odds: float, strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood of the counts and the posterior mean toxic rate under a prior centred on ``odds``."""
    toxic_prior = strength * odds / (1 + odds)
    clean_prior = strength / (1 + odds)
    loglik = _log_beta(toxic + toxic_prior, clean + clean_prior) - _log_beta(
        toxic_prior, clean_prior
    )
    return loglik, (toxic + toxic_prior) / (toxic + clean + strength)


def _log_beta(a, b):
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
