"""Document quality scoring with an additive model whose predictions can be attributed to individual features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.matrices import to_vectors
from basketlens.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from basketlens.llm.batches import map_text_chunks
from basketlens.llm.columns import with_struct_fields
from basketlens.llm.examples import MAX_EXAMPLES, join_labelled_texts, sample_labels
from basketlens.llm.quality_features import FEATURES, extract_text_features


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a quality model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Features are computed in Spark, so no text is collected to the driver. Examples are deduplicated by id.
    With no examples, every text scores 0.5; with only one class, scores are close to that class's label.
    """
    examples = join_labelled_texts(
        documents, sample_labels(labels, label_column, max_examples)
    )
    features = map_text_chunks(
        "text",
        lambda texts: {"inputs": to_vectors(extract_text_features(texts))},
        "inputs ARRAY<DOUBLE>",
    )
    training_data = (
        with_struct_fields(examples, features)
        .groupBy("doc_id", "label")
        .agg(F.max("inputs").alias("inputs"))
    )
    table = training_data.toArrow().sort_by("doc_id")
    inputs = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(inputs), table["label"].to_numpy(), settings
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``weakest``, the model term with the lowest contribution.

    Each row is scored independently on its full text, without a shuffle. Null text is treated as empty.
    """
    term_names = np.array(
        [
            " & ".join(FEATURES[feature] for feature in term.features)
            for term in model.terms
        ],
        object,
    )

    def score_batch(texts: pa.Array) -> dict:
        inputs = extract_text_features(texts)
        return {
            "score": model.probabilities(inputs),
            "weakest": term_names[model.contributions(inputs).argmin(axis=1)],
        }

    return with_struct_fields(
        documents, map_text_chunks("text", score_batch, "score DOUBLE, weakest STRING")
    )
