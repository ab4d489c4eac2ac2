"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from basketlens.llm.batches import readable

MAX_EXAMPLES = 200_000

_SAMPLE_HASH_RANGE = 2**40


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``(doc_id, label)`` for up to ``limit`` labelled IDs, selecting those with the lowest hashes.

    Null IDs and labels other than 0 and 1 are ignored. An ID with both labels is assigned 1.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
    # Prefilter by hash so the final top-k processes about twice the limit, regardless of the number of labels.
    candidates = valid_labels.filter(
        id_hash
        < _SAMPLE_HASH_RANGE
        * min(1.0, (2 * limit + 100) / max(valid_labels.count(), 1))
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


def join_labelled_texts(documents: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, label, text)`` for the output of ``sample_labels``, whose limit bounds the broadcast size."""
    joined = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return joined.select("doc_id", "label", readable("text").alias("text"))
