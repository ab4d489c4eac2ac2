"""Predefined corpus reports. Each applies one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from basketlens.llm import corpus
from basketlens.llm.chat_format import ChatTemplate, format_conversations
from basketlens.llm.columns import let, named_struct, total, with_struct_fields
from basketlens.llm.decontamination import find_contamination
from basketlens.llm.examples import in_fold
from basketlens.llm.language_id import fit_languages, identify_languages
from basketlens.llm.mixing import MixResult, mix_sources
from basketlens.llm.near_duplicates import cluster_near_duplicates
from basketlens.llm.quality_classifier import fit_quality, score_quality
from basketlens.llm.quality_rules import BASE_RULES, apply_rules
from basketlens.llm.repeated_spans import remove_repeated_spans
from basketlens.llm.secret_scan import DETECTORS, find_secrets
from basketlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from basketlens.runtime.parallel import repartition_small_scan

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7

# (number of folds, held-out fold) for each model.
TOXICITY_FOLD = (3, 1)
LANGUAGE_FOLD = QUALITY_FOLD = (4, 2)


def fit_production_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity model, excluding the labels in its held-out fold."""
    return fit_toxicity(documents, labels.filter(~in_fold(*TOXICITY_FOLD)))


def build_production_mix(documents: DataFrame) -> MixResult:
    """Build a mix of 150% of the corpus word count, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(documents, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence findings, plus all findings as ``kind:start:end``."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return find_secrets(_load_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_findings("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as ``start:end``."""
    documents = _load_texts(spark, data_dir)
    scored = score_toxicity(
        documents,
        fit_production_toxicity_model(documents, corpus.labels(spark, data_dir)),
    )
    passages = transform(
        "passages", lambda passage: concat_ws(":", passage["start"], passage["end"])
    )
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD), array_join(passages, ",").alias("passages")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and digest of the matched items."""
    return find_contamination(
        _load_texts(spark, data_dir), corpus.benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from each transcript."""
    template = ChatTemplate()

    def digest_turns(parsed_turns: Column) -> Column:
        lines = transform(
            parsed_turns,
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        )
        return named_struct(
            n_turns=size(parsed_turns).cast("bigint"),
            turns_sha256=sha2(concat_ws("", lines), 256),
        )

    def digest_loss_text(text: Column) -> Column:
        return named_struct(
            loss_chars=length(text).cast("bigint"), loss_sha256=sha2(text, 256)
        )

    transcript = col("transcript")
    digests = with_struct_fields(
        format_conversations(turns, template),
        let(template.read_turns(transcript), digest_turns),
    )
    digests = with_struct_fields(
        digests,
        let(
            concat_ws("", template.read_masked(transcript, col("loss_spans"))),
            digest_loss_text,
        ),
    )
    return digests.withColumn(
        "formatted_chars", length(transcript).cast("bigint")
    ).drop("transcript", "loss_spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(_load_texts(spark, data_dir))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_spans(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total(transform("removed", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and the rules it fails."""
    return apply_rules(_load_texts(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's target."""
    mix = build_production_mix(corpus.documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose model encodes it in the fewest bits."""
    documents = repartition_small_scan(
        corpus.documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~in_fold(*LANGUAGE_FOLD)))
    )
    return predictions.select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "bits",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the model term with the lowest contribution."""
    documents = _load_texts(spark, data_dir)
    model = fit_quality(
        documents, corpus.labels(spark, data_dir).filter(~in_fold(*QUALITY_FOLD))
    )
    return score_quality(documents, model).select(
        *_prediction_columns(QUALITY_FOLD), "weakest"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    )


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
