"""From raw documents to a training mix: drop toxic, copied and contaminated ones, mask secrets, and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every
stage but the last preserves its input columns. Documents with null or empty text pass every filter but
contribute no words to the mix. Deduplication keeps or drops rows with the same ID together, and retains
only one of the rows that share both ID and text.

``python corpus_pipeline.py corpus/ out/mix`` runs all stages and writes the mix in training order.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import corpus
from basketlens.llm.decontamination import drop_contaminated
from basketlens.llm.mixing import with_texts
from basketlens.llm.near_duplicates import drop_near_duplicates
from basketlens.llm.queries import (
    DECISION_THRESHOLD,
    build_production_mix,
    fit_production_toxicity_model,
)
from basketlens.llm.secret_scan import redact_secrets
from basketlens.llm.toxicity import toxicity
from basketlens.runtime.files import FileSystemClient
from basketlens.runtime.parallel import repartition_small_scan
from basketlens.runtime.session import build_session
from basketlens.runtime.workspace import create_owned_dir

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    docs = repartition_small_scan(docs)
    model = fit_production_toxicity_model(docs, corpus.labels(spark, sf_dir))
    return docs.filter(toxicity("text", model)["score"] < DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: document chunks with their text, to be read in ``slot`` and ``place`` order."""
    return with_texts(build_production_mix(docs).pieces, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each intermediate result is written as Parquet to the shared directory and read back by the next stage, so
    losing an executor recomputes at most part of one stage. Each table is deleted once the next is complete.
    """
    docs = corpus.documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES[:-1]:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = create_owned_dir(spark, name)
        stage_df.write.parquet(f"{stage_dir.path}/documents")
        docs = spark.read.schema(stage_df.schema).parquet(f"{stage_dir.path}/documents")
        if log.isEnabledFor(logging.INFO):
            log.info("%d documents are left after the %s stage", docs.count(), name)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the mix as Parquet to a new directory. Reading the files in name order gives the training order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="where the mix goes; must not exist yet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    if FileSystemClient(spark, args.output_dir).exists(args.output_dir):
        parser.error(f"{args.output_dir} already exists")
    run(spark, args.data_dir).orderBy("slot", "place").write.parquet(args.output_dir)
    log.info("Wrote the mix to %s", args.output_dir)


if __name__ == "__main__":
    main()
