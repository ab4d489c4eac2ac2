"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``. Only some documents are labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
