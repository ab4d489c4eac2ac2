"""Command-line interface. Run ``python -m basketlens``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from basketlens.functions.parsing import MISSING_MARKERS
from basketlens.operators.quality.validation import ParsingRules
from basketlens.operators.similarity.lookalikes import (
    SIMILARITY_THRESHOLD,
    DEFAULT_TOP_K,
)
from basketlens.plans.preference_analysis import CLUSTERS, run_preference_analysis
from basketlens.plans.value_analysis import run_relabelling, run_value_analysis
from basketlens.queries.menu import QUERIES, get_query_description, run_query
from basketlens.runtime.session import build_session
from basketlens.sources.sinks import write_csv, write_table

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print("\n".join(f"{name:28}{get_query_description(name)}" for name in QUERIES))
        return 0

    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("basketlens").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (ValueError, OSError, PySparkException) as exc:
        log.error("The %s command failed: %s", options.command, exc)
        return 1
    log.info(
        "The %s command succeeded; its results are in %s",
        options.command,
        options.output_dir,
    )
    return 0


def _run_preferences_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_preference_analysis(
        spark,
        options.data_dir,
        options.output_dir,
        clusters=options.clusters,
        matches=options.matches,
        exact=not options.estimate,
        rules=_build_text_rules(options),
    )


def _run_value_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_value_analysis(
        spark,
        options.data_dir,
        options.output_dir,
        clusters=options.clusters,
        matches=options.matches,
        min_score=options.min_score,
        exact=not options.estimate,
        rules=_build_text_rules(options),
    )


def _run_relabel_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_relabelling(
        spark,
        options.data_dir,
        options.output_dir,
        options.model,
        _build_text_rules(options),
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    write = write_csv if options.csv else write_table
    params = dict(assignment.partition("=")[::2] for assignment in options.set)
    write(
        run_query(spark, options.name, options.data_dir, options.output_dir, params),
        options.output_dir,
        "result",
    )


def _build_text_rules(options: argparse.Namespace) -> ParsingRules:
    return ParsingRules(options.date_format, tuple(options.missing_text))


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    spark_parser.add_argument(
        "--log-file", help="write the log here instead of to standard error"
    )

    csv_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    csv_parser.add_argument(
        "data_dir", help="folder with Customers.csv, Products.csv and Transactions.csv"
    )
    csv_parser.add_argument(
        "output_dir", help="folder for the results; it need not exist"
    )
    csv_parser.add_argument(
        "--date-format", help="Spark datetime pattern, if dates are not ISO"
    )
    csv_parser.add_argument(
        "--missing-text",
        nargs="*",
        default=MISSING_MARKERS,
        help="the texts that mean 'no value' in ids and labels",
    )

    analysis_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    analysis_parser.add_argument(
        "--matches", type=int, default=DEFAULT_TOP_K, help="lookalikes per customer"
    )
    analysis_parser.add_argument(
        "--estimate",
        action="store_true",
        help="approximate lookalikes and silhouettes, for millions of customers",
    )

    parser = argparse.ArgumentParser(
        prog="basketlens", description="Customer analytics for retail data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    preferences_parser = subparsers.add_parser(
        "preferences",
        parents=[analysis_parser],
        help="lookalikes and clusters by RFM and category, with sales reports",
    )
    preferences_parser.add_argument(
        "--clusters", type=int, default=CLUSTERS, help="the k of K-means"
    )
    preferences_parser.set_defaults(run=_run_preferences_command)

    value_parser = subparsers.add_parser(
        "value",
        parents=[analysis_parser],
        help="RFM, lifetime value, segments and lookalikes, without outliers",
    )
    value_parser.add_argument(
        "--clusters",
        type=int,
        help="the k of K-means; by default the best from 2 to 10",
    )
    value_parser.add_argument(
        "--min-score",
        type=float,
        default=SIMILARITY_THRESHOLD,
        help="the least score of a lookalike",
    )
    value_parser.set_defaults(run=_run_value_command)

    relabel_parser = subparsers.add_parser(
        "relabel", parents=[csv_parser], help="label customers with a saved value model"
    )
    relabel_parser.add_argument(
        "--model",
        required=True,
        help="the segmentation_model folder of an earlier value analysis",
    )
    relabel_parser.set_defaults(run=_run_relabel_command)

    subparsers.add_parser(
        "list", help="name the ready-made queries and say what each returns"
    )
    query_parser = subparsers.add_parser(
        "query", parents=[spark_parser], help="run a ready-made query on Parquet tables"
    )
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that the list command prints",
    )
    query_parser.add_argument("data_dir", help="folder with the shop's Parquet tables")
    query_parser.add_argument(
        "output_dir",
        help="folder for the table 'result' and anything else that the query keeps",
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write the result as CSV instead of Parquet"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query_parser.set_defaults(run=_run_query_command)
    return parser
