"""Load and validate a shop's three input CSV files for an analysis."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlens.functions.parsing import is_missing
from basketlens.operators.quality.validation import (
    DEFAULT_PARSING_RULES,
    ParsingRules,
    parse_records,
)
from basketlens.runtime.observing import store_and_observe
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import scratch_folder
from basketlens.sources.csv_folder import InvalidInputError, read_text_records
from basketlens.sources.layouts import LAYOUTS, FileLayout
from basketlens.sources.sinks import write_table
from basketlens.sources.tables import ShopTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnRequirements:
    """Per-table input requirements of an analysis: the columns that must exist, and those that must parse."""

    present: Mapping[str, Sequence[str]]
    valid: Mapping[str, Sequence[str]]


@contextmanager
def loaded_shop(
    spark: SparkSession,
    data_dir: str,
    demands: ColumnRequirements,
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> Iterator[ShopTables]:
    """Yield the shop's typed tables, which are valid only inside the ``with`` block.

    The files are parsed once and staged as Parquet in a scratch directory, so later scans read only what
    they need. Raises ``InvalidInputError`` if a column requirement is not met; other invalid values become null.
    """

    def load_table(layout: FileLayout, staging_dir: str) -> DataFrame:
        records = read_text_records(
            spark, data_dir, layout, demands.present.get(layout.table, ())
        )
        checked_fields = [
            field
            for field in layout.checked
            if field.name in demands.valid.get(layout.table, ())
        ]
        with_presence_flags = records.withColumns(
            {
                f"given_{field.name}": ~is_missing(col(field.name))
                for field in checked_fields
            }
        )
        invalid_count_exprs = [
            f"count_if(given_{field.name} AND {field.name} IS NULL)"
            for field in checked_fields
        ]
        write = partial(write_table, output_dir=staging_dir, name=layout.table)
        staged, row_count, *invalid_counts = store_and_observe(
            parse_records(with_presence_flags, layout, rules),
            write,
            ["count(*)", *invalid_count_exprs],
        )
        if errors := [
            f"{count:,} in {field.header}"
            for field, count in zip(checked_fields, invalid_counts)
            if count
        ]:
            raise InvalidInputError(
                f"{data_dir}/{layout.file_name} holds invalid values: {', '.join(errors)}."
            )
        log.info(
            "Loaded and validated %d records of %s/%s",
            row_count,
            data_dir,
            layout.file_name,
        )
        return staged.select(*layout.columns)

    with scratch_folder(spark, "shop") as scratch_dir:
        yield ShopTables(
            *run_concurrently(
                spark, *[partial(load_table, layout, scratch_dir) for layout in LAYOUTS]
            )
        )
