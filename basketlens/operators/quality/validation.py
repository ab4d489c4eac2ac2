"""Parsing and validation of raw records with string fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from basketlens.functions.parsing import (
    MISSING_MARKERS,
    is_missing,
    parse_number,
    parse_text,
    parse_timestamp,
)
from basketlens.sources.layouts import Field, FileLayout


@dataclass(frozen=True)
class ParsingRules:
    """Source-specific parsing options.

    ``date_format`` is a Spark datetime pattern for sources that do not use ISO dates.
    ``missing_text`` lists the strings treated as null in ids, names and labels; override it when a
    marker is a legitimate value, such as the region ``NA``.
    """

    date_format: str | None = None
    missing_text: tuple[str, ...] = MISSING_MARKERS

    def parsed(self, field: Field) -> Column:
        """Parse the field to its target type, returning null for missing or invalid values."""
        raw_value = col(field.name)
        if field.kind == "timestamp":
            return parse_timestamp(raw_value, self.date_format)
        return (
            parse_number(raw_value)
            if field.kind == "number"
            else parse_text(raw_value, self.missing_text)
        )

    def is_invalid(self, field: Field) -> Column:
        """Check whether a date or numeric field is present but fails to parse."""
        return ~is_missing(col(field.name)) & self.parsed(field).isNull()

    def failing_columns(self, fields: Sequence[Field]) -> Column:
        """Return an array of the names of the record's invalid fields."""
        names = [when(self.is_invalid(field), field.name) for field in fields]
        return array_compact(array(*names).cast("array<string>"))


DEFAULT_PARSING_RULES = ParsingRules()


def parse_records(
    records: DataFrame, layout: FileLayout, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Parse the fields defined in the layout, leaving other columns unchanged."""
    return records.withColumns(
        {field.name: rules.parsed(field) for field in layout.fields}
    )


def with_failing_columns(
    records: DataFrame, layout: FileLayout, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Add a ``failing_columns`` array with the names of each record's invalid fields."""
    return records.withColumn("failing_columns", rules.failing_columns(layout.checked))


def split_valid(
    records: DataFrame, layout: FileLayout, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split the input into parsed valid records and raw invalid records with their ``failing_columns``."""
    is_invalid = array_contains(
        array(*[rules.is_invalid(field) for field in layout.checked]), True
    )
    return parse_records(
        records.filter(~is_invalid), layout, rules
    ), with_failing_columns(records.filter(is_invalid), layout, rules)


def extract_invalid_values(invalid_records: DataFrame, layout: FileLayout) -> DataFrame:
    """Explode invalid records into one row per failing field, with its ``column_name`` and ``raw_text``."""
    names = [field.name for field in layout.checked]
    raw_values = map_from_arrays(lit(names), array(*names))
    return (
        invalid_records.withColumn("column_name", explode("failing_columns"))
        .withColumn("raw_text", element_at(raw_values, col("column_name")))
        .drop("failing_columns", *layout.columns)
    )


def with_parse_outcome(
    records: DataFrame, field: Field, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Add the field's ``parsed`` value and an ``outcome``: valid, missing or invalid."""
    outcome = (
        when(is_missing(col(field.name)), "missing")
        .when(isnull("parsed"), "invalid")
        .otherwise("valid")
    )
    return records.withColumn("parsed", rules.parsed(field)).withColumn(
        "outcome", outcome
    )


def build_validation_report(
    records: DataFrame,
    fields: Sequence[Field],
    by: Sequence[str] = (),
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> DataFrame:
    """Count records, missing values and invalid values per group and field in a single pass.

    ``is_valid`` is false if any value is invalid. Missing values do not fail validation.
    """
    counts = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("record_count"),
            count_if(is_missing(col(field.name))).alias("missing_count"),
            count_if(rules.is_invalid(field)).alias("invalid_count"),
        )
        for field in fields
    ]
    return (
        records.groupBy(*by)
        .agg(array(*counts).alias("counts"))
        .select(*by, inline("counts"))
        .withColumn("is_valid", col("invalid_count") == 0)
    )
