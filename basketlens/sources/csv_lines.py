"""Reassemble multiline CSV records in parallel; Spark's own reader would use one task per file.

Whether a line ends inside a quoted field depends only on its text and on whether it starts inside one. Each
file split is therefore evaluated for both start states, and a pass over one row per split resolves the actual one.
A quote opens a quoted field only at the start of the field; any other stray quote is treated as literal text.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

# Match any complete fields followed by an unclosed quoted field.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'

# Whether a line or split ends inside a quoted field, for each start state (outside or inside quotes).
_QUOTE_STATE_COLUMNS = ("open_from_outside", "open_from_inside")


def has_unclosed_quote(line: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, str | None]:
    """Merge ``(file, split, value)`` lines, given in scan order, into ``(file, value)`` records.

    Also returns the name of a file that ends inside a quoted field, or None. If there is such a file, the
    records should not be read, as its last record would contain every line from the unclosed quote onward.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line")
    line_states = [
        has_unclosed_quote(text) for text in (col("value"), concat(lit('"'), "value"))
    ]
    flagged_df = lines.withColumn("line", monotonically_increasing_id()).withColumns(
        dict(zip(_QUOTE_STATE_COLUMNS, line_states))
    )

    def build_parse_state(state_col: str) -> Column:
        is_continuation = lag(state_col, default=state_col == "open_from_inside").over(
            split_window
        )
        ends_record = (~col(state_col)).cast("int")
        return struct(
            col(state_col).alias("open"),
            (is_continuation | col(state_col)).alias("partial"),
            (F.sum(ends_record).over(split_window) - ends_record).alias("record"),
        )

    states_df = checkpoint(
        _accumulate_quote_states(flagged_df, split_window).withColumns(
            {
                state_col: build_parse_state(state_col)
                for state_col in _QUOTE_STATE_COLUMNS
            }
        )
    )
    resolved_state = when(col("starts_inside"), col("open_from_inside")).otherwise(
        col("open_from_outside")
    )
    start_states_df, unclosed_file = checkpoint_with_aggregates(
        _compute_split_start_states(states_df), "min(if(ends_file_open, file, NULL))"
    )
    joined_df = states_df.join(start_states_df, ["file", "split"])
    multiline_df = (
        joined_df.filter(resolved_state["partial"])
        .groupBy("file", col("earlier_records") + resolved_state["record"])
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n') AS value"
            )
        )
    )
    return (
        joined_df.filter(~resolved_state["partial"])
        .select("file", "value")
        .union(multiline_df.select("file", "value")),
        unclosed_file,
    )


def _compute_split_start_states(states_df: DataFrame) -> DataFrame:
    """Compute each split's ``starts_inside`` and ``ends_file_open`` quote flags and its ``earlier_records`` count."""
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = states_df.groupBy("file", "split").agg(
        *[
            max_by(f"{state_col}.open", "line").alias(state_col)
            for state_col in _QUOTE_STATE_COLUMNS
        ],
        array(
            *[count_if(~col(f"{state_col}.open")) for state_col in _QUOTE_STATE_COLUMNS]
        ).alias("ended"),
    )
    record_count = get("ended", col("starts_inside").cast("int"))
    return (
        _accumulate_quote_states(splits_df, file_window)
        .withColumn(
            "starts_inside", lag("open_from_outside", default=False).over(file_window)
        )
        .withColumn(
            "ends_file_open",
            col("open_from_outside") & lead("split").over(file_window).isNull(),
        )
        .withColumn(
            "earlier_records", F.sum(record_count).over(file_window) - record_count
        )
        .select("file", "split", "starts_inside", "ends_file_open", "earlier_records")
    )


def _accumulate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``_QUOTE_STATE_COLUMNS`` with the cumulative states up to and including that row.

    A row (a line or a split) preserves the quote state, toggles it, or resets it to a fixed value.
    Only the last reset and the toggles after it affect the result.
    """
    from_outside, from_inside = map(col, _QUOTE_STATE_COLUMNS)
    last_reset = last(
        when(from_outside == from_inside, from_outside != col("flipped")),
        ignorenulls=True,
    ).over(window)
    cumulative_states = [
        coalesce("settled", lit(start_state)) != col("flipped")
        for start_state in (False, True)
    ]
    return (
        df.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumns(dict(zip(_QUOTE_STATE_COLUMNS, cumulative_states)))
        .drop("flipped", "settled")
    )
