"""Mix sources to target weights on a low-discrepancy schedule, using only Spark expressions.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed word
count. Each source is assigned a subrange proportional to its block count. A van der Corput sequence samples
the full range, and the n-th slot in a source's subrange gets that source's n-th block. The mix therefore meets
the targets both overall and in every contiguous window. No step collects a source, or the list of sources,
into a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from basketlens.functions.vectors import array_literal
from basketlens.llm import van_der_corput
from basketlens.llm.columns import WORD, let, null_to_empty
from basketlens.operators.common.joins import salted_join, get_shuffle_partitions
from basketlens.operators.common.ranking import with_row_number
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

BLOCK_WORDS = 2048

# Bin size that turns the range join between points and source ranges into an equi-join.
_POINTS_PER_CHUNK = 256


class MixResult(NamedTuple):
    """The result of ``mix_sources``.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, and ``taken``, the number of words sampled including repeats.

    ``pieces`` holds the mix, to be read in order of ``slot`` and then ``place`` (offset in the block): ``doc_id``,
    ``source``, ``epoch``, ``first_word`` and ``taken`` (length in words). ``doc_key`` is the join key for the text.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixResult:
    """Schedule ``budget`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping by source name (default 0) or a sequence assigned round-robin to sources in
    code-point order, nulls last. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Targets are met to the nearest word, so a source's last block may be short.

    Words are split on ASCII whitespace, and a null text has none. A null source is treated as a separate source.
    Duplicate rows and rows with a null id are all included. The result depends only on the rows and the ``seed``.
    """
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("?"))
    doc_sizes, num_rows = checkpoint_with_aggregates(
        documents.select(
            "doc_id",
            "source",
            source_key.alias("source_key"),
            _doc_key().alias("doc_key"),
            regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint").alias("size"),
            monotonically_increasing_id().alias("row"),
        ),
        "count(*)",
    )
    weighted_sources = _with_weights(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights
    )
    quota = least(F.round("target"), floor(max_epochs * col("source_size"))).cast(
        "bigint"
    )
    source_quotas = _with_targets(weighted_sources, budget, max_epochs).withColumn(
        "quota", quota
    )
    source_quotas = source_quotas.withColumn(
        "blocks", _ceil_div("quota", str(block_words))
    )
    sources, num_sources, num_slots = checkpoint_with_aggregates(
        _with_offsets(source_quotas, "blocks", [], [lit(seed), col("source_key")]),
        "count(*)",
        "coalesce(sum(blocks), 0)",
    )

    def join_source_columns(*columns: str) -> DataFrame:
        lookup = sources.select("source_key", "source_size", *columns)
        return salted_join(
            doc_sizes,
            lookup,
            "source_key",
            lookup_rows=num_sources,
            largest_key_rows=num_rows,
        )

    blocks = _split_into_blocks(join_source_columns("quota"), block_words, seed)
    pieces = blocks.join(_schedule_blocks(sources, num_slots), ["source_key", "block"])
    doc_stats = join_source_columns("target").join(
        pieces.groupBy("row").agg(F.sum("taken").alias("taken")), "row", "left"
    )
    return MixResult(
        doc_stats.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        ).fillna({"taken": 0}),
        pieces.select(
            "slot",
            "place",
            "doc_id",
            "source",
            "epoch",
            "first_word",
            "taken",
            "doc_key",
        ),
    )


def with_texts(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text`` to each piece of a mix, preserving whitespace. Each document is shuffled and split only once."""
    pieces_by_doc = pieces.groupBy("doc_key").agg(
        collect_list(struct(*pieces.drop("doc_key").columns)).alias("pieces")
    )
    texts = (
        documents.select(_doc_key().alias("doc_key"), "text")
        .repartition("doc_key")
        .dropDuplicates(["doc_key"])
    )

    def add_piece_texts(words: Column) -> Column:
        def add_text(piece: Column) -> Column:
            piece_words = F.slice(
                words, piece["first_word"].cast("int") + 1, piece["taken"].cast("int")
            )
            return piece.withField("text", concat_ws("", piece_words))

        return transform("pieces", add_text)

    words_with_whitespace = regexp_extract_all("text", lit(rf"\s*+{WORD}\s*+"), 0)
    return texts.join(pieces_by_doc, "doc_key").select(
        inline(let(words_with_whitespace, add_piece_texts))
    )


def _doc_key() -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def _ceil_div(dividend: str, divisor: str) -> Column:
    return expr(f"({dividend} + {divisor} - 1) div {divisor}")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones.")
    if isinstance(weights, Mapping):
        keys = array_literal(
            ("?" if name is None else f"+{name}" for name in weights), "string"
        )
        weight = map_from_arrays(keys, array_literal(values, "double"))[
            col("source_key")
        ]
        return checkpoint(sources.withColumn("weight", coalesce(weight, lit(0.0))))
    weight = get(
        array_literal(values, "double"), ((col("number") - 1) % len(values)).cast("int")
    )
    return (
        with_row_number(sources, "number", ["source_key"])
        .withColumn("weight", weight)
        .drop("number")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until capped sources' excess is reallocated."""
    cap = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap).cast("double")
            )
        words_per_weight = next_words_per_weight


def _with_offsets(
    df: DataFrame,
    size_col: str,
    group_cols: list[str],
    hash_cols: list[Column],
    *tiebreakers: str,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size_col`` per group, ordered by a hash of ``hash_cols``.

    Hash ranges are summed separately so that a skewed group is distributed across all tasks.
    """
    bits = get_shuffle_partitions(df.sparkSession).bit_length()
    hashed = df.withColumn("draw", xxhash64(*hash_cols)).withColumn(
        "range", shiftright("draw", 64 - bits)
    )
    range_totals = hashed.groupBy(*group_cols, "range").agg(
        F.sum(size_col).alias("total")
    )
    running_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    range_starts = range_totals.select(
        *group_cols, "range", (running_total - col("total")).alias("range_start")
    )
    range_window = Window.partitionBy(*group_cols, "range").orderBy(
        "draw", hash_cols[-1], *tiebreakers
    )
    offset = col("range_start") + F.sum(size_col).over(range_window) - col(size_col)
    return hashed.join(range_starts, [*group_cols, "range"]).select(
        *df.columns, offset.alias("offset")
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at the block boundaries of their source's word stream, up to the source's quota."""
    epochs = sequence(lit(0), _ceil_div("quota", "source_size").cast("int") - 1)
    doc_epochs = documents.filter((col("size") > 0) & (col("quota") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    hash_cols = [lit(seed), col("epoch"), col("doc_key")]
    begin = greatest("start", col("block") * block_words)
    end = least("stop", (col("block") + 1) * block_words)
    return (
        _with_offsets(doc_epochs, "size", ["source_key", "epoch"], hash_cols, "row")
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .filter(col("start") < col("quota"))
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(start div {block_words:d}, (stop - 1) div {block_words:d})"
                )
            ),
        )
        .withColumns(
            {
                "place": begin % block_words,
                "first_word": begin - col("start"),
                "taken": end - begin,
            }
        )
    )


def _schedule_blocks(sources: DataFrame, num_slots: int) -> DataFrame:
    """Return ``(slot, source_key, block)``. Each source's range starts at its ``offset``, with one point per block.

    The sequence is padded to the next power of two, and points outside every source's range are skipped.
    """
    bits = max(num_slots.bit_length(), 1)
    bound_cols = ("low", "high", "slots")
    span_size = _POINTS_PER_CHUNK**2
    # Split ranges into coarse spans first, so that a large source's chunks are exploded across many tasks.
    ranges = (
        sources.filter(col("blocks") > 0)
        .select(
            "source_key",
            col("offset").alias("low"),
            (col("offset") + col("blocks")).alias("high"),
        )
        .withColumn(
            "span",
            explode(expr(f"sequence(low div {span_size}, (high - 1) div {span_size})")),
        )
        .repartition("span")
        .withColumn("slots", lit(num_slots).cast("bigint"))
        .withColumns(
            {
                f"{name}_index": van_der_corput.bit_reverse(name, bits)
                for name in bound_cols
            }
        )
    )
    first = f"greatest(low, span * {span_size})"
    last = f"(least(high, (span + 1) * {span_size}) - 1)"
    chunks = explode(
        expr(
            f"sequence({first} div {_POINTS_PER_CHUNK}, {last} div {_POINTS_PER_CHUNK})"
        )
    )
    points = (
        sources.sparkSession.range(2**bits)
        .withColumn("point", van_der_corput.bit_reverse("id", bits))
        .withColumn("stretch", expr(f"point div {_POINTS_PER_CHUNK}"))
    )
    matched_points = points.join(
        ranges.withColumn("stretch", chunks), "stretch"
    ).filter("low <= point AND point < high")
    low, high, slot = (
        van_der_corput.count_earlier_points_below("id", f"{name}_index", bits)
        for name in bound_cols
    )
    return matched_points.select(
        slot.alias("slot"), "source_key", (high - low).alias("block")
    )
