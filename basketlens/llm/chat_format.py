"""Format conversations as training transcripts with a loss mask, using only native Spark expressions.

Turns are collected and sorted, and consecutive turns with the same role are merged into one message::

    <|start|>user<|body|>Hello<|part|>Anyone there?<|end|><|start|>assistant<|body|>Yes<|end|>

Merging is associative, so chunks of turns (the ``stretch`` column) are rendered in separate tasks, and
only the rendered chunks of a very long conversation are combined in a single partition. That partition
already holds the conversation's first chunk, so a typical conversation is shuffled only once.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from basketlens.llm.columns import let, null_to_empty, named_struct

TURNS_PER_CHUNK = 256

_TURN_SENTINEL = 2**63 - 1
_OFFSET_BATCH_SIZE = 128


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a transcript, plus reserved tokens from other templates that must also be escaped.

    A control token in a text is escaped by inserting a backslash after its first character. If backslashes
    are already there, one more is added, so escaping is reversible and all other text is unchanged.
    """

    start: str = "<|start|>"
    body: str = "<|body|>"
    part: str = "<|part|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        leading_chars = {token[:1] for token in self.controls} | {"\\"}
        for index, token in enumerate(self.controls):
            other_tokens = self.controls[:index] + self.controls[index + 1 :]
            if (
                len(token) < 2
                or token[0] == "\\"
                or leading_chars & set(token[1:])
                or token.startswith(other_tokens)
            ):
                raise ValueError(
                    f"The control string {token!r} could overlap another one or an escape."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All tokens that require escaping."""
        return (self.start, self.body, self.part, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        leading_chars = sorted({token[0] for token in self.controls})
        may_need_escaping = reduce(or_, map(text.contains, leading_chars))
        return when(
            may_need_escaping, regexp_replace(text, self._openers(), r"$0\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return when(
            text.contains("\\"), regexp_replace(text, rf"({self._openers()})\\", "$1")
        ).otherwise(text)

    def read_turns(self, transcript: Column) -> Column:
        """Parse a transcript into its original ``(role, text)`` turns, undoing merging and escaping."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(
                substring_index(substring_index(message, self.body, 1), self.start, -1)
            )
            texts = split(substring_index(message, self.body, -1), re.escape(self.part))
            return let(
                role,
                lambda name: transform(
                    texts,
                    lambda text: named_struct(role=name, text=self.unescape(text)),
                ),
            )

        messages = F.filter(
            split(transcript, re.escape(self.end)), lambda message: message != ""
        )
        return flatten(transform(messages, parse_message))

    def read_masked(self, transcript: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""

        def extract_span(data: Column, span: Column) -> Column:
            start = span["start_byte"].cast("int") + 1
            length = (span["end_byte"] - span["start_byte"]).cast("int")
            return self.unescape(substring(data, start, length).cast("string"))

        return let(
            transcript.cast("binary"),
            lambda data: transform(spans, lambda span: extract_span(data, span)),
        )

    def _openers(self) -> str:
        """Build a regex that matches the first character of any control token, escaped or not."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, transcript, loss_spans)``.

    ``loss_spans`` has one span per turn with a role in ``loss_roles``, covering only its text. ``start`` and
    ``end`` are code point offsets, ``start_byte`` and ``end_byte`` are UTF-8 byte offsets, and ends are exclusive.

    Null roles and texts become empty strings. Rows are sorted by ``turn`` (nulls last), then role and text, and
    duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    chunked_df = _assign_turn_chunks(turns_df, stretch_turns)
    fragment = _render_chunk(template, loss_roles)
    first_chunk_groups = chunked_df.filter(col("stretch") == 0).groupBy("conversation")
    first_chunks_df = first_chunk_groups.agg(
        array(named_struct(stretch=lit(0).cast("bigint"), fragment=fragment)).alias(
            "opening"
        )
    )
    other_chunks_df = (
        chunked_df.filter(col("stretch") != 0)
        .groupBy("conversation", "stretch")
        .agg(fragment.alias("fragment"))
        .groupBy("conversation")
        .agg(collect_list(struct("stretch", "fragment")).alias("others"))
    )
    sorted_chunks = sort_array(
        coalesce(concat("opening", "others"), "opening", "others")
    )
    formatted = _build_transcript(sorted_chunks["fragment"], template).alias(
        "formatted"
    )
    transcripts_df = first_chunks_df.join(
        other_chunks_df, "conversation", "full"
    ).select("conversation.conv_id", formatted)
    return transcripts_df.select("conv_id", "formatted.*")


def format_conversation_chunks(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Like ``format_conversations``, but return one transcript per chunk of turn numbers (``stretch``).

    Use this for conversations that are too long to fit in a single row.
    """
    formatted = _build_transcript(array("fragment"), template).alias("formatted")
    chunked_df = _assign_turn_chunks(turns_df, stretch_turns)
    fragments_df = chunked_df.groupBy("conversation", "stretch").agg(
        _render_chunk(template, loss_roles).alias("fragment")
    )
    return fragments_df.select("conversation.conv_id", "stretch", formatted).select(
        "conv_id", "stretch", "formatted.*"
    )


def _assign_turn_chunks(turns_df: DataFrame, stretch_turns: int) -> DataFrame:
    """Return ``(conversation, stretch, row)`` per turn. ``conv_id`` is wrapped in a struct as a null-safe join key."""
    return turns_df.select(
        struct("conv_id").alias("conversation"),
        coalesce(
            expr(f"CAST(turn AS BIGINT) div {stretch_turns:d}"), lit(_TURN_SENTINEL)
        ).alias("stretch"),
        named_struct(
            turn=col("turn"), role=null_to_empty("role"), text=null_to_empty("text")
        ).alias("row"),
    )


def _render_chunk(template: ChatTemplate, loss_roles: Sequence[str]) -> Column:
    """Build an aggregate expression that sorts a chunk's turns and merges them into one fragment."""

    def render_turn(turn: Column) -> Column:
        def build_fragment(body: Column) -> Column:
            role = template.escape(turn["role"])
            spans = _build_loss_spans(body, turn["role"].isin(*loss_roles))
            return named_struct(first_role=role, last_role=role, body=body, spans=spans)

        return let(template.escape(turn["text"]), build_fragment)

    return _merge_fragments(
        transform(sort_array(collect_list("row")), render_turn), template
    )


def _build_loss_spans(text: Column, include_in_loss: Column) -> Column:
    """Return an array with one span covering the text if ``include_in_loss`` is true, otherwise an empty array."""
    zero = lit(0).cast("bigint")
    size = _advance_offset(_zero_offset(), text)
    span = named_struct(
        start=zero, end=size["chars"], start_byte=zero, end_byte=size["bytes"]
    )
    return F.slice(array(span), 1, include_in_loss.cast("int"))


def _build_transcript(fragments: Column, template: ChatTemplate) -> Column:
    """Merge fragments into a transcript, using empty null-role sentinels to emit the opening and closing tokens."""
    null_role = lit(None).cast("string")
    empty_text = lit("")
    sentinel = array(
        named_struct(
            first_role=null_role,
            last_role=null_role,
            body=empty_text,
            spans=_build_loss_spans(empty_text, lit(False)),
        )
    )
    merged = _merge_fragments(concat(sentinel, fragments, sentinel), template)
    return let(
        merged,
        lambda fragment: named_struct(
            transcript=fragment["body"], loss_spans=fragment["spans"]
        ),
    )


def _merge_fragments(fragments: Column, template: ChatTemplate) -> Column:
    """Merge an array of fragments into one. A fragment spans the start of its first text to the end of its last."""

    def build_separator(prev_role: Column, role: Column) -> Column:
        header = concat(lit(template.start), role, lit(template.body))
        end_token = when(prev_role.isNotNull(), template.end)
        return when(prev_role == role, template.part).otherwise(
            concat_ws("", end_token, header)
        )

    def merge(parts: Column, separators: Column) -> Column:
        def shift_spans(part: Column, start: Column) -> Column:
            return transform(part["spans"], lambda span: _shift_span(span, start))

        def build_fragment(texts: Column) -> Column:
            return named_struct(
                first_role=element_at(parts, 1)["first_role"],
                last_role=element_at(parts, -1)["last_role"],
                body=concat_ws("", texts),
                spans=flatten(
                    zip_with(
                        parts,
                        zip_with(_start_offsets(texts), separators, _advance_offset),
                        shift_spans,
                    )
                ),
            )

        return let(
            zip_with(
                separators,
                parts,
                lambda separator, part: concat(separator, part["body"]),
            ),
            build_fragment,
        )

    def merge_with_separators(parts: Column) -> Column:
        def get_leading_separator(part: Column, place: Column) -> Column:
            return when(
                place > 0,
                build_separator(get(parts, place - 1)["last_role"], part["first_role"]),
            ).otherwise("")

        return let(
            transform(parts, get_leading_separator),
            lambda separators: merge(parts, separators),
        )

    return let(fragments, merge_with_separators)


def _start_offsets(texts: Column) -> Column:
    """Compute each text's start offset after concatenation, in batches because ``array_append`` copies the array."""

    def append_end_offset(end_offsets: Column, text: Column) -> Column:
        return array_append(
            end_offsets, _advance_offset(element_at(end_offsets, -1), text)
        )

    def append_batch(batches: Column, batch_start: Column) -> Column:
        last_offset = element_at(element_at(batches, -1), -1)
        end_offsets = aggregate(
            F.slice(texts, batch_start, _OFFSET_BATCH_SIZE),
            array(last_offset),
            append_end_offset,
        )
        return array_append(batches, F.slice(end_offsets, 2, _OFFSET_BATCH_SIZE))

    batch_starts = sequence(lit(1), F.size(texts), lit(_OFFSET_BATCH_SIZE))
    return F.slice(
        flatten(aggregate(batch_starts, array(array(_zero_offset())), append_batch)),
        1,
        F.size(texts),
    )


def _zero_offset() -> Column:
    return expr("named_struct('chars', 0L, 'bytes', 0L)")


def _advance_offset(place: Column, text: Column) -> Column:
    return named_struct(
        chars=place["chars"] + F.length(text), bytes=place["bytes"] + octet_length(text)
    )


def _shift_span(span: Column, offset: Column) -> Column:
    units = {
        "start": "chars",
        "end": "chars",
        "start_byte": "bytes",
        "end_byte": "bytes",
    }
    return named_struct(
        **{field: span[field] + offset[unit] for field, unit in units.items()}
    )
