"""Chat template formatting with a loss mask, and parsing of the result, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from latecast.errors import InvalidSetting
from latecast.functions.shapes import compute_once, record
from latecast.functions.text import null_to_empty
from latecast.llm.expressions import let, prefix_sums
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import number_rows_distributed
from latecast.sources.scratch import Sized


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for a block of same-role turns, rendered as: opening, role, body, separator-joined texts, closing.

    Every marker starts with '<', which is escaped in roles and texts, so content cannot inject a marker.
    """

    opening: str = "<turn>"
    body: str = "<says>\n"
    separator: str = "<next>\n"
    closing: str = "</turn>\n"

    def __post_init__(self):
        markers = astuple(self)
        prefix_free = all(
            sum(other.startswith(marker) for other in markers) == 1
            for marker in markers
        )
        if not prefix_free or any(marker.rfind("<") != 0 for marker in markers):
            raise InvalidSetting(
                "each marker needs a single '<', at its start, and none may begin with another"
            )


def escape_text(text: Column) -> Column:
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def unescape_text(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training texts: conv_id, segment, n_segments, text, loss_spans.

    Consecutive turns with the same role are merged into one block. `loss_spans` holds the zero-based,
    end-exclusive code point offsets of each text from `loss_roles`; markers never count towards the loss.
    Conversations longer than `segment_turns` turns are split across rows, so no task holds one in full.

    Null texts and roles are treated as empty, and null ids form one conversation. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept. Other columns are ignored. Empty input
    produces empty output.
    """
    content = {"role": null_to_empty("role"), "text": null_to_empty("text")}
    df = turns.select(
        "conv_id",
        record({"late": isnull("turn"), "number": col("turn"), **content}).alias(
            "turn"
        ),
    )
    segments = (
        _with_segments(df, segment_turns)
        .groupBy("conv_id", "segment", "n_segments")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn(
            "pieces",
            compute_once(
                _render_fragments(_blocks(col("turns")), template, loss_roles)
            ),
        )
    )

    def to_span(fragment: Column, end: Column) -> Column:
        return when(
            fragment["loss"],
            record({"start": end - length(fragment["text"]), "end": end}),
        )

    end_offsets = prefix_sums(transform("pieces.text", lambda text: length(text)))
    return segments.select(
        "conv_id",
        "segment",
        "n_segments",
        concat_ws("", "pieces.text").alias("text"),
        array_compact(zip_with("pieces", end_offsets, to_span)).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as structs of role and text."""

    def parse_block(parts: Column) -> Column:
        role = unescape_text(substr(parts[0], lit(len(template.opening) + 1)))
        texts = _split_on_marker(parts[1], template.separator)
        return transform(
            texts,
            lambda turn_text: record({"role": role, "text": unescape_text(turn_text)}),
        )

    blocks = array_remove(_split_on_marker(text, template.closing), "")
    return flatten(
        transform(
            blocks,
            lambda block: let(_split_on_marker(block, template.body), parse_block),
        )
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by `loss_spans`."""
    fragments = transform(
        loss_spans,
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape_text(concat_ws("", fragments))


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text from the formatted rows alone.

    Compare them with the source to verify that formatting is lossless. A digest needs its entire input at
    once, so unlike formatting, this audit reassembles the segments of a long conversation.
    """
    parsed = formatted.withColumn(
        "turns", compute_once(parse_turns(col("text"), template))
    )
    parsed = parsed.withColumn(
        "loss", compute_once(extract_loss_text(col("text"), col("loss_spans")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def hash_if_single_segment(text: Column) -> Column:
        return when(col("n_segments") == 1, sha2(text, 256)).otherwise(text)

    def digest(field: str) -> Column:
        parts = col("parts")[field]
        return when(size(parts) == 1, parts[0]).otherwise(
            sha2(concat_ws("", parts), 256)
        )

    texts = {
        "turns": hash_if_single_segment(concat_ws("", lines)),
        "loss": hash_if_single_segment(col("loss")),
    }
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("loss")).alias("loss_chars"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(record({"segment": col("segment"), **texts}))).alias(
            "parts"
        ),
    )
    turns_digest = digest("turns").alias("turns_sha256")
    loss_digest = digest("loss").alias("loss_sha256")
    return conversations.select(
        "conv_id", "n_turns", turns_digest, "loss_chars", loss_digest, "formatted_chars"
    )


def _with_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment` and `n_segments`. Row numbers are computed only for conversations that need splitting."""
    single_segment = {
        "segment": lit(0).cast("bigint"),
        "n_segments": lit(1).cast("bigint"),
    }
    df = df.withColumn("key", struct("conv_id"))
    long_keys = Sized.of(df.groupBy("key").count().where(col("count") > segment_turns))
    if long_keys.rows.isEmpty():
        return df.withColumns(single_segment)
    short_convs, long_convs = (
        lookup_join(df, long_keys, ["key"], how, "count")
        for how in ("left_anti", "left_semi")
    )
    segmented = number_rows_distributed(long_convs, ["conv_id"], ["turn"]).select(
        *df.columns,
        floor((col("position") - 1) / segment_turns).alias("segment"),
        ceil(col("group_size") / segment_turns).alias("n_segments"),
    )
    return short_convs.withColumns(single_segment).unionByName(segmented)


def _blocks(turns: Column) -> Column:
    """Group sorted turns into blocks of consecutive same-role turns, as structs of role and texts."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = record(
            {
                "role": turn["role"],
                "texts": array_append(last_block["texts"], turn["text"]),
            }
        )
        new_block = record({"role": turn["role"], "texts": array(turn["text"])})
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        return when(last_block["role"] == turn["role"], merged).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_fragments(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render blocks as text fragments, each flagged with whether it counts towards the loss."""

    def render_marker(text: Column | str) -> Column:
        return record({"text": text, "loss": False})

    def render_block(block: Column) -> Column:
        header = concat(
            lit(template.opening), escape_text(block["role"]), lit(template.body)
        )

        def render_turn(text: Column, index: Column) -> Column:
            content = record(
                {"text": escape_text(text), "loss": block["role"].isin(*loss_roles)}
            )
            return array(
                render_marker(when(index == 0, header).otherwise(template.separator)),
                content,
            )

        return array_append(
            flatten(transform(block["texts"], render_turn)),
            render_marker(template.closing),
        )

    return flatten(transform(blocks, render_block))


def _split_on_marker(text: Column, marker: str) -> Column:
    return split(text, "".join(rf"\x{{{ord(character):x}}}" for character in marker))
