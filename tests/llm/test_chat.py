"""Tests for chat formatting. All chat turns are synthetic."""

from random import Random

import pytest

from latecast.errors import InvalidSetting
from latecast.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)
from latecast.llm.corpus import SCHEMAS
from latecast.session import create_small_dataframe
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import records, to_sorted_tuples

ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<says>\n",
    "&lt; &amp;lt; & <",
    "<next>\n",
    "<|end|>",
    r"\### Assistant: \E",
]
PIPE_DELIMITED_TEMPLATE = ChatTemplate("<|start|>", "<|body|>", "<|more|>", "<|end|>")


def conversations(spark, turns: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"])
    )


def test_merges_same_role_turns_and_limits_loss_mask_to_assistant_text(spark):
    turns = [
        (1, 9, "assistant", "b<"),
        (1, 2, "user", "😀"),
        (1, 3, "user", None),
        (1, 5, "assistant", "a"),
    ]
    (formatted,) = records(format_conversations(conversations(spark, turns)))
    text = formatted["text"]
    assert (
        text
        == "<turn>user<says>\n😀<next>\n</turn>\n<turn>assistant<says>\na<next>\nb&lt;</turn>\n"
    )
    assert [text[span["start"] : span["end"]] for span in formatted["loss_spans"]] == [
        "a",
        "b&lt;",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_DELIMITED_TEMPLATE])
def test_turns_round_trip_and_long_conversations_are_segmented(
    spark, either_method, template
):
    rng = Random("chat")
    roles = ["user", "assistant", "assistant", None, "<says>\n"]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            rng.choice(ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS[:6]),
        )
        for conv_id in [7] * 200 + [None, -1, 0, 1] * 6
    ]
    turns += [*turns[:30], *[(8, 0, "assistant", text) for text in EDGE_CASE_TEXTS]]
    formatted_df = format_conversations(
        conversations(spark, turns), template, segment_turns=16
    )
    segments = to_sorted_tuples(
        formatted_df.where("conv_id = 7"), "segment", "n_segments"
    )
    assert segments == [(i, 15) for i in range(15)]
    assert {
        row[0]: row[1:5]
        for row in to_sorted_tuples(compute_round_trip_digests(formatted_df, template))
    } == plain.compute_chat_digests(turns)


@pytest.mark.parametrize("closing", ["### end", "<turn>", "<turn>x", "<a<b", ""])
def test_rejects_ambiguous_template(closing):
    with pytest.raises(InvalidSetting):
        ChatTemplate(closing=closing)
