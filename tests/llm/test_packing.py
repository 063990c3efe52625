from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from latecast.llm import tokens
from latecast.llm.packing import assemble_sequences
from latecast.llm.round_robin import fill_window
from latecast.session import create_small_dataframe
from tests.llm.corpora import generate_text
from tests.support import to_sorted_tuples

WINDOW = 64
# Each queue is (pending token count, weight, deficit).
QUEUES = st.tuples(st.integers(0, 50), st.integers(1, 1000), st.floats(0, 0.99))


def make_corpus() -> list[tuple]:
    rng = Random("packing")
    sources = ["hot"] * 60 + ["b"] * 25 + [None] * 12
    return [
        (i, generate_text(rng, rng.randrange(60)), None, source)
        for i, source in enumerate(sources)
    ]


def count_tokens_per_sequence(pieces: list[dict]) -> list[Counter]:
    """Count tokens by source in each sequence, asserting there are no gaps and all but the last are full."""
    token_counts = defaultdict(Counter)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["offset"] == token_counts[piece["sequence_id"]].total()
            and piece["length"] > 0
        )
        token_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    *full_lengths, last_length = (counts.total() for counts in token_counts.values())
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and set(full_lengths) == {WINDOW}
        and last_length <= WINDOW
    )
    return list(token_counts.values())


@given(st.lists(QUEUES, min_size=1), st.integers(1, 30))
def test_windows_are_filled_exactly_until_all_queues_are_empty(queues, window):
    pending, weights, deficits = map(np.array, zip(*queues))
    while capacity := min(window, int(pending.sum())):
        allocated = fill_window(capacity, pending, weights.astype(float), deficits)
        pending = pending - allocated
        assert (
            allocated.sum() == capacity and allocated.min() >= 0 and pending.min() >= 0
        )


def test_short_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8, 9])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    pieces_df = create_small_dataframe(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    sequences = to_sorted_tuples(assemble_sequences(pieces_df, window=5, pad_id=300))
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in sequences] == [
        (0, 3, [0, 2], [5, 6, 7, 300, 300]),
        (1, 2, [0], [8, 9]),
    ]
