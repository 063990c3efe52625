"""Executor-side logic for packing: schedule a lane's queues into windows, and slice token ids into pieces."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from latecast.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from latecast.llm.tokens import as_binary
from latecast.session import ship_to_executors

ship_to_executors(__name__)

PLACEMENT_SCHEMA = "row bigint, copy bigint, start bigint, length bigint, place bigint"
PIECE_SCHEMA = """
    doc_id bigint, source string, copy bigint, doc_tokens bigint,
    start bigint, length bigint, place bigint, ids binary"""
TOKENS_PER_BATCH = 1 << 19


def fill_window(
    capacity: int, pending: np.ndarray, weights: np.ndarray, deficits: np.ndarray
) -> np.ndarray:
    """Return how many `pending` tokens each queue contributes to a window, updating `deficits` in place.

    Each round distributes the capacity not covered by existing deficits among the non-empty queues, by weight.
    Each queue is then granted the integer part of its deficit. If no deficit reaches a full token, the queues
    with the largest deficits are granted one token each and carry a negative deficit forward.
    """
    allocated = np.zeros(len(pending), np.int64)
    while capacity:
        active = allocated < pending
        deficits += (
            (capacity - deficits @ active) / (weights @ active) * (weights * active)
        )
        grants = np.minimum(
            np.maximum(deficits, 0).astype(np.int64), pending - allocated
        )
        if not grants.any():
            grants[
                np.argsort(np.where(active, -deficits, np.inf), kind="stable")[
                    : min(capacity, active.sum())
                ]
            ] = 1
        grants -= np.minimum(grants, np.maximum(grants.cumsum() - capacity, 0))
        allocated += grants
        deficits -= grants
        capacity -= int(grants.sum())
    return allocated


def schedule_lane(lane: pa.Table, window: int) -> pa.Table:
    """Schedule a lane's document segments into `PLACEMENT_SCHEMA` rows; `place` is the global token offset."""
    lane = lane.sort_by([("queue", "ascending"), ("queue_start", "ascending")])
    columns = {name: lane[name].to_numpy() for name in lane.column_names}
    first_rows = np.flatnonzero(np.diff(columns["queue"], prepend=-1))
    segment_starts = lengths_to_offsets(columns["length"])
    # `heads` holds the offset of each queue's next token within the concatenated queues.
    heads = segment_starts[first_rows]
    ends = segment_starts[np.append(first_rows[1:], len(lane))]
    weights = columns["weight"][first_rows].astype(float)
    deficits = columns["deficit"][first_rows]

    position = int(columns["lane_start"][0])
    lane_end = int(columns["lane_start"][0] + segment_starts[-1])
    grant_starts, grant_positions = [], []
    while position < lane_end:
        capacity = min(window - position % window, lane_end - position)
        allocated = fill_window(capacity, ends - heads, weights, deficits)
        grant_starts.append(heads[allocated > 0])
        grant_positions.append(
            (position + allocated.cumsum() - allocated)[allocated > 0]
        )
        heads = heads + allocated
        position = position + capacity

    grant_starts = np.concatenate(grant_starts)
    grant_positions = np.concatenate(grant_positions)
    order = np.argsort(grant_starts)
    piece_starts = np.union1d(segment_starts[:-1], grant_starts)
    segment_idx = np.searchsorted(segment_starts, piece_starts, "right") - 1
    grant_idx = order[np.searchsorted(grant_starts[order], piece_starts, "right") - 1]
    return pa.table(
        {
            "row": columns["row"][segment_idx],
            "copy": columns["copy"][segment_idx],
            "start": columns["start"][segment_idx]
            + piece_starts
            - segment_starts[segment_idx],
            "length": np.diff(piece_starts, append=segment_starts[-1]),
            "place": grant_positions[grant_idx]
            + piece_starts
            - grant_starts[grant_idx],
        }
    )


def slice_documents(
    batches: Iterator[pa.RecordBatch], dtype: str
) -> Iterator[pa.RecordBatch]:
    """Slice each document's `ids` according to its `pieces`, yielding `PIECE_SCHEMA` batches with 32-bit ids."""
    for batch in batches:
        for chunk in chunk_by_size(batch["doc_tokens"].to_numpy(), TOKENS_PER_BATCH):
            docs = batch[chunk]
            pieces, doc_idx = docs["pieces"].flatten(), np.repeat(
                np.arange(len(docs)), list_lengths(docs["pieces"])
            )
            starts = (
                lengths_to_offsets(docs["doc_tokens"].to_numpy())[doc_idx]
                + pieces.field("start").to_numpy()
            )
            lengths = pieces.field("length").to_numpy()
            ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), dtype)[
                concat_ranges(starts, lengths)
            ]
            yield pa.record_batch(
                {
                    name: docs[name].take(doc_idx)
                    for name in ("doc_id", "source", "copy", "doc_tokens")
                }
                | {name: pieces.field(name) for name in ("start", "length", "place")}
                | {"ids": as_binary(ids.astype("<u4"), lengths)}
            )
