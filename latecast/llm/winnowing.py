"""Executor-side steps of substring deduplication: select anchors, extend seed matches and remove duplicate spans."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latecast.llm.arrays import (
    Words,
    interval_mask,
    ngram_hashes,
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    rebatch_by_text_size,
    find_true_runs,
)
from latecast.session import ship_to_executors

ship_to_executors(__name__)

ANCHOR_SCHEMA = "doc_id bigint, start int, anchor bigint"
PASSAGE_SCHEMA = "source_id bigint, first int, last int, passage binary"
MATCH_SCHEMA = "doc_id bigint, start int, end int, anchor bigint, window bigint"
DEDUPLICATED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>"
WORDS_PER_COMPARISON_BATCH = 1 << 19


class Winnowing(NamedTuple):
    """Selects each window's anchor: its leftmost `anchor_words`-gram with the minimum hash (Schleimer et al., 2003).

    The choice depends only on the window's words, so identical windows have the same anchor at the same offset.
    """

    window_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor on either side."""
        return self.window_words - self.anchor_words

    def windows(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, anchor position and anchor hash of every window."""
        gram_hashes = ngram_hashes(hashes, self.anchor_words)
        rolling_min = (gram_hashes << np.uint64(32)) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window_words + 1, 0)
        )
        anchor_positions = rolling_min[starts].astype(np.uint32).astype(np.int64)
        return starts, anchor_positions, gram_hashes[anchor_positions]


def extract_anchors(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing
) -> Iterator[pa.RecordBatch]:
    """Map batches of (doc_id, text) to `ANCHOR_SCHEMA`, with one row per distinct anchor position."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        _, positions, hashes = winnowing.windows(words, words.hashes())
        is_new = np.diff(positions, prepend=-1) != 0
        yield pa.record_batch(
            {
                **_to_doc_positions(batch, words, positions[is_new]),
                "anchor": hashes[is_new].view(np.int64),
            }
        )


def passages(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing
) -> Iterator[pa.RecordBatch]:
    """Map batches of (doc_id, text, chains) to `PASSAGE_SCHEMA`.

    Each passage contains every word that a window around its anchor chain can cover.
    """
    for batch in rebatch_by_text_size(batches):
        words, chains = Words.of(batch["text"]), batch["chains"].flatten()
        doc_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["chains"]))
        first = chains.field("first").to_numpy()
        last = chains.field("last").to_numpy()
        starts = words.starts[
            words.offsets[doc_idx] + np.maximum(first - winnowing.reach, 0)
        ]
        ends = words.ends[
            words.offsets[doc_idx]
            + np.minimum(last + winnowing.window_words, words.counts[doc_idx])
            - 1
        ]
        passage_bytes = pa.array(
            [words.data[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "source_id": batch["doc_id"].take(doc_idx),
                "first": first,
                "last": last,
                "passage": passage_bytes,
            }
        )


def extend(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing
) -> Iterator[pa.RecordBatch]:
    """Extend seed matches, mapping batches of (doc_id, text, seeds) to `MATCH_SCHEMA`.

    Rows with null hashes are maximal duplicate spans. Rows with hashes are windows around a seed that do not
    match that seed's source passage, but may still be duplicates of each other.
    """
    window_size = winnowing.window_words
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        in_seed_chain, is_duplicate = _compare_with_sources(
            batch["seeds"], words, hashes, winnowing
        )

        starts, ends = find_true_runs(is_duplicate, words.offsets)
        duplicates = _to_doc_positions(batch, words, starts)
        null_hashes = pa.nulls(len(starts), pa.int64())
        span_ends = duplicates["start"] + (ends - starts + window_size - 1).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                **duplicates,
                "end": span_ends,
                "anchor": null_hashes,
                "window": null_hashes,
            }
        )

        starts, anchor_positions, anchor_hashes = winnowing.windows(words, hashes)
        unmatched = in_seed_chain[anchor_positions] & ~is_duplicate[starts]
        windows = _to_doc_positions(batch, words, starts[unmatched])
        keys = {
            "anchor": anchor_hashes[unmatched],
            "window": ngram_hashes(hashes, window_size)[starts[unmatched]],
        }
        keys = {name: values.view(np.int64) for name, values in keys.items()}
        yield pa.record_batch(
            {**windows, "end": windows["start"] + np.int32(window_size), **keys}
        )


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove possibly overlapping word spans, mapping batches of (doc_id, text, spans) to `DEDUPLICATED_SCHEMA`."""
    for batch in rebatch_by_text_size(batches):
        words, spans = Words.of(batch["text"]), batch["spans"].flatten()
        doc_offsets = np.repeat(words.offsets[:-1], list_lengths(batch["spans"]))
        bounds = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        starts, ends = find_true_runs(
            interval_mask(*bounds, len(words.starts)), words.offsets
        )
        doc_idx = words.text_of(starts)
        merged_spans = pa.StructArray.from_arrays(
            [
                (bound - words.offsets[doc_idx]).astype(np.int32)
                for bound in (starts, ends)
            ],
            ["start", "end"],
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": _remove_spans(batch["text"], words, starts, ends, span_offsets),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), merged_spans
                ),
            }
        )


def _compare_with_sources(
    seed_lists: pa.ListArray, words: Words, hashes: np.ndarray, winnowing: Winnowing
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-word masks: the word is in a seed chain, and the window starting at it matches the source.

    Each seed struct holds the source `passage`, its number of words before the chain's first anchor (`lead`),
    the distance from the first anchor to the last (`extent`), and the chain's positions in this document (`starts`).
    """
    seeds = seed_lists.flatten()
    passage_words = Words.of(seeds.field("passage"))
    passage_hashes = passage_words.hashes()
    seed_idx = np.repeat(np.arange(len(seeds)), list_lengths(seeds.field("starts")))
    doc_idx = np.repeat(np.arange(len(seed_lists)), list_lengths(seed_lists))[seed_idx]
    chain_starts = words.offsets[doc_idx] + seeds.field("starts").flatten().to_numpy()
    in_seed_chain = interval_mask(
        chain_starts,
        chain_starts + seeds.field("extent").to_numpy()[seed_idx] + 1,
        len(hashes),
    )

    aligned_starts = chain_starts - seeds.field("lead").to_numpy()[seed_idx]
    target_starts = np.maximum(aligned_starts, words.offsets[doc_idx])
    lengths = (
        np.minimum(
            aligned_starts + passage_words.counts[seed_idx], words.offsets[doc_idx + 1]
        )
        - target_starts
    )
    source_starts = passage_words.offsets[seed_idx] + (target_starts - aligned_starts)
    is_duplicate = np.zeros(len(hashes), bool)
    for chunk in chunk_by_size(lengths, WORDS_PER_COMPARISON_BATCH):
        positions = concat_ranges(target_starts[chunk], lengths[chunk])
        is_match = (
            hashes[positions]
            == passage_hashes[concat_ranges(source_starts[chunk], lengths[chunk])]
        )
        starts, ends = find_true_runs(is_match, lengths_to_offsets(lengths[chunk]))
        is_duplicate[
            concat_ranges(
                positions[starts],
                np.maximum(ends - starts - winnowing.window_words + 1, 0),
            )
        ] = True
    return in_seed_chain, is_duplicate


def _to_doc_positions(
    batch: pa.RecordBatch, words: Words, positions: np.ndarray
) -> dict[str, np.ndarray]:
    doc_idx = words.text_of(positions)
    return {
        "doc_id": batch["doc_id"].to_numpy()[doc_idx],
        "start": (positions - words.offsets[doc_idx]).astype(np.int32),
    }


def _remove_spans(
    texts: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.text_offsets[1:] - 1
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[words.text_of(starts)]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(start_bytes, end_bytes - start_bytes)
    ] = False
    offsets = (
        words.text_offsets
        - np.arange(len(texts) + 1)
        - lengths_to_offsets(end_bytes - start_bytes)[span_offsets]
    )
    validity = np.packbits(
        texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
    )
    buffers = [
        pa.py_buffer(array) for array in (validity, offsets, words.data[keep_mask])
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        texts.type
    )
