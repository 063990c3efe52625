"""Vectorised word splitting and hashing for Arrow batches, with the supporting offset arithmetic."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latecast.session import ship_to_executors

ship_to_executors(__name__)

# Process texts in slices of this size to bound memory usage and keep the arrays in the CPU cache.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is True inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True that do not cross any of the offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about `limit` bytes of `text`."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each position, zero-padding past the end."""
    ngrams = hashes.copy()
    for step in range(1, width):
        ngrams *= np.uint64(0xD1342543DE82EF95)
        ngrams[:-step] += hashes[step:]
    return splitmix64(ngrams)


class Words(NamedTuple):
    """Word boundaries for a batch of texts. Text `i` has the word indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray  # the texts' UTF-8 bytes, with a space after each text
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, text_offsets[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and its 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * (8 - np.minimum(remaining_bytes, 8))).astype(np.uint64)
            return splitmix64(
                (uint64_view[starts] << excess_bits) ^ splitmix64(remaining_bytes)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes
