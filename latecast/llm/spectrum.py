"""Executor-side language identification: the blended-spectrum presence kernel, computed with matrix products."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latecast.llm.arrays import list_lengths
from latecast.session import ship_to_executors

ship_to_executors(__name__)

PASSAGES_PER_BATCH = 64


class SpectrumKernel(NamedTuple):
    """A normalised string kernel over character n-grams of length 1 to `longest`.

    k(x, y) is the number of shared n-grams divided by the geometric mean of the two distinct n-gram counts.
    N-grams are hashed to `2 ** bits` columns, so the kernel is a product of presence matrices.
    """

    longest: int = 4
    bits: int = 14

    def presence(self, passages: list[str]) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per passage. Passages must be lowercase."""
        lengths = np.array([len(passage) for passage in passages])
        # Only digits, punctuation and whitespace sort below 'a'; map them all to one code point.
        code_points = np.maximum(
            np.frombuffer("".join(passages).encode("utf-32-le"), "<u4"), ord("a") - 1
        )
        row_offsets = np.repeat(np.arange(len(passages)) << self.bits, lengths)
        ends = np.cumsum(lengths)
        matrix = np.zeros(len(passages) << self.bits, np.float32)
        hashes = np.zeros(len(code_points), np.uint32)
        next_chars = code_points
        for _ in range(self.longest):
            hashes = (hashes ^ (hashes >> 15) ^ next_chars) * np.uint32(0x9E3779B1)
            matrix[row_offsets + (hashes >> (32 - self.bits))] = 1
            # Zero-pad the end of each passage so that n-grams never cross into the next one.
            next_chars[:-1] = next_chars[1:]
            next_chars[ends - 1] = 0
        return matrix.reshape(len(passages), -1)

    def unit_rows(self, passages: list[str]) -> np.ndarray:
        matrix = self.presence(passages)
        return matrix / np.sqrt(matrix.sum(axis=1, keepdims=True))

    def products(
        self, passages: pa.Array, weights: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Compute `unit_rows(passages) @ weights` in batches, yielding each row slice and its product."""
        augmented = np.column_stack([weights, np.ones(len(weights), np.float32)])
        for start in range(0, len(passages), PASSAGES_PER_BATCH):
            rows = slice(start, start + PASSAGES_PER_BATCH)
            sums = (self.presence(passages[rows].to_pylist()) @ augmented).astype(
                np.float64
            )
            yield rows, sums[:, :-1] / np.sqrt(sums[:, -1:])


def accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    kernel: SpectrumKernel,
    landmarks: list[str],
    n_languages: int,
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of `passage` and `language` index to a single row containing K'[K Y].

    K holds the kernel values against the landmarks and Y the one-hot language labels.
    """
    landmark_features = kernel.unit_rows(landmarks).T
    sums = np.zeros((len(landmarks), len(landmarks) + n_languages))
    for batch in batches:
        targets = batch["language"].to_numpy()[:, None] == np.arange(n_languages)
        for rows, kernel_values in kernel.products(batch["passage"], landmark_features):
            sums += kernel_values.T @ np.column_stack([kernel_values, targets[rows]])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def predict_languages(
    passage_lists: pa.ListArray, kernel: SpectrumKernel, weights: np.ndarray
) -> pa.StructArray:
    """Return each text's top `language` index and its `score`, a length-weighted mean over the text's passages."""
    passages = passage_lists.flatten()
    text_indices = np.repeat(np.arange(len(passage_lists)), list_lengths(passage_lists))
    lengths = pc.utf8_length(passages).to_numpy()
    length_weights = lengths / np.bincount(text_indices, lengths)[text_indices]
    scores = np.zeros((len(passage_lists), weights.shape[1]))
    for rows, passage_scores in kernel.products(passages, weights):
        np.add.at(
            scores, text_indices[rows], passage_scores * length_weights[rows, None]
        )
    predictions = [
        scores.argmax(axis=1).astype(np.int32),
        scores.max(axis=1).clip(0, 1),
    ]
    return pa.StructArray.from_arrays(predictions, ["language", "score"])
