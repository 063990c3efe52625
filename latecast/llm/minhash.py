"""Executor-side logic for near-deduplication: shingle sets, MinHash signatures and per-tile pair verification."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latecast.errors import InvalidSetting
from latecast.llm.arrays import (
    Words,
    ngram_hashes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from latecast.session import ship_to_executors

ship_to_executors(__name__)

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, signature binary"
EDGE_SCHEMA = "left bigint, right bigint"
# Signatures store the low 16 bits of each minimum. Collisions can only overestimate a pair's similarity.
BYTES_PER_HASH = 2


class MinHashConfig(NamedTuple):
    """Parameters for sketching and comparing documents; see `choose_minhash_config`."""

    shingle_words: int
    threshold: Fraction
    bands: int
    band_hashes: int
    checkpoints: tuple[
        tuple[int, int], ...
    ]  # (hashes compared, minimum matches to remain a candidate)


def choose_minhash_config(
    shingle_words: int,
    threshold: float,
    miss_probability: float,
    band_hashes: int = 5,
    batch_hashes: int = 32,
) -> MinHashConfig:
    """Choose LSH bands and pruning cutoffs that miss a pair at the threshold with at most `miss_probability`.

    Half of the error budget goes to banding and the rest is split evenly across the checkpoints. Under a uniform
    prior, the posterior that the similarity is at least t after m matches in n hashes is P(Binomial(n + 1, t) <= m)
    (Satuluri and Parthasarathy, 2012). The probability that a pair at t has m or fewer matches is at most
    1 / (1 - t) times that posterior.
    """
    if shingle_words < 1 or not 0 < threshold < 1 or not 0 < miss_probability < 1:
        raise InvalidSetting(
            "shingles need a word, and threshold and miss_probability must lie between 0 and 1"
        )
    bands = math.ceil(
        math.log(miss_probability / 2) / math.log1p(-(threshold**band_hashes))
    )
    hash_counts = [
        *range(batch_hashes, bands * band_hashes, batch_hashes),
        bands * band_hashes,
    ]
    min_posterior = miss_probability / 2 / len(hash_counts) * (1 - threshold)

    def min_matches(n_hashes: int) -> int:
        posteriors = accumulate(
            binomial_pmf(n_hashes + 1, matches, threshold)
            for matches in range(n_hashes + 1)
        )
        return sum(posterior < min_posterior for posterior in posteriors)

    checkpoints = tuple((n_hashes, min_matches(n_hashes)) for n_hashes in hash_counts)
    return MinHashConfig(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        bands,
        band_hashes,
        checkpoints,
    )


def binomial_pmf(trials: int, successes: int, probability: float) -> float:
    """Return the binomial probability of exactly `successes` successes in `trials` trials."""
    log_comb = math.log(math.comb(trials, successes))
    return math.exp(
        log_comb
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes; a non-blank text under `width` words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = ngram_hashes(padded, width)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    sorted_hashes = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def sketch(
    batches: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash sketches from batches of doc_id and text, yielding `SKETCH_SCHEMA` batches."""
    multipliers = splitmix64(np.arange(config.bands * config.band_hashes)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in rebatch_by_text_size(batches):
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes, starts = (
            np.concatenate(shingle_sets).astype(np.uint32),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        signatures = np.zeros((len(shingle_sets), len(multipliers)), "<u2")
        signatures[sizes > 0] = np.array(
            [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def find_tile_edges(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return enough edges between components to connect all similar pairs across the tile's two sides.

    Expects columns `component`, `signature`, `text`, `probe`, `on_left` and `on_right`. A pair is skipped if it is
    already connected, shares no band, or is pruned at a checkpoint; the rest are verified on full shingle sets.
    """
    components, is_probe, on_left, on_right = (
        tile[name].to_numpy() for name in ("component", "probe", "on_left", "on_right")
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    band_keys = signatures.reshape(len(tile), config.bands, -1) @ splitmix64(
        np.arange(config.band_hashes)
    )
    labels, index, edges = components.copy(), None, []
    for row in np.flatnonzero(on_left):
        # A pair of probes appears in both orders, so only compare it in one.
        candidates = np.flatnonzero(
            on_right
            & (labels != labels[row])
            & (~is_probe | (components > components[row]))
        )
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        candidates = prune_candidates(signatures, row, candidates, config)
        if not len(candidates):
            continue
        index = index or _ShingleSetIndex(
            build_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        )
        matched_labels = np.unique(
            labels[index.similar(row, candidates, config.threshold)]
        )
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})


def prune_candidates(
    signatures: np.ndarray, row: int, candidates: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return the candidates that have enough signature matches with `row` at every checkpoint."""
    matches = np.zeros(len(candidates), np.int64)
    start = 0
    for stop, min_matches in config.checkpoints:
        matches += (
            signatures[candidates, start:stop] == signatures[row, start:stop]
        ).sum(axis=1)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = stop
        if not len(candidates):
            break
    return candidates


class _ShingleSetIndex:
    """A tile's shingle sets, dictionary-encoded so that one set can be intersected with many using a boolean mask."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        distinct, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.n_codes = len(distinct)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        mask = np.zeros(self.n_codes, bool)
        mask[self.codes[row]] = True
        hits = mask[
            np.concatenate([self.codes[candidate] for candidate in candidates.tolist()])
        ]
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union = self.sizes[row] + self.sizes[candidates] - intersection
        return candidates[
            threshold.denominator * intersection >= threshold.numerator * union
        ]
