"""Executor-side vector search: query-aware LSH collision counting on one shard (Huang et al., 2015).

A shard's vectors are scaled into the unit ball and augmented to unit norm with one extra coordinate, which is
0 for queries. The nearest neighbour is then the vector with the maximum inner product (Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latecast.llm.minhash import binomial_pmf
from latecast.session import ship_to_executors

ship_to_executors(__name__)

SHARD_SCHEMA = "width int, shard bigint, seed bigint, ids binary, vectors binary, sorted binary, ranks binary"
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Half-width of the window around the query, as a multiple of the search radius.
WINDOW_RADIUS_FACTOR = 1.5
# The radius starts at this fraction of the typical distance and grows by this factor, capped at the k-th best distance.
INITIAL_RADIUS = 0.6
RADIUS_GROWTH = 1.25
COUNTERS_PER_BATCH = 1 << 17


def collision_threshold(projections: int, miss_probability: float) -> int:
    """Return the highest collision threshold that misses an in-radius vector with at most `miss_probability`."""
    collision_probability = math.erf(WINDOW_RADIUS_FACTOR / math.sqrt(2))
    cdf = accumulate(
        binomial_pmf(projections, count, collision_probability)
        for count in range(projections)
    )
    return sum(probability < miss_probability for probability in cdf)


def build_shard(table: pa.Table, projections: int, seed: int) -> pa.Table:
    """Build one `SHARD_SCHEMA` row holding the sorted values and each vector's rank for every projection."""
    table = table.sort_by("id")
    vectors = _to_matrix(table["vector"].combine_chunks())
    values = (
        _random_projections(vectors.shape[1] + 1, projections, seed)
        @ _augment_to_unit_norm(vectors).T
    ).astype(np.float32)
    order = np.argsort(values, axis=1)
    ranks = np.empty(order.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(len(vectors), dtype=np.uint16), axis=1)
    arrays = {
        "ids": table["id"].to_numpy(),
        "vectors": vectors,
        "sorted": np.sort(values, axis=1),
        "ranks": ranks,
    }
    metadata = {
        "width": table["width"][:1],
        "shard": table["shard"][:1],
        "seed": [seed],
    }
    return pa.table(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def search_tile(
    index: pa.Table,
    queries: pa.Table,
    k: int,
    miss_probability: float,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top `k` matches in one shard, as `RESULT_SCHEMA` rows."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for shard_row in index.to_pylist() if len(queries) else []:
        shard = _Shard.of(shard_row)
        threshold = collision_threshold(len(shard.ranks), miss_probability)
        for batch in queries.to_batches(max(1, COUNTERS_PER_BATCH // len(shard.ids))):
            matches = shard.search(
                _to_matrix(batch["vector"]), k + skip_own_id, threshold
            )
            for query_index, ids, scores in matches:
                query_id = batch["id"][query_index].as_py()
                top_k = np.flatnonzero((ids != query_id) | (not skip_own_id))[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[top_k], scores[top_k])
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


class _Shard(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    sorted: np.ndarray
    ranks: np.ndarray
    lifted: np.ndarray
    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Shard":
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        sorted_values = np.frombuffer(row["sorted"], np.float32).reshape(-1, len(ids))
        ranks = np.frombuffer(row["ranks"], np.uint16).reshape(-1, len(ids))
        augmented = _augment_to_unit_norm(vectors)
        directions = _random_projections(augmented.shape[1], len(ranks), row["seed"])
        return cls(
            ids,
            vectors,
            sorted_values,
            ranks,
            augmented,
            augmented.mean(axis=0),
            directions,
        )

    def search(
        self, queries: np.ndarray, k: int, threshold: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Expand each query's radius until it covers `k` verified vectors, then yield (query index, ids, scores)."""
        points = np.concatenate(
            [_augment_to_unit_norm(query[None]) for query in queries]
        )
        centres = self.directions @ points.T
        radii = INITIAL_RADIUS * np.sqrt(np.maximum(2 - 2 * points @ self.centre, 1e-6))
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        verified = np.zeros(scores.shape, bool)
        pending = list(range(len(queries)))
        while pending:
            candidate_masks = (
                self._collisions(centres[:, pending], radii[pending]) >= threshold
            )
            for query, is_candidate in zip(list(pending), candidate_masks):
                new = np.flatnonzero(is_candidate & ~verified[query])
                scores[query, new], verified[query, new] = (
                    np.einsum("ij,j->i", self.vectors[new], queries[query]),
                    True,
                )
                top_k = _top_k_indices(
                    scores[query], np.flatnonzero(verified[query]), k
                )
                kth_distance = (
                    np.linalg.norm(self.lifted[top_k[-1]] - points[query])
                    if len(top_k) == k
                    else np.inf
                )
                if kth_distance <= radii[query] or verified[query].all():
                    pending.remove(query)
                    yield query, self.ids[top_k], scores[query, top_k]
                radii[query] = min(RADIUS_GROWTH * radii[query], kth_distance)

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections where the vector falls in the query's window."""
        counts = np.zeros((len(radii), len(self.ids)), np.uint8)
        lows, highs = (
            (centres + sign * WINDOW_RADIUS_FACTOR * radii).astype(np.float32)
            for sign in (-1, 1)
        )
        for values, ranks, low, high in zip(self.sorted, self.ranks, lows, highs):
            start = values.searchsorted(low).astype(np.uint16)[:, None]
            end = values.searchsorted(high, "right").astype(np.uint16)[:, None]
            # Ranks below the window wrap around to large unsigned values, so one comparison checks both bounds.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def _top_k_indices(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring candidate indices, best first, breaking ties by lower index."""
    if len(candidates) > k:
        candidates = candidates[
            ~(scores[candidates] < np.partition(scores[candidates], -k)[-k])
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = (scaled**2).sum(axis=1)
    return np.column_stack(
        [
            scaled / np.sqrt(squared_norms.max()),
            np.sqrt(1 - squared_norms / squared_norms.max()),
        ]
    )


def _random_projections(dim: int, projections: int, seed: int) -> np.ndarray:
    """Generate random directions in orthogonal blocks, for lower collision count variance than independent ones."""
    rng = np.random.default_rng(seed)
    shape = (dim, min(dim, projections))
    blocks = [
        np.linalg.qr(rng.normal(size=shape))[0].T for _ in range(0, projections, dim)
    ]
    return np.concatenate(blocks)[:projections] * math.sqrt(dim)
