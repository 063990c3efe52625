"""Nearest neighbour search over passage embeddings by cosine similarity.

The query-passage cross join is never materialized. Each task multiplies a block of passages by a block
of queries and emits only its local top `k` per query; Spark then selects the global top `k`.

Each passage belongs to one `cell`, and each query lists the `cells` to probe. Exact search uses a
single cell; an index has many.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from latecast.operators.joins import lookup_join
from latecast.operators.ranking import top_k
from latecast.session import TILE_VECTORS, ship_to_executors
from latecast.sources.scratch import Sized

ship_to_executors(__name__)

DIMENSIONS = 64
MATCH_SCHEMA = "query_id bigint, passage_id bigint, cosine double"
# Batch sizes for one matrix multiplication, which bound memory use per task.
QUERY_BATCH_SIZE = 256
PASSAGE_BATCH_SIZE = 10_000
# Round similarities so that vectors with the same direction tie regardless of magnitude.
COSINE_DECIMALS = 13
# Must exceed the floating-point error of a matrix multiplication.
CANDIDATE_TOLERANCE = 1e-9


def filter_valid_vectors(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose `embedding` is a non-zero vector of exactly `dimensions` finite values."""
    # `array_contains` returns null if the array has a null and no match, so this also drops arrays with nulls.
    is_complete = f"size(embedding) = {dimensions} AND NOT array_contains(embedding, float('NaN'))"
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    return df.where(
        f"{is_complete} AND {max_abs} > 0 AND {max_abs} < float('Infinity')"
    )


def to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert a non-empty array of valid embeddings to a float64 matrix with L2-normalized rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def find_nearest_exact(
    queries: DataFrame, passages: DataFrame, k: int, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Find the top `k` passages per query by brute-force search, skipping invalid embeddings."""
    probes = filter_valid_vectors(queries, dimensions).selectExpr(
        "query_id", "embedding", "array(0) AS cells"
    )
    return find_nearest_in_cells(
        probes, filter_valid_vectors(passages, dimensions).withColumn("cell", lit(0)), k
    )


def find_nearest_in_cells(
    probes: DataFrame | Sized, passages: DataFrame, k: int
) -> DataFrame:
    """Find the top `k` passages in each query's cells, ordered by descending similarity and then ascending ID.

    If the queries fit the broadcast limit, they are broadcast to avoid shuffling the passages.
    Otherwise both sides are shuffled into tiles of bounded size.
    """
    probes = Sized.of(probes)
    passages = passages.select("passage_id", "embedding", "cell")
    search_fn = _search_with_broadcast if probes.fits_broadcast else _search_in_tiles
    ranked_df = top_k(
        search_fn(probes.rows, passages, k),
        ["query_id"],
        [desc("cosine"), "passage_id"],
        k,
    )
    return ranked_df.select("query_id", "position", "passage_id", "cosine")


def _search_with_broadcast(probes: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    broadcast_probes = passages.sparkSession.sparkContext.broadcast(probes.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_top_k_matches(broadcast_probes.value, batches, k).to_batches()

    return passages.mapInArrow(search_partition, MATCH_SCHEMA)


def _search_in_tiles(probes: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """Split each cell into query blocks and passage shards, then search every block-shard pair (tile)."""
    tile_size = TILE_VECTORS.of(passages.sparkSession)
    queries_df = probes.selectExpr("query_id", "embedding", "explode(cells) AS cell")
    block_counts_df = queries_df.groupBy("cell").agg(
        expr(f"ceil(count(*) / {tile_size}) AS blocks")
    )
    tile_grid = Sized.of(
        passages.groupBy("cell")
        .agg(expr(f"ceil(count(*) / {tile_size}) AS shards"))
        .join(block_counts_df, "cell")
    )
    queries_df = lookup_join(queries_df, tile_grid, ["cell"], "inner").selectExpr(
        "*",
        "array(cell) AS cells",
        "pmod(xxhash64(query_id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    sharded_passages_df = lookup_join(
        passages, tile_grid, ["cell"], "inner"
    ).selectExpr(
        "*",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(xxhash64(passage_id), shards) AS shard",
    )

    def search_tile(tile_queries: pa.Table, tile_passages: pa.Table) -> pa.Table:
        return _find_top_k_matches(
            tile_queries, tile_passages.to_batches(PASSAGE_BATCH_SIZE), k
        )

    tiles = [
        df.drop("blocks", "shards").groupBy("cell", "block", "shard")
        for df in (queries_df, sharded_passages_df)
    ]
    return tiles[0].cogroup(tiles[1]).applyInArrow(search_tile, MATCH_SCHEMA)


def _find_top_k_matches(
    probes: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> pa.Table:
    """Scan passage batches, keeping only the top `k` matches per query in memory."""
    acc = _TopKAccumulator(probes.num_rows, k)
    if probes.num_rows:
        query_vectors = to_unit_vectors(probes["embedding"].combine_chunks())
        cells = probes["cells"].combine_chunks()
        queries_by_cell = _group_by(
            cells.flatten().to_numpy(), cells.value_parent_indices().to_numpy()
        )
        for batch in filter(len, batches):
            passage_ids = batch["passage_id"].to_numpy()
            passage_vectors = to_unit_vectors(batch["embedding"])
            for cell, passage_indices in _group_by(
                batch["cell"].to_numpy(), np.arange(len(passage_ids))
            ).items():
                query_indices = queries_by_cell.get(cell, ())
                for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
                    block = query_indices[start : start + QUERY_BATCH_SIZE]
                    acc.offer(
                        block,
                        query_vectors[block],
                        passage_ids[passage_indices],
                        passage_vectors[passage_indices],
                    )
    match_mask = np.isfinite(acc.cosines)
    query_ids = np.repeat(probes["query_id"].to_numpy(), match_mask.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "passage_id": acc.ids[match_mask],
            "cosine": acc.cosines[match_mask],
        }
    )


def _group_by(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], offsets[1:])))


class _TopKAccumulator:
    """The running top `k` passages, with one row per query."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.cosines = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), dtype=np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        query_vectors: np.ndarray,
        passage_ids: np.ndarray,
        passage_vectors: np.ndarray,
    ) -> None:
        """Select candidates by matrix multiplication, then rescore them pairwise and update the top `k`.

        Rounding in a matrix product depends on a vector's position in the matrix. Pairwise rescoring
        gives identical vectors identical similarities, so ties are broken by passage ID.
        """
        approx_scores = query_vectors @ passage_vectors.T
        thresholds = self.cosines[query_indices, -1]
        if len(passage_ids) > self.k and not np.isfinite(thresholds).all():
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
            )
        candidate_masks = approx_scores >= thresholds[:, None] - CANDIDATE_TOLERANCE
        for i in np.flatnonzero(candidate_masks.any(axis=1)):
            row, mask = query_indices[i], candidate_masks[i]
            exact_scores = (
                (passage_vectors[mask] * query_vectors[i])
                .sum(axis=1)
                .round(COSINE_DECIMALS)
            )
            cosines = np.append(self.cosines[row], exact_scores)
            ids = np.append(self.ids[row], passage_ids[mask])
            top_indices = np.lexsort((ids, -cosines))[: self.k]
            self.cosines[row], self.ids[row] = cosines[top_indices], ids[top_indices]
