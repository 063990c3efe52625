"""A persisted inverted-file (IVF) index: k-means clusters passages into cells, and queries probe only the nearest."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from latecast.domain import SEED
from latecast.errors import InvalidSetting
from latecast.operators.neighbours import (
    DIMENSIONS,
    find_nearest_exact,
    find_nearest_in_cells,
    to_unit_vectors,
    filter_valid_vectors,
)
from latecast.session import ship_to_executors, create_small_dataframe
from latecast.sources.scratch import Sized, materialize
from latecast.sources.store import TableStore

ship_to_executors(__name__)

VECTORS_TABLE = "passage_index_vectors"
CELLS_TABLE = "passage_index_cells"
MAX_DOT_PRODUCTS_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class VectorIndex:
    """An index stored as two tables: the passage vectors, sorted by assigned cell, and the cell centroids."""

    store: TableStore

    @classmethod
    def build(
        cls,
        store: TableStore,
        passages: DataFrame,
        k: int,
        target_recall: float = 0.98,
        dimensions: int = DIMENSIONS,
        max_cells: int | None = None,
        samples_per_cell: int = 64,
        n_calibration_queries: int = 64,
    ) -> "VectorIndex":
        """Index all valid passages and estimate how many cells to probe (nprobe) to reach `target_recall` at `k`.

        Well-clustered vectors need few probes, and scattered ones need more. `max_cells` defaults to the
        square root of the passage count. Centroids are trained on about `samples_per_cell` passages each,
        and nprobe is estimated from `n_calibration_queries` queries.
        """
        valid_passages = filter_valid_vectors(passages, dimensions).select(
            "passage_id", "embedding"
        )
        n_passages = valid_passages.count()
        n_cells = max_cells or math.isqrt(n_passages)
        sample = _sample_distinct_unit_vectors(
            valid_passages, n_cells * samples_per_cell / max(n_passages, 1)
        )
        n_cells = min(n_cells, sample.count())
        centroids = (
            _fit_centroids(sample, n_cells) if n_cells > 1 else np.ones((1, dimensions))
        )
        assigned = (
            _assign_cells(valid_passages, centroids)
            .repartitionByRange("cell", "passage_id")
            .sortWithinPartitions("cell")
        )
        vectors = store.save(VECTORS_TABLE, assigned)
        nprobe = (
            _estimate_nprobe(
                vectors,
                centroids,
                _generate_calibration_queries(sample, n_calibration_queries),
                k,
                target_recall,
            )
            if n_cells > 1
            else 1
        )
        cell_sizes = dict(vectors.groupBy("cell").count().collect())
        rows = [
            (cell, centroid.tolist(), cell_sizes.get(cell, 0), nprobe)
            for cell, centroid in enumerate(centroids)
        ]
        store.write(
            CELLS_TABLE,
            create_small_dataframe(
                store.spark,
                rows,
                "cell int, centre array<double>, size bigint, search_width int",
            ),
        )
        return cls(store)

    def search(
        self, queries: DataFrame, k: int, dimensions: int = DIMENSIONS
    ) -> DataFrame:
        """Return each valid query's top `k` passages in its nearest cells, probing more cells if needed to reach `k`."""
        cells = sorted(self.store.read(CELLS_TABLE).collect())
        centroids = np.array([cell.centre for cell in cells])
        cell_sizes = np.array([cell.size for cell in cells])
        if centroids.shape[1] != dimensions:
            raise InvalidSetting(
                f"the index has vectors of {centroids.shape[1]} numbers and the queries of {dimensions}"
            )
        nprobe = cells[0].search_width

        def select_probe_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ranked_cells = _rank_cells_by_similarity(
                    to_unit_vectors(batch["embedding"]), centroids
                )
                probe_counts = np.maximum(
                    (cell_sizes[ranked_cells].cumsum(axis=1) < k).sum(axis=1) + 1,
                    nprobe,
                )
                yield batch.append_column(
                    "cells",
                    pa.array(
                        [row[:n] for row, n in zip(ranked_cells, probe_counts)],
                        pa.list_(pa.int32()),
                    ),
                )

        valid_queries = filter_valid_vectors(queries, dimensions).select(
            "query_id", "embedding"
        )
        probes = Sized.of(
            valid_queries.mapInArrow(
                select_probe_cells, f"{valid_queries.schema.toDDL()}, cells array<int>"
            )
        )
        probed_cells = [
            cell
            for (cell,) in probes.rows.select(explode("cells")).distinct().collect()
        ]
        return find_nearest_in_cells(
            probes,
            self.store.read(VECTORS_TABLE).where(col("cell").isin(probed_cells)),
            k,
        )


def _rank_cells_by_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ centroids.T), axis=1, kind="stable").astype(np.int32)


def _assign_cells(passages: DataFrame, centroids: np.ndarray) -> DataFrame:
    def add_nearest_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = np.array_split(
                to_unit_vectors(batch["embedding"]),
                1 + len(batch) * len(centroids) // MAX_DOT_PRODUCTS_PER_BATCH,
            )
            nearest_cells = np.concatenate(
                [(block @ centroids.T).argmax(axis=1) for block in blocks]
            )
            yield batch.append_column("cell", pa.array(nearest_cells, pa.int32()))

    return passages.mapInArrow(add_nearest_cell, f"{passages.schema.toDDL()}, cell int")


def _sample_distinct_unit_vectors(passages: DataFrame, fraction: float) -> DataFrame:
    """Return a deterministic sample of distinct unit-length `features`, each with a random sort key `draw`."""
    hashed = passages.withColumn(
        "draw", pmod(xxhash64("passage_id"), lit(1 << 52)) / (1 << 52)
    )
    sample = hashed.where(col("draw") < fraction).withColumn(
        "vector", array_to_vector("embedding")
    )
    unit_vectors = Normalizer(inputCol="vector", outputCol="features").transform(sample)
    return materialize(
        unit_vectors.groupBy("features").agg(F.min("draw").alias("draw"))
    )


def _fit_centroids(sample: DataFrame, n_cells: int) -> np.ndarray:
    """Fit unit-length k-means centroids. The sample is sorted first to make them reproducible."""
    sorted_sample = sample.repartition(1 + n_cells // 64, "draw").sortWithinPartitions(
        "draw"
    )
    centroids = np.array(
        KMeans(k=n_cells, seed=SEED, maxIter=6, initMode="random")
        .fit(sorted_sample)
        .clusterCenters()
    )
    return (
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12)
    ).round(6)


def _generate_calibration_queries(sample: DataFrame, n_queries: int) -> np.ndarray:
    """Blend two passage vectors per query so that, like real queries, they fall between clusters, not on a passage."""
    vectors = np.array(
        [row.features.toArray() for row in sample.orderBy("draw").take(n_queries)]
    )
    return vectors + 0.9 * np.roll(vectors, 1, axis=0)


def _estimate_nprobe(
    vectors: DataFrame,
    centroids: np.ndarray,
    query_vectors: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Estimate how many cells to probe to find `target_recall` of the calibration queries' exact neighbours."""
    queries = create_small_dataframe(
        vectors.sparkSession,
        enumerate(query_vectors.tolist()),
        "query_id bigint, embedding array<double>",
    )
    neighbours = Sized.of(find_nearest_exact(queries, vectors, k, centroids.shape[1]))
    neighbour_cells = (
        vectors.join(neighbours.as_join_side(), "passage_id")
        .select("query_id", "cell")
        .collect()
    )
    cell_ranks = np.argsort(_rank_cells_by_similarity(query_vectors, centroids), axis=1)
    return (
        int(
            np.quantile(
                [cell_ranks[query_id, cell] for query_id, cell in neighbour_cells],
                target_recall,
                method="higher",
            )
        )
        + 1
    )
