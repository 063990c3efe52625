from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from latecast.llm import collisions
from latecast.llm.corpus import SCHEMAS
from latecast.llm.vector_search import build_index, measure_recall, search_index
from latecast.session import create_small_dataframe
from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_sorted_tuples


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["embeddings"])
    )


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark, either_method):
    random = np.random.default_rng(0)
    random_vectors = random.normal(size=(1200, 24)) * random.lognormal(
        0, 0.5, (1200, 1)
    )
    vectors = dict(
        enumerate(
            random.permutation(np.vstack([random_vectors, np.ones((600, 24))])).tolist()
        )
    )
    vectors_df = embeddings(spark, vectors.items())
    index = build_index(vectors_df, shard_vectors=700)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = [
        (query_id, rank, *neighbor)
        for query_id in range(0, 1800, 20)
        for rank, neighbor in enumerate(
            plain.find_nearest_neighbors(vectors, query_id, 10), 1
        )
    ]
    exact_results = to_sorted_tuples(
        search_index(index, queries_df, 10, miss_probability=0, block_queries=40)
    )
    assert [row[:3] for row in exact_results] == [row[:3] for row in expected]

    approx_results = to_sorted_tuples(search_index(index, queries_df, 10))
    assert [row[:2] for row in approx_results] == [row[:2] for row in expected]
    assert [row[3] for row in approx_results] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in approx_results]
    )
    recall = len(
        {(row[0], row[2]) for row in approx_results}
        & {(row[0], row[2]) for row in expected}
    ) / len(expected)
    assert recall >= 0.95 and measure_recall(index, queries_df, 10) == pytest.approx(
        recall
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (-1, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (3, [-1e-200, 0.0]),
        (4, [9.0]),
    ]
    vectors_df = embeddings(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = to_sorted_tuples(
        search_index(
            build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 4"), 20
        )
    )
    assert actual == [(0, 1, -1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1e-200)]


def test_prunes_most_vectors_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    scored_counts = []
    original_einsum = np.einsum
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vector_table = pa.table(
        {
            "id": range(4000),
            "vector": vectors.tolist(),
            "width": [64] * 4000,
            "shard": [0] * 4000,
        }
    )
    monkeypatch.setattr(
        np,
        "einsum",
        lambda spec, rows, query: scored_counts.append(len(rows))
        or original_einsum(spec, rows, query),
    )
    results = collisions.search_tile(
        collisions.build_shard(vector_table, 128, 0),
        vector_table[:20],
        10,
        0.1,
        skip_own_id=False,
    )
    assert len(results) == 200 and 200 <= sum(scored_counts) < 0.25 * 20 * 4000
