"""Approximate maximum inner product search using collision-counting locality-sensitive hashing.

The index is a table with one row per shard of vectors, so it can be saved and reused. Queries run against
each shard in blocks, and tasks emit only each query's top results per shard. By design, every query scans
every shard; the saving comes from skipping inner products for vectors with too few hash collisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from latecast.errors import InvalidSetting
from latecast.llm.collisions import (
    RESULT_SCHEMA,
    SHARD_SCHEMA,
    build_shard,
    search_tile,
)
from latecast.llm.corpus import deduplicate_by_id
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import top_k
from latecast.sources.scratch import Sized, materialize, releases_scratch

# Approximate cap on values per shard or query block, so high-dimensional vectors get fewer rows in each.
VALUES_PER_PARTITION = 1 << 21


@releases_scratch
def build_index(
    vectors: DataFrame, projections: int = 128, shard_vectors: int = 8192, seed: int = 0
) -> DataFrame:
    """Index (vec_id, `embedding`) rows in shards of about `shard_vectors` vectors. No training is required.

    Shards are hash-partitioned by id, so identical vectors do not cause skew. Rows are dropped if the id is null
    or the vector is null, all zeros, or contains a null or non-finite value. For duplicate ids, the smallest
    vector is kept. Other columns are ignored. Empty input produces an empty index.
    """
    if not 1 <= projections <= 255 or not 1 <= shard_vectors <= 32_768:
        raise InvalidSetting(
            "an index has 1 to 255 projections and shards of 1 to 32,768 vectors"
        )
    valid_vectors = _clean_vectors(vectors)
    with_counts = lookup_join(
        valid_vectors,
        _partition_counts(valid_vectors, shard_vectors),
        ["width"],
        "inner",
        "rows",
    )
    shards = with_counts.withColumn(
        "shard", pmod(xxhash64("id"), col("parts"))
    ).groupBy("width", "shard")
    return shards.applyInArrow(
        lambda shard: build_shard(shard, projections, seed), SHARD_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    miss_probability: float = 0.1,
    skip_own_id: bool = True,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as query_id, rank (one-based), vec_id and score.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller
    id. `miss_probability` approximately bounds the chance of missing a true neighbour; 0 gives an exact search.
    Queries follow the input schema and rules of `build_index`, and match only vectors of the same dimension.
    """
    if k < 1 or not 0 <= miss_probability < 1:
        raise InvalidSetting(
            "k must be positive and miss_probability at least 0 and below 1"
        )
    valid_queries = materialize(_clean_vectors(queries))
    block_counts = _partition_counts(valid_queries, block_queries)
    last_shards = index.groupBy("width").agg(F.max("shard").alias("last_shard"))
    query_tiles = lookup_join(
        lookup_join(valid_queries, block_counts, ["width"], "inner", "rows"),
        last_shards,
        ["width"],
        "inner",
    ).select(
        "width",
        explode(sequence(lit(0), "last_shard")).alias("shard"),
        pmod(xxhash64("id"), col("parts")).alias("block"),
        "id",
        "vector",
    )
    index_tiles = lookup_join(index, block_counts, ["width"], "inner")
    index_tiles = index_tiles.select(
        *index.columns, explode(sequence(lit(0), col("parts") - 1)).alias("block")
    )
    tiles = index_tiles.groupBy("width", "shard", "block").cogroup(
        query_tiles.groupBy("width", "shard", "block")
    )
    candidates = tiles.applyInArrow(
        lambda shard, block: search_tile(
            shard, block, k, miss_probability, skip_own_id
        ),
        RESULT_SCHEMA,
    )
    neighbours = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return neighbours.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, miss_probability: float = 0.1
) -> float:
    """Return recall@k for `queries` against an exact search, or 1.0 if the exact search has no results."""
    exact = search_index(index, queries, k, miss_probability=0).select(
        "query_id", "vec_id"
    )
    joined = exact.join(
        search_index(index, queries, k, miss_probability),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(ifnull(try_divide(count("rank"), count("*")), lit(1.0))).first()[
        0
    ]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    valid_vectors = vectors.where(is_valid).select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )
    return deduplicate_by_id(valid_vectors, "id").withColumn("width", size("vector"))


def _partition_counts(df: DataFrame, rows_per_partition: int) -> Sized:
    """Return the row count (`rows`) and partition count (`parts`) for each vector dimension (`width`)."""
    partition_size = least(
        lit(rows_per_partition), ceil(VALUES_PER_PARTITION / col("width"))
    )
    counts = df.groupBy("width").agg(count("*").alias("rows"))
    return Sized.of(counts.withColumn("parts", ceil(col("rows") / partition_size)))
