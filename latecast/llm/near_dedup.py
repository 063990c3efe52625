"""Near-deduplication using MinHash LSH, sequential Bayesian pruning and exact verification.

Candidate pairs are never materialized as rows. Documents that share an LSH bucket are compared in tiles of
bounded size, and each tile returns only the edges that merge components. Three steps keep large clusters of
duplicates cheap:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each document is compared with the leader (smallest id) of each of its buckets. This is linear, and it
   connects nearly all of a cluster of near-duplicates.
3. In buckets that still contain multiple components, documents outside the leader's component are compared
   with all the others. Every candidate pair is thus examined or already connected, with no cap on comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    ifnull,
    inline,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from latecast.functions.shapes import record
from latecast.llm.components import connected_components
from latecast.llm.corpus import (
    deduplicate_by_id,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from latecast.llm.minhash import (
    BYTES_PER_HASH,
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    MinHashConfig,
    choose_minhash_config,
    find_tile_edges,
    sketch,
)
from latecast.operators.joins import lookup_join
from latecast.sources.scratch import Sized, materialize, releases_scratch

# Fixed per-document overhead used when sizing tiles, measured in shingles.
DOCUMENT_OVERHEAD = 200


@releases_scratch
def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_shingles: int = 150_000,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns doc_id, n_shingles, component_id (the component's smallest id) and kept (doc_id equals component_id).

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII lowercasing,
    is at least `threshold`. Every edge is verified on the full sets, and an edge at the threshold is missed
    with at most `miss_probability`. Each side of a tile holds about `block_shingles` shingles; this setting
    does not affect the result.

    A text shorter than `shingle_words` is a single shingle. Null and blank texts have no shingles and match
    nothing. Rows are deduplicated by id, keeping the first of their texts, and rows with a null id are
    dropped. Other columns are ignored. Empty input yields empty output.
    """
    config = choose_minhash_config(shingle_words, threshold, miss_probability)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    sketches = _with_initial_component(
        materialize(
            texts.mapInArrow(lambda batches: sketch(batches, config), SKETCH_SCHEMA)
        )
    )
    representatives = sketches.where("n_shingles > 0 AND component = doc_id")
    members = materialize(_bucket_members(representatives, config))
    candidate_sketches = lookup_join(
        representatives, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    candidates = materialize(
        lookup_join(
            texts, candidate_sketches.select("doc_id", "signature"), ["doc_id"], "inner"
        )
    )

    def find_merges(groups: DataFrame) -> Sized:
        edges = _find_group_edges(groups, candidates, config, block_shingles)
        return Sized.of(
            connected_components(edges).withColumnRenamed("node", "component")
        )

    leader_merges = find_merges(
        members.withColumns({"group": col("leader"), "probe": expr("doc_id = leader")})
    )
    remaining_merges = find_merges(_unresolved_groups(members, leader_merges))
    labeled = _apply_merges(
        _apply_merges(
            sketches.select("doc_id", "n_shingles", "component"), leader_merges
        ),
        remaining_merges,
    )
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that `near_duplicate_components` marks as kept, with all their columns."""
    deduped = deduplicate_by_id(alias_passthrough_columns(docs, ["doc_id", "text"]))
    duplicate_ids = (
        near_duplicate_components(deduped, shingle_words, threshold)
        .where("NOT kept")
        .select("doc_id")
    )
    return restore_passthrough_columns(
        lookup_join(deduped, duplicate_ids, ["doc_id"], "left_anti"), "doc_id", "text"
    )


def _with_initial_component(sketches: DataFrame) -> DataFrame:
    """Initialize `component` to the smallest id among documents with the same shingle set."""
    by_digest = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first"), _row_count())
    )
    joined = lookup_join(sketches, by_digest.where("rows > 1"), ["set_digest"])
    return joined.select(
        "doc_id",
        "n_shingles",
        "signature",
        ifnull("first", "doc_id").alias("component"),
    )


def _bucket_members(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per member of each multi-document LSH bucket; `leader` is the bucket's smallest id."""
    band_bytes = BYTES_PER_HASH * config.band_hashes
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = banded.select("doc_id", "n_shingles", "component", bucket.alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), _row_count())
        .where("rows > 1")
    )
    return lookup_join(entries, shared_buckets, ["bucket"], "inner", "rows").drop(
        "rows"
    )


def _unresolved_groups(members: DataFrame, merges: Sized) -> DataFrame:
    """Return the non-leaders of buckets where they span multiple components, grouped by their leader's component.

    The buckets of a near-duplicate cluster overlap heavily, so grouping them avoids shuffling a text per bucket.
    """
    non_leaders = _apply_merges(members.where("doc_id != leader"), merges)
    buckets = non_leaders.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("split"), _row_count()
    )
    non_leaders = lookup_join(
        non_leaders, buckets.where("split"), ["bucket"], "left_semi", "rows"
    )
    with_roots = lookup_join(
        non_leaders, merges.select("component AS leader", "root"), ["leader"]
    )
    return with_roots.withColumn("group", ifnull("root", "leader")).withColumn(
        "probe", expr("component != group")
    )


def _find_group_edges(
    groups: DataFrame, candidates: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Find edges by comparing each group's probes with all of its documents, one pair of blocks per tile."""
    groups = materialize(
        groups.select("group", "doc_id", "component", "probe", "n_shingles").distinct()
    )
    block_fraction = (col("n_shingles") + DOCUMENT_OVERHEAD) / block_shingles
    block_counts = groups.groupBy("group").agg(
        ceil(F.sum(when(col("probe"), block_fraction))).alias("left_blocks"),
        ceil(F.sum(block_fraction)).alias("right_blocks"),
        _row_count(),
    )
    left_block, right_block = (
        pmod(xxhash64("doc_id"), col(f"{side}_blocks")) for side in ("left", "right")
    )
    all_left, all_right = (
        sequence(lit(0), col(f"{side}_blocks") - 1) for side in ("left", "right")
    )
    member_tiles = transform(
        all_left, lambda left: record({"left": left, "right": right_block})
    )
    other_right = array_remove(all_right, right_block)
    probe_tiles = transform(
        other_right, lambda right: record({"left": left_block, "right": right})
    )
    tiled = (
        lookup_join(groups, block_counts, ["group"], "inner", "rows")
        .join(candidates.hint("merge"), "doc_id")
        .select(
            "*",
            inline(
                when(col("probe"), concat(member_tiles, probe_tiles)).otherwise(
                    member_tiles
                )
            ),
        )
        .withColumn("on_left", col("probe") & (col("left") == left_block))
        .withColumn("on_right", col("right") == right_block)
        .select(
            "group",
            "left",
            "right",
            "component",
            "probe",
            "on_left",
            "on_right",
            "signature",
            "text",
        )
    )
    return tiled.groupBy("group", "left", "right").applyInArrow(
        lambda tile: find_tile_edges(tile, config), EDGE_SCHEMA
    )


def _apply_merges(df: DataFrame, merges: Sized) -> DataFrame:
    return (
        lookup_join(df, merges, ["component"])
        .withColumn("component", ifnull("root", "component"))
        .drop("root")
    )


def _row_count() -> Column:
    return count("*").alias("rows")
