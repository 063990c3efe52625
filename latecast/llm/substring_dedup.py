"""Substring deduplication using seed-and-extend matching.

1. Seed: join documents on their winnowed anchors. Each occurrence is paired only with the anchor's
   earliest occurrence, so the number of seeds is linear rather than quadratic in the number of copies.
2. Extend: chain seeds on the same diagonal, fetch the words around each chain from the source document, and
   extend the match in both directions. Maximal matches at least one window long are duplicates.
3. A seeded window that differs from the earliest occurrence can only equal another such window. These
   windows are rare, occur at the boundaries of duplicates, and are matched to each other by hash.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    first,
    floor,
    least,
    lit,
    struct,
)

from latecast.errors import InvalidSetting
from latecast.functions.shapes import record
from latecast.llm.corpus import deduplicate_by_id
from latecast.llm.winnowing import (
    ANCHOR_SCHEMA,
    DEDUPLICATED_SCHEMA,
    MATCH_SCHEMA,
    PASSAGE_SCHEMA,
    Winnowing,
    extract_anchors,
    cut,
    extend,
    passages,
)
from latecast.operators.joins import lookup_join
from latecast.session import HOT_KEY_ROWS
from latecast.sources.scratch import Sized, materialize, releases_scratch

# Seeds are chained within blocks of this many source-document words, which bounds the passage length.
CHAIN_WORDS = 256
HOT_KEY_MIN_OCCURRENCES = 20
PASSAGE_KEY = ["source_id", "first", "last"]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Remove repeated passages, returning doc_id, the remaining `text`, n_words, n_removed and the removed `spans`.

    A word is removed if it falls in a window of `window_words` words that also occurs earlier: in a document
    with a smaller id, or at an earlier offset in the same one. Windows are compared on the original input. Spans
    are zero-based, end-exclusive word offsets; whitespace between the remaining words is preserved. `anchor_words`
    does not affect the result: smaller values produce fewer anchors, and larger values fewer spurious matches.

    Null texts stay null and have no words; texts shorter than a window are unchanged. Rows are deduplicated
    by id, keeping the first of their texts, and rows with a null id are dropped. Other columns are
    ignored. Empty input produces empty output.
    """
    if window_words < 1 or anchor_words < 1:
        raise InvalidSetting("windows and anchors need at least one word")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    spans = _find_repeated_spans(
        texts, Winnowing(window_words, min(anchor_words, window_words))
    )
    return lookup_join(texts, spans, ["doc_id"]).mapInArrow(cut, DEDUPLICATED_SCHEMA)


@releases_scratch
def _find_repeated_spans(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    chains = _find_anchor_chains(texts, winnowing)
    by_source = chains.groupBy(col("source_id").alias("doc_id"))
    source_ranges = by_source.agg(collect_set(struct("first", "last")).alias("chains"))
    source_passages = _join_texts(source_ranges, texts).mapInArrow(
        lambda batches: passages(batches, winnowing), PASSAGE_SCHEMA
    )

    seed = {
        "passage": col("passage"),
        "lead": least("first", lit(winnowing.reach)),
        "extent": col("last") - col("first"),
        "starts": col("starts"),
    }
    chain_passages = lookup_join(chains, source_passages, PASSAGE_KEY, "inner")
    seeded_docs = _join_texts(
        chain_passages.groupBy("doc_id").agg(collect_list(record(seed)).alias("seeds")),
        texts,
        chains,
    )
    matches = materialize(
        seeded_docs.mapInArrow(lambda batches: extend(batches, winnowing), MATCH_SCHEMA)
    )

    boundary_duplicates = _later_occurrences(
        matches.where("window IS NOT NULL"), ["anchor", "window"]
    )
    duplicates = matches.where("window IS NULL").unionByName(
        boundary_duplicates.select(*matches.columns)
    )
    return duplicates.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


@releases_scratch
def _find_anchor_chains(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Find anchor chains spanning `first` to `last` in `source_id` that recur in `doc_id` at each of `starts`."""
    occurrences = texts.mapInArrow(
        lambda batches: extract_anchors(batches, winnowing), ANCHOR_SCHEMA
    )
    shift = col("start") - col("source_start")
    source_block = floor(col("source_start") / CHAIN_WORDS)
    return (
        _later_occurrences(materialize(occurrences), ["anchor"])
        .repartition("doc_id")
        .groupBy(
            "doc_id", "source_id", shift.alias("shift"), source_block.alias("stretch")
        )
        .agg(F.min("source_start").alias("first"), F.max("source_start").alias("last"))
        .groupBy("doc_id", *PASSAGE_KEY)
        .agg(collect_list(col("first") + col("shift")).alias("starts"))
    )


def _later_occurrences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all but the earliest row per key, adding that row's position as `source_id` and `source_start`.

    `df` should be materialized. Most keys need a single shuffle for a window function. Hot keys, which have more
    rows than one task should handle, are detected by sampling and use map-side aggregation to find their earliest
    row without skew. Both paths give the same result.
    """
    spark = df.sparkSession
    position = struct("doc_id", "start")
    rows_per_task = min(
        HOT_KEY_ROWS.of(spark),
        1 + df.count() // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    fraction = min(1.0, HOT_KEY_MIN_OCCURRENCES / rows_per_task)
    hot_keys = Sized.of(
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .where(col("count") > HOT_KEY_MIN_OCCURRENCES)
    )
    hot_rows, regular_rows = (
        lookup_join(df, hot_keys, keys, how) for how in ("left_semi", "left_anti")
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_earliest = regular_rows.withColumn(
        "earliest",
        record({name: first(name).over(window) for name in ("doc_id", "start")}),
    )
    if not hot_keys.rows.isEmpty():
        earliest = hot_rows.groupBy(*keys).agg(F.min(position).alias("earliest"))
        with_earliest = with_earliest.unionByName(
            lookup_join(df, earliest, keys, "inner")
        )
    duplicates = with_earliest.where(position != col("earliest"))
    return duplicates.selectExpr(
        *df.columns, "earliest.doc_id AS source_id", "earliest.start AS source_start"
    )


def _join_texts(
    df: DataFrame, texts: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Join `text` onto `df` by doc_id.

    If the required ids are small enough to broadcast, prefilter `texts` with a semi-join to avoid shuffling
    unneeded rows. `ids` optionally provides a cheaper source of those ids than `df`.
    """
    required_ids = Sized.of((df if ids is None else ids).select("doc_id").distinct())
    if required_ids.fits_broadcast:
        texts = texts.join(required_ids.as_join_side(), "doc_id", "left_semi")
    return df.join(texts.hint("merge"), "doc_id")
