"""Boilerplate detection: find lines shared by many distinct documents of a host. DataFrame operations only.

Exact and near-duplicates count as one document, so that a widely copied article is not flagged as boilerplate.
They are detected with bottom-k sketches: a text's lowest word-bigram hashes, each paired with its line's hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    flatten,
    get,
    greatest,
    ifnull,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from latecast.functions.shapes import compute_once
from latecast.functions.text import null_to_empty
from latecast.llm.expressions import let, split_words
from latecast.operators.joins import lookup_join
from latecast.sources.scratch import materialize

TEXT_KEY = ("host_key", "document")
LINE_KEY = ("host_key", "line")
SKETCH_SIZE = 128
NEAR_DUPLICATE_THRESHOLD = 0.8


def with_boilerplate(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """Add `boilerplate`: the 0-based indices of lines found in more than `max_documents` of the host's documents.

    Lines are matched by a join on host and line hash, so a host may have any number of them.
    """
    keyed_docs = docs.withColumns(
        {"host_key": struct(host), "document": xxhash64("text")}
    )
    lines = keyed_docs.select(
        *TEXT_KEY, posexplode(_line_hashes(col("text"))).alias("at", "line")
    )
    lines = materialize(lines.where("line IS NOT NULL"))
    doc_counts = lines.groupBy(*LINE_KEY).agg(count_distinct("document").alias("texts"))
    frequent_lines = lookup_join(
        lines, doc_counts.where(col("texts") > max_documents), LINE_KEY, "inner"
    )
    boilerplate_keys = _filter_by_distinct_documents(
        keyed_docs.select(*TEXT_KEY, "text"), frequent_lines, max_documents + 1
    )
    boilerplate_lines = lookup_join(lines, boilerplate_keys, LINE_KEY, "left_semi")
    line_indices = boilerplate_lines.groupBy(*TEXT_KEY).agg(
        collect_set("at").alias("boilerplate")
    )
    annotated_docs = lookup_join(keyed_docs, line_indices, TEXT_KEY).drop(*TEXT_KEY)
    return annotated_docs.withColumn("boilerplate", coalesce("boilerplate", array()))


def _filter_by_distinct_documents(
    docs: DataFrame, frequent_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return the keys of `frequent_lines` found in at least `min_documents` documents, ignoring near-duplicates."""

    def add_if_distinct(acc: Column, sketch: Column) -> Column:
        should_skip = (size(acc) >= min_documents) | exists(
            acc, lambda other: _are_near_duplicates(sketch, other)
        )
        return when(should_skip, acc).otherwise(array_append(acc, sketch))

    def deduplicate_sketches(sketches: Column) -> Column:
        return aggregate(
            sort_array(sketches), array().cast("array<array<bigint>>"), add_if_distinct
        ).alias("kept")

    lines_per_doc = frequent_lines.groupBy(*TEXT_KEY).agg(
        collect_set(struct("line", "texts")).alias("lines")
    )
    doc_sketches = lookup_join(docs, lines_per_doc, TEXT_KEY, "inner")
    doc_sketches = doc_sketches.select(
        *TEXT_KEY, "lines", compute_once(_build_sketch(col("text"))).alias("sketch")
    )
    # Pre-aggregate on a salted key to avoid skew, so that no task collects all sketches for a very common line.
    salt = pmod("document", ceil(sqrt(col("texts") / min_documents)))
    return (
        doc_sketches.select(*TEXT_KEY, "sketch", inline("lines"))
        .groupBy(*LINE_KEY, salt.alias("part"))
        .agg(deduplicate_sketches(collect_set("sketch")))
        .groupBy(*LINE_KEY)
        .agg(deduplicate_sketches(flatten(collect_list("kept"))))
        .where(size("kept") >= min_documents)
        .select(*LINE_KEY)
    )


def _line_hashes(text: Column) -> Column:
    """Hash each line's lower-cased letters, so dates and counters don't affect matching; null if it has none."""
    letters = lower(regexp_replace(null_to_empty(text), r"[^\p{L}\n]+", ""))
    return transform(
        split(letters, "\n"), lambda line: when(line != "", xxhash64(line))
    )


def _build_sketch(text: Column) -> Column:
    """Build a bottom-k sketch of distinct word bigrams: bigram hash in the high 32 bits, line hash in the low 32."""

    def build_entries(line: Column, line_hash: Column) -> Column:
        def pack_entry(word: Column, next_word: Column) -> Column:
            return shiftleft(xxhash64(word, next_word), 32) + ifnull(
                line_hash, lit(0)
            ).bitwiseAND(0xFFFFFFFF)

        return let(
            split_words(line),
            lambda words: transform(
                words, lambda word, i: pack_entry(word, get(words, i + 1))
            ),
        )

    def deduplicate_bigrams(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~_bigram_hash(entry).eqNullSafe(
                _bigram_hash(get(sorted_entries, i - 1))
            ),
        )

    entries_per_line = zip_with(
        split(lower(text), "\n"), _line_hashes(text), build_entries
    )
    return F.slice(
        let(sort_array(flatten(entries_per_line)), deduplicate_bigrams), 1, SKETCH_SIZE
    )


def _bigram_hash(entry: Column) -> Column:
    return shiftright(entry, 32)


def _are_near_duplicates(left: Column, right: Column) -> Column:
    """Check whether two sketches belong to near-duplicate documents.

    They match if their bigrams meet the Jaccard threshold, or if most bigrams are shared, including at least
    a third of those in lines that differ. The second case distinguishes an edited article from pages that
    put unrelated text into one large template.
    """

    def check_overlap(overlap: Column) -> Column:
        max_size = greatest(size(left), size(right))
        same_line_overlap = size(array_intersect(left, right))
        is_similar = overlap >= NEAR_DUPLICATE_THRESHOLD * (
            size(left) + size(right) - overlap
        )
        return is_similar | (
            (2 * overlap > max_size)
            & (3 * (overlap - same_line_overlap) >= max_size - same_line_overlap)
        )

    return let(
        size(
            array_intersect(
                transform(left, _bigram_hash), transform(right, _bigram_hash)
            )
        ),
        check_overlap,
    )
