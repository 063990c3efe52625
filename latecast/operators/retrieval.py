"""Policy passage retrieval: top 15 by vector search, 12 by hybrid vector and keyword score, then 8 by reranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from latecast.functions.text import (
    contains_any,
    is_blank,
    null_to_empty,
    render_template,
    trimmed,
    word_set,
)
from latecast.functions.vectors import dot, norm
from latecast.operators.joins import lookup_join
from latecast.operators.neighbours import (
    COSINE_DECIMALS,
    DIMENSIONS,
    find_nearest_exact,
    filter_valid_vectors,
)
from latecast.operators.ranking import top_k
from latecast.sources.scratch import Sized

NEAREST_TOP_K = 15
HYBRID_TOP_K = 12
RERANK_TOP_K = 8
QUERIES_PER_BLOCK = 1024
SIMILARITY_WEIGHT = 0.7
OVERLAP_WEIGHT = 0.3
DEFAULT_QUERY = "delivery SLA performance targets delay thresholds partner benchmarks"

# Context block delimiters, which downstream consumers rely on for parsing.
CONTEXT_START = "--- SLA Knowledge Context"
CONTEXT_HEADER = f"{CONTEXT_START} (retrieved via RAG) ---"
SECTION_HEADING = "### Retrieved Section "
CONTEXT_FOOTER = "--- End SLA Context ---"
NO_CONTEXT = "[RAG] No relevant SLA chunks found."

# Report lines containing one of these markers are key lines, used to build the search query.
KEY_LINE_MARKERS = ("##", "**", "%", "critical", "high", "delay_rate", "worse")
MAX_QUERY_LINES = 40
MAX_QUERY_LENGTH = 2000


def question() -> Column:
    """Return `query_text`, falling back to the default query if it is blank."""
    return when(is_blank("query_text"), DEFAULT_QUERY).otherwise(col("query_text"))


def retrieve_hybrid_candidates(
    queries: DataFrame, passages: DataFrame, neighbors: DataFrame | None = None
) -> DataFrame:
    """Return each query's top passages among `neighbors` by hybrid score, with the query text.

    `neighbors` defaults to an exact nearest-neighbor search. The vector search reads no text; the
    remaining passage columns are joined only for matched passages.
    """
    neighbors = Sized.of(
        (
            find_nearest_exact(queries, passages, NEAREST_TOP_K)
            if neighbors is None
            else neighbors
        ).drop("position")
    )
    matched_ids = neighbors.reduced_to(neighbors.rows.select("passage_id").distinct())
    matched_passages = passages.drop("embedding").join(
        matched_ids.as_join_side(), "passage_id", "left_semi"
    )
    return _rank_by_hybrid_score(
        lookup_join(neighbors.rows, matched_passages, ["passage_id"]), queries
    )


def find_nearest_in_scope(
    queries: DataFrame,
    passages: DataFrame,
    scope_col: str,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find each query's nearest passages with the same `scope_col`, skipping invalid vectors and breaking ties by id."""

    def prepare_vectors(df: DataFrame, name: str) -> DataFrame:
        vector = struct("embedding", norm(col("embedding")).alias("norm"))
        return filter_valid_vectors(df, dimensions).select(
            scope_col, f"{name}_id", vector.alias(name)
        )

    # Salt the join to avoid skew on hot scopes: hash queries into blocks and replicate the scope's passages to each.
    block_counts = Sized.of(
        queries.groupBy(scope_col).agg(
            ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
        )
    )
    salted_queries, replicated_passages = (
        lookup_join(prepare_vectors(df, name), block_counts, [scope_col], "inner")
        .withColumn("block", expr(block_expr))
        .drop("blocks")
        for df, name, block_expr in (
            (queries, "query", "pmod(xxhash64(query_id), blocks)"),
            (passages, "passage", "explode(sequence(0, blocks - 1))"),
        )
    )
    cosine = (
        dot(col("query.embedding"), col("passage.embedding"))
        / col("query.norm")
        / col("passage.norm")
    )
    repartitioned_passages = replicated_passages.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "block", "passage_id"
    )
    pairs = lookup_join(
        repartitioned_passages, salted_queries, [scope_col, "block"], "inner"
    )
    scored = pairs.select(
        "query_id", "passage_id", F.round(cosine, COSINE_DECIMALS).alias("cosine")
    )
    return top_k(scored, ["query_id"], [desc("cosine"), "passage_id"], NEAREST_TOP_K)


def _rank_by_hybrid_score(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    tokenized_queries = queries.select(
        "query_id",
        question().alias("query_text"),
        word_set(question()).alias("query_words"),
    )
    shared_word_count = F.size(array_intersect("query_words", word_set("text")))
    score_components = {
        "similarity": greatest("cosine", lit(0.0)),
        "overlap": shared_word_count / greatest(F.size("query_words"), lit(1)),
    }
    hybrid_score = SIMILARITY_WEIGHT * col("similarity") + OVERLAP_WEIGHT * col(
        "overlap"
    )
    scored = (
        candidates.join(tokenized_queries, "query_id")
        .withColumns(score_components)
        .withColumn("hybrid_score", hybrid_score)
        .drop("query_words")
    )
    return top_k(
        scored,
        ["query_id"],
        [desc("hybrid_score"), desc("cosine"), "passage_id"],
        HYBRID_TOP_K,
    )


def rerank_candidates(
    candidates: DataFrame, score: Column | None = None, size: int = RERANK_TOP_K
) -> DataFrame:
    """Return each query's top `size` candidates by the `score` expression, which defaults to the hybrid score."""
    scored = candidates.withColumn(
        "rerank_score", col("hybrid_score") if score is None else score
    )
    scored = scored.withColumnRenamed("position", "hybrid_position")
    return top_k(scored, ["query_id"], [desc("rerank_score"), "hybrid_position"], size)


def build_context_blocks(queries: DataFrame, ranked_passages: DataFrame) -> DataFrame:
    """Return each query's passage ids and a context block with the passage texts as numbered sections."""
    section = render_template(SECTION_HEADING + "{position}\n{text}").alias("section")
    sections_by_query = ranked_passages.groupBy("query_id").agg(
        sort_array(collect_list(struct("position", "passage_id", section))).alias(
            "found"
        )
    )
    context_block = concat_ws(
        "\n\n", lit(CONTEXT_HEADER), col("found.section"), lit(CONTEXT_FOOTER)
    )
    return (
        queries.select("query_id")
        .join(sections_by_query, "query_id", "left")
        .select(
            "query_id",
            expr("ifnull(found.passage_id, array()) AS passage_ids"),
            when(isnull("found"), NO_CONTEXT).otherwise(context_block).alias("context"),
        )
    )


def is_telling(line: Column) -> Column:
    return contains_any(line, KEY_LINE_MARKERS)


def build_search_query(key_lines: Column) -> Column:
    """Build a length-limited search query from a report's first key lines."""
    query = substring(
        array_join(F.slice(key_lines, 1, MAX_QUERY_LINES), "\n"), 1, MAX_QUERY_LENGTH
    )
    return when(F.size(key_lines) > 0, query).otherwise(DEFAULT_QUERY)


def extract_report_queries(reports: DataFrame) -> DataFrame:
    """Return each evidence report's search query and the number of key lines before its context block."""
    lines = split(substring_index(null_to_empty("payload"), CONTEXT_START, 1), "\n")
    key_lines = reports.select(
        "output_id", transform(F.filter(lines, is_telling), trimmed).alias("lines")
    )
    return key_lines.select(
        "output_id",
        F.size("lines").alias("telling_lines"),
        build_search_query(col("lines")).alias("query_text"),
    )


def extract_retrieved_sections(reports: DataFrame) -> DataFrame:
    """Extract the non-empty passages from each evidence report's context block, numbered from 1."""
    segments = transform(split("payload", rf"\n{SECTION_HEADING}[0-9]+\n"), trimmed)
    passages = F.filter(segments, lambda segment, index: (index > 0) & (segment != ""))
    sections = reports.select(
        "output_id", posexplode(passages).alias("section_no", "section_text")
    )
    return sections.withColumn("section_no", col("section_no") + 1)
