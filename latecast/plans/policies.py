"""Jobs that index the service agreements and retrieve policy passages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from latecast.errors import InvalidSetting
from latecast.functions.text import WHITESPACE, render_template, trimmed
from latecast.operators import retrieval, vector_index
from latecast.operators.chunking import chunk_documents, get_latest_snapshots
from latecast.operators.joins import lookup_join
from latecast.operators.neighbours import find_nearest_exact
from latecast.operators.ranking import running_totals
from latecast.operators.recommendations import (
    parse_recommendation_replies,
    sample_evaluation_topics,
)
from latecast.operators.text_models import (
    BatchEmbedding,
    Embedder,
    OnnxPairScorer,
    PairScorer,
    TextModel,
    score_text_pair,
)
from latecast.operators.vector_index import VectorIndex
from latecast.operators.word_vectors import WordVectors
from latecast.session import create_small_dataframe
from latecast.sources import stamps
from latecast.sources.policy_index import CHUNK_KEY, PolicyIndex
from latecast.sources.scratch import materialize
from latecast.sources.store import TableStore
from latecast.sources.tables import read_table

INITIAL_BUILD_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)
ANSWERS_TABLE = "policy_answers"
EVALUATION_QUESTION_TEMPLATE = "What SLA policy, target, or threshold applies to {primary_dimension} given: {supporting_data}?"


def policy_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest version of each policy into overlapping chunks, each with its heading path."""
    return chunk_documents(
        get_latest_snapshots(read_table(spark, data_dir, "policy_documents"))
    )


def policy_index_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_build_before: datetime = INITIAL_BUILD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the chunk index, re-chunking only the documents whose content changed.

    If the store has no index, one is first built from the snapshots fetched before `first_build_before`.
    """
    index = PolicyIndex(TableStore(spark, store_dir))
    snapshots_df = read_table(spark, data_dir, "policy_documents")
    if not index.exists():
        index.refresh(snapshots_df.where(col("fetched_at") < first_build_before))
    return index.refresh(snapshots_df)


def embed_policy_chunks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed and store every policy chunk, using `embedder` or, by default, the `word_vectors` table.

    Reruns on the same store embed only the changed documents, or all documents if the model changed.
    """
    return get_or_refresh_chunk_index(
        TableStore(spark, store_dir), data_dir, embedder
    ).chunks()


def policy_chunk_retrieval(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Chunk and embed the policy documents, then retrieve the top eight chunks for each query.

    Ties are broken by ascending doc_id, then chunk_idx. A query with no matches returns one row with nulls.
    """
    index = get_or_refresh_chunk_index(TableStore(spark, store_dir), data_dir, embedder)
    running_counts_df = running_totals(index.hashes(), [], ["doc_id"], ["chunk_count"])
    offsets_df = running_counts_df.selectExpr(
        "doc_id", "running_chunk_count - chunk_count AS first"
    )
    chunks_df = lookup_join(index.chunks(), offsets_df, ["doc_id"])
    passages_df = chunks_df.withColumn(
        "passage_id", expr("first + chunk_idx")
    ).withColumnRenamed("chunk_text", "text")
    queries_df = read_table(spark, data_dir, "policy_queries")
    embedded_queries_df = materialize(
        index.model.embed(queries_df, ["query_id"], retrieval.question())
    )
    neighbours_df = find_nearest_exact(
        embedded_queries_df,
        passages_df,
        retrieval.NEAREST_TOP_K,
        index.model.dimensions,
    )
    top_k_df = retrieval.rerank_candidates(
        retrieval.retrieve_hybrid_candidates(
            embedded_queries_df, passages_df, neighbours_df
        )
    )
    results_df = top_k_df.select(
        "query_id", "position", *CHUNK_KEY, "breadcrumb", "hybrid_score"
    )
    return queries_df.select("query_id").join(results_df, "query_id", "left")


def ask_policy_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    question: str | None = None,
    required_text: str = "SLA",
    size: int = retrieval.RERANK_TOP_K,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Answer one question from the stored policy index, searching only chunks that contain `required_text`.

    A blank question falls back to the default query. The answer is cached in the store and reused until
    the documents, the model or these settings change.
    """
    if not 1 <= size <= retrieval.HYBRID_TOP_K:
        raise InvalidSetting(
            f"the result size must lie between 1 and {retrieval.HYBRID_TOP_K}, not {size}"
        )
    store = TableStore(spark, store_dir)
    question = (question or "").strip(WHITESPACE) or retrieval.DEFAULT_QUERY
    index = get_or_refresh_chunk_index(store, data_dir, embedder)
    cache_key = stamps.digest(
        question,
        required_text,
        size,
        index.model.model_id,
        store.folders(index.hash_table),
    )
    if not store.has_load(ANSWERS_TABLE, cache_key):
        eligible_df = _chunks_to_passages(
            index.chunks().where(col("chunk_text").contains(required_text))
        )
        query_df = create_small_dataframe(
            spark, [(1, question, 0)], "query_id bigint, query_text string, scope int"
        )
        query_df = materialize(index.model.embed(query_df, ["query_id"], "query_text"))
        top_k_df = _retrieve_in_scope(
            query_df,
            eligible_df.withColumn("scope", lit(0)),
            "scope",
            index.model,
            size,
        )
        answer_df = retrieval.build_context_blocks(query_df, top_k_df).select(
            lit(question).alias("question"),
            lit(eligible_df.count()).cast("bigint").alias("matching_chunks"),
            col("passage_ids.doc_id").alias("doc_ids"),
            col("passage_ids.chunk_idx").alias("chunk_idxs"),
            "context",
        )
        store.write(ANSWERS_TABLE, answer_df, "append", cache_key)
    return store.read_load(ANSWERS_TABLE, cache_key)


def retrieval_evaluation_set(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return each sampled recommendation's question, SLA quote and chunks retrieved from its source document."""
    index = get_or_refresh_chunk_index(TableStore(spark, store_dir), data_dir, embedder)
    topic_keys = ["output_id", "position"]
    topics_df = materialize(
        sample_evaluation_topics(
            parse_recommendation_replies(read_table(spark, data_dir, "tool_outputs"))
        )
    )
    queries_df = index.model.embed(
        topics_df.selectExpr(*topic_keys, "doc_id", "retrieval_query AS query_text"),
        topic_keys,
        "query_text",
    )
    queries_df = materialize(
        queries_df.withColumn("query_id", struct(*topic_keys)).drop(*topic_keys)
    )
    top_k_df = _retrieve_in_scope(
        queries_df,
        _chunks_to_passages(index.chunks()),
        "doc_id",
        index.model,
        retrieval.RERANK_TOP_K,
    )
    sorted_chunks = sort_array(
        collect_list(struct("position", "chunk_idx", trimmed("text").alias("context")))
    )
    contexts_df = (
        top_k_df.groupBy("query_id")
        .agg(sorted_chunks.alias("found"))
        .select("query_id.*", "found")
    )
    return topics_df.join(contexts_df, topic_keys).select(
        *topic_keys,
        "category",
        "doc_id",
        render_template(EVALUATION_QUESTION_TEMPLATE).alias("question"),
        col("sla_reference").alias("response"),
        col("found.chunk_idx").alias("chunk_idxs"),
        col("found.context").alias("contexts"),
    )


def passage_cosine_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's 15 nearest passages by exact cosine similarity."""
    return find_nearest_exact(
        *_read_queries_and_passages(spark, data_dir), retrieval.NEAREST_TOP_K
    )


def passage_approximate_top15(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each query's 15 nearest passages by approximate search, building the vector index if missing or stale."""
    queries_df = read_table(spark, data_dir, "policy_queries")
    return get_or_build_passage_index(TableStore(spark, store_dir), data_dir).search(
        queries_df, retrieval.NEAREST_TOP_K
    )


def passage_hybrid_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each query's nearest passages by a hybrid of similarity and word overlap, and keep the top twelve."""
    candidates_df = retrieval.retrieve_hybrid_candidates(
        *_read_queries_and_passages(spark, data_dir)
    )
    return candidates_df.select(
        "query_id", "position", "passage_id", "similarity", "overlap", "hybrid_score"
    )


def passage_model_rerank(
    spark: SparkSession,
    data_dir: str,
    scorer: PairScorer | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rerank each query's twelve candidates with a text-pair model and keep the top eight.

    Uses the cross-encoder in `model_dir` (`model.onnx` and `tokenizer.json`) if given, otherwise `scorer`.
    Falls back to word-level matching with the pretrained `word_vectors`. The `scorer` column names the model used.
    """
    candidates_df = retrieval.retrieve_hybrid_candidates(
        *_read_queries_and_passages(spark, data_dir)
    )
    if model_dir:
        scorer = OnnxPairScorer.distribute(
            spark, f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json"
        )
    if scorer:
        scorer_name = model_dir or getattr(scorer, "__name__", type(scorer).__name__)
        top_k_df = retrieval.rerank_candidates(
            candidates_df, score_text_pair("query_text", "text", scorer)
        )
    else:
        scorer_name = "word_vectors"
        scored_df = _load_word_vectors(spark, data_dir).with_match_score(
            materialize(candidates_df)
        )
        top_k_df = retrieval.rerank_candidates(scored_df, col("match_score"))
    results_df = top_k_df.select(
        "query_id",
        "position",
        "passage_id",
        "rerank_score",
        "hybrid_position",
        "hybrid_score",
    )
    return results_df.withColumn("scorer", lit(scorer_name))


def policy_context_retrieval(
    spark: SparkSession, data_dir: str, rerank_score: Column | None = None
) -> DataFrame:
    """Assemble each query's top eight passages into one context block.

    `rerank_score` is an optional expression over `query_text` and `text` used to rerank the twelve candidates.
    """
    queries_df, passages_df = _read_queries_and_passages(spark, data_dir)
    return retrieval.build_context_blocks(
        queries_df,
        retrieval.rerank_candidates(
            retrieval.retrieve_hybrid_candidates(queries_df, passages_df), rerank_score
        ),
    )


def condense_evidence_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short search query from the key lines of each evidence report."""
    return retrieval.extract_report_queries(_read_evidence_reports(spark, data_dir))


def split_retrieved_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored context blocks back into their passages, for auditing retrieval."""
    return retrieval.extract_retrieved_sections(_read_evidence_reports(spark, data_dir))


def get_text_model(
    store: TableStore, data_dir: str, embedder: Embedder | None
) -> TextModel:
    return (
        BatchEmbedding.of(embedder)
        if embedder
        else _load_word_vectors(store.spark, data_dir)
    )


def get_or_refresh_chunk_index(
    store: TableStore, data_dir: str, embedder: Embedder | None = None
) -> PolicyIndex:
    """Return the embedded chunk index, refreshing it first if `policy_documents` or the model has changed."""
    index = PolicyIndex(
        store, get_text_model(store, data_dir, embedder), "embedded_policy"
    )
    input_fingerprint = (
        stamps.files_id(store.spark, data_dir, "policy_documents"),
        index.model.model_id,
    )
    documents_df = read_table(store.spark, data_dir, "policy_documents")
    table_names = [index.chunk_table, index.hash_table]
    stamps.keep_current(
        store,
        table_names,
        input_fingerprint,
        lambda: index.refresh(documents_df, complete=True),
    )
    return index


def get_or_build_passage_index(store: TableStore, data_dir: str) -> VectorIndex:
    """Return the vector index of `policy_passages`, building it first if it is missing or the passages have changed."""
    input_fingerprint = stamps.files_id(store.spark, data_dir, "policy_passages")
    passages_df = read_table(store.spark, data_dir, "policy_passages")
    table_names = [vector_index.VECTORS_TABLE, vector_index.CELLS_TABLE]
    stamps.keep_current(
        store,
        table_names,
        input_fingerprint,
        lambda: VectorIndex.build(store, passages_df, retrieval.NEAREST_TOP_K),
    )
    return VectorIndex(store)


def _load_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    return WordVectors.of(
        read_table(spark, data_dir, "word_vectors"),
        stamps.files_id(spark, data_dir, "word_vectors"),
    )


def _chunks_to_passages(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.withColumn("passage_id", struct(*CHUNK_KEY)).withColumnRenamed(
        "chunk_text", "text"
    )


def _retrieve_in_scope(
    queries_df: DataFrame,
    passages_df: DataFrame,
    scope: str,
    model: TextModel,
    size: int,
) -> DataFrame:
    neighbours_df = retrieval.find_nearest_in_scope(
        queries_df, passages_df, scope, model.dimensions
    )
    return retrieval.rerank_candidates(
        retrieval.retrieve_hybrid_candidates(queries_df, passages_df, neighbours_df),
        size=size,
    )


def _read_queries_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "policy_queries"), read_table(
        spark, data_dir, "policy_passages"
    )


def _read_evidence_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_outputs").where("tool = 'evidence'")
