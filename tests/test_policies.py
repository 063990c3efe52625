import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, zeroifnull

from latecast import cli
from latecast.operators.chunking import chunk_documents, get_latest_snapshots
from latecast.operators.neighbours import find_nearest_exact
from latecast.operators.retrieval import NO_CONTEXT
from latecast.operators.text_models import OnnxPairScorer, score_text_pair
from latecast.operators.vector_index import CELLS_TABLE, VectorIndex
from latecast.operators.word_vectors import WordVectors
from latecast.plans import policies
from latecast.plans.sql import load_statement
from latecast.session import create_small_dataframe
from latecast.sources.policy_index import CHUNK_KEY, PolicyIndex
from latecast.sources.store import TableStore
from latecast.sources.tables import SCHEMAS
from tests.odd_tables import START
from tests.onnx_model import build_token_sum_model
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    read_input_rows,
    records,
    run_sql,
    settings,
    stop,
    table,
    to_sorted_tuples,
    write_table,
)


def make_policy_snapshots(spark, bodies: dict[int, str | None], day: int = 0):
    return table(
        spark,
        "policy_documents",
        [
            {"doc_id": doc_id, "fetched_at": START + timedelta(day), "body": body}
            for doc_id, body in bodies.items()
        ],
    )


def make_embedding_rows(id_column: str, vectors: np.ndarray) -> list[dict]:
    return [
        {id_column: i, "embedding": vector} for i, vector in enumerate(vectors.tolist())
    ]


def recall(approximate: list[tuple], exact: list[tuple]) -> float:
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    kth_cosine = {query_id: cosine for query_id, _, _, cosine in exact}
    return np.mean(
        [
            cosine >= kth_cosine[query_id] - 1e-12
            for query_id, _, _, cosine in approximate
        ]
    )


def test_chunk_breadcrumbs_match_heading_hierarchy(spark):
    body = "intro\r\n# A\n### deep\n#### no\n#no\n## \n### c \n## b\ntext\n# D"
    assert to_sorted_tuples(
        chunk_documents(make_policy_snapshots(spark, {1: body})),
        "chunk_idx",
        "chunk_text",
    ) == list(
        enumerate(
            [
                "intro",
                "[A]\n# A",
                "[A > deep]\n### deep\n#### no\n#no",
                "[A]\n##",
                "[A > c]\n### c",
                "[A > b]\n## b\ntext",
                "[D]\n# D",
            ]
        )
    )


def test_long_section_is_chunked_without_losing_text(spark):
    body = "".join(f"{number}é" for number in range(300_000))
    chunks = [
        text
        for _, text in to_sorted_tuples(
            chunk_documents(make_policy_snapshots(spark, {1: body})),
            "chunk_idx",
            "chunk_text",
        )
    ]
    assert chunks[0] + "".join(chunk[200:] for chunk in chunks[1:]) == body


def test_refresh_rebuilds_only_changed_documents_and_recovers_from_failure(
    spark, store, monkeypatch
):
    index = PolicyIndex(store)
    initial_df = make_policy_snapshots(
        spark, {1: "# kept\n" * 100, 2: "# old\n# older", 3: "emptied"}
    )
    updated_df = initial_df.union(
        make_policy_snapshots(
            spark, {1: "# kept\n" * 100, 2: "# new", 3: None, 4: "added"}, day=1
        )
    )
    index.refresh(initial_df)
    (first_load,) = store.folders(index.chunk_table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(TableStore, "save", stop)
        index.refresh(updated_df)
    assert to_sorted_tuples(index.chunks()) == to_sorted_tuples(
        chunk_documents(initial_df)
    )

    report = to_sorted_tuples(
        index.refresh(updated_df), "doc_id", "action", "chunk_count"
    )
    assert report == [
        (1, "kept", 100),
        (2, "rebuilt", 1),
        (3, "rebuilt", 0),
        (4, "added", 1),
    ]
    assert to_sorted_tuples(index.chunks()) == to_sorted_tuples(
        chunk_documents(get_latest_snapshots(updated_df))
    )
    loads = store.folders(index.chunk_table)
    assert loads[0] == first_load and to_sorted_tuples(
        spark.read.parquet(loads[-1]), "doc_id"
    ) == [(2,), (4,)]

    assert (
        to_sorted_tuples(index.refresh(updated_df), "action") == [("kept",)] * 4
        and store.folders(index.chunk_table) == loads
    )
    index.refresh(make_policy_snapshots(spark, {1: "short now"}, day=2))
    assert to_sorted_tuples(store.read(index.chunk_table), "doc_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_chunks_are_embedded_in_batches_of_fifty(spark, tmp_path):
    write_table(
        tmp_path,
        "policy_documents",
        [
            {
                "doc_id": 1,
                "fetched_at": START,
                "body": "".join(f"# {number}\n" for number in range(120)),
            }
        ],
    )
    embedded_rows = records(
        policies.embed_policy_chunks(
            spark,
            str(tmp_path),
            embedder=lambda texts: [[len(texts), len(text)] for text in texts],
        )
    )
    assert Counter(row["embedding"][0] for row in embedded_rows) == {50: 100, 20: 20}
    assert all(row["embedding"][1] == len(row["chunk_text"]) for row in embedded_rows)


class ReferenceSearch:
    """Plain Python reference implementation of embedding and chunk search over the tables in `data_dir`."""

    def __init__(self, data_dir: str):
        self.vectors = {}
        for row in sorted(
            read_input_rows(data_dir, "word_vectors"), key=lambda row: row["word_id"]
        ):
            vector = np.array(row["embedding"] or [], float)
            if len(vector) == 64 and np.isfinite(vector).all() and vector.any():
                self.vectors.setdefault(row["word"], vector)
        self.chunks = run_sql(data_dir, load_statement("policy_chunks"))

    def embed(self, text: str) -> np.ndarray | None:
        word_vectors = [
            self.vectors[word]
            for word in sorted(extract_words(text))
            if word in self.vectors
        ]
        return np.sum(word_vectors, axis=0) if word_vectors else None

    def best(self, question: str, chunks: list[dict], k: int = 8) -> list[dict]:
        query_vec, candidates = self.embed(question), []
        for chunk in chunks if query_vec is not None else []:
            if (chunk_vec := self.embed(chunk["chunk_text"])) is not None:
                cosine = round(
                    query_vec
                    @ chunk_vec
                    / np.linalg.norm(query_vec)
                    / np.linalg.norm(chunk_vec),
                    13,
                )
                overlap = len(
                    extract_words(question) & extract_words(chunk["chunk_text"])
                ) / len(extract_words(question))
                hybrid_score = 0.7 * max(cosine, 0) + 0.3 * overlap
                candidates.append(
                    (-hybrid_score, -cosine, chunk["doc_id"], chunk["chunk_idx"], chunk)
                )
        return [
            entry[-1]
            for entry in sorted(sorted(candidates, key=lambda entry: entry[1:4])[:15])[
                :k
            ]
        ]


def extract_words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def test_chunk_embeddings_match_reference_on_edge_cases(spark, odd_dir):
    embedded_df = policies.embed_policy_chunks(spark, odd_dir)
    reference = ReferenceSearch(odd_dir)
    assert_same_rows(records(embedded_df.drop("embedding")), reference.chunks)
    for text, vector in to_sorted_tuples(embedded_df, "chunk_text", "embedding"):
        assert (
            reference.embed(text) is None
            if vector is None
            else np.allclose(vector, reference.embed(text))
        )


def test_retrieval_keeps_every_query_and_reembeds_when_model_changes(
    spark, tmp_path, store
):
    body = "# Fines\nA missed express slot costs ten credits.\n# Fleet\nTrucks carry heavy crates."
    write_table(
        tmp_path, "policy_documents", [{"doc_id": 5, "fetched_at": START, "body": body}]
    )
    questions = ["Which trucks carry crates?", "What does a missed slot cost?", "?!"]
    write_table(
        tmp_path,
        "policy_queries",
        [{"query_id": i, "query_text": text} for i, text in enumerate(questions)],
    )
    for vocab in (["crates", "slot"], ["slot", "unused", "carry"]):
        retrieved_df = policies.policy_chunk_retrieval(
            spark,
            str(tmp_path),
            store.root.path,
            lambda texts: [[word in text for word in vocab] for text in texts],
        )
        top_matches = to_sorted_tuples(
            retrieved_df.where("ifnull(position, 1) = 1"),
            "query_id",
            "doc_id",
            "breadcrumb",
        )
        assert top_matches == [(0, 5, "Fleet"), (1, 5, "Fines"), (2, None, None)]


def test_ask_searches_filtered_chunks_and_caches_answer(
    spark, odd_dir, tmp_path, store, capsys
):
    for name in ("policy_documents", "word_vectors"):
        data_dir = write_table(tmp_path / "data", name, read_input_rows(odd_dir, name))

    def ask_and_verify(
        question: str, required_text: str, input_dir: str = data_dir
    ) -> dict:
        (answer,) = records(
            policies.ask_policy_index(
                spark, input_dir, store.root.path, question, required_text, 12
            )
        )
        reference = ReferenceSearch(input_dir)
        matching_chunks = [
            chunk for chunk in reference.chunks if required_text in chunk["chunk_text"]
        ]
        top_chunks = reference.best(question, matching_chunks, 12)
        assert (answer["question"], answer["matching_chunks"]) == (
            question.strip(),
            len(matching_chunks),
        )
        assert [answer["doc_ids"], answer["chunk_idxs"]] == [
            [chunk[key] for chunk in top_chunks] for key in CHUNK_KEY
        ]
        assert all(chunk["chunk_text"] in answer["context"] for chunk in top_chunks)
        return answer

    answer = ask_and_verify(" Late parcels in a STORM\n", "Storm")
    folders_before = {name: store.folders(name) for name in store.names()}
    dir_args = ["--data-dir", data_dir, "--store-dir", store.root.path]
    assert (
        cli.main(
            [
                "ask",
                answer["question"],
                "--containing",
                "Storm",
                "--size",
                "12",
                *dir_args,
            ]
        )
        == 0
    )
    assert (
        len(answer["doc_ids"]) == 12
        and capsys.readouterr().out == answer["context"] + "\n"
    )
    assert {name: store.folders(name) for name in store.names()} == folders_before
    assert ask_and_verify("unknown words", "")["context"] == NO_CONTEXT

    write_table(
        tmp_path / "fewer", "word_vectors", read_input_rows(odd_dir, "word_vectors")
    )
    write_table(
        tmp_path / "fewer",
        "policy_documents",
        [{"doc_id": 77, "fetched_at": START, "body": "Storm, late"}],
    )
    assert ask_and_verify(answer["question"], "Storm", str(tmp_path / "fewer"))[
        "doc_ids"
    ] == [77]


def test_topic_retrieval_is_restricted_to_source_document(
    spark, small_dir, either_method
):
    reference = ReferenceSearch(small_dir)
    expected = []
    doc_id_by_output = {
        row["output_id"]: row["doc_id"]
        for row in read_input_rows(small_dir, "tool_outputs")
    }
    for topic in run_sql(small_dir, load_statement("recommendation_topic_sample")):
        chunks = [
            chunk
            for chunk in reference.chunks
            if chunk["doc_id"] == doc_id_by_output[topic["output_id"]]
        ]
        if top_chunks := reference.best(topic["retrieval_query"], chunks):
            subject = topic["retrieval_query"].replace(": ", " given: ", 1)
            question = f"What SLA policy, target, or threshold applies to {subject}?"
            retrieved = [chunk["chunk_idx"] for chunk in top_chunks], [
                chunk["chunk_text"].strip() for chunk in top_chunks
            ]
            expected.append(
                (topic["output_id"], topic["position"], question, *retrieved)
            )
    evaluation_df = policies.retrieval_evaluation_set(spark, small_dir)
    assert expected and to_sorted_tuples(
        evaluation_df, "output_id", "position", "question", "chunk_idxs", "contexts"
    ) == sorted(expected)


def test_exact_search_is_independent_of_arrow_batch_size(spark, odd_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = records(policies.passage_cosine_top15(spark, odd_dir))
    assert_same_rows(actual, run_sql(odd_dir, load_statement("passage_cosine_top15")))


def test_stored_index_has_high_recall_probing_a_subset_of_cells(
    spark, medium_dir, store
):
    approximate = to_sorted_tuples(
        policies.passage_approximate_top15(spark, medium_dir, store.root.path)
    )
    assert (
        recall(
            approximate,
            to_sorted_tuples(policies.passage_cosine_top15(spark, medium_dir)),
        )
        >= 0.95
    )
    cells = store.read(CELLS_TABLE).collect()
    assert cells[0].search_width < len(cells) / 2
    folders_before = store.folders(CELLS_TABLE)
    assert (
        to_sorted_tuples(
            policies.passage_approximate_top15(spark, medium_dir, store.root.path)
        )
        == approximate
    )
    assert store.folders(CELLS_TABLE) == folders_before
    assert (
        to_sorted_tuples(policies.passage_approximate_top15(spark, medium_dir))
        == approximate
    )


def test_index_increases_search_width_for_unclustered_vectors(
    spark, store, either_method
):
    rng = np.random.default_rng(6)
    vectors = np.vstack([rng.normal(size=(200, 64)), np.ones((100, 64))])
    passages_df = table(
        spark, "policy_passages", make_embedding_rows("passage_id", vectors)
    )
    queries_df = table(
        spark,
        "policy_queries",
        make_embedding_rows("query_id", rng.normal(size=(30, 64))),
    )
    approximate = to_sorted_tuples(
        VectorIndex.build(store, passages_df, 15).search(queries_df, 15)
    )
    assert (
        recall(
            approximate,
            to_sorted_tuples(find_nearest_exact(queries_df, passages_df, 15)),
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [0, 1, 9])
def test_index_with_fewer_than_k_identical_passages_returns_all(spark, store, count):
    passages_df = table(
        spark,
        "policy_passages",
        make_embedding_rows("passage_id", np.ones((count, 64))),
    )
    queries_df = table(
        spark, "policy_queries", make_embedding_rows("query_id", -np.ones((1, 64)))
    )
    actual = to_sorted_tuples(
        VectorIndex.build(store, passages_df, 15).search(queries_df, 15)
    )
    assert actual == [(0, i + 1, i, -1.0) for i in range(count)]


def test_reranker_selects_top_eight_of_twelve_candidates(spark, small_dir):
    text_by_id = {
        row["passage_id"]: row["text"] or ""
        for row in read_input_rows(small_dir, "policy_passages")
    }
    expected = defaultdict(list)
    for row in sorted(
        run_sql(small_dir, load_statement("passage_hybrid_ranking")),
        key=lambda row: (-len(text_by_id[row["passage_id"]]), row["position"]),
    ):
        expected[row["query_id"]].append(row["passage_id"])

    reranked_df = policies.passage_model_rerank(
        spark, small_dir, lambda questions, passages: [len(text) for text in passages]
    )
    assert to_sorted_tuples(reranked_df, "query_id", "position", "passage_id") == [
        (query_id, *ranked)
        for query_id in sorted(expected)
        for ranked in enumerate(expected[query_id][:8], 1)
    ]
    contexts_df = policies.policy_context_retrieval(
        spark, small_dir, zeroifnull(length("text"))
    )
    assert all(
        ids == expected[query_id][:8]
        for query_id, ids in to_sorted_tuples(contexts_df, "query_id", "passage_ids")
    )


def test_match_score_uses_most_similar_passage_word_per_query_word(spark):
    vector_rows = [
        (0, "late", [2.0, 0.0]),
        (1, "overdue", [4.0, 3.0]),
        (2, "van", [0.0, 1.0]),
    ]
    model = WordVectors.of(
        create_small_dataframe(spark, vector_rows, SCHEMAS["word_vectors"]),
        "three words",
        dimensions=2,
    )
    pairs = [
        (0, "Late van?", i, text)
        for i, text in enumerate(["van, late", "overdue", "other", None])
    ]
    schema = "query_id int, query_text string, passage_id int, text string"
    scored_df = model.with_match_score(create_small_dataframe(spark, pairs, schema))
    assert dict(
        to_sorted_tuples(scored_df, "passage_id", "match_score")
    ) == pytest.approx({0: 1, 1: 0.7, 2: 0, 3: 0})


def test_onnx_scorer_does_not_truncate_long_passages(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "late": 1, "storm": 5}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(("?", 0), ("?", 0))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_token_sum_model())
    scorer = OnnxPairScorer.distribute(
        spark, str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json"), window=16
    )
    passages_df = create_small_dataframe(
        spark,
        enumerate(["late late", "", "calm " * 100 + "storm"]),
        "id int, text string",
    ).repartition(1)
    assert to_sorted_tuples(
        passages_df.select(
            "id", score_text_pair(lit("storm"), "text", scorer).alias("score")
        )
    ) == [
        (0, 2),
        (1, 0),
        (2, 5),
    ]
