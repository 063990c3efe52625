"""End-to-end tests for the corpus pipeline. The password is a dummy value."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records, to_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random("pipeline")
    article = generate_text(rng, 300)
    secret_context = generate_text(rng, 60)
    rows = [
        (200 + i, f"{generate_text(rng, 60)}\nAll rights reserved", "en", "shop", 0)
        for i in range(8)
    ]
    rows += [
        (300, article, "en", "blog", 0),
        (301, apply_random_edits(rng, article, 2), "en", None, 0),
    ]
    rows += [
        (302, f"{secret_context} password=made-up-42", None, "blog", 0),
        (None, generate_text(rng, 60), None, None, None),
    ]
    rows += [*EDGE_CASE_DOCUMENTS, rows[0]]

    docs, stage_outputs = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_outputs.append(spark.read.parquet(str(tmp_path / name)))
        docs = (
            with_conflicting_columns(stage_outputs[-1]) if name != "packing" else None
        )
    assert all(
        tuple(df.columns) == corpus_pipeline.COLUMNS for df in stage_outputs[:-1]
    )
    filtered, deduplicated, masked, mixed, packed = map(records, stage_outputs)

    def get_texts_by_id(stage_rows: list[dict]) -> dict:
        return {row["doc_id"]: row["text"] for row in stage_rows}

    assert set(get_texts_by_id(filtered)) == {
        None,
        7,
        *range(100, 130),
        *range(200, 208),
        300,
        301,
        302,
    }
    assert not any("rights" in row["text"] for row in filtered)
    assert sorted(row["doc_id"] for row in deduplicated) == [
        7,
        *range(100, 125),
        *range(200, 208),
        300,
        302,
    ]
    assert get_texts_by_id(masked) == get_texts_by_id(deduplicated) | {
        302: f"{secret_context} password=[SECRET]"
    }
    assert all(row["n_chars"] == len(row["text"]) and row in masked for row in mixed)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        max(copy_counts.values()) == 2
        and Counter(piece["doc_id"] for piece in packed if piece["start"] == 0)
        == copy_counts
    )

    columns = ("sequence_id", "offset", "doc_id", "copy", "start", "length")
    end_to_end_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    assert to_sorted_tuples(end_to_end_df, *columns) == to_sorted_tuples(
        stage_outputs[-1], *columns
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
