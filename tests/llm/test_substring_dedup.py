from random import Random

import pytest

from latecast.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import records, to_sorted_tuples


def assert_matches_brute_force(
    spark, texts: dict[int, str | None], window_size: int, anchor_size: int
) -> None:
    actual = records(
        remove_repeated_passages(documents(spark, texts), window_size, anchor_size)
    )
    assert {
        row["doc_id"]: plain.words(row["text"]) for row in actual
    } == plain.remove_repeated_spans(texts, window_size)
    assert len(actual) == len(texts)
    for row in actual:
        words = plain.words(texts[row["doc_id"]])
        removed_positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert plain.words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row["text"] == texts[row["doc_id"]]


def test_deduplicates_shared_passages_duplicate_documents_and_internal_repeats(
    spark, either_method
):
    random = Random("passages")
    passage = generate_text(random, 60).split()
    long_text = generate_text(random, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        apply_random_edits(random, long_text, 30),
        f"{generate_text(random, 7)} " * 50,
    ]
    for _ in range(150):
        start = random.randrange(40)
        excerpt = random.choice([" ", "\n", " \t"]).join(
            passage[start : start + random.choice([19, 20, 21, 60])]
        )
        texts.append(
            f"{generate_text(random, random.randrange(15))} {excerpt} {generate_text(random, random.randrange(15))}"
        )
    random.shuffle(texts)
    assert_matches_brute_force(spark, dict(enumerate(texts, -9)), 20, 8)


@pytest.mark.parametrize(
    "window, anchor, vocabulary", [(12, 3, 2), (6, 1, 4), (3, 8, 12)]
)
def test_rejects_false_positive_anchor_matches_with_small_vocabulary(
    spark, window, anchor, vocabulary
):
    random = Random(window)
    texts = {
        doc_id: generate_text(random, random.randrange(60), vocabulary)
        for doc_id in range(80)
    }
    assert_matches_brute_force(spark, texts, window, anchor)


def test_preserves_remaining_whitespace_and_treats_duplicate_rows_as_one_document(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc\ny \n"),
        (3, "z a b c\n"),
        (None, "a b c"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\n\ny \n"),
        (3, "z "),
    ]
