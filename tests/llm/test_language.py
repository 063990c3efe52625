from random import Random

import numpy as np
import pytest

from latecast.llm.language import LanguageModel, identify_languages
from latecast.llm.spectrum import SpectrumKernel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import to_sorted_tuples

# Synthetic languages. The first two share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ko", "li", "ma"],
    "ru": ["да", "но", "жи"],
    "zh": ["配", "送", "时"],
}


def generate_language_text(rng: Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def test_presence_vector_dot_products_match_set_kernel():
    texts = ["banana", "bandana", "ananas", "配送配", "x"]
    ngram_sets = [
        {text[i : i + n].ljust(n) for i in range(len(text)) for n in (1, 2, 3)}
        for text in texts
    ]
    vectors = SpectrumKernel(longest=3, bits=20).unit_rows(texts)
    expected_kernel = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets] for b in ngram_sets
    ]
    assert vectors @ vectors.T == pytest.approx(np.array(expected_kernel))


def test_identifies_languages_of_held_out_and_edge_case_texts(spark):
    rng = Random("languages")
    languages = ["aa"] * 5 + ["bb", "ru", "zh"]
    train_rows = [
        (i, generate_language_text(rng, language, 30), language)
        for i, language in enumerate(languages * 20)
    ]
    train_rows += [
        *train_rows[:4],
        (900, None, "aa"),
        (901, "12", "digits"),
        (902, "kalo", None),
        (None, "kalo", "aa"),
    ]
    model = LanguageModel.train(
        documents(spark, train_rows), documents_per_language=15, landmarks=20
    )
    assert model.languages == tuple(SYLLABLES)

    expected = {
        generate_language_text(rng, language, 8).upper(): language
        for language in languages * 10
    }
    expected[
        f"{generate_language_text(rng, 'aa', 1500)} {generate_language_text(rng, 'bb', 20_000)}"
    ] = "bb"
    expected |= dict.fromkeys([None, "", " \n", "12 ?! 😀"], "und")
    texts = [*expected, *EDGE_CASE_TEXTS]
    predictions_df = identify_languages(
        documents(spark, [(None, text) for text in texts]), model
    )
    actual = to_sorted_tuples(predictions_df, "text", "lang_pred", "score")
    assert len(actual) == len(texts) and len(set(actual)) == len(set(texts))
    assert {
        text: language for text, language, _ in actual if text in expected
    } == expected
    assert all(
        score == 0 if language == "und" else 0 <= score <= 1
        for _, language, score in actual
    )
