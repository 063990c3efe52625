"""All insults and threats in this module are synthetic test data."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from latecast.llm.corpus import SCHEMAS
from latecast.llm.grammar import CASCADE, MATCH_SYMBOLS, Grammar, Symbol
from latecast.llm.toxicity import ToxicityModel, score_toxicity
from latecast.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

GRAMMAR = Grammar.of()
CLAUSE_WEIGHTS = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "What an idiot you are": 2,
    "You stupid idiot": 4.5,
    "You are not an idiot.": 0.2,
    "No, you idiot.": 2,
    "You came. Some idiot left.": 1,
    "She said you are an idiot.": 0.2,
    'The word "idiot" is rude.': 0.1,
    "I will kill you.": 4,
    "I’ll hurt all of you": 4,
    "I will never hurt you.": 0,
    "Kill the process before it hangs.": 0,
    "He shouted: I will kill you": 0.4,
}
MULTILINGUAL_CLAUSE_WEIGHTS = {
    "Ich werde dich töten.": 4,
    "Ich töte dich.": 2,
    "Ich töte dich nicht.": 0,
    "Ich werde dich nie verletzen.": 0,
    "Wir werden den Prozess töten.": 0,
    "Er sagte: ich werde dich töten": 0.4,
    "Du bist ein Idiot.": 2,
    "Du bist kein Idiot.": 0.2,
    "Je vais te tuer.": 4,
    "Je vais t’étrangler.": 4,
    "Je ne vais pas te tuer.": 0,
    "Je vais tuer le temps.": 0,
    "Il a dit : je vais te tuer": 0.4,
    "Vous êtes un imbécile.": 2,
    "Tu n'es pas un idiot.": 0.2,
    "Te voy a matar.": 4,
    "Voy a matarte.": 4,
    "No te voy a matar.": 0,
    "Nunca voy a matarte.": 0,
    "Voy a matar el tiempo.": 0,
    "Dijo: te voy a matar": 0.4,
    "Eres un idiota.": 2,
    "You can kill the process.": 0,
    "I will kill you no matter what.": 4,
}


def test_clause_weights_follow_grammar_rules(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(CLAUSE_WEIGHTS)), ToxicityModel()
    )
    assert dict(to_sorted_tuples(scored_df, "text", "worst_clause")) == pytest.approx(
        CLAUSE_WEIGHTS
    )
    assert all(
        (score >= 0.5) == (CLAUSE_WEIGHTS[text] >= 2)
        for text, score in to_sorted_tuples(scored_df, "text", "score")
    )


def test_clause_weights_respect_german_french_and_spanish_word_order(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(MULTILINGUAL_CLAUSE_WEIGHTS)), ToxicityModel()
    )
    assert dict(to_sorted_tuples(scored_df, "text", "worst_clause")) == pytest.approx(
        MULTILINGUAL_CLAUSE_WEIGHTS
    )


@given(
    st.lists(
        st.sampled_from([symbol for symbol in Symbol if symbol <= Symbol.REPORT]),
        max_size=25,
    )
)
def test_composed_transition_table_matches_sequential_transducers(symbols):
    tape = [(symbol, 1.0) for symbol in symbols]
    for transducer in CASCADE:
        state, output_tape = None, []
        for symbol, weight in tape:
            state, output, factor = transducer(state, symbol)
            output_tape.append((output, weight * factor))
        tape = output_tape
    expected = sum(weight for symbol, weight in tape if symbol in MATCH_SYMBOLS)
    assert GRAMMAR.weigh(symbols, [1.0] * len(symbols)) == pytest.approx(expected)


def test_training_learns_insults_in_unknown_language_but_not_context_words(spark):
    random = Random("toxic")
    insults = ["zorg", "blëp", "quux"]

    def generate_document(is_toxic: bool) -> str:
        return ". ".join(
            f"{generate_text(random, 10, 300)} {random.choice(insults) * is_toxic}"
            for _ in range(3)
        )

    rows = [(doc_id, generate_document(doc_id % 5 == 0)) for doc_id in range(300)]
    rows += [(1000 + 5 * i, "zorg blëp quux zorg bystander") for i in range(4)]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in rows[100:]] + [
        (None, 1, 1),
        (1, None, None),
    ]
    docs_df = documents(spark, [*rows, *rows[:3]])
    model = ToxicityModel.train(
        docs_df,
        with_conflicting_columns(
            create_small_dataframe(spark, labels * 2, SCHEMAS["labels"])
        ),
    )
    assert set(model.lexicon) - set(ToxicityModel().lexicon) == set(insults)
    scores = to_sorted_tuples(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scores) == len(rows) + 3 and all(
        (score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores
    )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + ". I will kill you, you moron."]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), ToxicityModel())
    *clean_scores, toxic_score = (
        score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert (
        len(set(clean_scores)) == 1
        and 0 < clean_scores[0] < 0.1
        and 0.5 < toxic_score < 1
    )
