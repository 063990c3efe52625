"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (see `grammar`) defines how insults, threats, targets, negation and reported speech combine in a
clause. Two corpus-specific components are learned from labels: the insult vocabulary, in any language,
and the mapping from clause weight and text length to a toxicity score.
"""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    endswith,
    exp,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from latecast.functions.text import null_to_empty
from latecast.llm.arrays import list_lengths
from latecast.llm.clauses import (
    LANGUAGES,
    STEM_LENGTHS,
    Lexicon,
    build_lexicon,
    score_clauses,
)
from latecast.llm.corpus import (
    bounded_sample,
    deduplicate_by_id,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from latecast.llm.grammar import Grammar, Symbol
from latecast.operators.joins import lookup_join
from latecast.session import create_small_dataframe
from latecast.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}]+(?:'\p{L}+)?"
TOKEN_PATTERN = WORD_PATTERN + r'|[.!?;,\n"“”«»]'
CLAUSES_TYPE = (
    "struct<n_tokens: bigint, n_clauses: bigint, weight: double, worst_clause: double>"
)

# Thresholds for a candidate insult: its toxic document count, and its frequency in toxic relative to clean documents.
MIN_TOXIC_DOCUMENTS = 3
MIN_LIFT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients (intercept, log clause weight, log weight per 100 tokens)."""

    lexicon: Lexicon = field(default_factory=lambda: build_lexicon(*LANGUAGES))
    coefficients: tuple[float, ...] = (-4.0, 3.0, 1.0)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 30_000,
        max_candidates: int = 5_000,
    ) -> "ToxicityModel":
        """Train on the texts for at most `max_documents` rows of `labels` (doc_id, and `toxic` as 0 or 1).

        Insults are selected from the `max_candidates` most predictive words and stems. Null labels are ignored,
        and documents with conflicting labels are treated as clean. With no labels, the defaults are kept.
        """
        valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).where(
            "toxic IS NOT NULL"
        )
        examples = lookup_join(
            docs.select("doc_id", "text"),
            bounded_sample(valid_labels, max_documents),
            ["doc_id"],
            "inner",
        )
        examples = deduplicate_by_id(materialize(examples))
        untrained = cls()
        insults = {
            term: (Symbol.INSULT, strength)
            for term, strength in _learn_insult_terms(examples, max_candidates).items()
        }
        model = replace(untrained, lexicon={**insults, **untrained.lexicon})
        with_clauses = examples.select(
            "toxic", model.clauses(col("text")).alias("clauses")
        )
        rows = with_clauses.select(
            array(col("toxic").cast("double"), *_build_features(col("clauses")))
        ).collect()
        matrix = np.array(sorted(row[0] for row in rows)).reshape(
            -1, 1 + len(model.coefficients)
        )
        return replace(
            model,
            coefficients=_fit_logistic_regression(
                matrix[:, 1:], matrix[:, 0], np.array(model.coefficients)
            ),
        )

    def clauses(self, text: Column) -> Column:
        lexicon = dict(self.lexicon)
        grammar = Grammar.of()
        score_udf = arrow_udf(
            lambda tokens: score_clauses(tokens, lexicon, grammar), CLAUSES_TYPE
        )
        return score_udf(_extract_matches(text, TOKEN_PATTERN))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, the number of matched clauses and the highest clause weight.

    Texts are not truncated. Null and empty texts match nothing and score as clean. Rows are scored
    independently using only `text`, so duplicate rows and null ids are kept. Other columns pass through
    unless an output column has the same name. Empty input produces empty output.
    """
    with_clauses = alias_passthrough_columns(docs, ["text"]).withColumn(
        "clauses", model.clauses(col("text"))
    )
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _build_features(col("clauses")))
    )
    score = (1 / (1 + exp(-logit))).alias("score")
    return restore_passthrough_columns(
        with_clauses, "text", score, "clauses.n_clauses", "clauses.worst_clause"
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(
        F.replace(lower(null_to_empty(text)), lit("’"), lit("'")), lit(pattern), 0
    )


def _build_features(clauses: Column) -> list[Column]:
    density = 100 * clauses["weight"] / (clauses["n_tokens"] + 50)
    return [lit(1.0), log1p(clauses["weight"]), log1p(density)]


def _learn_insult_terms(examples: DataFrame, max_candidates: int) -> dict[str, float]:
    """Select words and stems that predict toxicity, mapping each to its smoothed fraction of toxic occurrences."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return {}
    word = col("word")
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    occurrences = (
        examples.select(
            "doc_id",
            "toxic",
            explode(array_distinct(_extract_matches(col("text"), WORD_PATTERN))).alias(
                "word"
            ),
        )
        .select("doc_id", "toxic", explode(array(word, *stems)).alias("entry"))
        .where("entry IS NOT NULL")
    )
    counts = occurrences.groupBy("entry").agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("clean")
    )
    n_toxic, n_clean = col("bad"), col("clean")
    candidates = (
        counts.where(
            (n_toxic >= MIN_TOXIC_DOCUMENTS)
            & (n_toxic / class_counts[True] >= MIN_LIFT * n_clean / class_counts[False])
        )
        .withColumn("strength", n_toxic / (n_toxic + n_clean + 1))
        .orderBy(desc(n_toxic * col("strength")), endswith("entry", lit("*")), "entry")
        .select("entry", "strength")
        .take(max_candidates)
    )
    indexed_terms = enumerate(row.entry for row in candidates)
    term_lookup = create_small_dataframe(
        examples.sparkSession, indexed_terms, "number int, entry string"
    )
    toxic_doc_terms = (
        occurrences.where("toxic")
        .join(broadcast(term_lookup), "entry")
        .groupBy("doc_id")
        .agg(collect_set("number"))
    )
    term_lists = toxic_doc_terms.toArrow().sort_by("doc_id").column(1).combine_chunks()
    doc_indices = np.repeat(np.arange(len(term_lists)), list_lengths(term_lists))
    selected = _greedy_cover(
        doc_indices,
        term_lists.flatten().to_numpy(),
        np.array([row.strength for row in candidates]),
    )
    return dict(candidates[i] for i in selected)


def _greedy_cover(
    doc_indices: np.ndarray, term_indices: np.ndarray, strengths: np.ndarray
) -> list[int]:
    """Greedily select terms that cover the toxic documents, while the best marginal gain is at least one document.

    Each selection halves the residual weight of the documents containing that term. This excludes words that
    occur by chance in a few long or duplicated toxic documents, since the actual insults cover those first.
    """
    residuals = np.ones(doc_indices.max(initial=0) + 1)
    remaining_strengths = strengths.copy()
    selected = []
    while (
        gains := remaining_strengths
        * np.bincount(term_indices, residuals[doc_indices], len(strengths))
    ).max(initial=0) >= 1:
        selected.append(int(gains.argmax()))
        remaining_strengths[selected[-1]] = 0
        residuals[doc_indices[term_indices == selected[-1]]] /= 2
    return selected


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps.

    A Gaussian prior keeps the weights finite on separable or empty data.
    """
    weights, step = prior.copy(), np.ones(len(prior))
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (labels - probs) - (weights - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(prior)), gradient
        )
        max_logit_change = np.abs(features @ step).max(initial=1e-12)
        weights += step * np.log1p(max_logit_change) / max_logit_change
    return tuple(weights.tolist())
