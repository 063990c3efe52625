"""Language identification using a string kernel, Nyström landmarks and one-versus-rest kernel ridge regression.

Each text is split into passages and every passage is classified, because n-gram presence over a very long
text is a poor indicator of its dominant language.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    when,
    xxhash64,
)

from latecast.llm.corpus import (
    bounded_sample,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from latecast.llm.spectrum import (
    SpectrumKernel,
    predict_languages,
    accumulate_normal_equations,
)
from latecast.operators.joins import lookup_join
from latecast.sources.scratch import materialize

UNDETERMINED = "und"
PASSAGE_CHARACTERS = 2048
TRAINING_TASKS = 8
PREDICTION_TYPE = "struct<language: int, score: double>"
# Weights are quantized to multiples of this step, so their float32 sums are exact in any order.
WEIGHT_STEP = 2.0**-12


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` fuses both kernel products: landmark presence matrix times coefficients."""

    languages: tuple[str, ...]
    spectrum: SpectrumKernel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        documents_per_language: int = 1_000,
        landmarks: int = 256,
        ridge: float = 0.1,
        spectrum: SpectrumKernel = SpectrumKernel(),
    ) -> "LanguageModel":
        """Train on the full `text` of up to `documents_per_language` documents for each non-null `lang`.

        Landmarks are passages from that sample, roughly balanced across languages. Tasks accumulate the normal
        equations, and only these landmark-sized sums are collected to the driver. Texts with no letters are
        ignored, and a model trained on no examples always predicts 'und'.
        """
        labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
        sample = bounded_sample(labelled, documents_per_language, "lang")
        examples = materialize(
            sample.select(
                "lang", explode(_split_passages(col("text"))).alias("passage")
            )
        )
        languages = tuple(
            sorted(row.lang for row in examples.select("lang").distinct().collect())
        )
        if not languages:
            return cls(
                (UNDETERMINED,), spectrum, np.zeros((1 << spectrum.bits, 1), np.float32)
            )

        landmark_texts = _select_landmarks(examples, -(-landmarks // len(languages)))
        language_index = (array_position(lit(list(languages)), col("lang")) - 1).alias(
            "language"
        )
        df = examples.select("passage", language_index).repartition(TRAINING_TASKS)
        df = df.mapInArrow(
            lambda batches: accumulate_normal_equations(
                batches, spectrum, landmark_texts, len(languages)
            ),
            "sums binary",
        )
        sums = sum(np.frombuffer(row.sums) for row in df.collect()).reshape(
            len(landmark_texts), -1
        )

        basis = spectrum.unit_rows(landmark_texts).astype(np.float64)
        system = sums[:, : len(landmark_texts)] + ridge * basis @ basis.T
        coefficients = np.linalg.lstsq(
            system, sums[:, len(landmark_texts) :], rcond=1e-10
        )[0]
        weights = np.round(basis.T @ coefficients / WEIGHT_STEP) * WEIGHT_STEP
        return cls(languages, spectrum, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its one-versus-rest `score`, clipped to [0, 1].

    Texts are not truncated. Null texts and texts with no letters get 'und' with score 0, and ties go to the
    language that sorts first. Each row is classified independently from `text` alone, so duplicate rows and null
    ids are kept. Other columns pass through unless a result column has the same name. Empty input produces
    empty output.
    """
    spectrum, weights = model.spectrum, model.weights
    classify = arrow_udf(
        lambda passages: predict_languages(passages, spectrum, weights), PREDICTION_TYPE
    )
    scored = alias_passthrough_columns(docs, ["text"]).withColumn(
        "best", classify(_split_passages(col("text")))
    )
    language = when(
        _has_letter(col("text")), lit(list(model.languages))[col("best.language")]
    )
    return restore_passthrough_columns(
        scored,
        "text",
        language.otherwise(UNDETERMINED).alias("lang_pred"),
        "best.score",
    )


def _select_landmarks(examples: DataFrame, per_language: int) -> list[str]:
    """Select the `per_language` passages with the lowest hashes for each language."""
    hashed = examples.withColumn("draw", xxhash64("passage"))
    bottom_k = hashed.groupBy("lang").agg(
        F.slice(sort_array(collect_set("draw")), 1, per_language).alias("draws")
    )
    selected = lookup_join(
        hashed, bottom_k.select(explode("draws").alias("draw")), ["draw"], "left_semi"
    )
    return sorted(
        row.passage for row in selected.select("passage").distinct().collect()
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _split_passages(text: Column) -> Column:
    """Lowercase the text and split it into consecutive passages, dropping those with no letters."""
    passages = regexp_extract_all(
        lower(text), lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}+"), 0
    )
    return F.filter(passages, _has_letter)
