"""A word embedding model backed by a lookup table, applied with joins and Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from latecast.functions.text import word_set
from latecast.functions.vectors import dot, norm
from latecast.operators.joins import lookup_join
from latecast.operators.neighbours import DIMENSIONS, filter_valid_vectors
from latecast.operators.ranking import first_per_key
from latecast.sources.scratch import Sized


@dataclass(frozen=True)
class WordVectors:
    """Embeds a text as the sum of its distinct lower-cased words' vectors, or null if all are out of vocabulary."""

    table: Sized
    model_id: str
    dimensions: int

    @classmethod
    def of(
        cls, vocabulary: DataFrame, model_id: str, dimensions: int = DIMENSIONS
    ) -> "WordVectors":
        """Build from (word_id, word, embedding) rows, keeping the valid vector with the lowest id for each word."""
        valid_entries = filter_valid_vectors(vocabulary, dimensions).where(
            "word IS NOT NULL"
        )
        vectors = first_per_key(valid_entries, ["word"], ["word_id"]).selectExpr(
            "word", "embedding AS vector"
        )
        return cls(
            Sized.of(vectors.withColumn("norm", norm(col("vector")))),
            model_id,
            dimensions,
        )

    def embed(
        self, df: DataFrame, keys: Sequence[str], text: Column | str
    ) -> DataFrame:
        """Add an `embedding` column for `text`. `keys` must be non-null and uniquely identify each row."""
        vector_sum = expr(
            f"array({', '.join(f'sum(vector[{i}])' for i in range(self.dimensions))})"
        )
        vectors = (
            self._known_words(df, keys, text)
            .groupBy(*keys)
            .agg(vector_sum.alias("embedding"))
        )
        return df.drop("embedding").join(vectors, list(keys), "left")

    def with_match_score(self, pairs: DataFrame) -> DataFrame:
        """Add `match_score` to (query_id, query_text, passage_id, text) rows. `pairs` is scanned three times.

        Uses late interaction (Khattab and Zaharia, 2020): take each in-vocabulary query word's maximum cosine
        similarity to any passage word, then average. The score is 0 if either text has no in-vocabulary words.
        """

        def collect_word_vectors(key: str, text_col: str, output_col: str) -> DataFrame:
            words = self._known_words(
                pairs.select(key, text_col).distinct(), [key], text_col
            )
            return words.groupBy(key).agg(
                sort_array(collect_list(struct("word", "vector", "norm"))).alias(
                    output_col
                )
            )

        def add_max_similarity(acc: Column, query_word: Column) -> Column:
            similarities = transform(
                "offered",
                lambda word: dot(query_word["vector"], word["vector"]) / word["norm"],
            )
            return acc + array_max(similarities) / query_word["norm"]

        joined = lookup_join(
            pairs, collect_word_vectors("query_id", "query_text", "asked"), ["query_id"]
        )
        joined = lookup_join(
            joined,
            collect_word_vectors("passage_id", "text", "offered"),
            ["passage_id"],
        )
        score = zeroifnull(
            aggregate("asked", lit(0.0), add_max_similarity) / array_size("asked")
        )
        return joined.select(*pairs.columns, score.alias("match_score"))

    def _known_words(
        self, df: DataFrame, keys: Sequence[str], text: Column | str
    ) -> DataFrame:
        return lookup_join(
            df.select(*keys, explode(word_set(text)).alias("word")),
            self.table,
            ["word"],
            "inner",
        )
