"""Regression by classification: Gaussian naive Bayes over decile bins of the target."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

from latecast.errors import UnusableInput
from latecast.ml.encoder import NUMERIC_INPUTS, OrderEncoder
from latecast.operators.quantiles import exact_quantiles
from latecast.session import run_concurrently


@dataclass(frozen=True)
class BinnedBayes:
    """Naive Bayes regressor over target bins. `occupied` lists the bins with training rows, in class index order."""

    encoder: OrderEncoder
    edges: list[float]
    occupied: list[int]
    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, train_df: DataFrame, bins: int = 10) -> "BinnedBayes":
        """Fit a classifier that predicts the bin of `label` from the numeric features. Lower edges are inclusive."""
        fractions = {f"edge{i}": Fraction(i, bins) for i in range(bins + 1)}
        encoder, quantiles = run_concurrently(
            train_df.sparkSession,
            lambda: OrderEncoder.fit(train_df),
            lambda: exact_quantiles(train_df, [], "label", fractions).first(),
        )
        if quantiles[0] is None:
            raise UnusableInput("there are no rows to fit a model on")
        edges = sorted(set(quantiles))
        bin_expr = sum(
            ((col("label") >= edge).cast("int") for edge in edges[1:-1]), lit(0)
        )
        binned_df = train_df.withColumn("bin", bin_expr)
        non_empty_bins = sorted(
            bin_idx for (bin_idx,) in binned_df.select("bin").distinct().collect()
        )
        return cls(
            encoder,
            edges,
            non_empty_bins,
            NaiveBayes(modelType="gaussian", labelCol="bin").fit(
                _numeric_vectors(encoder, binned_df)
            ),
        )

    def predict(self, orders_df: DataFrame) -> DataFrame:
        """Add `bin_edges`, `bin_probabilities` and `predicted_hours`, the probability-weighted mean of bin midpoints."""
        midpoints = [
            (low + high) / 2 for low, high in pairwise(self.edges)
        ] or self.edges
        scored_df = self.classifier.transform(_numeric_vectors(self.encoder, orders_df))
        scored_df = scored_df.withColumn("_chances", vector_to_array("probability"))
        probabilities = [
            (
                get("_chances", self.occupied.index(bin_idx))
                if bin_idx in self.occupied
                else lit(0.0)
            )
            for bin_idx in range(len(midpoints))
        ]
        prediction = sum(
            probability * midpoint
            for probability, midpoint in zip(probabilities, midpoints)
        )
        return scored_df.withColumns(
            {
                "bin_edges": lit(self.edges),
                "bin_probabilities": array(*probabilities),
                "predicted_hours": prediction,
            }
        )


def _numeric_vectors(encoder: OrderEncoder, orders_df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(NUMERIC_INPUTS), outputCol="features"
    ).transform(encoder.inputs(orders_df))
