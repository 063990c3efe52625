"""Batch scoring of Spark ML models directly from the input columns.

Spark's built-in `transform` converts a vector for every row and output, which costs far more than the arithmetic.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Model, classification, regression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from latecast.ml.binned_rows import LAYOUT, input_columns
from latecast.ml.forest_votes import Voters
from latecast.ml.trees import MODEL_CLASSES

# The function that maps each linear model's margin to its output.
LINK_FUNCTIONS = {
    regression.LinearRegressionModel: lambda margin: margin,
    classification.LinearSVCModel: lambda margin: 2 * margin,
    classification.LogisticRegressionModel: lambda margin: _sigmoid(margin),
}


def with_bulk_output(
    model: Model | Voters, encoded_df: DataFrame, output_col: str
) -> DataFrame | None:
    """Add the same column as `with_model_output`, or return None if the model requires its own `transform`."""
    if isinstance(model, Voters) or type(model) in MODEL_CLASSES.values():
        ensemble = (
            model if isinstance(model, Voters) else Voters.of_model(model, encoded_df)
        )
        return encoded_df.withColumn(output_col, ensemble.votes(encoded_df)).withColumn(
            output_col, _output_from_votes(ensemble, col(output_col))
        )
    if (
        isinstance(model, classification.NaiveBayesModel)
        and model.getModelType() == "gaussian"
    ):
        return (
            encoded_df.withColumn(output_col, _log_odds(model, encoded_df))
            if model.numClasses == 2
            else None
        )
    is_multinomial = (
        isinstance(model, classification.LogisticRegressionModel)
        and len(model.interceptVector) > 1
    )
    if type(model) not in LINK_FUNCTIONS or is_multinomial:
        return None
    weights = model.coefficients.toArray()
    margin = (
        _sum_terms(
            encoded_df,
            map(Column.__mul__, _numeric_columns(encoded_df), weights.tolist()),
            weights,
        )
        + model.intercept
    )
    return encoded_df.withColumn(output_col, LINK_FUNCTIONS[type(model)](margin))


def argmax_class(votes_col: str) -> Column:
    """Return the class with the most votes, breaking ties by the lowest class index."""
    return expr(f"int(array_position({votes_col}, array_max({votes_col}))) - 1")


def _sigmoid(log_odds: Column) -> Column:
    return 1 - 1 / (1 + exp(log_odds))


def _output_from_votes(ensemble: Voters, votes: Column) -> Column:
    if ensemble.kind is classification.GBTClassificationModel:
        return _sigmoid(2 * votes[0])
    if issubclass(ensemble.kind, classification.ClassificationModel):
        return votes[1] / reduce(add, [votes[label] for label in range(ensemble.width)])
    return (
        votes[0] / len(ensemble.trees)
        if ensemble.kind is regression.RandomForestRegressionModel
        else votes[0]
    )


def _log_odds(model: classification.NaiveBayesModel, encoded_df: DataFrame) -> Column:
    means = model.theta.toArray()
    variances = model.sigma.toArray()
    log_priors = model.pi.toArray()

    def log_odds_term(value, mean, variance):
        diff_neg = value - mean[0]
        diff_pos = value - mean[1]
        return (
            diff_neg * diff_neg * (1 / variance[0])
            - diff_pos * diff_pos * (1 / variance[1])
        ) * 0.5

    numeric_cols = _numeric_columns(encoded_df)
    terms_at_zero = log_odds_term(0.0, means, variances)
    intercept = (
        log_priors[1]
        - log_priors[0]
        + np.log(variances[0] / variances[1]).sum() / 2
        + terms_at_zero[len(numeric_cols) :].sum()
    )
    terms = map(log_odds_term, numeric_cols, means.T.tolist(), variances.T.tolist())
    return _sum_terms(
        encoded_df, terms, log_odds_term(1.0, means, variances) - terms_at_zero
    ) + float(intercept)


def _numeric_columns(encoded_df: DataFrame) -> list[Column]:
    return input_columns(encoded_df)[
        : encoded_df.schema["features"].metadata[LAYOUT][0]
    ]


def _sum_terms(
    encoded_df: DataFrame, terms: Iterable[Column], slot_weights: np.ndarray
) -> Column:
    """Sum the numeric feature terms and the `slot_weights` entry of every active indicator."""
    (num_numeric, *sizes), terms = encoded_df.schema["features"].metadata[LAYOUT], list(
        terms
    )
    for code, weights in zip(
        input_columns(encoded_df)[num_numeric:],
        np.split(slot_weights[num_numeric:], np.cumsum(sizes)),
    ):
        sql_literals = "".join(f", double('{weight}')" for weight in weights.tolist())
        terms.append(expr(f"array(0D{sql_literals})")[code])
    return reduce(add, terms)
