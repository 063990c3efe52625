"""Fit, score and evaluate models together with their encoder."""

import time
from collections import Counter
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    ClassificationModel,
    LinearSVCModel,
    LogisticRegression,
    NaiveBayesModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from latecast.domain import CATEGORICAL_COLUMNS
from latecast.functions.shapes import explode_variants
from latecast.ml.binned_rows import has_input_columns
from latecast.ml.bulk_scores import with_bulk_output
from latecast.ml.encoder import NUMERIC_INPUTS, OrderEncoder, is_large_dataset
from latecast.ml.examples import encoded_for_fitting
from latecast.ml.forest_votes import Voters
from latecast.ml.trees import MODEL_CLASSES, fit_model
from latecast.operators.metrics import binary_metrics, error_metrics
from latecast.session import (
    DENSE_SLOTS,
    map_concurrently,
    ensure_scan_parallelism,
    create_small_dataframe,
)
from latecast.sources.scratch import materialize

# An order is classified as delayed above this probability.
DELAY_THRESHOLD = 0.5


def with_model_output(
    model: Model | Voters, encoded_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a regressor's prediction, or a binary classifier's positive-class score, as `output_col`.

    The score is a probability, or a margin for models whose probabilities are unavailable or saturate.
    """
    use_bulk_scoring = isinstance(model, Voters) or has_input_columns(encoded_df)
    if (
        use_bulk_scoring
        and (scored_df := with_bulk_output(model, encoded_df, output_col)) is not None
    ):
        return scored_df
    scored_df = model.transform(_densify_for_ensembles(model, encoded_df))
    if not isinstance(model, ClassificationModel):
        output = col("prediction")
    elif _scores_by_margin(model):
        raw_prediction = vector_to_array("rawPrediction")
        output = raw_prediction[1] - raw_prediction[0]
    else:
        output = vector_to_array("probability")[1]
    return scored_df.withColumn(output_col, output).drop(
        "rawPrediction", "probability", "prediction"
    )


def prediction_from_output(model: Model | Voters, output_col: str) -> Column:
    """Convert a `with_model_output` column to a prediction: 0 or 1 for a classifier, unchanged for a regressor."""
    if not issubclass(
        model.kind if isinstance(model, Voters) else type(model), ClassificationModel
    ):
        return col(output_col)
    return (
        col(output_col) > (0.0 if _scores_by_margin(model) else DELAY_THRESHOLD)
    ).cast("int")


def _densify_for_ensembles(model: Model, encoded_df: DataFrame) -> DataFrame:
    """Densify low-dimensional feature vectors to avoid a sparse index lookup at every node of every tree."""
    if not hasattr(model, "treeWeights") or model.numFeatures > DENSE_SLOTS.of(
        encoded_df.sparkSession
    ):
        return encoded_df
    return encoded_df.withColumn(
        "features", array_to_vector(vector_to_array("features"))
    )


def _scores_by_margin(model: Model | Voters) -> bool:
    return isinstance(model, (LinearSVCModel, NaiveBayesModel))


@dataclass(frozen=True)
class Fitted:
    """Named models that share an encoder and are either all classifiers or all regressors."""

    encoder: OrderEncoder
    models: Mapping[str, Model]

    @property
    def classifies(self) -> bool:
        return all(
            isinstance(model, ClassificationModel) for model in self.models.values()
        )

    def only(self, name: str) -> "Fitted":
        return Fitted(self.encoder, {name: self.models[name]})

    def predictions(self, examples: DataFrame) -> DataFrame:
        """Materialize one row per example and `model`, with `dataset`, `actual`, `score` and `predicted`."""
        encoder = self.encoder
        df = ensure_scan_parallelism(examples)
        outputs = []
        df = (
            encoder.with_features(encoder.coded(df))
            if is_large_dataset(examples)
            else encoder.transform(df)
        )
        for name, model in self.models.items():
            df = with_model_output(model, df, f"_{name}")
            outputs.append(
                {
                    "model": name,
                    "score": col(f"_{name}"),
                    "predicted": prediction_from_output(model, f"_{name}"),
                }
            )
        scored_df = df.select(
            "delivery_id",
            "dataset",
            col("label").alias("actual"),
            explode_variants(outputs),
        )
        return materialize(scored_df, compact=True)

    def metrics(self, predictions: DataFrame) -> DataFrame:
        """Compute train and test metrics for each model."""
        return (binary_metrics if self.classifies else error_metrics)(
            predictions, ["model", "dataset"]
        )

    def importances(self, name: str) -> DataFrame:
        """Rank a tree model's features by impurity decrease, summing over each categorical feature's one-hot slots."""
        totals = Counter(dict.fromkeys((*CATEGORICAL_COLUMNS, *NUMERIC_INPUTS), 0.0))
        for feature, importance in zip(
            self.encoder.slot_inputs,
            self.models[name].featureImportances.toArray(),
            strict=True,
        ):
            totals[feature] += float(importance)
        ranked_features = sorted(
            totals, key=lambda feature: (-totals[feature], feature)
        )
        rows = [
            (feature, position, totals[feature])
            for position, feature in enumerate(ranked_features, 1)
        ]
        return create_small_dataframe(
            self.encoder.means.table.rows.sparkSession,
            rows,
            "feature string, position int, importance double",
        )


def fit_models(
    examples: DataFrame, estimators: Mapping[str, Estimator], scaled: bool = False
) -> tuple[Fitted, dict[str, float]]:
    """Fit the estimators concurrently on the training split and return the models and their fit times in seconds.

    Spark's iterative estimators each cache their own copy of the data, so on a large table they run sequentially.
    """
    is_stochastic = not all(
        isinstance(estimator, (LogisticRegression, LinearRegression))
        for estimator in estimators.values()
    )
    with encoded_for_fitting(examples, scaled=scaled, draws=is_stochastic) as (
        encoder,
        train_df,
    ):
        fit_lock = Lock() if has_input_columns(train_df) else nullcontext()

        def fit_timed(estimator: Estimator) -> tuple[Model, float]:
            with nullcontext() if type(estimator) in MODEL_CLASSES else fit_lock:
                start_time = time.monotonic()
                return fit_model(estimator, train_df), time.monotonic() - start_time

        models, fit_seconds = zip(
            *map_concurrently(examples.sparkSession, fit_timed, estimators.values())
        )
    return Fitted(encoder, dict(zip(estimators, models))), dict(
        zip(estimators, fit_seconds)
    )
