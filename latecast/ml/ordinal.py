"""Ordinal classification of severity (Frank and Hall, 2001), with one binary random forest per threshold."""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latecast.ml.examples import encoded_for_fitting
from latecast.ml.families import forest, with_class_metadata
from latecast.ml.fitted import Fitted, with_model_output
from latecast.ml.trees import fit_model
from latecast.session import map_concurrently

# Each forest's label expression (over a severity of 1 to 3) and class count. The last is the multiclass baseline.
TARGETS = {
    "p_above_short": ("label > 1", 2),
    "p_above_medium": ("label > 2", 2),
    "three_class": ("label - 1", 3),
}


def fit(examples: DataFrame) -> Fitted:
    """Fit both threshold forests and a three-class baseline forest on the training split."""
    with encoded_for_fitting(examples) as (encoder, train_df):

        def fit_target(name: str) -> Model:
            label_expr, num_classes = TARGETS[name]
            labeled_df = with_class_metadata(
                train_df.withColumn("label", expr(label_expr)), num_classes
            )
            return fit_model(
                forest(numTrees=50, maxDepth=8, featureSubsetStrategy="sqrt"),
                labeled_df,
            )

        return Fitted(
            encoder,
            dict(
                zip(
                    TARGETS,
                    map_concurrently(examples.sparkSession, fit_target, TARGETS),
                )
            ),
        )


def predict(fitted: Fitted, orders: DataFrame) -> DataFrame:
    """Add both threshold probabilities, `predict_severity` and the baseline's `three_class_severity`.

    `predict_severity` is the most probable severity, with ties going to the lowest.
    """
    df = fitted.encoder.transform(orders)
    for name in ("p_above_short", "p_above_medium"):
        df = with_model_output(fitted.models[name], df, name)
    class_probs = (
        "array(1 - p_above_short, p_above_short - p_above_medium, p_above_medium)"
    )
    prediction_columns = {
        "predict_severity": expr(
            f"int(array_position({class_probs}, array_max({class_probs})))"
        ),
        "three_class_severity": expr("int(prediction) + 1"),
    }
    return fitted.models["three_class"].transform(df).withColumns(prediction_columns)
