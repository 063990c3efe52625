"""Model families to compare, with their default hyperparameters."""

from pyspark.ml import Estimator, classification, regression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latecast.domain import SEED
from latecast.functions.delivery import map_lookup

# Caching each row's node id avoids traversing every tree again at each level.
FOREST_PARAMS = {
    "featureSubsetStrategy": "log2",
    "minInstancesPerNode": 4,
    "cacheNodeIds": True,
    "checkpointInterval": 50,
    "seed": SEED,
}
BOOSTING_PARAMS = {
    "maxDepth": 5,
    "stepSize": 0.1,
    "maxIter": 50,
    "minInstancesPerNode": 10,
    "checkpointInterval": 30,
    "seed": SEED,
}
TREE_PARAMS = {"maxDepth": 8, "minInstancesPerNode": 20, "seed": SEED}
# Too small to affect the estimates, but keeps collinear features from making the fit singular.
NEGLIGIBLE_PENALTY = 1e-8
# Class weights are rounded to multiples of this so that their sums are exact in any order.
WEIGHT_STEP = 2.0**-12


def forest(**params) -> classification.RandomForestClassifier:
    return classification.RandomForestClassifier(**{**FOREST_PARAMS, **params})


def logistic(**params) -> classification.LogisticRegression:
    return classification.LogisticRegression(
        **{"maxIter": 1000, "regParam": 1e-4, **params}
    )


def boosted_trees(**params) -> classification.GBTClassifier:
    return classification.GBTClassifier(**{**BOOSTING_PARAMS, **params})


def least_squares(**params) -> regression.LinearRegression:
    return regression.LinearRegression(
        **{"regParam": NEGLIGIBLE_PENALTY, "standardization": False, **params}
    )


def build_classifiers() -> dict[str, Estimator]:
    return {
        "logistic": logistic(regParam=1e-3, elasticNetParam=0.5, maxIter=100),
        "decision_tree": classification.DecisionTreeClassifier(**TREE_PARAMS),
        "random_forest": forest(numTrees=50, maxDepth=10, featureSubsetStrategy="sqrt"),
        "boosted_trees": boosted_trees(maxIter=20, maxDepth=4, stepSize=0.2),
        "linear_svm": classification.LinearSVC(regParam=1e-3, maxIter=50),
        "naive_bayes": classification.NaiveBayes(modelType="gaussian"),
    }


def build_regressors() -> dict[str, Estimator]:
    return {
        "linear": least_squares(),
        "ridge": least_squares(regParam=0.01),
        "lasso": least_squares(regParam=0.01, elasticNetParam=1.0),
        "decision_tree": regression.DecisionTreeRegressor(**TREE_PARAMS),
        "random_forest": regression.RandomForestRegressor(
            **{**FOREST_PARAMS, "featureSubsetStrategy": "onethird"},
            numTrees=30,
            maxDepth=8
        ),
        "boosted_trees": regression.GBTRegressor(
            **{**BOOSTING_PARAMS, "maxIter": 20, "maxDepth": 4, "stepSize": 0.2}
        ),
    }


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column that gives every `label` class the same total weight."""
    class_counts = dict(df.groupBy("label").count().collect())
    mean_count = sum(class_counts.values()) / len(class_counts)
    weights = {
        label: round(mean_count / count / WEIGHT_STEP) * WEIGHT_STEP
        for label, count in class_counts.items()
    }
    return df.withColumn("weight", map_lookup(col("label"), weights))


def with_class_metadata(df: DataFrame, num_classes: int) -> DataFrame:
    """Set the class count in the `label` metadata so that models include classes missing from the data."""
    return df.withColumn("label", col("label").cast("double")).withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
