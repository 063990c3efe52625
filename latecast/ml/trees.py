"""Fitting Spark ML's trees, forests and boosted trees on large tables.

Spark's learners keep four bytes per row for every slot, and up to sixteen for every tree of a forest:
kilobytes for each order. Large tables are therefore binned, and the trees grown from all their rows under
the estimator's own settings. The result is an ordinary Spark ML model either way.
"""

import json
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from latecast.ml.binned_rows import LAYOUT, BinnedRows, SharedBlocks, Splits
from latecast.ml.forest_votes import Voters
from latecast.ml.growing import Rules, Tree, grow_trees, impurity
from latecast.session import TREE_ROWS, ship_to_executors, create_small_dataframe
from latecast.sources.files import OwnFolder
from latecast.sources.scratch import get_scratch_root

ship_to_executors(__name__)

MODEL_CLASSES = {
    classification.DecisionTreeClassifier: classification.DecisionTreeClassificationModel,
    classification.RandomForestClassifier: classification.RandomForestClassificationModel,
    classification.GBTClassifier: classification.GBTClassificationModel,
    regression.DecisionTreeRegressor: regression.DecisionTreeRegressionModel,
    regression.RandomForestRegressor: regression.RandomForestRegressionModel,
    regression.GBTRegressor: regression.GBTRegressionModel,
}
FEATURE_SUBSET_STRATEGIES = {
    "all": float,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda slots: slots / 3,
}
# With any other value of these settings, Spark's own learner is used on tables of all sizes.
SUPPORTED_PARAMS = {
    "featuresCol": ["features"],
    "labelCol": ["label"],
    "featureSubsetStrategy": list(FEATURE_SUBSET_STRATEGIES),
    "lossType": ["logistic", "squared"],
    "maxDepth": range(1, 31),
    "subsamplingRate": [1.0],
    "validationIndicatorCol": [],
}


class Grown(NamedTuple):
    """The trees of an estimator, before they are made into a Spark model."""

    estimator: Estimator
    splits: Splits
    rules: Rules
    trees: list[Tree]
    votes: list[float]

    def voters(self, rows: DataFrame) -> Voters:
        nodes = pa.concat_arrays(
            [_to_spark_ml_nodes(tree, self.splits, self.rules) for tree in self.trees]
        )
        return Voters.of_nodes(
            MODEL_CLASSES[type(self.estimator)], nodes, self.votes, rows
        )


def fit_model(
    estimator: Estimator, rows: DataFrame, shared: SharedBlocks | None = None
) -> Model:
    """`estimator.fit(rows)` for any estimator, by way of binned rows for tree models on a large table."""
    if grown := grow_nested([estimator], rows, shared):
        return (
            grown[0]
            .voters(rows)
            .stand_for(to_spark_model(rows.sparkSession, *grown[0]))
        )
    return estimator.fit(rows)


def get_nested_params(estimator: Estimator) -> tuple[str, ...]:
    """The settings whose values can all be grown in the same passes over binned rows.

    A lower size gives just a part of the same trees, and the trees of different step sizes grow side by side.
    """
    if type(estimator) not in MODEL_CLASSES:
        return ()
    names = (
        ["maxIter", "stepSize"]
        if estimator.hasParam("lossType")
        else ["numTrees", "maxDepth"]
    )
    return tuple(filter(estimator.hasParam, names))


def grow_nested(
    estimators: Sequence[Estimator], rows: DataFrame, shared: SharedBlocks | None = None
) -> list[Grown] | None:
    """Grow the largest of estimators that differ only in their `nested_settings`, and cut the others from it.

    None if they are to be left to Spark's own learners.
    """
    if not all(map(_is_supported, estimators)) or not is_large(rows):
        return None
    each = list(map(_settings, estimators))
    largest = each[0] | {
        name: max(settings[name] for settings in each)
        for name in get_nested_params(estimators[0])
    }
    if (rules := _build_tree_params(largest, rows)) is None:
        return None
    count = largest.get("numTrees", 1)
    with BinnedRows(
        rows, largest["maxBins"], count, rules.class_weights, shared
    ) as binned:
        if "lossType" in largest:
            by_step = _fit_boosted_trees(
                binned,
                rules,
                largest,
                sorted({settings["stepSize"] for settings in each}),
            )
        else:
            by_step = {None: (grow_trees(binned, rules, count), [1.0] * count)}

    def part(estimator: Estimator, settings: dict) -> Grown:
        trees, votes = by_step[settings.get("stepSize")]
        kept = trees[: settings.get("numTrees") or settings.get("maxIter") or 1]
        kept = [tree.cut(settings["maxDepth"]) for tree in kept]
        return Grown(estimator, binned.splits, rules, kept, votes[: len(kept)])

    return list(map(part, estimators, each))


def is_large(rows: DataFrame) -> bool:
    """Whether these are encoded orders, and too many for Spark's tree learners."""
    return LAYOUT in rows.schema["features"].metadata and rows.count() > TREE_ROWS.of(
        rows.sparkSession
    )


def to_spark_model(
    spark: SparkSession,
    estimator: Estimator,
    splits: Splits,
    rules: Rules,
    trees: list[Tree],
    votes: list[float],
) -> Model:
    """The estimator's kind of model with these trees. Spark ML takes ready-made trees only as a saved model."""
    kind = MODEL_CLASSES[type(estimator)]
    settings = _settings(estimator)

    def description(model: type, values: dict) -> str:
        name = f"{model.__module__.replace('pyspark', 'org.apache.spark')}.{model.__name__}"
        about = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        sizes = {
            "numFeatures": len(splits.per_slot),
            "numClasses": len(rules.class_weights),
            "numTrees": len(trees),
        }
        return json.dumps({**about, **sizes, "paramMap": values, "defaultParamMap": {}})

    folder = OwnFolder(get_scratch_root(spark), "latecast-trees")
    nodes = [_to_spark_ml_nodes(tree, splits, rules) for tree in trees]
    if "featureSubsetStrategy" in settings:
        member = (
            classification.DecisionTreeClassifier
            if rules.class_weights
            else regression.DecisionTreeRegressor
        )
        about = description(
            MODEL_CLASSES[member],
            {name: settings[name] for name in ("maxDepth", "maxBins", "impurity")},
        )
        members = [(number, about, vote) for number, vote in enumerate(votes)]
        members = create_small_dataframe(
            spark, members, "treeID int, metadata string, weights double"
        )
        members.coalesce(1).write.parquet((folder / "treesMetadata").path)
        numbers = np.repeat(
            np.arange(len(trees), dtype=np.int32), list(map(len, nodes))
        )
        data = pa.table({"treeID": numbers, "nodeData": pa.concat_arrays(nodes)})
    else:
        data = pa.Table.from_struct_array(nodes[0])
    (folder / "data/nodes.parquet").write_parquet(data)
    (folder / "metadata/part-00000").write_text(description(kind, settings))
    model = kind.load(folder.path)
    folder.discard()
    return model


def _settings(estimator: Estimator) -> dict:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def _is_supported(estimator: Estimator) -> bool:
    if type(estimator) not in MODEL_CLASSES:
        return False
    return all(
        value in SUPPORTED_PARAMS[name]
        for name, value in _settings(estimator).items()
        if name in SUPPORTED_PARAMS
    )


def _build_tree_params(settings: dict, rows: DataFrame) -> Rules | None:
    """None if the rows have weights that are not simply those of their classes."""
    class_weights = ()
    weight = col(settings["weightCol"]) if settings.get("weightCol") else lit(1.0)
    if settings["impurity"] != "variance":
        found = (
            rows.groupBy("label")
            .agg(F.min(weight), F.max(weight), F.sum(weight).alias("total"))
            .collect()
        )
        if any(low != high for _, low, high, _ in found):
            return None
        weights = {int(label): low for label, low, *_ in found}
        total = sum(row.total for row in found)
        classes = (
            rows.schema["label"]
            .metadata.get("ml_attr", {})
            .get("num_vals", max(weights) + 1)
        )
        class_weights = tuple(weights.get(label, 1.0) for label in range(classes))
    elif settings.get("weightCol"):
        return None
    else:
        total = rows.count()
    tried = FEATURE_SUBSET_STRATEGIES[settings.get("featureSubsetStrategy", "all")](
        sum(rows.schema["features"].metadata[LAYOUT])
    )
    return Rules(
        depth=settings["maxDepth"],
        class_weights=class_weights,
        impurity=settings["impurity"].lower(),
        slots_per_node=math.ceil(tried),
        bootstrap=settings.get("bootstrap", False),
        min_rows=settings["minInstancesPerNode"],
        min_weight=settings["minWeightFractionPerNode"] * total,
        min_gain=settings["minInfoGain"],
        seed=settings["seed"] % 2**32,
    )


def _fit_boosted_trees(
    rows: BinnedRows, rules: Rules, settings: dict, steps: list[float]
) -> dict[float, tuple[list, list]]:
    """The trees and votes for each step size.

    The first tree learns the label, a class as -1 or 1, and each further one the loss's negative gradient.
    """
    votes = [[1.0] * len(steps)] + [steps] * (settings["maxIter"] - 1)
    if logistic := settings["lossType"] == "logistic":
        rows.update(lambda block: {"label": (2 * block["label"] - 1).astype(np.int8)})
    rounds = [grow_trees(rows, rules) * len(steps)]
    for number in range(1, len(votes)):
        rows.update(
            partial(_after_round, rows.splits, rounds[-1], votes[number - 1], logistic)
        )
        rounds.append(
            grow_trees(
                rows,
                rules._replace(seed=rules.seed + number, own_targets=True),
                len(steps),
            )
        )
    return {
        step: (list(trees), list(own))
        for step, trees, own in zip(steps, zip(*rounds), zip(*votes))
    }


def _after_round(
    splits: Splits, trees: list[Tree], votes: list[float], logistic: bool, block: dict
) -> dict:
    added = np.array(
        [
            vote * tree.estimates(splits, block["codes"])
            for tree, vote in zip(trees, votes)
        ]
    )
    label = block["label"]
    margin = block.get("margin", 0) + added
    target = (
        4 * label / (1 + np.exp(2 * label * margin))
        if logistic
        else 2 * (label - margin)
    )
    return {"margin": margin, "target": target}


def _to_spark_ml_nodes(tree: Tree, splits: Splits, rules: Rules) -> pa.StructArray:
    """A tree's nodes as Spark ML saves them. As there, two sibling leaves with the same answer become one."""
    if rules.class_weights:
        stats = tree.sums * rules.class_weights
        counts = tree.sums.sum(axis=1)
        answers = stats.argmax(axis=1)
        spread = impurity(stats, rules.impurity)
    else:
        # Neither splits, estimates nor importances need a node's variance, so squares were never summed.
        spread = np.full(len(tree.sums), np.nan)
        counts = tree.sums[:, 0]
        answers = tree.sums[:, -1] / tree.sums[:, -2]
        stats = np.c_[tree.sums[:, -2:], spread]
    left = tree.left.tolist()
    answers = answers.tolist()
    kept = np.ones(len(counts), bool)
    for node in np.flatnonzero(tree.split >= 0)[::-1].tolist():
        child = left[node]
        if (
            left[child] == left[child + 1] == -1
            and answers[child] == answers[child + 1]
        ):
            left[node], answers[node], kept[child : child + 2] = (
                -1,
                answers[child],
                False,
            )
    left = np.array(left)[kept]
    inner = left >= 0
    ids = kept.cumsum(dtype=np.int32) - 1
    chosen = tree.split[kept]
    thresholds = pa.ListArray.from_arrays(
        np.r_[0, inner.cumsum()], splits.threshold[chosen[inner]]
    )
    split = {
        "featureIndex": np.where(inner, np.r_[splits.slot, -1][chosen], -1).astype(
            np.int32
        ),
        "leftCategoriesOrThreshold": thresholds,
        "numCategories": np.full(len(left), -1, np.int32),
    }
    fields = {
        "id": ids[kept],
        "prediction": np.array(answers, float)[kept],
        "impurity": spread[kept],
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(len(left) + 1) * stats.shape[1], stats[kept].ravel()
        ),
        "rawCount": counts[kept].round().astype(np.int64),
        "gain": np.where(inner, tree.gain[kept], -1),
        "leftChild": np.where(inner, ids[left], -1),
        "rightChild": np.where(inner, ids[left] + 1, -1),
        "split": pa.record_batch(split).to_struct_array(),
    }
    return pa.record_batch(fields).to_struct_array()
