"""Vectorized batch scoring for tree models.

Spark ML evaluates all trees for one row at a time, so nearly every node access is a CPU cache miss. Evaluating
one tree at a time over a task's rows produces the same votes much faster.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from latecast.ml.binned_rows import LAYOUT, Splits, to_bin_codes, input_columns
from latecast.ml.routes import TreeRouter, make_split_mask_fn
from latecast.session import ship_to_executors
from latecast.sources.files import OwnFolder
from latecast.sources.scratch import get_scratch_root

ship_to_executors(__name__)

# Approximate number of input values a task buffers before traversing the trees.
VALUES_PER_BATCH = 4_000_000

_voters_of_model = WeakKeyDictionary()
_folder_of_model = WeakKeyDictionary()


class Voters(NamedTuple):
    """The trees of a Spark model of type `kind`, with per-node votes: class probabilities or a scalar prediction."""

    kind: type
    thresholds: list[np.ndarray]
    trees: list[tuple[TreeRouter, np.ndarray]]

    @classmethod
    def of_model(cls, model: Model, df: DataFrame) -> "Voters":
        """Extract and cache the model's trees. `df` must use the same encoding as the training data."""
        if model not in _voters_of_model:
            nodes = _export_nodes(df.sparkSession, model)
            weights = getattr(model, "treeWeights", [1.0])
            _voters_of_model[model] = cls.of_nodes(type(model), nodes, weights, df)
        return _voters_of_model[model]

    @classmethod
    def of_nodes(
        cls,
        model_class: type,
        nodes: pa.StructArray,
        weights: Sequence[float],
        df: DataFrame,
    ) -> "Voters":
        """Build from nodes in Spark ML's saved format, sorted by tree id and node id."""
        (num_numeric, *category_sizes), split = df.schema["features"].metadata[
            LAYOUT
        ], nodes.field("split")
        slots = split.field("featureIndex").to_numpy()
        split_values = split.field("leftCategoriesOrThreshold")
        node_thresholds = np.r_[split_values.values.to_numpy(), 0][
            split_values.offsets.to_numpy()[:-1]
        ]
        children = np.column_stack(
            [nodes.field(side).to_numpy() for side in ("leftChild", "rightChild")]
        )
        # Spark treats a one-hot slot as categorical and may send either value to the left child.
        ones_go_left = (split.field("numCategories").to_numpy() == 2) & (
            node_thresholds == 1
        )
        children[ones_go_left] = children[ones_go_left, ::-1]

        thresholds = [
            np.unique(node_thresholds[slots == slot]) for slot in range(num_numeric)
        ]
        splits = Splits(thresholds, category_sizes)
        inputs = splits.input_of_slot.astype(np.uint16)[slots]
        codes = splits.code_of_slot.astype(np.int32)[slots]
        for slot, slot_thresholds in enumerate(thresholds):
            codes[slots == slot] += slot_thresholds.searchsorted(
                node_thresholds[slots == slot]
            )
        if model_class in (
            DecisionTreeClassificationModel,
            RandomForestClassificationModel,
        ):
            votes = (
                nodes.field("impurityStats")
                .flatten()
                .to_numpy()
                .reshape(len(nodes), -1)
            )
            votes = votes / votes.sum(axis=1, keepdims=True)
        else:
            votes = nodes.field("prediction").to_numpy()[:, None]
        tree_offsets = np.flatnonzero(nodes.field("id").to_numpy() == 0)[1:]
        trees = zip(
            weights,
            *[
                np.split(column, tree_offsets)
                for column in (votes, inputs, codes, children)
            ],
            strict=True,
        )
        return cls(
            model_class,
            thresholds,
            [
                (TreeRouter(*node_arrays, num_numeric), weight * node_votes)
                for weight, node_votes, *node_arrays in trees
            ],
        )

    def stand_for(self, model: Model) -> Model:
        """Cache these trees for `model` so that it does not have to be saved to extract them."""
        _voters_of_model[model] = self
        return model

    @property
    def width(self) -> int:
        return self.trees[0][1].shape[1]

    def votes(self, df: DataFrame) -> Column:
        """Return the summed tree votes as an array column, equal to `rawPrediction` for a random forest classifier."""
        thresholds, trees, (_, *category_sizes) = (
            self.thresholds,
            self.trees,
            df.schema["features"].metadata[LAYOUT],
        )

        @arrow_udf("array<double>")
        def votes(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            binned_batches = (
                to_bin_codes(thresholds, category_sizes, columns) for columns in batches
            )
            for first_batch in binned_batches:
                codes = _next_code_batch(chain([first_batch], binned_batches))
                totals = np.zeros((codes.shape[1], trees[0][1].shape[1]))
                split_mask_fn = make_split_mask_fn(codes, len(thresholds))
                for router, node_votes in trees:
                    totals += node_votes.take(
                        router.leaves(codes, split_mask_fn), axis=0
                    )
                yield pa.ListArray.from_arrays(
                    np.arange(0, totals.size + 1, totals.shape[1]), totals.ravel()
                )

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each expression that references it.
        return votes.asNondeterministic()(*input_columns(df))


def load_model(model_class: type, path: str) -> Model:
    """Load a model and record its path so that its trees can later be read from there for scoring."""
    model = model_class.load(path)
    _folder_of_model[model] = path
    return model


def _export_nodes(spark: SparkSession, model: Model) -> pa.StructArray:
    if model in _folder_of_model:
        return _read_nodes(spark, _folder_of_model[model])
    temp_dir = OwnFolder(get_scratch_root(spark), "latecast-trees")
    model.save((temp_dir / "model").path)
    nodes = _read_nodes(spark, (temp_dir / "model").path)
    temp_dir.discard()
    return nodes


def _read_nodes(spark: SparkSession, path: str) -> pa.StructArray:
    df = spark.read.parquet(f"{path}/data")
    df = (
        df.select("treeID", "nodeData.*")
        if "treeID" in df.columns
        else df.withColumn("treeID", lit(0))
    )
    nodes = df.drop("impurity", "rawCount", "gain").toArrow()
    return (
        nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        .to_struct_array()
        .combine_chunks()
    )


def _next_code_batch(binned_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate the next batches of bin codes, up to roughly VALUES_PER_BATCH values, into an (inputs, rows) array."""
    buffer, num_values = [], 0
    for codes in binned_batches:
        buffer.append(codes)
        if (num_values := num_values + codes.size) >= VALUES_PER_BATCH:
            break
    return np.hstack(buffer)
