"""AdaBoost with decision stumps (Freund and Schapire, 1997), which Spark ML does not provide.

Each feature is encoded once as a slot: a quantile bin if numeric, an indicator if categorical. The
votes of any number of stumps then sum to one value per slot, so a sample weight takes only a few
lookups. No weights are stored and the query plan never grows; each stump costs one aggregation.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from latecast.domain import CATEGORICAL_COLUMNS
from latecast.errors import UnusableInput
from latecast.ml.encoder import NUMERIC_INPUTS, OrderEncoder
from latecast.operators.quantiles import exact_quantiles
from latecast.session import ensure_scan_parallelism, ship_to_executors
from latecast.sources.scratch import materialize

ship_to_executors(__name__)

NUM_BINS = 64
BIN_COLUMNS = [f"_bin_{name}" for name in NUMERIC_INPUTS]
# Lower bound on the error, since an error of 0 would give the stump an infinite weight.
MIN_ERROR = 1e-12
# Number of encoded orders packed into one row, chosen to keep read batches small.
ORDERS_PER_PACKED_ROW = 128


@dataclass(frozen=True)
class Slots:
    """Maps feature values to slot indices.

    Numeric feature `i` starts at slot `i * NUM_BINS`. Indicator slots follow, with the first for unknown values.
    """

    encoder: OrderEncoder
    bins: Bucketizer

    FIRST_INDICATOR = len(NUMERIC_INPUTS) * NUM_BINS

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Slots":
        """Fit the encoder and compute bin edges as exact quantiles of the full training set."""
        encoder = OrderEncoder.fit(train_df)
        values_df = encoder.inputs(train_df).unpivot(
            [], NUMERIC_INPUTS, "input", "value"
        )
        fractions = {f"edge{i}": Fraction(i, NUM_BINS) for i in range(1, NUM_BINS)}
        inner_edges = {
            name: quantiles
            for name, *quantiles in exact_quantiles(
                values_df, ["input"], "value", fractions
            ).collect()
        }
        edges = [
            [-math.inf, *sorted(set(inner_edges[name])), math.inf]
            for name in NUMERIC_INPUTS
        ]
        return cls(
            encoder,
            Bucketizer(
                splitsArray=edges,
                inputCols=list(NUMERIC_INPUTS),
                outputCols=BIN_COLUMNS,
            ),
        )

    @property
    def count(self) -> int:
        return self.FIRST_INDICATOR + 1 + sum(self.encoder.indicators.sizes.values())

    def attach(self, orders_df: DataFrame) -> DataFrame:
        numeric_exprs = [
            f"int({column}) + {i * NUM_BINS}" for i, column in enumerate(BIN_COLUMNS)
        ]
        categorical_exprs = [
            f"ifnull(_{name}.index + 1, 0) + {self.FIRST_INDICATOR}"
            for name in CATEGORICAL_COLUMNS
        ]
        encoded_df = self.bins.transform(
            self.encoder.indicators.attach(self.encoder.inputs(orders_df))
        )
        return encoded_df.withColumn(
            "slots", expr(f"array({', '.join(numeric_exprs + categorical_exprs)})")
        )

    def candidate_splits(self) -> list[slice]:
        """Return the slots on one side of each candidate stump: the bins below a threshold, or a single indicator."""
        threshold_splits = [
            slice(start, start + width)
            for start in range(0, self.FIRST_INDICATOR, NUM_BINS)
            for width in range(1, NUM_BINS)
        ]
        return threshold_splits + [
            slice(slot, slot + 1)
            for slot in range(self.FIRST_INDICATOR + 1, self.count)
        ]


@dataclass
class BoostedStumps:
    """An AdaBoost ensemble of decision stumps.

    A row's margin (the vote weight for label 1 minus that for label 0) is `base` plus the `votes` of its slots.
    """

    slots: Slots
    votes: np.ndarray
    base: float = 0.0
    total_vote: float = 0.0

    @classmethod
    def fit(cls, train_df: DataFrame, max_stumps: int = 50) -> "BoostedStumps":
        """Fit on rows with a 0/1 `label`, stopping early if a stump is perfect or no better than chance."""
        if train_df.isEmpty():
            raise UnusableInput("there are no rows to fit a model on")
        slots = Slots.fit(train_df)
        model = cls(slots, np.zeros(slots.count))
        splits = slots.candidate_splits()
        encoded_df = slots.attach(ensure_scan_parallelism(train_df)).selectExpr(
            "2 * label - 1 AS sign", "slots"
        )
        encoded_df = materialize(
            encoded_df.mapInArrow(
                partial(_pack, slots.count), "signs binary, slots binary"
            )
        )
        for _ in range(max_stumps):
            split, polarity, error = model._best_stump(encoded_df, splits)
            if error >= 0.5:
                break
            model._add(split, polarity, math.log((1 - error) / max(error, MIN_ERROR)))
            if error < MIN_ERROR:
                break
        return model

    def with_vote_share(self, orders_df: DataFrame) -> DataFrame:
        """Add `vote_share`, the fraction of the total vote weight that goes to label 1."""
        share = lit(0.5) + zeroifnull(try_divide("margin", lit(2 * self.total_vote)))
        return self._with_margin(self.slots.attach(orders_df)).withColumn(
            "vote_share", least(greatest(share, lit(0.0)), lit(1.0))
        )

    def _with_margin(self, encoded_df: DataFrame) -> DataFrame:
        # Pass the votes as one JSON literal to avoid a JVM call per element.
        votes = from_json(lit(json.dumps(self.votes.tolist())), "array<double>")
        return encoded_df.withColumn(
            "margin",
            aggregate("slots", lit(self.base), lambda acc, slot: acc + votes[slot]),
        )

    def _best_stump(
        self, packed_df: DataFrame, splits: list[slice]
    ) -> tuple[slice, int, float]:
        """Return the split with the lowest weighted error, its polarity (1 or -1 for those slots), and the error.

        Multiplying a sample weight by (1 - e) / e for each stump that misclassified the row gives
        exp(-sign * margin / 2), up to a constant factor.
        """
        sum_weights = partial(_weights_by_slot, self.votes, self.base)
        by_slot = packed_df.mapInArrow(
            sum_weights, "slot long, weight double, leaning double"
        ).groupBy("slot")
        weights, signed_weights = np.zeros((2, len(self.votes)))
        for slot, weight, signed_weight in by_slot.sum("weight", "leaning").collect():
            weights[slot], signed_weights[slot] = weight, signed_weight
        correlations = (
            np.array(
                [
                    2 * signed_weights[split].sum() - signed_weights[:NUM_BINS].sum()
                    for split in splits
                ]
            )
            / weights[:NUM_BINS].sum()
        )
        best_idx = int(np.abs(correlations).round(12).argmax())
        return (
            splits[best_idx],
            1 if correlations[best_idx] > 0 else -1,
            round((1 - abs(correlations[best_idx])) / 2, 14),
        )

    def _add(self, split: slice, polarity: int, stump_weight: float) -> None:
        self.votes[split] += 2 * polarity * stump_weight
        self.base -= polarity * stump_weight
        self.total_vote += stump_weight


def _pack(
    slot_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signs = batch["sign"].to_numpy().astype(np.int8)
        slots = (
            batch["slots"]
            .flatten()
            .to_numpy()
            .astype(np.min_scalar_type(slot_count))
            .reshape(len(signs), -1)
        )
        chunks = [
            slice(start, start + ORDERS_PER_PACKED_ROW)
            for start in range(0, len(signs), ORDERS_PER_PACKED_ROW)
        ]
        yield pa.record_batch(
            [[array[chunk].tobytes() for chunk in chunks] for array in (signs, slots)],
            ["signs", "slots"],
        )


def _weights_by_slot(
    votes: np.ndarray, base: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's sample weights per slot: the total (`weight`) and label 1 minus label 0 (`leaning`)."""
    histogram = np.zeros(2 * len(votes))
    for batch in batches:
        signs = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.int8)
        slots = np.frombuffer(
            b"".join(batch["slots"].to_pylist()), np.min_scalar_type(len(votes))
        )
        slots_by_feature = slots.reshape(len(signs), -1).T.copy()
        weights = np.exp(-signs * sum(map(votes.take, slots_by_feature), base) / 2)
        class_offsets = (signs > 0) * len(votes)
        for feature_slots in slots_by_feature:
            histogram += np.bincount(
                class_offsets + feature_slots, weights, len(histogram)
            )
    negative, positive = histogram.reshape(2, -1)
    yield pa.record_batch(
        {
            "slot": np.arange(len(votes)),
            "weight": positive + negative,
            "leaning": positive - negative,
        }
    )
