"""Training data cached as blocks of small integer codes, one per feature: a bin index or a category code.

Each row takes about 20 bytes, regardless of the cardinality of its categorical features.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, spark_partition_id

from latecast.session import BLOCK_ROWS, ship_to_executors
from latecast.sources.scratch import get_scratch_root

ship_to_executors(__name__)

# Metadata key on `features`: the number of numeric features, then the indicator count of each categorical feature.
LAYOUT = "layout"
# Metadata key listing the scalar columns that hold the same features, if the DataFrame also has them.
COLUMNS = "columns"
# Maximum number of values, at evenly spaced ranks, in a partition's quantile summary of a numeric feature.
SUMMARY_VALUES = 2048
SUMMARY_SCHEMA = "input long, value double, n double"
UPDATES_PER_CHECKPOINT = 30

# Concurrent fits build their blocks one at a time, so that only one has shuffle files on disk.
_block_build_lock = Lock()


class Splits:
    """All candidate splits, indexed in feature vector slot order."""

    def __init__(self, thresholds: Sequence[Sequence[float]], sizes: Sequence[int]):
        self.numbers = len(thresholds)
        self.per_input = [*map(len, thresholds), *sizes]
        self.per_slot = np.array([*map(len, thresholds), *[1] * sum(sizes)])
        self.slot = np.repeat(np.arange(len(self.per_slot)), self.per_slot)
        self.threshold = np.concatenate([*thresholds, np.full(sum(sizes), 0.5)])
        self.input = np.repeat(np.arange(len(self.per_input)), self.per_input)
        self.code = indices_within_runs(np.array(self.per_input)) + 1
        self.input_of_slot = np.repeat(
            np.arange(len(self.per_input)), [*[1] * self.numbers, *sizes]
        )
        self.code_of_slot = (
            indices_within_runs(np.array([*[1] * self.numbers, *sizes])) + 1
        )


class SharedBlocks:
    """Caches one DataFrame's blocks for reuse across fits.

    `side_by_side` is the number of concurrent fits, on this DataFrame or others.
    """

    def __init__(self, parallelism: int):
        self.side_by_side = parallelism
        self._made = {}
        self._turn = Lock()

    def of(self, rows: DataFrame, *binning_args) -> tuple[Splits, RDD]:
        with self._turn:
            if binning_args not in self._made:
                self._made[binning_args] = _bin_rows(rows, *binning_args)
            return self._made[binning_args]

    def __enter__(self) -> "SharedBlocks":
        return self

    def __exit__(self, *exc_info) -> None:
        for _, blocks in self._made.values():
            blocks.unpersist()


class BinnedRows:
    """Binned training data. Each block is a dict of its `number`, `codes` (features x rows) and per-row `label`.

    Blocks depend only on the partitioning and row order of `rows`. When there are fewer blocks than cores, each
    is stored as up to `max_lanes` replicas, identified by `lane`, so that its work can be parallelised.
    """

    def __init__(
        self,
        rows: DataFrame,
        bins: int,
        max_lanes: int = 1,
        class_weights: tuple[float, ...] = (),
        shared: SharedBlocks | None = None,
    ):
        self.spark = rows.sparkSession
        num_blocks = min(
            -(-rows.count() // BLOCK_ROWS.of(self.spark)),
            rows.select("label").rdd.getNumPartitions(),
        )
        num_tasks = num_blocks * (shared.side_by_side if shared else 1)
        self.lanes = max(
            1, min(max_lanes, self.spark.sparkContext.defaultParallelism // num_tasks)
        )
        self.splits, self.blocks = (shared.of if shared else _bin_rows)(
            rows, bins, num_blocks, self.lanes, class_weights
        )
        self._held: list[RDD] = [] if shared else [self.blocks]

    def update(self, update_fn: Callable[[dict], dict]) -> None:
        """Add or replace entries in every block, such as sample weights. Evaluated lazily by the next action."""
        if len(self._held) > 2:
            self._held[-3].unpersist()
        self.blocks = self.blocks.map(lambda block: block | update_fn(block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._held.append(self.blocks)
        if len(self._held) % UPDATES_PER_CHECKPOINT == 0:
            get_scratch_root(self.spark)
            self.blocks.checkpoint()

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *exc_info) -> None:
        for blocks in self._held[-3:]:
            blocks.unpersist()


def has_input_columns(rows: DataFrame) -> bool:
    """Return whether the features can be read from scalar columns without building the `features` vector."""
    names = rows.schema["features"].metadata.get(COLUMNS)
    return bool(names) and set(names) <= set(rows.columns)


def input_columns(rows: DataFrame) -> list[Column]:
    """Return the numeric columns, then the category codes: the 1-based index of the active indicator, or 0 if none."""
    metadata = rows.schema["features"].metadata
    num_numeric, *sizes = metadata[LAYOUT]
    if has_input_columns(rows):
        columns = list(map(col, metadata[COLUMNS]))
    else:
        slots = vector_to_array("features")
        starts = accumulate(sizes, initial=num_numeric + 1)
        columns = [slots[i] for i in range(num_numeric)]
        columns += [
            array_position(F.slice(slots, start, size), 1.0)
            for start, size in zip(starts, sizes)
        ]
    return [
        column.cast("double" if i < num_numeric else "int")
        for i, column in enumerate(columns)
    ]


def to_bin_codes(
    thresholds: Sequence, sizes: Sequence[int], columns: Sequence[pa.Array]
) -> np.ndarray:
    """Convert a batch of `input_columns` to a code matrix (features x rows)."""
    dtype = np.min_scalar_type(max([*map(len, thresholds), *sizes]))
    codes = np.empty((len(thresholds) + len(sizes), len(columns[0])), dtype)
    for i, column in enumerate(columns[: len(codes)]):
        values = column.to_numpy()
        codes[i] = (
            np.searchsorted(thresholds[i], values) if i < len(thresholds) else values
        )
    return codes


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _bin_rows(
    rows: DataFrame, bins: int, count: int, lanes: int, class_weights: tuple
) -> tuple[Splits, RDD]:
    """Return the candidate splits and the binned rows, cached as `count` blocks with `lanes` replicas each."""
    num_numeric, *sizes = rows.schema["features"].metadata[LAYOUT]
    feature_cols = [
        column.alias(f"input{i}") for i, column in enumerate(input_columns(rows))
    ]
    inputs_df = rows.select(
        *feature_cols, col("label").cast("double"), spark_partition_id().alias("part")
    )

    def select_thresholds(summary: pa.Table) -> pa.Table:
        return _compute_thresholds(bins, summary)

    summaries_df = inputs_df.mapInArrow(
        partial(_summarise, num_numeric, class_weights), SUMMARY_SCHEMA
    )
    thresholds_df = summaries_df.groupBy("input").applyInArrow(
        select_thresholds, "input long, at array<double>"
    )
    thresholds = [
        feature_thresholds for _, feature_thresholds in sorted(thresholds_df.collect())
    ]

    encode = partial(
        _encode,
        thresholds,
        sizes,
        np.min_scalar_type(len(class_weights)) if class_weights else float,
    )
    packed_rdd = inputs_df.mapInArrow(encode, "part long, packed binary").rdd
    keyed_rdd = packed_rdd.flatMap(
        lambda row: [
            (row.part % count * lanes + lane, tuple(row)) for lane in range(lanes)
        ]
    )
    if lanes > 1 or count < packed_rdd.getNumPartitions():
        keyed_rdd = keyed_rdd.partitionBy(count * lanes, int)
    blocks = keyed_rdd.mapPartitions(partial(_build_block, lanes)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    with _block_build_lock:
        blocks.count()
        blocks.cleanShuffleDependencies(blocking=True)
    return Splits(thresholds, sizes), blocks


def _summarise(
    numbers: int, class_weights: tuple, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    by_class = defaultdict(list)
    for batch in batches:
        matrix = np.array([column.to_numpy() for column in batch.columns[:numbers]])
        classes = batch["label"].to_numpy() * bool(class_weights)
        for label in np.unique(classes):
            by_class[int(label)].append(matrix[:, classes == label])
    for label, matrices in by_class.items():
        for feature_idx, chunks in enumerate(zip(*matrices)):
            values, counts = np.unique(np.concatenate(chunks), return_counts=True)
            if len(values) > SUMMARY_VALUES:
                ranks = counts.cumsum()
                sample_idx = np.unique(
                    ranks.searchsorted(np.linspace(1, ranks[-1], SUMMARY_VALUES))
                )
                values = values[sample_idx]
                counts = np.diff(ranks[sample_idx], prepend=0)
            weights = counts * (class_weights or [1.0])[label]
            yield pa.record_batch(
                {
                    "input": np.full(len(values), feature_idx),
                    "value": values,
                    "n": weights,
                }
            )


def _compute_thresholds(bins: int, summary: pa.Table) -> pa.Table:
    """Compute a numeric feature's split thresholds as midpoints between its distinct values.

    If there are more than `bins` distinct values, keep only the midpoints nearest to the quantiles.
    """
    values, inverse = np.unique(summary["value"].to_numpy(), return_inverse=True)
    ranks = np.bincount(inverse, summary["n"].to_numpy()).cumsum()
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > bins:
        thresholds, target_rank = [], ranks[-1] / bins
        for midpoint, lower_rank, upper_rank in zip(midpoints, ranks, ranks[1:]):
            if abs(lower_rank - target_rank) < abs(upper_rank - target_rank):
                thresholds.append(midpoint)
                target_rank += ranks[-1] / bins
        midpoints = np.array(thresholds)
    return pa.table(
        {
            "input": summary["input"][:1],
            "at": pa.array([midpoints], pa.list_(pa.float64())),
        }
    )


def _encode(
    thresholds: list,
    sizes: list[int],
    label_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin a partition and pickle its codes and labels into a single binary value."""
    codes, labels = [], []
    for batch in batches:
        codes.append(to_bin_codes(thresholds, sizes, batch.columns))
        labels.append(batch["label"].to_numpy().astype(label_type))
    if codes:
        packed = pickle.dumps((np.hstack(codes), np.hstack(labels)))
        yield pa.record_batch({"part": [batch["part"][0].as_py()], "packed": [packed]})


def _build_block(lanes: int, dealt: Iterable[tuple]) -> Iterator[dict]:
    if records := sorted(dealt):
        block_id, lane = divmod(records[0][0], lanes)
        codes, labels = map(
            np.hstack, zip(*[pickle.loads(packed) for _, (_, packed) in records])
        )
        yield {"number": block_id, "lane": lane, "codes": codes, "label": labels}
