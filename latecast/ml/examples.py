"""Build training examples from raw history: one per delivery, with a `label`, a train/test split and a fold."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from latecast.errors import UnusableInput, require_columns
from latecast.functions.delivery import delayed_flag
from latecast.ml.encoder import (
    IMPUTED_COLUMNS,
    INPUT_COLUMNS,
    ORDER_INPUTS,
    TREE_ORDER,
    OrderEncoder,
)
from latecast.operators.copies import deduplicate_rows
from latecast.operators.features import with_expected_hours
from latecast.operators.packs import repartition_packed
from latecast.operators.sampling import split_stratified
from latecast.operators.targets import with_targets
from latecast.session import (
    BLOCK_ROWS,
    TREE_ROWS,
    ensure_scan_parallelism,
    releasing_shuffles,
)
from latecast.sources.scratch import materialize, releases_scratch

# Training partitions are capped at roughly BLOCK_ROWS rows. Small datasets are still split into up to
# MIN_PARTITIONS partitions of MIN_PARTITION_ROWS rows.
MIN_PARTITION_ROWS = 2_000
MIN_PARTITIONS = 8
# When the layout need not be deterministic, skip the shuffle unless a partition exceeds the target size by this factor.
PARTITION_TOLERANCE = 4


def with_delay_label(deliveries: DataFrame) -> DataFrame:
    """Map `delayed` (yes/no) to `label` (1/0), dropping deliveries with any other value."""
    require_columns(deliveries, ["delivery_id", "delayed"])
    return deliveries.withColumn("label", delayed_flag()).where("label IS NOT NULL")


def split_examples(
    rows: DataFrame, stratum: str, folds: int = 3, source_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate deliveries to prevent train/test leakage, then apply a stratified split.

    Pass the table the rows were derived from as `source_df` to find duplicate ids faster.
    """
    return split_stratified(
        deduplicate_rows(rows, "delivery_id", source_df), stratum, folds=folds
    )


def build_delay_examples(deliveries: DataFrame, folds: int = 3) -> DataFrame:
    """Build examples for classifying whether a delivery is delayed."""
    return _build_examples(deliveries, with_delay_label(deliveries), "label", folds)


def build_hours_examples(deliveries: DataFrame, folds: int = 3) -> DataFrame:
    """Build examples for predicting delay hours, stratified by the delay flag as in `build_delay_examples`."""
    labeled_df = with_targets(deliveries).withColumnRenamed("delay_hours", "label")
    return _build_examples(
        deliveries,
        labeled_df.dropna(subset=["label", "delayed_flag"]),
        "delayed_flag",
        folds,
    )


def build_severity_examples(deliveries: DataFrame, folds: int = 3) -> DataFrame:
    """Build examples for predicting the severity (1 to 3) of delayed deliveries."""
    labeled_df = with_targets(deliveries).withColumnRenamed("severity", "label")
    return _build_examples(
        deliveries, labeled_df.where("delayed_flag = 1 AND label > 0"), "label", folds
    )


@partial(releases_scratch, compact=True)
def _build_examples(
    deliveries: DataFrame, rows: DataFrame, stratum: str, folds: int
) -> DataFrame:
    require_columns(rows, ORDER_INPUTS)
    columns = dict.fromkeys(
        ["delivery_id", "label", stratum, *ORDER_INPUTS, "expected_hours"]
    )
    with releasing_shuffles(rows.sparkSession):
        return split_examples(
            with_expected_hours(rows).select(*columns), stratum, folds, deliveries
        )


def get_train_split(examples: DataFrame) -> DataFrame:
    return examples.where(col("dataset") == "train")


@contextmanager
def held_for_fitting(
    encoder: OrderEncoder,
    rows: DataFrame,
    *columns: str,
    inputs: Sequence[str] = INPUT_COLUMNS,
    draws: bool = True,
) -> Iterator[DataFrame]:
    """Cache `features`, `label` and `columns` with deterministic partitioning and row order.

    Random sampling in Spark's estimators depends on partitioning and row order, so fixing both makes
    models reproducible however the input files are split. Lost cache blocks are simply recomputed.
    For a large table, `inputs` selects what to cache: the input columns, `features`, or both. Without `features`,
    the input columns are cached in condensed form and vectors are assembled on read. Rows are packed for the
    shuffle, which runs before inputs are derived where possible, and the packed data is released after caching.
    If the estimators use no randomness (`draws=False`), the shuffle is skipped unless partitions are too large.
    """
    row_count = rows.count()
    if not row_count:
        raise UnusableInput("there are no rows to fit a model on")
    min_partitions = min(-(-row_count // MIN_PARTITION_ROWS), MIN_PARTITIONS)
    num_partitions = max(
        -(-row_count // BLOCK_ROWS.of(rows.sparkSession)), min_partitions
    )
    cleanup_stack = ExitStack()

    def repartition_by_id(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
        selected_columns = dict.fromkeys(
            ["delivery_id", "label", *columns, *required_columns]
        )
        return repartition_packed(
            df.select(*selected_columns), num_partitions, "delivery_id", cleanup_stack
        )

    def sort_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*TREE_ORDER, "delivery_id")

    if row_count <= TREE_ROWS.of(rows.sparkSession):
        encoded_df = sort_partitions(
            encoder.transform(ensure_scan_parallelism(rows)).repartition(
                num_partitions, "delivery_id"
            )
        )
        inputs = ["features"]
    elif (
        encoder.keeps_partitions
        and not draws
        and _max_partition_rows(rows)
        <= PARTITION_TOLERANCE * row_count / num_partitions
    ):
        encoded_df = encoder.with_features(encoder.coded(rows))
    elif encoder.keeps_partitions:
        encoded_df = encoder.with_features(
            sort_partitions(
                encoder.coded(
                    repartition_by_id(with_expected_hours(rows), IMPUTED_COLUMNS)
                )
            )
        )
    else:
        encoded_df = encoder.with_features(
            sort_partitions(
                repartition_by_id(
                    encoder.coded(ensure_scan_parallelism(rows)), INPUT_COLUMNS
                )
            )
        )
    encoded_df = encoded_df.select(*inputs, "label", *columns)
    cached_df = (
        encoded_df if "features" in inputs else encoder.condensed(encoded_df)
    ).persist()
    try:
        with cleanup_stack:
            cached_df.count()
        yield (
            cached_df
            if "features" in inputs
            else encoder.with_features(
                encoder.expanded(cached_df).select(encoded_df.columns)
            )
        )
    finally:
        cached_df.unpersist()


@contextmanager
def encoded_for_fitting(
    examples: DataFrame,
    *columns: str,
    scaled: bool = False,
    inputs: Sequence[str] = INPUT_COLUMNS,
    draws: bool = True,
) -> Iterator[tuple[OrderEncoder, DataFrame]]:
    """Fit the encoder on the training split only, and yield it with the encoded, cached training data."""
    train_df = get_train_split(examples)
    encoder = OrderEncoder.fit(train_df, scaled)
    with held_for_fitting(
        encoder, train_df, *columns, inputs=inputs, draws=draws
    ) as cached_df:
        yield encoder, cached_df


def _max_partition_rows(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
