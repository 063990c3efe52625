"""Ranks and running totals within groups of any size.

A window function processes an entire group in one task. These operators do that only when the input
is measured to be small. Larger input is range-partitioned evenly, so a group can span multiple
partitions, and each partition is offset by the totals of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    ifnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from latecast.operators.joins import lookup_join
from latecast.sources.scratch import Sized, materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return each group's first `k` rows, numbered from 1. Spark applies the limit per task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    if not group_cols:
        return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    return top_k(df, keys, order_by, 1, "_first").drop("_first")


def number_rows(
    df: DataFrame | Sized, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `position` (the 1-based row number within the group) and `group_size`, both as bigint."""
    sized = Sized.of(df)
    if not sized.fits_one_task:
        return number_rows_distributed(sized.rows, group_cols, order_by)
    window = Window.partitionBy(_group_key(group_cols)).orderBy(*order_by)
    position = F.row_number().over(window).cast("bigint")
    group_size = count("*").over(_unbounded_frame(window))
    return sized.rows.withColumns({"position": position, "group_size": group_size})


def number_rows_distributed(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Compute `number_rows` without the size check, for large input such as a full table."""
    partitioned = _range_partition_and_sort(df, group_cols, order_by)
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        count("*").alias("_n"), F.min("_serial").alias("_first_serial")
    )
    joined = lookup_join(
        partitioned,
        _with_offsets(partition_stats, ["_n"]),
        ["_group", "_slice"],
        "inner",
    )
    position = col("_before__n") + (col("_serial") - col("_first_serial")) + 1
    return joined.select(
        *df.columns, position.alias("position"), col("total__n").alias("group_size")
    )


def running_totals(
    df: DataFrame | Sized,
    group_cols: Sequence[str],
    order_by: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<weight>` (the cumulative sum including the current row) and `total_<weight>` per weight column."""
    sized = Sized.of(df)
    if not sized.fits_one_task:
        return running_totals_distributed(sized.rows, group_cols, order_by, weight_cols)
    window = Window.partitionBy(_group_key(group_cols)).orderBy(*order_by)
    running_sums = {
        f"running_{weight}": F.sum(weight).over(_cumulative_frame(window))
        for weight in weight_cols
    }
    totals = {
        f"total_{weight}": F.sum(weight).over(_unbounded_frame(window))
        for weight in weight_cols
    }
    return sized.rows.withColumns(running_sums | totals)


def running_totals_distributed(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Compute `running_totals` without the size check, for large input such as a full table."""
    output_cols = df.columns + [
        f"{prefix}_{weight}"
        for prefix in ("running", "total")
        for weight in weight_cols
    ]
    partitioned = _range_partition_and_sort(df, group_cols, order_by)
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        *[F.sum(weight).alias(weight) for weight in weight_cols]
    )
    joined = lookup_join(
        partitioned,
        _with_offsets(partition_stats, weight_cols),
        ["_group", "_slice"],
        "inner",
    )
    partition_window = _cumulative_frame(
        Window.partitionBy("_group", "_slice").orderBy(*order_by)
    )
    running_sums = {
        f"running_{weight}": col(f"_before_{weight}")
        + F.sum(weight).over(partition_window)
        for weight in weight_cols
    }
    return joined.withColumns(running_sums).select(*output_cols)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_cols: Sequence[str],
    span: int = 8192,
) -> DataFrame:
    """Add `earlier_<value>` per value column: the last non-null value at an earlier step of the same key.

    `step_col` must hold integers that are unique within a key. Each key's rows are processed in blocks
    of `span` steps, and only each block's last non-null values are propagated to later blocks.
    """
    with_block = df.withColumn("_block", floor(col(step_col) / span))
    block_last_values = with_block.groupBy(*keys, "_block").agg(
        *[
            max_by(value, when(col(value).isNotNull(), col(step_col))).alias(value)
            for value in value_cols
        ]
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = struct(
        *[last(value, True).over(preceding_blocks).alias(value) for value in value_cols]
    )
    block_initial_values = block_last_values.select(
        *keys,
        "_block",
        when(count("*").over(preceding_blocks) > 0, carried_values).alias("_carried"),
    )
    joined = with_block.join(
        block_initial_values.where("_carried IS NOT NULL"), [*keys, "_block"], "left"
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_values = [
        ifnull(last(value, True).over(preceding_rows), col("_carried")[value]).alias(
            f"earlier_{value}"
        )
        for value in value_cols
    ]
    return joined.select(*df.columns, *previous_values)


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*group_cols) if group_cols else lit("all")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `_group`, `_slice` (partition id, in sort order) and `_serial` (consecutive within a partition).

    The input partition id is the last range key, so heavily skewed keys are still split up. Range
    boundaries are sampled, so the result is materialized to give all consumers the same partitions.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    sorted_df = tagged.repartitionByRange(
        *group_cols, *order_by, "_origin"
    ).sortWithinPartitions(*group_cols, *order_by)
    metadata_cols = {
        "_group": _group_key(group_cols),
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(metadata_cols).drop("_origin"))


def _with_offsets(partition_stats: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Replace each partition's sums with its offset `_before_<weight>` and its group's `total_<weight>`."""
    window = Window.partitionBy("_group").orderBy("_slice")
    offsets = {
        f"_before_{weight}": F.sum(weight).over(_cumulative_frame(window)) - col(weight)
        for weight in weight_cols
    }
    totals = {
        f"total_{weight}": F.sum(weight).over(_unbounded_frame(window))
        for weight in weight_cols
    }
    return partition_stats.withColumns(offsets | totals).drop(*weight_cols)
