"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from latecast.operators.profiling import compute_value_ranges
from latecast.operators.ranking import first_per_key, top_k
from latecast.session import ship_to_executors
from latecast.sources.scratch import materialize

ship_to_executors(__name__)

MOMENTS_SCHEMA = """
    column_a string, column_b string, n bigint, mean_a double, mean_b double, squares_a double,
    squares_b double, products double, low_a double, low_b double, high_a double, high_b double"""


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_pairs` and `correlation` per ordered column pair. The correlation is null if either is constant.

    Each task reduces its partition to one set of central moments per pair with a few matrix products,
    so the per-row cost barely grows with the number of pairs. Spark then merges the partial moments.
    """
    numeric_df = df.selectExpr(
        *[f"double(`{column}`) AS `{column}`" for column in columns]
    )
    pair_window = Window.partitionBy("column_a", "column_b")
    pooled_means = {
        side: try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    shifts = {
        f"shift_{side}": col(f"mean_{side}") - pooled_mean
        for side, pooled_mean in pooled_means.items()
    }
    correlation_expr = """
        CASE WHEN min(low_a) < max(high_a) AND min(low_b) < max(high_b) THEN try_divide(
            sum(products + n * (shift_a * shift_b)),
            sqrt(sum(squares_a + n * (shift_a * shift_a)) * sum(squares_b + n * (shift_b * shift_b)))
        ) END AS correlation"""
    moments = numeric_df.mapInArrow(
        _compute_partition_moments, MOMENTS_SCHEMA
    ).withColumns(shifts)
    return moments.groupBy("column_a", "column_b").agg(
        F.sum("n").alias("n_pairs"), expr(correlation_expr)
    )


def compute_non_binary_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix of the columns with more than two distinct values."""
    non_binary_columns = [
        row.column_name
        for row in compute_value_ranges(df, columns, True)
        .where("n_distinct > 2")
        .collect()
    ]
    return (
        compute_correlation_matrix(df, non_binary_columns)
        if non_binary_columns
        else compute_correlation_matrix(df, columns).limit(0)
    )


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by absolute correlation with the target, and find each one's most correlated other feature."""
    matrix = compute_correlation_matrix(df, [*features, target]).withColumnRenamed(
        "column_a", "feature"
    )
    valid_pairs = materialize(
        matrix.where("correlation IS NOT NULL AND feature != column_b")
    )
    abs_correlation_desc = F.round(F.abs("correlation"), 9).desc()
    is_target = col("column_b") == target
    ranked = top_k(
        valid_pairs.where(is_target),
        ["column_b"],
        [abs_correlation_desc, "feature"],
        len(features),
    )
    closest = first_per_key(
        valid_pairs.where(~is_target), ["feature"], [abs_correlation_desc, "column_b"]
    )
    closest = closest.selectExpr(
        "feature", "column_b AS closest_feature", "correlation AS closest_correlation"
    )
    return ranked.select("feature", "position", "n_pairs", "correlation").join(
        closest, "feature", "left"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        values[np.isinf(values)] = np.nan
        accumulator = accumulator or _PairwiseMomentsAccumulator(
            batch.schema.names, values
        )
        accumulator.add(values)
    if accumulator:
        yield accumulator.moments()


class _PairwiseMomentsAccumulator:
    """Running sums in which entry [a, b] describes column a over the rows where column b is also non-null.

    Values are centred on the first batch's means for numerical stability.
    """

    def __init__(self, names: list[str], first_batch: np.ndarray):
        self.names = names
        self.origin = (
            np.ma.masked_invalid(first_batch).mean(axis=1, keepdims=True).filled(0)
        )
        self.count, self.total, self.squares, self.products = np.zeros(
            (4, len(names), len(names))
        )
        self.low, self.high = self.count + np.inf, self.count - np.inf

    def add(self, values: np.ndarray) -> None:
        """Accumulate a matrix of shape (columns, rows), with NaN for missing values."""
        not_null = ~np.isnan(values)
        centred = np.where(not_null, values - self.origin, 0)
        weights = not_null.astype(float)
        self.count += weights @ weights.T
        self.total += centred @ weights.T
        self.squares += centred**2 @ weights.T
        self.products += centred @ centred.T
        for b, row_mask in enumerate(not_null):
            paired_values = values.compress(row_mask, axis=1)
            self.low[:, b] = np.fmin(
                self.low[:, b], np.fmin.reduce(paired_values, axis=1, initial=np.inf)
            )
            self.high[:, b] = np.fmax(
                self.high[:, b], np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
            )

    def moments(self) -> pa.RecordBatch:
        """Return one `MOMENTS_SCHEMA` row per ordered column pair."""
        offset = self.total / self.count.clip(1)
        mean = self.origin + offset
        squares = self.squares - self.total * offset
        column_a, column_b = np.meshgrid(self.names, self.names, indexing="ij")
        matrices = {
            "column_a": column_a,
            "column_b": column_b,
            "n": self.count.astype(np.int64),
            "mean_a": mean,
            "mean_b": mean.T,
            "squares_a": squares,
            "squares_b": squares.T,
            "products": self.products - self.total * self.total.T / self.count.clip(1),
            "low_a": self.low,
            "low_b": self.low.T,
            "high_a": self.high,
            "high_b": self.high.T,
        }
        return pa.RecordBatch.from_pydict(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )
