"""Exact quantiles for groups of any size.

Spark's built-in `percentile` holds all of a group's distinct values in one task. This module counts
the values first and derives the quantiles from distributed cumulative counts.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    log1p,
    signum,
    struct,
    when,
)

from latecast.operators.joins import lookup_join
from latecast.operators.ranking import running_totals
from latecast.sources.scratch import Sized

# Each bucket has a relative width of 0.4%, so the full double range needs fewer than 400,000 buckets.
BUCKETS_PER_LOG_UNIT = 256

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with non-null values, and one linearly interpolated quantile column per probability."""
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    return quantiles_from_counts(counts, group_cols, value_col, probabilities)


def quantiles_from_counts(
    counts: DataFrame | Sized,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute `exact_quantiles` from pre-aggregated non-null values with their counts in column `n`."""
    counts = Sized.of(counts)
    if not counts.fits_one_task:
        counts = _compress_counts(
            counts.rows, group_cols, value_col, probabilities.values()
        )
    cumulative_counts = running_totals(counts, group_cols, [value_col], ["n"])
    return cumulative_counts.groupBy(*group_cols).agg(
        *[
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in probabilities.items()
        ]
    )


def _compress_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Iterable[Fraction],
) -> DataFrame:
    """Reduce the counts to far fewer rows without a full sort, preserving the requested quantiles.

    Values are assigned to narrow log-scale buckets. Consecutive buckets with no rank near a quantile
    contribute only their total count, so they are merged into a single row.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed = counts.withColumn("_band", struct(*group_cols, bucket.alias("number")))
    window = Window.partitionBy(*group_cols)
    buckets = bucketed.groupBy(*group_cols, "_band").agg(
        F.min(value_col).alias(value_col), F.sum("n").alias("n")
    )
    buckets = buckets.withColumns(
        {
            "_end": F.sum("n").over(window.orderBy(value_col)),
            "_total": F.sum("n").over(window),
        }
    )
    is_near_quantile = " OR ".join(
        f"(_total - 1) * {float(p)}D BETWEEN _end - n - 2 AND _end + 1"
        for p in probabilities
    )
    buckets = buckets.withColumn("_near", expr(is_near_quantile)).withColumn(
        "_run", count_if("_near").over(window.orderBy(value_col))
    )
    bucket_runs = buckets.withColumn("_band", when(col("_near"), col("_band"))).groupBy(
        *group_cols, "_run", "_near", "_band"
    )
    buckets = Sized.of(
        bucket_runs.agg(F.min(value_col).alias(value_col), F.sum("n").alias("n"))
    )
    uncompressed = lookup_join(bucketed, buckets.where("_near"), ["_band"], "left_semi")
    return uncompressed.select(*group_cols, value_col, "n").unionByName(
        buckets.rows.where("NOT _near").select(*group_cols, value_col, "n")
    )


def _interpolate_quantile(value_col: str, probability: Fraction) -> Column:
    """Interpolate the quantile at zero-based rank `(n - 1) * probability`, using integer arithmetic for the rank."""
    scaled_rank = f"(total_n - 1) * {probability.numerator}"
    scale = probability.denominator
    lower = (
        f"min(CASE WHEN running_n > {scaled_rank} div {scale} THEN `{value_col}` END)"
    )
    upper = f"min(CASE WHEN running_n > ({scaled_rank} + {scale - 1}) div {scale} THEN `{value_col}` END)"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % {scale}) / {scale})"
    )
