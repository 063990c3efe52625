"""Data profiling tables: summary statistics, histograms and frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    hll_sketch_agg,
    lit,
    row_number,
    when,
    zeroifnull,
)

from latecast.functions.numbers import bin_edge, equal_width_bin, percent
from latecast.operators.joins import lookup_join
from latecast.operators.quantiles import QUARTILES, exact_quantiles
from latecast.operators.ranking import top_k
from latecast.sources.scratch import Sized

BINS = 15
# A value is an outlier if it lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


def unpivot_values(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into `column_name` and `value` rows, dropping null values."""
    return rows.unpivot(list(id_cols), list(columns), "column_name", "value").where(
        "value IS NOT NULL"
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` per group, `column_name` and non-null `value`, counting all columns in one scan."""
    return (
        unpivot_values(rows, columns, group_cols)
        .groupBy(*group_cols, "column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row of SQL aggregates per column. `{0}` in an aggregate is the column placeholder."""

    def build_struct_expr(column: str) -> str:
        fields = ", ".join(
            f"{sql.format(f'`{column}`')} AS {name}" for name, sql in aggregates.items()
        )
        return f"struct('{column}' AS column_name, {fields})"

    return rows.selectExpr(
        f"inline(array({', '.join(map(build_struct_expr, columns))}))"
    )


def moments(
    rows: DataFrame, columns: Sequence[str], only: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, min, max, mean, standard deviations and population skewness per column.

    Pass `only` to select a subset of the statistics. Constant columns are detected by comparing min
    and max, so floating-point error cannot give them a non-zero variance.
    """
    stat_exprs = dict(
        n_rows="count(*)",
        n_values="count({0})",
        min_value="double(min({0}))",
        max_value="double(max({0}))",
        mean_value="if(min({0}) = max({0}), min({0}), avg({0}))",
        std_value="stddev_samp({0}) * int(min({0}) < max({0}))",
        population_std="stddev_pop({0}) * int(min({0}) < max({0}))",
        skewness="if(min({0}) < max({0}), skewness({0}), NULL)",
    )
    return aggregate_per_column(
        rows, columns, **{name: stat_exprs[name] for name in only or stat_exprs}
    )


def compute_value_ranges(
    rows: DataFrame, columns: Sequence[str], count_distinct: bool = False
) -> DataFrame:
    """Compute `low` and `high` per column, and optionally `n_distinct` from a theta sketch (exact up to 256)."""
    distinct_agg = (
        {"n_distinct": "theta_sketch_estimate(theta_sketch_agg(double({0}), 8))"}
        if count_distinct
        else {}
    )
    return aggregate_per_column(
        rows, columns, low="double(min({0}))", high="double(max({0}))", **distinct_agg
    )


def compute_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact `p25`, `p50` and `p75` for each column that has non-null values."""
    return exact_quantiles(
        unpivot_values(rows, columns), ["column_name"], "value", QUARTILES
    )


def iqr_bounds() -> dict[str, Column]:
    """Return expressions for the IQR outlier bounds, based on the `p25` and `p75` columns."""
    q1, q3 = col("p25"), col("p75")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_bound": q1 - margin, "upper_bound": q3 + margin}


def rounded_iqr_bounds() -> dict[str, Column]:
    """Round `iqr_bounds` to 6 decimals so floating-point error does not misclassify boundary values."""
    return {name: F.round(bound, 6) for name, bound in iqr_bounds().items()}


def approx_describe(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles and IQR bounds in one scan, with a relative rank error of at most `1 / accuracy`."""
    stats = aggregate_per_column(
        rows,
        columns,
        n_values="count({0})",
        min_value="double(min({0}))",
        max_value="double(max({0}))",
        estimates=f"approx_percentile(double({{0}}), array(0.25, 0.5, 0.75), {accuracy})",
    )
    estimates = {name: get("estimates", index) for index, name in enumerate(QUARTILES)}
    return stats.withColumns(estimates).withColumns(iqr_bounds()).drop("estimates")


def approx_count_distinct_ids(orders: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids per batch and for 'all', using HLL sketches (0.4% standard error)."""
    sketches = orders.groupBy(col("batch_date").cast("string").alias("batch")).agg(
        count("*").alias("n_rows"), hll_sketch_agg("delivery_id", 16).alias("ids")
    )
    overall = sketches.selectExpr(
        "'all' AS batch",
        "zeroifnull(sum(n_rows)) AS n_rows",
        "hll_union_agg(ids) AS ids",
    )
    return sketches.unionByName(overall).selectExpr(
        "batch", "n_rows", "least(hll_sketch_estimate(ids), n_rows) AS distinct_ids"
    )


def histograms(rows: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Count each column's values in equal-width, right-closed bins over its range, including empty bins."""
    values = unpivot_values(rows, columns).withColumn("n", lit(1))
    return count_in_bins(values, Sized.of(compute_value_ranges(rows, columns)), bins)


def count_in_bins(values: DataFrame, ranges: Sized, bins: int = BINS) -> DataFrame:
    """Compute `histograms` from values weighted by their count `n`, between each column's `low` and `high`."""
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    binned = lookup_join(values, ranges, ["column_name"], "inner").withColumn(
        "bin", equal_width_bin(col("value"), low, high, bins)
    )
    counts = binned.groupBy("column_name", "bin").agg(F.sum("n").alias("count"))
    all_bins = ranges.rows.where("low IS NOT NULL").withColumn(
        "bin", expr(f"explode(sequence(1, if(low = high, 1, {bins})))")
    )
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        bin_edge(bin_number - 1, low, high, bins).alias("bin_low"),
        bin_edge(bin_number, low, high, bins).alias("bin_high"),
        zeroifnull("count").alias("n_values"),
    )


def build_pareto_table(
    rows: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each column's most frequent values, with cumulative percentages over the returned values only."""
    counts = value_counts(rows, columns).withColumnRenamed("value", "category")
    ranked = top_k(counts, ["column_name"], [desc("n_rows"), "category"], top_n)
    column_window = Window.partitionBy("column_name")
    cumulative_pct = percent(
        F.sum("n_rows").over(column_window.orderBy("position")),
        F.sum("n_rows").over(column_window),
    )
    return ranked.select(
        "column_name",
        "position",
        "category",
        "n_rows",
        cumulative_pct.alias("cumulative_pct"),
    )


def compute_outcome_rates(
    rows: DataFrame, features: Sequence[str], outcome_col: str, bins: int = BINS
) -> DataFrame:
    """Compute the percentage of rows where `outcome_col` is 1 per feature level, ignoring null outcomes.

    Features with at most `bins` distinct values get one level per value; others get one level per bin.
    """
    labelled = rows.where(col(outcome_col).isNotNull())
    value = col("value")
    low = col("low")
    high = col("high")
    key = col("key")
    is_discrete = col("n_distinct") <= bins
    values = lookup_join(
        unpivot_values(labelled, features, [outcome_col]),
        compute_value_ranges(labelled, features, True),
        ["column_name"],
    )
    keyed = values.withColumn(
        "key",
        when(is_discrete, value).otherwise(equal_width_bin(value, low, high, bins)),
    )
    levels = keyed.groupBy("column_name", "low", "high", "n_distinct", "key").agg(
        count("*").alias("n_rows"), F.sum(outcome_col).alias("n_positive")
    )
    value_rank = row_number().over(Window.partitionBy("column_name").orderBy("key"))
    return levels.select(
        col("column_name").alias("feature"),
        when(is_discrete, value_rank).otherwise(key).cast("int").alias("level"),
        when(is_discrete, key)
        .otherwise(bin_edge(key - 1, low, high, bins))
        .alias("level_low"),
        when(is_discrete, key)
        .otherwise(bin_edge(key, low, high, bins))
        .alias("level_high"),
        "n_rows",
        percent(col("n_positive"), "n_rows").alias("delay_rate_pct"),
    )
