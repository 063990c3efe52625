"""Exact summary statistics for numeric columns from a single table scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latecast.operators.joins import lookup_join
from latecast.operators.profiling import count_in_bins, rounded_iqr_bounds
from latecast.operators.quantiles import QUARTILES, quantiles_from_counts
from latecast.session import create_small_dataframe
from latecast.sources.scratch import Sized


@dataclass(frozen=True)
class Distributions:
    """Value counts for a set of columns, and the summary statistics derived from them.

    `counts` has `column_name`, the non-null `value` and `n`. `figures` has one row per column with its
    counts, min, max, mean, sample standard deviation, population skewness, quartiles and IQR outlier bounds.
    """

    counts: Sized
    figures: Sized

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Distributions":
        unpivoted = df.unpivot([], list(columns), "column_name", "value")
        value_counts = Sized.of(
            unpivoted.groupBy("column_name", expr("double(value) AS value")).agg(
                expr("count(*) AS n")
            )
        )
        non_null_counts = value_counts.where("value IS NOT NULL")
        placeholder_rows = create_small_dataframe(
            df.sparkSession,
            [(column, None, 0) for column in columns],
            value_counts.rows.schema.toDDL(),
        )
        quartiles = quantiles_from_counts(
            non_null_counts, ["column_name"], "value", QUARTILES
        )

        # Moments about the median are numerically stable, and exactly 0 for a constant column.
        aggregates = (
            lookup_join(
                value_counts.rows.unionByName(placeholder_rows),
                quartiles,
                ["column_name"],
            )
            .groupBy("column_name", *QUARTILES)
            .agg(
                expr("sum(n) AS n_rows"),
                expr("sum(nvl2(value, n, 0)) AS n_values"),
                expr("min(value) AS min_value"),
                expr("max(value) AS max_value"),
                *[
                    expr(
                        f"try_divide(sum(n * pow(value - p50, {k})), n_values) AS m{k}"
                    )
                    for k in (1, 2, 3)
                ],
            )
        )
        stat_exprs = {
            "mean_value": expr("p50 + m1"),
            "std_value": expr(
                "sqrt((m2 - m1 * m1) * try_divide(n_values, n_values - 1))"
            ),
            "skewness": expr(
                "try_divide(m3 - 3 * m1 * m2 + 2 * pow(m1, 3), pow(m2 - m1 * m1, 1.5))"
            ),
        }
        return cls(
            non_null_counts,
            Sized.of(
                aggregates.withColumns(stat_exprs | rounded_iqr_bounds()).drop(
                    "m1", "m2", "m3"
                )
            ),
        )

    def values_with_figures(self) -> DataFrame:
        return lookup_join(self.counts.rows, self.figures, ["column_name"], "inner")

    def histograms(self) -> DataFrame:
        return count_in_bins(
            self.counts.rows,
            self.figures.select("column_name", "min_value AS low", "max_value AS high"),
        )

    def box_plots(self) -> DataFrame:
        """Return the quartiles, whiskers and outlier counts for each column with non-null values."""
        within_bounds = "FILTER (WHERE value BETWEEN lower_bound AND upper_bound)"
        return (
            self.values_with_figures()
            .groupBy("column_name", *QUARTILES)
            .agg(
                expr(f"min(value) {within_bounds} AS low_whisker"),
                expr(f"max(value) {within_bounds} AS high_whisker"),
                expr("sum(if(value < lower_bound, n, 0)) AS n_below"),
                expr("sum(if(value > upper_bound, n, 0)) AS n_above"),
            )
        )
