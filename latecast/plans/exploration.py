"""Jobs that profile the raw tables before any model is fitted."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from latecast.domain import CATEGORICAL_COLUMNS, MEASURES, ORDER_MEASURES
from latecast.functions.delivery import delayed_flag
from latecast.operators import (
    cleaning,
    correlation,
    encoding,
    features,
    outliers,
    profiling,
    targets,
)
from latecast.operators.distributions import Distributions
from latecast.operators.ranking import number_rows_distributed
from latecast.session import map_concurrently, run_concurrently
from latecast.sources.store import TableStore
from latecast.sources.tables import read_table

TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, "delivery_status")
HOUR_COLUMNS = ("actual_hours", "expected_hours", "slack_time")
SUMMARY_STATISTICS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
    "skewness",
)
RATE_FEATURES = (
    "distance_km",
    "package_weight_kg",
    "km_per_expected_hr",
    "weather_severity",
    "mode_urgency",
    "schedule_risk",
    "vehicle_load_strain",
)
# Cleaning policy for each raw table.
RAW_TABLE_POLICIES = {
    "deliveries": cleaning.HISTORY_POLICY,
    "daily_orders": cleaning.SCORING_POLICY,
}


def explore_delivery_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile the delivery history before and after outlier removal, and write the tables used for plotting."""
    store = TableStore(spark, store_dir)
    history_df = read_table(spark, data_dir, "deliveries")

    def profile_stage(stage: str) -> DataFrame:
        df = history_df
        if stage == "after":
            df = store.save(
                "history_without_outliers",
                outliers.trim_outliers(history_df, ORDER_MEASURES).rows,
            )
        distributions = Distributions.of(df, MEASURES)
        tables = {
            "histograms": distributions.histograms(),
            "top_categories": profiling.build_pareto_table(df, TEXT_COLUMNS),
        }
        if stage == "before":
            tables["outliers"] = outliers.count_outliers(distributions)
        else:
            tables["correlations"] = correlation.compute_correlation_matrix(
                targets.with_hours(df), (*HOUR_COLUMNS, *MEASURES)
            )
        store.write_all({f"{name}_{stage}": table for name, table in tables.items()})
        return distributions.figures.rows.select(
            lit(stage).alias("stage"), "column_name", *SUMMARY_STATISTICS
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, profile_stage, ("before", "after")),
    )


def remove_outliers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove outliers one measure at a time, using IQR fences for skewed measures and z-scores otherwise."""
    trim_result = outliers.trim_outliers(
        read_table(spark, data_dir, "deliveries"), ORDER_MEASURES
    )
    TableStore(spark, store_dir).write("outlier_removal", trim_result.report)
    return trim_result.rows.select("delivery_id", *ORDER_MEASURES)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's outliers by IQR fences and by z-score."""
    return outliers.count_outliers(
        Distributions.of(read_table(spark, data_dir, "deliveries"), MEASURES)
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries that have outlier values, along with their z-scores."""
    return outliers.outlying_values(
        read_table(spark, data_dir, "deliveries"), "delivery_id", MEASURES
    )


def raw_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each raw table: row count, distinct IDs, complete rows and columns by type."""
    profiles = [
        cleaning.profile_table(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLE_POLICIES
    ]
    return reduce(DataFrame.unionByName, profiles)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each raw table's incomplete columns by missing value count and report their cleaning strategies."""
    profiles = [
        cleaning.profile_missing_values(read_table(spark, data_dir, name)).withColumns(
            {"table_name": lit(name), "strategy": policy.strategy()}
        )
        for name, policy in RAW_TABLE_POLICIES.items()
    ]
    position = row_number().over(
        Window.partitionBy("table_name").orderBy(desc("missing_count"), "column_name")
    )
    missing_df = reduce(DataFrame.unionByName, profiles).where("missing_count > 0")
    return missing_df.select(
        "table_name",
        "column_name",
        position.alias("position"),
        "kind",
        "missing_count",
        "missing_pct",
        "strategy",
    )


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmapped labels and categories that encoding would replace with a default."""
    unmapped_dfs = [
        encoding.find_unmapped_values(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLE_POLICIES
    ]
    return reduce(DataFrame.unionByName, unmapped_dfs)


def dense_delivery_index(
    spark: SparkSession, data_dir: str, preview: int = 5
) -> DataFrame:
    """Assign deliveries a consecutive zero-based index in ID order, and flag the first and last `preview` rows."""
    numbered_df = number_rows_distributed(
        read_table(spark, data_dir, "deliveries").select("delivery_id"),
        [],
        ["delivery_id"],
    )
    return numbered_df.selectExpr(
        "position - 1 AS row_index",
        "delivery_id",
        f"position <= {preview} AS in_head",
        f"position > group_size - {preview} AS in_tail",
    )


def delay_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between the delayed label and the recorded durations, with examples."""
    return targets.check_label_consistency(read_table(spark, data_dir, "deliveries"))


def approximate_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the measures' quartiles and outlier fences in a single scan."""
    return profiling.approx_describe(
        read_table(spark, data_dir, "deliveries"), MEASURES
    )


def approximate_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ID count per daily batch and overall, as a cheap check for duplicate loads."""
    return profiling.approx_count_distinct_ids(
        read_table(spark, data_dir, "daily_orders")
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 15 equal-width bins for each measure."""
    return profiling.histograms(read_table(spark, data_dir, "deliveries"), MEASURES)


def numeric_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure: quartiles, whiskers and outlier counts."""
    return Distributions.of(
        read_table(spark, data_dir, "deliveries"), MEASURES
    ).box_plots()


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of each categorical column, with their cumulative share."""
    return profiling.build_pareto_table(
        read_table(spark, data_dir, "deliveries"), TEXT_COLUMNS
    )


def late_delivery_correlations(
    spark: SparkSession,
    data_dir: str,
    condition: str = "slack_time < 0",
    columns: Sequence[str] = (*HOUR_COLUMNS, *MEASURES),
) -> DataFrame:
    """Correlate the numeric columns for deliveries matching the SQL `condition` (late deliveries by default)."""
    return correlation.compute_non_binary_correlations(
        targets.with_hours(read_table(spark, data_dir, "deliveries")).where(condition),
        columns,
    )


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by correlation with delay hours, and report the most collinear feature for each."""
    deliveries_df = read_table(spark, data_dir, "deliveries")
    group_means, targets_df = run_concurrently(
        spark,
        lambda: features.GroupMeans.fit(features.with_row_features(deliveries_df)),
        lambda: targets.with_targets(deliveries_df),
    )
    features_df = group_means.attach(features.with_row_features(targets_df))
    return correlation.compute_target_correlations(
        features_df, (*ORDER_MEASURES, *features.ENGINEERED_FEATURES), "delay_hours"
    )


def delay_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per value or equal-width bin of each numeric feature."""
    features_df = features.with_row_features(read_table(spark, data_dir, "deliveries"))
    return profiling.compute_outcome_rates(
        features_df.withColumn("delayed_flag", delayed_flag()),
        RATE_FEATURES,
        "delayed_flag",
    )
