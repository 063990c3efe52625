"""Jobs that transform raw orders into model-ready data: ingestion, cleaning, targets, features and encodings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from latecast.domain import ORDER_MEASURES
from latecast.ml.examples import with_delay_label, split_examples
from latecast.operators import cleaning, encoding, features, sampling, targets
from latecast.session import create_small_dataframe, run_concurrently
from latecast.sources.order_files import load_orders
from latecast.sources.store import TableStore
from latecast.sources.tables import ORDER_COLUMNS, read_table

ORDER_KEY = ("delivery_id", "batch_date")
SCALED_NAMES = dict(
    zip(ORDER_MEASURES, ("distance_scaled", "weight_scaled", "cost_scaled"))
)


def order_files_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the depots' CSV lines into one typed order table, and quarantine invalid lines."""
    return load_orders(
        TableStore(spark, store_dir), read_table(spark, data_dir, "order_file_lines")
    ).drop("line")


def clean_delivery_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    unwanted: Iterable[str] = (),
) -> DataFrame:
    """Parse the history's durations, then drop rows, impute values or drop columns based on the missing value rate.

    Dropped columns are omitted from the stored table and returned as all-null columns.
    """
    store = TableStore(spark, store_dir)
    cleaned = cleaning.clean_history(
        read_table(spark, data_dir, "deliveries"), unwanted
    )
    store.write_all(
        {
            "cleaned_history": cleaned.rows.drop(
                *cleaned.columns_where("strategy = 'drop_column'")
            ),
            "history_cleaning_strategies": cleaned.strategies,
            "history_columns_to_analyse": cleaned.strategies.where(
                "strategy = 'manual_analysis_required'"
            ),
        }
    )
    return store.read("cleaned_history", cleaned.rows.schema)


def clean_daily_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean each daily batch independently, imputing missing values without dropping any orders."""
    store = TableStore(spark, store_dir)
    cleaned = cleaning.clean_batches(
        read_table(spark, data_dir, "daily_orders").drop("received_at")
    )
    store.write_all(
        {
            "cleaned_orders": cleaned.rows,
            "order_cleaning_strategies": cleaned.strategies,
        }
    )
    return store.read("cleaned_orders")


def derive_delay_targets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive the training targets, imputing a delay for deliveries labelled delayed whose durations show none."""
    store = TableStore(spark, store_dir)
    columns = (
        "delivery_id",
        "actual_hours",
        "expected_hours",
        "slack_time",
        "delayed_flag",
        "delay_hours",
    )
    targets_df = targets.with_targets(read_table(spark, data_dir, "deliveries"))
    targets_df = store.save(
        "delay_targets", targets_df.select(*columns, "repair", "severity")
    )
    store.write("delay_target_repairs", targets.count_imputed_delays(targets_df))
    return targets_df.selectExpr(*columns, "repair IS NOT NULL AS repaired", "severity")


def engineer_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction, ordinal risk, carrier and region features for every historical delivery."""
    return features.with_features(read_table(spark, data_dir, "deliveries")).select(
        "delivery_id", *features.ENGINEERED_FEATURES
    )


def serving_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add historical carrier and region means to daily orders to avoid training-serving skew."""
    group_means = features.GroupMeans.fit(
        features.with_row_features(read_table(spark, data_dir, "deliveries"))
    )
    features_df = group_means.serve(read_table(spark, data_dir, "daily_orders"))
    return features_df.select(
        *ORDER_KEY, *features.GROUP_FEATURES, *features.KNOWN_CATEGORY_FLAGS.values()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled history 80/20 with exact stratification, and assign the training rows to three folds."""
    return split_examples(
        with_delay_label(read_table(spark, data_dir, "deliveries")).select(
            "delivery_id", "label"
        ),
        "label",
    )


def one_hot_encode_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """One-hot encode daily orders using the historical categories, and store those categories for reuse."""
    encoder = encoding.Indicators.fit(read_table(spark, data_dir, "deliveries"))
    TableStore(spark, store_dir).write("trained_indicators", encoder.table.rows)
    encoded_df = encoder.encode(read_table(spark, data_dir, "daily_orders"))
    return encoded_df.select(
        *ORDER_KEY, "n_indicators", "active_indexes", "active_names"
    )


def encoding_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily batch, list the missing training categories and the categories unseen in training."""
    return encoding.check_indicator_alignment(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "daily_orders"),
    )


def standard_scale_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Standardise daily order measures with historical means and standard deviations, and store those for reuse."""
    scaler = encoding.Standardiser.fit(
        read_table(spark, data_dir, "deliveries"), ORDER_MEASURES
    )
    scaler_stats = [(column, *stats) for column, stats in scaler.scales.items()]
    TableStore(spark, store_dir).write(
        "trained_scales",
        create_small_dataframe(
            spark, scaler_stats, "column_name string, mean double, deviation double"
        ),
    )
    scaled_columns = [
        scaler.scaled(column).alias(name) for column, name in SCALED_NAMES.items()
    ]
    return read_table(spark, data_dir, "daily_orders").select(
        *ORDER_KEY, *scaled_columns
    )


def resample_daily_batches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    size: int = 5000,
    delayed_share: float = 0.26,
    seeds: Sequence[int] = (101, 102, 103),
) -> DataFrame:
    """Sample test batches from history with a fixed share of delayed deliveries, and export each as an order CSV."""
    store = TableStore(spark, store_dir)
    delayed_count = round(size * delayed_share)
    sampled_df = sampling.sample_batches(
        read_table(spark, data_dir, "deliveries"),
        {"yes": delayed_count, "no": size - delayed_count},
        seeds,
    )
    batches_df = store.save("test_batches", sampled_df)
    batch_exports = {
        f"test_batch_{batch_no}": batches_df.where(col("batch_no") == batch_no)
        .orderBy("position")
        .select(*ORDER_COLUMNS)
        for batch_no in range(1, len(seeds) + 1)
    }
    class_shares_df = batches_df.groupBy("batch_no", "delayed").agg(
        count("*").alias("n_rows"), (count("*") / size).alias("share")
    )
    run_concurrently(
        spark,
        lambda: store.exports("csv").write_all(batch_exports),
        lambda: store.write("test_batch_shares", class_shares_df),
    )
    return batches_df
