"""Jobs that summarise predictions and maintain the prediction store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from latecast.domain import DAILY, EPOCHS, HIST
from latecast.operators import summaries
from latecast.operators.predictions import integrity_checks
from latecast.session import map_concurrently, run_concurrently
from latecast.sources import warehouse
from latecast.sources.scratch import materialize
from latecast.sources.store import WRITE_MODES, TableStore, validate_write_mode
from latecast.sources.tables import read_predictions, read_table
from latecast.sources.warehouse import prediction_table_name


def build_summary_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the twelve summary tables for each epoch and return the single-dimension summaries."""
    store = TableStore(spark, store_dir)
    aggregates_df = warehouse.get_current_summary_cells(store, data_dir)
    warehouse.write_summaries(store, aggregates_df)
    return summaries.build_dimension_summaries(aggregates_df)


def pair_delay_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays by mode and weather, mode and distance, and weather and vehicle."""
    return summaries.build_pair_summaries(
        summaries.summary_cells(
            read_predictions(spark, data_dir, *EPOCHS), summaries.DIMENSION_PAIRS
        )
    )


def overall_delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine overall metrics for historical and daily predictions as key-value rows."""
    return summaries.get_overall_metrics(
        summaries.summary_cells(
            read_predictions(spark, data_dir, *EPOCHS), [summaries.OVERALL]
        )
    )


def high_risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mode, weather, vehicle and distance combinations with a delay rate of at least 30%."""
    return summaries.rank_risk_patterns(
        summaries.summary_cells(
            read_predictions(spark, data_dir, *EPOCHS), summaries.DIMENSION_PAIRS
        )
    )


def prediction_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the predictions for duplicate IDs and for invalid or inconsistent flags, severities and labels."""
    return integrity_checks(read_predictions(spark, data_dir, *EPOCHS))


def refresh_daily_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    if_exists: str | None = None,
) -> DataFrame:
    """Load the latest batch of `scored_deliveries` into a store and return the store's region summaries.

    `if_exists` is 'replace' or 'append'. A missing history table is backfilled first, as is a missing daily table
    in append mode. If neither `store_dir` nor `if_exists` is set, both modes run, each in a temporary store.
    """
    modes = WRITE_MODES if store_dir is None and if_exists is None else [if_exists]
    for mode in modes:
        validate_write_mode(mode)
    daily_df = read_predictions(spark, data_dir, DAILY)
    in_latest_batch = col("batch_date") == lit(
        daily_df.agg(F.max("batch_date")).first()[0]
    )

    def load_latest_batch(mode: str) -> DataFrame:
        store = TableStore(spark, store_dir)
        if not store.exists(prediction_table_name(HIST)):
            history_df = read_predictions(spark, data_dir, HIST)
            _summarise(store, history_df, [HIST])
            store.write(prediction_table_name(HIST), history_df.drop("epoch"))
        if mode == "append" and not store.exists(prediction_table_name(DAILY)):
            warehouse.write_predictions(store, DAILY, daily_df.where(~in_latest_batch))
        warehouse.load_daily_predictions(
            store,
            daily_df.where(in_latest_batch),
            mode,
            warehouse.compute_content_id(daily_df.where(in_latest_batch)),
        )
        history_summary_df, daily_summary_df = (
            store.read(f"{epoch}_summary_by_region").withColumn("epoch", lit(epoch))
            for epoch in EPOCHS
        )
        summary_columns = (
            "epoch",
            "region",
            "total_deliveries",
            "delayed_count",
            "delay_rate",
        )
        return history_summary_df.unionByName(daily_summary_df).select(
            lit(mode).alias("if_exists"), *summary_columns
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, load_latest_batch, modes)
    )


def seed_evaluation_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Copy the history tables of a production store into an evaluation store, and verify each copy.

    Without `source_dir`, a production store is first built from the predictions in `data_dir`.
    """
    source_store = TableStore(spark, source_dir)
    if source_dir is None:
        tables = {
            prediction_table_name(epoch): read_predictions(spark, data_dir, epoch).drop(
                "epoch"
            )
            for epoch in EPOCHS
        }
        predictions_df = read_predictions(spark, data_dir, *EPOCHS)
        run_concurrently(
            spark,
            lambda: source_store.write_all(tables),
            lambda: _summarise(source_store, predictions_df),
        )
    return warehouse.copy_tables(source_store, TableStore(spark, store_dir), f"{HIST}_")


def column_dictionary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a data dictionary for the store's tables and the order tables, reading only their schemas."""
    store = TableStore(spark, store_dir)
    input_table_names = [
        name
        for name in ("deliveries", "daily_orders", "scored_deliveries")
        if not store.exists(name)
    ]
    schemas = {
        name: read_table(spark, data_dir, name).schema for name in input_table_names
    }
    return warehouse.write_data_dictionary(store, schemas)


def _summarise(
    store: TableStore, predictions_df: DataFrame, epochs: Sequence[str] = EPOCHS
) -> DataFrame:
    aggregates_df = materialize(summaries.summary_cells(predictions_df))
    warehouse.write_summaries(store, aggregates_df, epochs)
    return aggregates_df
