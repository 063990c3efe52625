"""Streaming jobs that process incoming files. Each can be stopped and resumed with the same `store_dir`.

By default a job processes all available files, at most `files_per_batch` per micro-batch, and returns its
output table. If a trigger `interval` is set, it keeps running and polls for new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.domain import DAILY
from latecast.ml import two_stage
from latecast.operators import logs
from latecast.plans.scoring import model_store
from latecast.sources.store import TableStore
from latecast.sources.tables import stream_table
from latecast.sources.warehouse import prediction_table_name
from latecast.streaming.aggregates import (
    ALERT_KEYS,
    SUMMARY_KEYS,
    alert_outbox,
    build_live_summary,
)
from latecast.streaming.runner import await_all, start_stream

LIVE_SUMMARY_TABLE = "live_mode_weather_summary"
OUTBOX_TABLE = "alert_outbox"
USAGE_TABLE = "request_usage"


def stream_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming predictions, and update the daily summary and risk levels by mode and weather."""
    store = TableStore(spark, store_dir)
    predictions_df = _stream_daily_predictions(spark, data_dir, files_per_batch)
    await_all(
        start_stream(
            predictions_df.drop("epoch"),
            store,
            "arrivals",
            prediction_table_name(DAILY),
            interval=interval,
        ),
        start_stream(
            build_live_summary(predictions_df),
            store,
            "summaries",
            LIVE_SUMMARY_TABLE,
            SUMMARY_KEYS,
            interval=interval,
        ),
    )
    return store.read(LIVE_SUMMARY_TABLE)


def stream_score_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score orders as they arrive with the saved two-stage model, and append the predictions."""
    store = TableStore(spark, store_dir)
    table_name = prediction_table_name(DAILY)
    model = model_store(store, data_dir, model_dir).load(two_stage.MODEL_NAME)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return two_stage.daily_rows(two_stage.predict(model, batch_df))

    orders_df = stream_table(spark, data_dir, "daily_orders", files_per_batch)
    await_all(
        start_stream(
            orders_df,
            store,
            "scoring",
            table_name,
            finish=score_batch,
            interval=interval,
        )
    )
    return store.read(table_name).select(
        "delivery_id",
        "batch_date",
        "received_at",
        "delay_probability",
        "predict_delay",
        "predict_severity",
    )


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an outbox with one alert per delivery and severity, deduplicating repeated predictions."""
    store = TableStore(spark, store_dir)
    predictions_df = _stream_daily_predictions(spark, data_dir, files_per_batch)
    await_all(
        start_stream(
            alert_outbox(predictions_df),
            store,
            "alerts",
            OUTBOX_TABLE,
            ALERT_KEYS,
            interval=interval,
        )
    )
    return store.read(OUTBOX_TABLE).select(
        *ALERT_KEYS, "first_scored_at", "email_subject"
    )


def stream_request_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the application log and upsert each request's token totals and outcome."""
    store = TableStore(spark, store_dir)
    log_lines_df = stream_table(spark, data_dir, "app_log_lines", files_per_batch)
    await_all(
        start_stream(
            logs.request_usage(log_lines_df),
            store,
            "usage",
            USAGE_TABLE,
            ["request_id"],
            interval=interval,
        )
    )
    return store.read(USAGE_TABLE)


def _stream_daily_predictions(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "scored_deliveries", files_per_batch).where(
        col("epoch") == DAILY
    )
