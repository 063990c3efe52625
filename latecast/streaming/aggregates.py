"""Streaming aggregations over daily predictions. There is no watermark, so late rows are always included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, current_timestamp, struct

from latecast.functions.delivery import delay_rate, risk_level
from latecast.functions.shapes import sql_columns
from latecast.operators import alerts
from latecast.operators.diagnosis import delayed_only
from latecast.operators.summaries import SEVERITY_COUNT_COLUMNS, ADDITIVE_AGGREGATES

SUMMARY_KEYS = ("batch_date", "delivery_mode", "weather_condition")
ALERT_KEYS = ("delivery_id", "email_template_name")


def build_live_summary(daily_df: DataFrame) -> DataFrame:
    """Compute counts, delay rate, mean distance and risk level by day, non-null delivery mode and weather."""
    count_exprs = {
        name: ADDITIVE_AGGREGATES[name]
        for name in ("total_deliveries", "delayed_count", *SEVERITY_COUNT_COLUMNS)
    }
    rate = delay_rate("delayed_count", "total_deliveries")
    return (
        daily_df.where("delivery_mode IS NOT NULL")
        .withColumnRenamed("predict_delay", "outcome")
        .groupBy(*SUMMARY_KEYS)
        .agg(*sql_columns(count_exprs), avg("distance_km").alias("avg_distance_km"))
        .select(
            *SUMMARY_KEYS, *count_exprs, rate.alias("delay_rate"), "avg_distance_km"
        )
        .withColumn("risk_level", risk_level(col("delay_rate")))
    )


def alert_outbox(daily_df: DataFrame) -> DataFrame:
    """Return rendered alerts, deduplicated by delivery and template.

    An alert's text and `queued_at`, which senders use to find new alerts, come from the first row to
    arrive and never change. A late-arriving row can only make `first_scored_at` earlier.
    """
    alert_columns = {
        "email_template_name": alerts.template_name(),
        "queued_at": current_timestamp(),
    }
    trigger_event = struct("queued_at", "scored_at", *alerts.TRIP_COLUMNS)
    first_events_df = (
        delayed_only(daily_df)
        .withColumns(alert_columns)
        .groupBy(*ALERT_KEYS)
        .agg(
            F.min("scored_at").alias("first_scored_at"),
            F.min(trigger_event).alias("cause"),
        )
        .select(*ALERT_KEYS, "first_scored_at", "cause.*")
    )
    return alerts.with_messages(first_events_df).drop("scored_at", *alerts.TRIP_COLUMNS)
