"""Schemas and readers for the input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.functions.numbers import finite_or_null
from latecast.sources.files import Location

ORDER_COLUMNS = {
    "delivery_id": "bigint",
    "delivery_partner": "string",
    "package_type": "string",
    "vehicle_type": "string",
    "delivery_mode": "string",
    "region": "string",
    "weather_condition": "string",
    "distance_km": "double",
    "package_weight_kg": "double",
    "delivery_time_hours": "string",
    "expected_time_hours": "string",
    "delayed": "string",
    "delivery_status": "string",
    "delivery_rating": "double",
    "delivery_cost": "double",
}
ORDER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_COLUMNS.items())

SCHEMAS = {
    "deliveries": ORDER_SCHEMA,
    "daily_orders": f"{ORDER_SCHEMA}, batch_date date, received_at timestamp",
    "order_file_lines": "file_name string, line_no int, line string",
    "scored_deliveries": """
        delivery_id bigint, epoch string, dataset string, batch_date date, scored_at timestamp,
        delivery_partner string, package_type string, vehicle_type string, delivery_mode string,
        region string, weather_condition string, distance_km double, package_weight_kg double,
        actual_delayed int, actual_delay_hours double, predict_delay int, predict_severity int,
        predict_severity_label string, delay_probability double, predict_delay_hours double""",
    "whatif_scenarios": "scenario_id bigint, scenario string, filters string, changes string",
    "policy_documents": "doc_id bigint, fetched_at timestamp, path string, body string",
    "policy_passages": "passage_id bigint, text string, embedding array<float>",
    "policy_queries": "query_id bigint, query_text string, embedding array<float>",
    "word_vectors": "word_id bigint, word string, embedding array<float>",
    "tool_outputs": """
        output_id bigint, tool string, finished_at timestamp, scenario_id bigint, doc_id bigint,
        arguments string, payload string""",
    "chat_messages": """
        session_id bigint, turn int, role string, text string, is_quick_action boolean, sent_at timestamp""",
    "app_log_lines": "log_file string, line_no int, line string",
    "eval_scores": """
        score_id bigint, run_id bigint, scored_at timestamp, sheet string, agent string,
        relevance double, faithfulness double, safety double,
        llm_snapshot struct<relevance: double, faithfulness: double, safety: double>,
        topic_scores array<struct<faithfulness: double, answer_relevancy: double, context_precision: double>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null, so downstream code only has to handle nulls."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return nullify_non_finite(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_predictions(spark: SparkSession, data_dir: str, *epochs: str) -> DataFrame:
    """Read `scored_deliveries`, filtered to the given epochs."""
    return read_table(spark, data_dir, "scored_deliveries").where(
        col("epoch").isin(*epochs)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so match a single file with a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nullify_non_finite(reader.parquet(path))
