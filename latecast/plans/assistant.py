"""Jobs that analyse the planning assistant's tool replies, chat messages and logs."""

from pyspark.sql import DataFrame, SparkSession

from latecast.operators import chat, logs, recommendations, replies
from latecast.sources.scratch import materialize
from latecast.sources.store import TableStore
from latecast.sources.tables import read_table


def tool_output_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write valid reply records to one typed table per tool, and return valid and dropped counts per reply."""
    parsed = materialize(
        replies.parse_replies(read_table(spark, data_dir, "tool_outputs")).drop(
            "arguments", "summary"
        )
    )
    counts = replies.count_validation_results(parsed)
    tables = {
        f"{tool}_records": replies.extract_valid_records(parsed, tool)
        for tool in replies.TOOL_SPECS
    }
    TableStore(spark, store_dir).write_all(
        {
            **tables,
            "reply_problems": counts.where(
                "status = 'unparseable' OR dropped_records > 0"
            ),
        }
    )
    return counts


def agent_result_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the content checks on every reply and count the failing records."""
    return replies.run_content_checks(
        replies.parse_replies(read_table(spark, data_dir, "tool_outputs"))
    )


def reply_context_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reply-level checks for policy keywords in quotes, a context block, or a summary of adequate length."""
    return replies.run_context_checks(read_table(spark, data_dir, "tool_outputs"))


def reply_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each tool's replies contain the required number of valid records."""
    return replies.measure_completeness(
        replies.parse_replies(read_table(spark, data_dir, "tool_outputs"))
    )


def tool_call_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tool call for the audit trail, and fingerprint it to detect duplicate requests."""
    return replies.summarise_tool_calls(read_table(spark, data_dir, "tool_outputs"))


def recommendation_digest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group each reply's recommended actions by horizon, and store each reply as a Markdown page."""
    parsed = materialize(_read_recommendations(spark, data_dir))
    TableStore(spark, store_dir).write(
        "recommendation_pages", recommendations.render_markdown(parsed)
    )
    return recommendations.digest(parsed)


def recommendation_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recommendation's policy quote is grounded in its source document."""
    outputs = read_table(spark, data_dir, "tool_outputs")
    documents = read_table(spark, data_dir, "policy_documents")
    return recommendations.check_quote_grounding(outputs, documents)


def recommendation_topic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to two recommendations with quotes per reply and horizon, and build a retrieval query for each."""
    topics = recommendations.sample_evaluation_topics(
        _read_recommendations(spark, data_dir)
    )
    return topics.select(
        "output_id", "position", "category", "primary_dimension", "retrieval_query"
    )


def chat_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planner message as a confirmation, a greeting or a question."""
    return chat.classify_messages(read_table(spark, data_dir, "chat_messages"))


def chat_action_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each planner message with the analyses it requests, and add their prerequisites."""
    return chat.build_action_plans(read_table(spark, data_dir, "chat_messages"))


def chat_scenario_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weather, region, mode and vehicle conditions that planner messages mention."""
    return chat.extract_scenario_conditions(
        read_table(spark, data_dir, "chat_messages")
    )


def chat_confirmed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each standalone confirmation in a chat to the request it approved."""
    return chat.match_confirmed_requests(read_table(spark, data_dir, "chat_messages"))


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the application log into typed events, deduplicating lines that were shipped more than once."""
    return logs.parse_lines(read_table(spark, data_dir, "app_log_lines")).distinct()


def tool_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's execution times with its latency threshold."""
    return logs.tool_latencies(read_table(spark, data_dir, "app_log_lines"))


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each completed request with the end-to-end latency threshold, and report the time spent in tools."""
    return logs.run_latencies(read_table(spark, data_dir, "app_log_lines"))


def request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each request whether the prediction and the diagnosis were under an hour old."""
    return logs.output_freshness(read_table(spark, data_dir, "app_log_lines"))


def _read_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.parse_recommendation_replies(
        read_table(spark, data_dir, "tool_outputs")
    )
