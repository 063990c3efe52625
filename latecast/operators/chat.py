"""Parsing of chat sessions between planners and the assistant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from latecast.functions import chat
from latecast.functions.shapes import compute_once
from latecast.functions.text import normalize_text, null_to_empty
from latecast.operators.ranking import carry_forward

# The phrase the assistant uses to ask for confirmation.
CONFIRMATION_PROMPT = "Shall I proceed?"


def _get_planner_messages(messages: DataFrame) -> DataFrame:
    return messages.where("role = 'user'").select(
        "session_id", "turn", normalize_text(null_to_empty("text")).alias("message")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Flag each planner message as a confirmation, greeting or question. The flags are not mutually exclusive."""
    message = col("message")
    flags = {
        "is_confirmation": chat.is_confirmation(message),
        "is_greeting": chat.is_greeting(message),
        "is_question": chat.is_question(message),
    }
    return _get_planner_messages(messages).withColumns(flags).drop("message")


def build_action_plans(messages: DataFrame) -> DataFrame:
    """Extract each planner message's `requested` steps and add their prerequisites to form `planned`."""
    requests = _get_planner_messages(messages).withColumn(
        "requested", chat.extract_requested_steps(col("message"))
    )
    return requests.withColumn(
        "planned", chat.with_prerequisites(col("requested"))
    ).drop("message")


def extract_scenario_conditions(messages: DataFrame) -> DataFrame:
    """Extract scenario conditions from planner messages, dropping messages that mention none."""
    conditions = compute_once(chat.extract_conditions(col("message"))).alias(
        "conditions"
    )
    return (
        _get_planner_messages(messages)
        .select("session_id", "turn", conditions)
        .where("size(conditions) > 0")
    )


def match_confirmed_requests(messages: DataFrame) -> DataFrame:
    """For each standalone confirmation, return whether the assistant just prompted it and which request it approves."""
    text = null_to_empty("text")
    from_planner = col("role") == "user"
    flagged = messages.withColumn(
        "confirms", from_planner & chat.is_confirmation(normalize_text(text))
    )
    turns = flagged.select(
        "session_id",
        "turn",
        "confirms",
        ((col("role") == "assistant") & text.contains(CONFIRMATION_PROMPT)).alias(
            "prompt"
        ),
        when(from_planner & ~col("confirms"), struct("turn", text.alias("text"))).alias(
            "request"
        ),
    )
    return (
        carry_forward(turns, ["session_id"], "turn", ["prompt", "request"])
        .where("confirms")
        .selectExpr(
            "session_id",
            "turn",
            "ifnull(earlier_prompt, false) AS prompted",
            "if(earlier_prompt, earlier_request.turn, NULL) AS request_turn",
            "if(earlier_prompt, earlier_request.text, NULL) AS request_text",
        )
    )
