"""Parse the assistant's raw tool replies into validated, typed records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    ifnull,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    try_variant_get,
    when,
)

from latecast.functions.delivery import RISK_LEVELS, map_lookup
from latecast.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    extract_json_object,
    parse_json_entries,
)
from latecast.functions.numbers import parse_integer_id
from latecast.functions.shapes import all_of, compute_once, explode_variants
from latecast.functions.text import (
    SPACE_CHARS,
    contains_any,
    normalize_text,
    is_blank,
    null_to_empty,
    render_template,
    truncate_text,
    trimmed,
    strip_heading,
)
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import first_per_key
from latecast.session import temporary_settings

HORIZONS = ("quick-win", "short-term", "long-term")
# Minimum number of valid records for a reply to count as complete.
MIN_RECORDS = {"predict": 1, "diagnose": 1, "simulate": 1, "recommend": 9, "email": 3}
MIN_INSIGHT_LENGTH = 10
MIN_EMAIL_LENGTH = 100
# An insight must mention one of these model features.
FEATURE_PHRASES = (
    "schedule risk",
    "load strain",
    "km per",
    "vehicle type",
    "mode urgency",
    "weather severity",
    "carrier avg schedule",
    "carrier average schedule",
    "weight x distance",
    "weight-distance",
    "cost per kg",
)
# A subject line must state the delay severity with one of these words.
SEVERITY_WORDS = ("urgent", "significant", "moderate", "minor", "slight", "brief")
# A recommendation's quotes must contain one of these keywords, and its evidence one of these headings.
POLICY_KEYWORDS = ("ola", "penalty", "sla", "target", "threshold")
CONTEXT_MARKERS = ("SLA Knowledge Context", "SLA Reference")
SHORT_SUMMARY_THRESHOLD = 50
# Data types of the numeric record fields; all other fields are strings.
NUMERIC_FIELD_TYPES = {
    "total_deliveries": "bigint",
    "delayed_count": "bigint",
    "delay_rate_pct": "double",
}


@dataclass(frozen=True)
class RecordSpec:
    """The JSON key, fields and validation rule for the records in a tool's reply."""

    list_name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    rule: Callable[[Column], Column] | None = None

    def is_valid(self, record: Column) -> Column:
        has_required_fields = _has_fields(record, self.required)
        return (
            has_required_fields & self.rule(record)
            if self.rule
            else has_required_fields
        )


@dataclass(frozen=True)
class ContentCheck:
    """A content quality check on a tool's records; `fails` receives the lower-cased values of `fields`."""

    tool: str
    fields: tuple[str, ...]
    fails: Callable[..., Column]


TOOL_SPECS = {
    "predict": RecordSpec(
        "delayed_orders",
        ("delivery_id", "llm_insights"),
        rule=lambda record: length(record["llm_insights"]) >= MIN_INSIGHT_LENGTH,
    ),
    "diagnose": RecordSpec(
        "high_risk_patterns",
        ("pattern_type", "pattern_description", "risk_level", *NUMERIC_FIELD_TYPES),
    ),
    "simulate": RecordSpec(
        "simulations",
        ("delivery_id", "original_severity", "simulated_severity"),
        ("simulate_delay_reason",),
    ),
    "recommend": RecordSpec(
        "recommended_actions",
        (
            "action",
            "action_desc",
            "category",
            "dimension",
            "supporting_data",
            "sla_reference",
        ),
        rule=lambda record: record["category"].isin(*HORIZONS),
    ),
    "email": RecordSpec("content", ("email_content",), ("email_id",)),
}

CONTENT_CHECKS = {
    "no_feature": ContentCheck(
        "predict",
        ("llm_insights",),
        lambda text: ~contains_any(translate(text, "_", " "), FEATURE_PHRASES),
    ),
    "bad_risk_level": ContentCheck(
        "diagnose", ("risk_level",), lambda level: ~level.isin(*RISK_LEVELS)
    ),
    "unchanged_severity": ContentCheck(
        "simulate",
        ("original_severity", "simulated_severity"),
        lambda original, simulated: (original == simulated)
        | (original == "")
        | (simulated == ""),
    ),
    "blank_reference": ContentCheck("recommend", ("sla_reference",), is_blank),
    "short_email": ContentCheck(
        "email", ("email_content",), lambda text: length(text) < MIN_EMAIL_LENGTH
    ),
    "bad_subject": ContentCheck(
        "email",
        ("email_content",),
        lambda text: text.startswith("subject:")
        & ~contains_any(substring_index(text, "\n", 1), SEVERITY_WORDS),
    ),
}


def parse_replies(
    outputs: DataFrame, tools: Sequence[str] = tuple(TOOL_SPECS)
) -> DataFrame:
    """Parse each reply from the given tools once into `status`, `summary` and `records`.

    `records` holds the tool's list with all fields as strings, and is empty if the list is missing.
    Non-object entries become null without affecting other entries. LLM output can contain duplicate
    keys, in which case the last value is used.
    """
    fields = dict.fromkeys(
        field
        for tool in tools
        for field in TOOL_SPECS[tool].required + TOOL_SPECS[tool].optional
    )
    records_schema = (
        f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    )
    raw_records = try_element_at(
        "_object",
        map_lookup(col("tool"), {tool: TOOL_SPECS[tool].list_name for tool in tools}),
    )
    tool_outputs = outputs.where(col("tool").isin(*tools))
    status = (
        when(null_to_empty("payload") == "", "empty")
        .when(size("_object") > 0, "parsed")
        .otherwise("unparseable")
    )
    parsed_cols = {
        "status": status,
        "summary": expr("try_cast(try_element_at(_object, 'summary') AS string)"),
        "records": ifnull(try_variant_get(raw_records, "$", records_schema), array()),
    }
    with temporary_settings(outputs.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        parsed = tool_outputs.withColumn(
            "_object", compute_once(extract_json_object(col("payload")))
        )
    return parsed.withColumns(parsed_cols).drop("_object", "payload")


def explode_records(replies: DataFrame, tool: str) -> DataFrame:
    """Explode a tool's parsed replies into one row per `record`, with its 1-based `position`."""
    exploded = replies.where(col("tool") == tool).selectExpr(
        "*", "posexplode(records) AS (position, record)"
    )
    return exploded.withColumn("position", col("position") + 1).drop(
        "records", "summary", "status"
    )


def extract_valid_records(replies: DataFrame, tool: str) -> DataFrame:
    """Return a tool's valid records as a DataFrame with typed columns."""
    spec = TOOL_SPECS[tool]
    fields = [f"record.{name}" for name in spec.required + spec.optional]
    numeric_casts = {
        name: col(name).try_cast("double").try_cast(data_type)
        for name, data_type in NUMERIC_FIELD_TYPES.items()
        if name in spec.required
    }
    valid_records = explode_records(replies, tool).where(spec.is_valid(col("record")))
    return valid_records.select(
        "output_id", "finished_at", "scenario_id", "doc_id", "position", *fields
    ).withColumns(numeric_casts)


def count_validation_results(replies: DataFrame) -> DataFrame:
    """Count the total, valid (kept) and invalid (dropped) records in each parsed reply."""
    valid_count = coalesce(
        *[
            when(col("tool") == tool, size(F.filter("records", spec.is_valid)))
            for tool, spec in TOOL_SPECS.items()
        ]
    )
    counts = replies.select(
        "output_id",
        "tool",
        "status",
        size("records").alias("total_records"),
        valid_count.alias("kept_records"),
    )
    return counts.withColumn("dropped_records", expr("total_records - kept_records"))


def measure_completeness(replies: DataFrame) -> DataFrame:
    """Count, per tool, the replies that parsed successfully and those with at least `MIN_RECORDS` valid records."""
    counts = count_validation_results(replies).withColumn(
        "min_records", map_lookup(col("tool"), MIN_RECORDS)
    )
    return counts.groupBy("tool", "min_records").agg(
        expr("count(*) AS replies"),
        expr("count_if(status = 'parsed') AS readable"),
        expr("count_if(kept_records >= min_records) AS complete"),
        expr("100 * avg(int(kept_records >= min_records)) AS complete_pct"),
    )


def run_content_checks(replies: DataFrame) -> DataFrame:
    """Count the checked and failed records per parsed reply and applicable content check."""

    def build_check_counts(name: str, check: ContentCheck) -> dict[str, object]:
        checked_records = when(
            col("tool") == check.tool,
            F.filter("records", lambda record: _has_fields(record, check.fields)),
        )
        failed_records = F.filter(
            checked_records,
            lambda record: check.fails(
                *[lower(record[field]) for field in check.fields]
            ),
        )
        return {
            "check_name": name,
            "n_records": array_size(checked_records),
            "n_bad": array_size(failed_records),
        }

    results = replies.select(
        "output_id",
        explode_variants(
            build_check_counts(name, check) for name, check in CONTENT_CHECKS.items()
        ),
    )
    return results.where("n_records IS NOT NULL")


def run_context_checks(outputs: DataFrame) -> DataFrame:
    """Run one check per reply, depending on its tool: policy keywords in quotes, context block or summary length."""
    quotes = lower(concat_ws(" ", "records.sla_reference"))
    keywords = sort_array(
        array_intersect(lit(list(POLICY_KEYWORDS)), split(quotes, f"[{SPACE_CHARS}]+"))
    )
    is_recommendation = col("tool") == "recommend"
    parsed = parse_replies(outputs, ["recommend", "diagnose"]).select(
        "output_id",
        when(is_recommendation, "sla_keywords")
        .otherwise("summary_length")
        .alias("check_name"),
        when(is_recommendation, keywords).alias("keywords"),
        when(~is_recommendation, length(null_to_empty("summary"))).alias(
            "summary_chars"
        ),
    )
    passed = coalesce(
        array_size("keywords") > 0, col("summary_chars") > SHORT_SUMMARY_THRESHOLD
    )
    evidence_checks = outputs.where("tool = 'evidence'").select(
        "output_id",
        lit("context_block").alias("check_name"),
        contains_any(null_to_empty("payload"), CONTEXT_MARKERS).alias("passed"),
    )
    return evidence_checks.unionByName(
        parsed.withColumn("passed", passed), allowMissingColumns=True
    )


def with_insights(delayed_orders: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add each order's latest insight as `llm_insights` ('' if none), along with its `output_id`."""
    insights = _get_latest_notes(
        extract_valid_records(parse_replies(outputs, ["predict"]), "predict"),
        ["delivery_id"],
    )
    insights = insights.select("delivery_id", "llm_insights", "output_id")
    return lookup_join(
        delayed_orders.drop("llm_insights", "output_id"), insights, ["delivery_id"]
    ).fillna({"llm_insights": ""})


def with_reasons(simulated_orders: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add the latest delay reason for each simulated row's scenario and order ('' if none)."""
    join_keys = ["scenario_id", "delivery_id"]
    reason_col = "simulate_delay_reason"
    reasons = extract_valid_records(
        parse_replies(outputs, ["simulate"]), "simulate"
    ).where(col(reason_col) != "")
    latest = _get_latest_notes(reasons, join_keys).select(*join_keys, reason_col)
    return lookup_join(simulated_orders.drop(reason_col), latest, join_keys).fillna(
        {reason_col: ""}
    )


def extract_scenario_narratives(outputs: DataFrame) -> DataFrame:
    """Return each scenario's latest summary with the heading and order-count sentence removed."""
    summaries = parse_replies(outputs, ["simulate"]).where(
        isnotnull("scenario_id") & ~is_blank("summary")
    )
    latest = first_per_key(
        summaries, ["scenario_id"], [desc("finished_at"), desc("output_id")]
    )
    narrative = trimmed(
        regexp_replace(
            strip_heading("summary"), r"Analyzed \d+ simulated[^.\n]*\.\s*", ""
        )
    )
    return latest.select("scenario_id", narrative.alias("narrative"))


def summarise_tool_calls(
    outputs: DataFrame, max_value_length: int = 80, max_summary_length: int = 120
) -> DataFrame:
    """Return each call's truncated arguments, its fingerprint and the number of calls with that fingerprint."""

    def format_argument(entry: Column) -> Column:
        return concat_ws(
            "=",
            entry["key"],
            truncate_text(ifnull(entry["value"], lit("null")), max_value_length),
        )

    arguments = null_to_empty("arguments")
    formatted_args = concat(
        lit("("),
        array_join(transform(parse_json_entries(arguments), format_argument), ", "),
        lit(")"),
    )
    calls = outputs.withColumn(
        "fingerprint",
        sha2(
            render_template("{tool}|{request}", request=normalize_text(arguments)), 256
        ),
    )
    call_counts = calls.groupBy("fingerprint").agg(count("*").alias("same_calls"))
    summaries = calls.select(
        "output_id", ifnull(formatted_args, arguments).alias("brief"), "fingerprint"
    )
    return lookup_join(
        summaries.withColumn("brief", truncate_text(col("brief"), max_summary_length)),
        call_counts,
        ["fingerprint"],
    )


def _has_fields(record: Column, fields: Sequence[str]) -> Column:
    return all_of(record[field].isNotNull() for field in fields)


def _get_latest_notes(records: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest record per key, parsing `delivery_id` so that differently formatted ids match."""
    keyed_records = records.withColumn(
        "delivery_id", parse_integer_id("delivery_id")
    ).dropna(subset=keys)
    return first_per_key(
        keyed_records, keys, [desc("finished_at"), desc("output_id"), desc("position")]
    )
