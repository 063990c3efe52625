"""Evaluation of the assistant's agents: LLM judge scores per run and their calibration against human scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    substring_index,
    when,
)

from latecast.functions.delivery import map_lookup
from latecast.functions.numbers import finite_or_null
from latecast.functions.text import is_blank
from latecast.operators.joins import lookup_join
from latecast.operators.ranking import first_per_key
from latecast.sources.scratch import Sized

SCORE_CRITERIA = ("relevance", "faithfulness", "safety")
PASS_THRESHOLD = 3
RETRIEVAL_METRICS = ("faithfulness", "answer_relevancy", "context_precision")
RETRIEVAL_THRESHOLD = 0.6
# Keywords that map a free-text label to an agent. They are checked in this order, so
# 'Simulated prediction' maps to Simulate.
AGENT_KEYWORDS = {
    "simul": "Simulate",
    "diagnos": "Diagnose",
    "recommend": "Recommend",
    "email": "Email",
    "predict": "Predict",
}
# Human and LLM means are aligned if they differ by at most the tolerance, and divergent above the threshold.
ALIGNMENT_TOLERANCE = 1.0
DIVERGENCE_THRESHOLD = 1.5
MISMATCH_THRESHOLD = 0.01


def _mean_score(prefix: str = "") -> Column:
    return sum(
        finite_or_null(col(prefix + criterion)) for criterion in SCORE_CRITERIA
    ) / len(SCORE_CRITERIA)


def aggregate_run_scores(scores_df: DataFrame) -> DataFrame:
    """Average the LLM judge scores per run and agent, grouping 'Predict — Summary' under 'Predict'."""
    judge_df = scores_df.where("sheet = 'judge'").dropna(
        subset=["agent", *SCORE_CRITERIA]
    )
    results_df = judge_df.groupBy(
        "run_id", substring_index("agent", " — ", 1).alias("agent")
    ).agg(
        count("*").alias("n_marks"),
        F.max("scored_at").alias("scored_at"),
        *[avg(criterion).alias(criterion) for criterion in SCORE_CRITERIA],
    )
    return results_df.withColumn("mean_score", _mean_score())


def with_pass_flag(results_df: DataFrame) -> DataFrame:
    """Round `mean_score` and add a `passed` flag for scores that meet `PASS_THRESHOLD`."""
    rounded_score = F.round("mean_score", 6)
    return results_df.withColumns(
        {"mean_score": rounded_score, "passed": rounded_score >= PASS_THRESHOLD}
    )


def get_latest_results(results_df: DataFrame) -> DataFrame:
    """Return the latest result for each agent."""
    latest_df = first_per_key(
        results_df, ["agent"], [desc("scored_at"), desc("run_id")]
    )
    return latest_df.select(
        "agent", "run_id", "scored_at", *SCORE_CRITERIA, "mean_score"
    )


def calibration(scores_df: DataFrame) -> DataFrame:
    """Compare each fully scored human summary with the LLM judge scores of the agent matching its label.

    Use the agent's scores from the same run, falling back to its latest run. If the label matches no
    scored agent, use the LLM score snapshot stored in the sheet.
    """
    results = Sized.of(
        aggregate_run_scores(scores_df).where(
            col("agent").isin(*AGENT_KEYWORDS.values())
        )
    )
    latest_scores = dict(
        get_latest_results(results.rows).select("agent", "mean_score").collect()
    )
    agent_matches = [
        when(lower("agent").contains(keyword), agent)
        for keyword, agent in AGENT_KEYWORDS.items()
        if agent in latest_scores
    ]
    summaries_df = scores_df.where("sheet = 'summary'").dropna(subset=SCORE_CRITERIA)
    matched_df = summaries_df.withColumn(
        "matched_agent", coalesce(*agent_matches, lit(None).cast("string"))
    )
    run_means = results.select(
        "run_id", "agent AS matched_agent", "mean_score AS run_mean"
    )
    latest_mean = map_lookup(
        col("matched_agent"),
        {agent: latest_scores.get(agent) for agent in AGENT_KEYWORDS.values()},
    )
    llm_source = (
        when(isnull("matched_agent"), "snapshot")
        .when(isnull("run_mean"), "latest")
        .otherwise("run")
    )
    comparison_df = lookup_join(
        matched_df, run_means, ["run_id", "matched_agent"]
    ).select(
        "score_id",
        "run_id",
        "matched_agent",
        llm_source.alias("llm_source"),
        coalesce("run_mean", latest_mean, _mean_score("llm_snapshot.")).alias(
            "llm_mean"
        ),
        _mean_score().alias("human_mean"),
        ((least(*SCORE_CRITERIA) >= 1) & (greatest(*SCORE_CRITERIA) <= 5)).alias(
            "in_range"
        ),
    )
    flags = {
        "aligned": F.abs("diff") <= ALIGNMENT_TOLERANCE,
        "divergent": F.abs("diff") > DIVERGENCE_THRESHOLD,
    }
    return comparison_df.withColumn(
        "diff", expr("round(human_mean - llm_mean, 6)")
    ).withColumns(flags)


def find_unscored_summaries(scores_df: DataFrame) -> DataFrame:
    """Find human summaries that are missing a score, ignoring completely blank sheet rows."""
    has_content = ~is_blank("agent") | coalesce(*SCORE_CRITERIA).isNotNull()
    return (
        scores_df.where("sheet = 'summary'")
        .where(has_content & _mean_score().isNull())
        .select("score_id", "run_id", "agent", *SCORE_CRITERIA)
    )


def reconcile_human_scores(scores_df: DataFrame) -> DataFrame:
    """Check the human summary score against the mean record-level score for each run, agent and criterion."""
    human_df = scores_df.where(
        "agent IS NOT NULL AND (sheet = 'summary' OR (sheet = 'detail' AND relevance IS NOT NULL))"
    )
    criteria_sql = ", ".join(
        f"""struct('{criterion}' AS mark, count({criterion}) FILTER (WHERE sheet = 'detail') AS n_details,
                   avg({criterion}) FILTER (WHERE sheet = 'detail') AS detail_mean,
                   min_by({criterion}, score_id) FILTER (WHERE sheet = 'summary') AS summary_value)"""
        for criterion in SCORE_CRITERIA
    )
    aggregated_df = human_df.groupBy("run_id", "agent").agg(
        expr("any(sheet = 'detail') AS detailed"),
        expr(f"array({criteria_sql}) AS marks"),
    )
    abs_diff = expr("round(abs(detail_mean - summary_value), 6)")
    status = (
        when(abs_diff.isNull(), "missing")
        .when(abs_diff >= MISMATCH_THRESHOLD, "mismatch")
        .otherwise("ok")
    )
    return (
        aggregated_df.where("detailed")
        .select("run_id", "agent", inline("marks"))
        .withColumn("status", status)
    )


def evaluate_retrieval_quality(scores_df: DataFrame) -> DataFrame:
    """Average the retrieval metrics over each run's topics and flag whether all meet `RETRIEVAL_THRESHOLD`."""
    topics_df = (
        scores_df.where("sheet = 'judge'")
        .selectExpr("run_id", "explode(topic_scores) AS topic")
        .where("topic IS NOT NULL")
    )
    means = [
        F.round(avg(finite_or_null(col(f"topic.{metric}"))), 9).alias(metric)
        for metric in RETRIEVAL_METRICS
    ]
    pass_condition = " AND ".join(
        f"{metric} >= {RETRIEVAL_THRESHOLD}D" for metric in RETRIEVAL_METRICS
    )
    runs_df = topics_df.groupBy("run_id").agg(count("*").alias("n_topics"), *means)
    return runs_df.selectExpr(
        "*",
        "1 - faithfulness AS hallucination_rate",
        f"ifnull({pass_condition}, false) AS passed",
    )
