"""Jobs that report on the evaluation scores of the assistant's agents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from latecast.operators import marks
from latecast.session import run_concurrently
from latecast.sources.scratch import materialize
from latecast.sources.store import TableStore
from latecast.sources.tables import read_table

RUN_SCORES_TABLE = "judge_run_scores"
LATEST_SCORES_TABLE = "judge_latest_scores"
INITIAL_LOAD_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def judge_run_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Average the automated scores per run and agent, and export them as JSON with the pass/fail results."""
    report_df = materialize(
        marks.with_pass_flag(
            marks.aggregate_run_scores(read_table(spark, data_dir, "eval_scores"))
        ).drop("scored_at")
    )
    verdict_counts_df = report_df.groupBy("run_id").agg(
        expr("count_if(passed) AS agents_passed"),
        expr("count_if(NOT passed) AS agents_failed"),
    )
    TableStore(spark, store_dir).exports("json").write_all(
        {RUN_SCORES_TABLE: report_df, "judge_run_verdicts": verdict_counts_df}
    )
    return report_df


def judge_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Upsert run results into the table of latest scores per agent, in two loads split at `first_load_before`."""
    store = TableStore(spark, store_dir)
    results_df = materialize(
        marks.aggregate_run_scores(read_table(spark, data_dir, "eval_scores"))
    )
    in_initial_load = col("scored_at") < first_load_before
    upsert_results(store, results_df.where(in_initial_load))
    return upsert_results(store, results_df.where(~in_initial_load))


def judge_human_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare human and automated scores, flag those that diverge, and list the unscored rows."""
    store = TableStore(spark, store_dir)
    scores_df = read_table(spark, data_dir, "eval_scores")
    store.write_all(
        {
            "calibration": marks.calibration(scores_df),
            "calibration_unscored": marks.find_unscored_summaries(scores_df),
        }
    )
    return store.read("calibration")


def review_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that human summary scores equal the means of the underlying record-level scores."""
    return marks.reconcile_human_scores(read_table(spark, data_dir, "eval_scores"))


def retrieval_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's retrieval scores across topics and check them against the acceptance threshold."""
    return marks.evaluate_retrieval_quality(read_table(spark, data_dir, "eval_scores"))


def upsert_results(store: TableStore, results_df: DataFrame) -> DataFrame:
    """Upsert run results, updating an agent's latest scores when the incoming result is newer.

    Loads are idempotent and may arrive out of order. Agents missing from a load keep their existing rows.
    """
    latest_df = marks.get_latest_results(results_df)
    if store.exists(LATEST_SCORES_TABLE):
        latest_df = marks.get_latest_results(
            latest_df.unionByName(store.read(LATEST_SCORES_TABLE))
        )
    run_concurrently(
        store.spark,
        lambda: store.upsert(RUN_SCORES_TABLE, results_df, ["run_id", "agent"]),
        lambda: store.write(LATEST_SCORES_TABLE, latest_df),
    )
    return store.read(LATEST_SCORES_TABLE)
