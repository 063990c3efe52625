"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from latecast.catalog import jobs
from latecast.domain import EPOCHS
from latecast.ml.encoder import OrderEncoder
from latecast.operators.summaries import summary_cells
from latecast.sources.order_files import parse_order_lines
from latecast.sources.tables import read_predictions, read_table
from tests.support import get_query_plan, settings

# Methods whose bytecode exceeds this size are always interpreted by the JVM, never JIT-compiled.
JIT_LIMIT = 8000


def test_summaries_share_single_scan_with_filter_pushdown(spark, small_dir):
    plan = get_query_plan(summary_cells(read_predictions(spark, small_dir, *EPOCHS)))
    assert plan.count("FileScan") == 1 and "PushedFilters: [In(epoch" in plan


def test_summary_scan_prunes_unused_columns(spark, small_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_query_plan(jobs()["overall_delay_statistics"](spark, small_dir)),
    )
    assert "distance_km" in scanned_columns and not re.search(
        "delivery_id|delivery_partner|weather_condition", scanned_columns
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("engineer_delivery_features", 0),
        ("serving_group_means", 0),
        ("agent_result_checks", 0),
        ("chat_action_plans", 0),
        ("policy_chunks", 1),
        ("passage_cosine_top15", 1),
        ("review_detail_reconciliation", 1),
    ],
)
def test_job_plan_has_expected_shuffle_count(spark, small_dir, name, shuffles):
    plan = get_query_plan(jobs()[name](spark, small_dir))
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_agent_response_json_is_parsed_once_for_all_checks(spark, small_dir):
    assert (
        get_query_plan(jobs()["agent_result_checks"](spark, small_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_widest_projections_stay_under_jit_limit(spark, small_dir):
    history_df = read_table(spark, small_dir, "deliveries")
    encoded_df = OrderEncoder.fit(history_df, scaled=True).transform(history_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            encoded_df,
            parse_order_lines(read_table(spark, small_dir, "order_file_lines")),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                        ),
                    )
                )
                < JIT_LIMIT
            )
