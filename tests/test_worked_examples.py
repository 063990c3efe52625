"""Test jobs on small inputs against hand-computed results. Replies, chat turns and log lines are synthetic."""

import json
from datetime import date

import pytest

from latecast.catalog import jobs
from tests.support import records, to_sorted_tuples, write_table

DAY = date(2025, 3, 3)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list[dict]):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return jobs()[name](spark, str(tmp_path))

    return run_job


def make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [
        {"delivery_id": delivery_id, **defaults, **dict(zip(columns.split(), row))}
        for delivery_id, row in enumerate(rows)
    ]


def make_holdout_rows(columns: str, *rows: tuple) -> list[dict]:
    return make_rows(columns, *rows, epoch="hist", dataset="test")


def replies(*payloads: tuple[str, object]) -> list[dict]:
    return [
        {
            "output_id": output_id,
            "tool": tool,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for output_id, (tool, payload) in enumerate(payloads)
    ]


def log(*messages: str) -> list[dict]:
    lines = [f"2025-03-03 10:00:00 | INFO | app | {message}" for message in messages]
    return [
        {"log_file": "a.log", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def test_cleaning_imputes_at_20_percent_missing_skips_at_40_and_nulls_column_above(run):
    rows = [
        (1.0, "west", 5.0, 7.0),
        (2.0, "west", 5.0, 7.0),
        (4.0, "east", 5.0),
        (90.0, "east"),
        (),
    ]
    orders = make_rows(
        "distance_km region package_weight_kg delivery_cost", *rows, batch_date=DAY
    )
    cleaned_df = run("clean_daily_orders", daily_orders=orders)
    actual = to_sorted_tuples(
        cleaned_df,
        "delivery_id",
        "distance_km",
        "region",
        "package_weight_kg",
        "delivery_cost",
    )
    assert (actual[0], actual[4]) == (
        (0, 1.0, "west", 5.0, None),
        (4, 3.0, "east", None, None),
    )


def test_tied_probabilities_produce_single_roc_point(run):
    scored = make_holdout_rows(
        "actual_delayed delay_probability",
        (1, 0.9),
        (1, 0.5),
        (0, 0.5),
        (0, 0.1),
        (1, None),
    )
    assert to_sorted_tuples(
        run("roc_curve_points", scored_deliveries=scored).drop("dataset")
    ) == [
        (0.1, 2, 2, 1, 1),
        (0.5, 2, 1, 1, 0.5),
        (0.9, 1, 0, 0.5, 0),
    ]


def test_class_report_computes_macro_and_weighted_averages(run):
    scored = make_holdout_rows(
        "actual_delay_hours predict_severity", (0.0, 0), (0.0, 0), (0.0, 1), (2.9, 1)
    )
    report = {
        row[1]: row[2:]
        for row in to_sorted_tuples(
            run("severity_class_report", scored_deliveries=scored)
        )
    }
    assert report == {
        "No Delay": pytest.approx((1, 2 / 3, 4 / 5, 3)),
        "Short (1-2h)": pytest.approx((1 / 2, 1, 2 / 3, 1)),
        "macro avg": pytest.approx((3 / 4, 5 / 6, 11 / 15, 4)),
        "weighted avg": pytest.approx((7 / 8, 3 / 4, 23 / 30, 4)),
    }


def test_regression_metrics_and_residuals_match_hand_computed_values(run):
    scored = make_holdout_rows(
        "actual_delay_hours predict_delay_hours",
        (0.0, 1.0),
        (2.0, 1.0),
        (4.0, 6.0),
        (None, 1.0),
    )
    (metrics,) = to_sorted_tuples(
        run("regression_metrics", scored_deliveries=scored).drop("dataset")
    )
    assert metrics == pytest.approx((3, 4 / 3, 2, 2**0.5, 1 / 4, 50, 2, 4, 2))
    residuals = to_sorted_tuples(
        run("delay_hours_residuals"), "bin", "n_rows", "mean_actual", "mean_residual"
    )
    assert residuals == [(1, 2, 1, 0), (15, 1, 4, -2)]


def test_integrity_checks_count_each_violation_type_separately(run):
    rows = [(1, 0, 0, "No Delay")] * 3 + [
        (2, 0, 1, "Short (1-2h)"),
        (2, 2, 1, "short"),
        (3, 1, 4, None),
    ]
    scored = make_holdout_rows(
        "delivery_id predict_delay predict_severity predict_severity_label", *rows
    )
    checks_df = run("prediction_integrity_checks", scored_deliveries=scored)
    single_violations = dict.fromkeys(
        [
            "conflicting_id",
            "bad_flag",
            "bad_severity",
            "flag_severity_clash",
            "bad_label",
        ],
        1,
    )
    assert dict(
        to_sorted_tuples(checks_df.where("epoch = 'hist'"), "check_name", "n_bad")
    ) == {"repeated_id": 3, **single_violations}
    assert (
        to_sorted_tuples(
            checks_df.where("epoch = 'daily'"), "n_rows", "n_bad", "passed"
        )
        == [(0, 0, False)] * 6
    )


def test_encoding_alignment_compares_normalized_categories(run):
    history = make_rows("delivery_mode", ("two day",), ("express",))
    orders = make_rows(
        "delivery_mode", (" Two-Day",), ("drone",), ("DRONE",), (None,), batch_date=DAY
    )
    assert to_sorted_tuples(
        run("encoding_alignment_report", deliveries=history, daily_orders=orders)
    ) == [
        (DAY, "delivery_mode_drone", "extra", 2),
        (DAY, "delivery_mode_express", "missing", 0),
    ]


def test_box_plot_whiskers_end_at_most_extreme_values_within_iqr_fences(run):
    history = make_rows("distance_km", (1.0,), (2.0,), (3.0,), (4.0,), (8.0,))
    box_plots_df = run("numeric_box_plots", deliveries=history).where(
        "column_name = 'distance_km'"
    )
    assert to_sorted_tuples(box_plots_df) == [("distance_km", 2, 3, 4, 1, 4, 0, 1)]


def test_log_parser_keeps_first_value_per_key_and_latency_report_sums_tool_durations(
    run,
):
    lines = log(
        "tool.call.completed request_id=r1 tool=predict | duration_ms=300 duration_ms=9",
        "tool.call.completed request_id=r1 tool= duration_ms=None",
        "run.failed request_id=r1 duration_ms=1200001",
        "",
    )
    parsed_df = run("parse_app_logs", app_log_lines=lines + lines[:1])
    assert to_sorted_tuples(
        parsed_df, "line_no", "parsed", "event", "tool", "duration_ms"
    ) == [
        (1, True, "tool.call.completed", "predict", 300),
        (2, True, "tool.call.completed", None, None),
        (3, True, "run.failed", None, 1_200_001),
        (4, False, None, None, None),
    ]
    assert to_sorted_tuples(run("request_latency_report")) == [
        ("r1", True, 1_200_001, 2, 300, True)
    ]


def test_scenario_conditions_match_whole_words_and_have_fixed_order(run):
    texts = [
        "EV bike, same-day, in the East, if THUNDERSTORMS come",
        "the eastern hotel",
        "a bike in good weather",
    ]
    messages = [
        {"session_id": 1, "turn": turn, "role": "user", "text": text}
        for turn, text in enumerate(texts)
    ]
    assert to_sorted_tuples(
        run("chat_scenario_conditions", chat_messages=messages), "turn", "conditions"
    ) == [
        (0, ["stormy weather", "east region", "same day mode", "ev bike"]),
        (2, ["clear weather", "bike"]),
    ]


def test_email_reply_completeness_requires_three_valid_records(run):
    email = {"email_content": "Hello"}
    outputs = replies(
        ("email", {"content": [email] * 3}),
        ("email", {"content": [email, email, {}]}),
        ("email", "{cut"),
    )
    (actual,) = records(run("reply_completeness", tool_outputs=outputs))
    assert [actual[column] for column in ("replies", "readable", "complete")] == [
        3,
        2,
        1,
    ]


def test_reply_context_checks_report_pass_or_fail_per_reply(run):
    outputs = replies(
        (
            "recommend",
            {
                "recommended_actions": [
                    {"sla_reference": "The SLA\ttarget"},
                    None,
                    {"sla_reference": "OLA"},
                ]
            },
        ),
        ("recommend", {"recommended_actions": [{"sla_reference": "target. slab"}]}),
        ("recommend", None),
        ("diagnose", {"summary": " " * 50 + "😀"}),
        ("diagnose", {"summary": "😀" * 50}),
        ("evidence", "See the SLA Reference"),
        ("evidence", "sla knowledge context"),
        ("predict", {"summary": "not checked"}),
    )
    assert to_sorted_tuples(run("reply_context_checks", tool_outputs=outputs)) == [
        (0, "sla_keywords", True, ["ola", "sla", "target"], None),
        (1, "sla_keywords", False, [], None),
        (2, "sla_keywords", False, [], None),
        (3, "summary_length", True, None, 51),
        (4, "summary_length", False, None, 50),
        (5, "context_block", True, None, None),
        (6, "context_block", False, None, None),
    ]
