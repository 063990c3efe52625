"""All replies, chat turns and log lines in this module are synthetic test data."""

import json

from latecast.operators import chat, marks, replies
from latecast.plans import assistant
from latecast.plans import marks as mark_jobs
from latecast.plans.sql import load_statement
from latecast.sources.tables import read_table
from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    table,
    to_sorted_tuples,
    write_table,
)


def test_writes_valid_records_to_typed_table_per_tool(spark, odd_dir, store):
    counts = records(assistant.tool_output_validation(spark, odd_dir, store.root.path))
    for tool in replies.TOOL_SPECS:
        assert (
            store.read(f"{tool}_records").count()
            == sum(row["kept_records"] for row in counts if row["tool"] == tool)
            > 0
        )
    metrics_df = (
        store.read("diagnose_records")
        .select("delayed_count", "delay_rate_pct")
        .distinct()
    )
    assert [dtype for _, dtype in metrics_df.dtypes] == [
        "bigint",
        "double",
    ] and to_sorted_tuples(metrics_df) == [(12, 12.0)]
    assert_same_rows(
        records(store.read("reply_problems")),
        [
            row
            for row in counts
            if row["status"] == "unparseable" or row["dropped_records"]
        ],
    )


def test_parsing_requires_exactly_one_complete_json_object(spark):
    cases = {
        '{"content": 1, "content": [{"email_content": null, "email_content": "last wins"}]}': (
            "parsed",
            1,
        ),
        '{"content": [{"email_content": "a } inside"}]} trailing prose': ("parsed", 1),
        '{"a": 1} and {"b": 2}': ("unparseable", 0),
        '{"a": 1},{"b": 2}] }': ("unparseable", 0),
        "{'a': 1}": ("unparseable", 0),
        '{"a": 1,}': ("unparseable", 0),
        '{"a":' + "[" * 5000 + "}": ("unparseable", 0),
    }
    outputs_df = table(
        spark,
        "tool_outputs",
        [
            {"output_id": output_id, "tool": "email", "payload": text}
            for output_id, text in enumerate(cases)
        ],
    )
    actual = to_sorted_tuples(
        replies.count_validation_results(replies.parse_replies(outputs_df)),
        "output_id",
        "status",
        "kept_records",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_corrupted_replies_with_duplicate_keys_match_strict_json_without_changing_spark_conf(
    spark,
):
    # Start from a valid reply and deliberately corrupt it at each position in turn.
    valid_payload = r'{"content": {"a": 1}, "content": [{"email_content": "it\"s\u0041"}, -1.5e3, null]}'
    noise_chars = ["", *"\"'\\,:[]{}0\n"]
    payloads = [
        valid_payload[:pos] + char + valid_payload[pos + skip :]
        for pos in range(len(valid_payload))
        for char in noise_chars
        for skip in (0, 1)
    ]

    def parse_with_stdlib(payload: str) -> tuple[str, int]:
        try:
            parsed = json.loads(payload[payload.find("{") : payload.rfind("}") + 1])
        except ValueError:
            return "unparseable", 0
        return "parsed", (
            len(parsed["content"]) if isinstance(parsed.get("content"), list) else 0
        )

    original_conf = spark.conf.getAll
    rows = [
        {"output_id": output_id, "tool": "email", "payload": text}
        for output_id, text in enumerate(payloads)
    ]
    counts_df = replies.count_validation_results(
        replies.parse_replies(table(spark, "tool_outputs", rows))
    )
    assert spark.conf.getAll == original_conf
    assert [
        row[1:]
        for row in to_sorted_tuples(counts_df, "output_id", "status", "total_records")
    ] == list(map(parse_with_stdlib, payloads))


def test_recommendation_page_lists_actions_with_evidence_and_policy_reference(
    spark, tmp_path, store
):
    action = {
        "action": "Add vans",
        "action_desc": "Two more.",
        "category": "Quick Win",
        "dimension": "region",
    }
    action |= {"supporting_data": "61% late", "sla_reference": "SLA 2.1"}
    payload = json.dumps(
        {
            "summary": "## Plan\nThe east struggles.",
            "recommended_actions": [None, action],
        }
    )
    write_table(
        tmp_path,
        "tool_outputs",
        [{"output_id": 1, "tool": "recommend", "payload": payload}],
    )
    assistant.recommendation_digest(spark, str(tmp_path), store.root.path)
    ((_, page),) = to_sorted_tuples(store.read("recommendation_pages"))
    assert (
        "The east struggles.\n\n#### Right away\n\n- **Add vans** [region]: Two more."
        in page
    )
    assert "Two more.\n  - Evidence: 61% late\n  - Policy: SLA 2.1" in page
    assert page.count("Nothing proposed.") == 2 and "## Plan" not in page


def test_matches_confirmation_to_request_regardless_of_turn_gap(spark):
    turns = {
        0: ("user", "Check the east"),
        5: ("user", "ok"),
        10**6: ("assistant", "Shall I proceed?"),
        2 * 10**9: ("user", " Yes!"),
    }
    messages_df = table(
        spark,
        "chat_messages",
        [
            {"session_id": 1, "turn": turn, "role": role, "text": text}
            for turn, (role, text) in turns.items()
        ],
    )
    assert to_sorted_tuples(chat.match_confirmed_requests(messages_df)) == [
        (1, 5, False, None, None),
        (1, 2 * 10**9, True, 0, "Check the east"),
    ]


def test_score_upserts_are_order_independent_and_idempotent(spark, odd_dir, store):
    results_df = marks.aggregate_run_scores(read_table(spark, odd_dir, "eval_scores"))
    for batch_filter in (
        "scored_at >= '2025-03-15'",
        "scored_at < '2025-03-15'",
        "agent = 'Email'",
    ):
        latest_df = mark_jobs.upsert_results(store, results_df.where(batch_filter))
    assert_same_rows(
        records(latest_df), run_sql(odd_dir, load_statement("judge_scores_upsert"))
    )
    assert_same_rows(
        records(store.read(mark_jobs.RUN_SCORES_TABLE)), records(results_df)
    )


def test_run_verdicts_and_unscored_rows_are_reported(spark, tmp_path, store):
    def make_score_row(sheet: str, agent: str | None, *values: float) -> dict:
        return {
            "score_id": 1,
            "run_id": 7,
            "scored_at": START,
            "sheet": sheet,
            "agent": agent,
            **dict(zip(marks.SCORE_CRITERIA, values)),
        }

    scores = [
        make_score_row("judge", "Email", 3, 3, 3),
        make_score_row("judge", "Predict", 3, 3, 2),
        make_score_row("summary", None),
        make_score_row("summary", "Emails", 4),
    ]
    data_dir = write_table(tmp_path, "eval_scores", scores)
    mark_jobs.judge_run_report(spark, data_dir, store.root.path)
    assert to_sorted_tuples(
        store.exports("json").read("judge_run_verdicts"),
        "run_id",
        "agents_passed",
        "agents_failed",
    ) == [(7, 1, 1)]
    assert mark_jobs.judge_human_calibration(spark, data_dir, store.root.path).isEmpty()
    assert to_sorted_tuples(store.read("calibration_unscored"), "agent") == [
        ("Emails",)
    ]
