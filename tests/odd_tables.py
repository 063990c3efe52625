"""Small input tables with data as dirty as their contracts allow, each split across several files.

All data here, including the chat turns, log lines and corrupted replies, is synthetic test data.
"""

import json
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from latecast.domain import SEVERITY_LABELS
from tests.support import write_table

START = datetime(2025, 3, 3, tzinfo=UTC)
CATEGORY_VALUES = {
    "delivery_partner": ["hot freight"] * 5
    + ["Hot Freight", "zügig post", "o'hare {region}", "", "配送", 'a,b "c"'],
    "package_type": ["books", "toys", "Toys", "spare parts", "spare-parts"],
    "vehicle_type": ["bike", "ev bike", "van", "truck", " TRUCK\t", "ev"],
    "delivery_mode": [
        "standard",
        "two day",
        "express",
        "same day",
        "Express",
        " express ",
        "overnight",
    ],
    "region": ["east", "west", "north", " EAST ", "\u00a0east"],
    "weather_condition": [
        "clear",
        "hot",
        "foggy",
        "rainy",
        "stormy",
        "STORMY",
        "rainy\r\n",
        "n/a",
    ],
}
MALFORMED_DURATIONS = [
    "",
    "soon",
    "1970-02-30 01:00:00",
    "1970-01-01 24:00:00",
    "4.",
    "x.7",
    "1970-01-02 07:30:00",
    "1.5\n",
]
WORDS = (
    "late parcels must reach the dépôt within two hours of a Storm 配送 x_1 42".split()
)


def write_all(data_dir: Path) -> str:
    builders = {
        "deliveries": deliveries,
        "daily_orders": daily_orders,
        "scored_deliveries": scored_deliveries,
        "whatif_scenarios": whatif_scenarios,
        "policy_documents": policy_documents,
        "policy_passages": policy_passages,
        "policy_queries": policy_queries,
        "word_vectors": word_vectors,
        "tool_outputs": tool_outputs,
        "chat_messages": chat_messages,
        "app_log_lines": app_log_lines,
        "eval_scores": eval_scores,
    }
    for table_name, build_rows in builders.items():
        random = Random(table_name)
        rows = build_rows(random)
        random.shuffle(rows)
        write_table(data_dir, table_name, rows, files=3)
    return str(data_dir)


def write_learnable_tables(data_dir: Path) -> str:
    """Write equally dirty orders whose delays follow a pattern that a model can learn."""
    random = Random("learnable")
    history = [
        generate_learnable_order(random, delivery_id) for delivery_id in range(2000)
    ]
    write_table(
        data_dir, "deliveries", history + history[:20] + history[:1] * 1000, files=2
    )
    orders = [
        {
            **generate_learnable_order(random, delivery_id),
            "batch_date": START.date(),
            "received_at": START,
        }
        for delivery_id in range(5000, 5500)
    ]
    write_table(data_dir, "daily_orders", orders + orders[:20], files=2)
    return write_table(data_dir, "whatif_scenarios", whatif_scenarios(random))


def write_minimal_tables(data_dir: Path) -> str:
    """Write tables with only their keys set, plus the one duration that history needs to pass validation."""
    delivery_key = {"delivery_id": 1, "batch_date": START.date()}
    tools = ("predict", "diagnose", "simulate", "recommend", "email", "evidence")
    sheets = ("judge", "summary", "detail")
    tables = {
        "deliveries": [{"delivery_id": 1, "expected_time_hours": "x.4"}],
        "daily_orders": [{**delivery_key, "received_at": START}],
        "scored_deliveries": [{**delivery_key, "epoch": "daily", "scored_at": START}],
        "whatif_scenarios": [{"scenario_id": 1}],
        "policy_documents": [
            {"doc_id": 1, "fetched_at": START + timedelta(9), "path": ""}
        ],
        "policy_passages": [{"passage_id": 1}],
        "policy_queries": [{"query_id": 1}],
        "word_vectors": [{"word_id": 1}],
        "tool_outputs": [
            {"output_id": output_id, "tool": tool, "finished_at": START}
            for output_id, tool in enumerate(tools)
        ],
        "chat_messages": [
            {"session_id": 1, "turn": 1, "role": "user", "sent_at": START}
        ],
        "app_log_lines": [{"log_file": "", "line_no": 1}],
        "eval_scores": [
            {"score_id": score_id, "run_id": 1, "scored_at": START, "sheet": sheet}
            for score_id, sheet in enumerate(sheets)
        ],
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


def maybe_missing(random: Random, value, missing_rate: float = 0.04):
    """Return the value or, with probability `missing_rate`, a missing one (None, or also NaN/inf for floats)."""
    if random.random() >= missing_rate:
        return value
    return random.choice([None, nan, inf, -inf]) if isinstance(value, float) else None


def generate_trip(random: Random) -> dict:
    categories = {
        name: maybe_missing(random, random.choice(values))
        for name, values in CATEGORY_VALUES.items()
    }
    distance = random.choice(
        [round(random.uniform(1, 300), 1)] * 12 + [50.0, 200.0, 120.5, 100.0, 0.0, -0.1]
    )
    weight = random.choice(
        [round(random.expovariate(0.1), 2)] * 12 + [15.65, 15.0, 27.25, -0.1]
    )
    return {
        **categories,
        "distance_km": maybe_missing(random, distance),
        "package_weight_kg": maybe_missing(random, weight, 0.15),
    }


def generate_order(random: Random, delivery_id: int) -> dict:
    def generate_duration() -> str | None:
        return random.choice(
            [f"1970-01-01 00:00:00.{random.randint(0, 12):09d}"] * 60
            + MALFORMED_DURATIONS
            + [None]
        )

    return {
        "delivery_id": delivery_id,
        **generate_trip(random),
        "delivery_time_hours": generate_duration(),
        "expected_time_hours": generate_duration(),
        "delayed": random.choice(
            ["yes", "no"] * 6 + [" Yes\t", "NO", "maybe", "", None]
        ),
        "delivery_status": maybe_missing(
            random, random.choice(["handed over", "lost"]), 0.8
        ),
        "delivery_rating": maybe_missing(
            random, float(random.choice([1, 2, 5, 10])), 0.2
        ),
        "delivery_cost": maybe_missing(
            random, round(random.lognormvariate(5, 1), 2), 0.4
        ),
    }


def generate_learnable_order(random: Random, delivery_id: int) -> dict:
    """Generate an order that takes an hour per 25 km (longer in storms), with the expected time set by its mode."""
    row = generate_order(random, delivery_id)
    distance = round(random.uniform(5, 300), 1)
    expected_hours = {"same day": 5, "express": 7, "two day": 12}.get(
        (row["delivery_mode"] or "").strip().lower(), 10
    )
    actual_hours = max(
        1,
        round(
            distance / 25
            + 2 * ((row["weather_condition"] or "").lower() == "stormy")
            + random.gauss(0, 0.7)
        ),
    )
    label = "yes" if actual_hours > expected_hours else "no"
    return row | {
        "distance_km": maybe_missing(random, distance, 0.02),
        "delivery_cost": maybe_missing(random, 5 * distance),
        "delivery_time_hours": maybe_missing(
            random, f"1970-01-01 00:00:00.{actual_hours:09d}"
        ),
        "expected_time_hours": random.choice(
            [f"1970-01-01 {expected_hours:02d}:00:00"] * 50 + ["soon"]
        ),
        "delayed": random.choice(
            [label] * 60 + [f" {label.upper()}", "yes", "maybe", None]
        ),
    }


def deliveries(random: Random) -> list[dict]:
    rows = [generate_order(random, i * 7 - 100) for i in range(300)]
    return rows + rows[:10] + [rows[17]] * 150


def daily_orders(random: Random) -> list[dict]:
    day_offsets = [0] * 100 + [1] * 20 + [2] * 5 + [3] * 2 + [9]
    rows = [
        {
            **generate_order(random, 5000 + random.randrange(110)),
            "batch_date": date(2025, 3, 3 + day),
            "received_at": START + timedelta(day),
        }
        for day in day_offsets
    ]
    return rows + [{**rows[0], "region": "highlands"}] * 30


def scored_deliveries(random: Random) -> list[dict]:
    def generate_row() -> dict:
        severity = random.choice([0, 0, 1, 1, 2, 3])
        label = random.choice(
            [SEVERITY_LABELS[severity]] * 9 + ["LONG", "a medium one", "", None]
        )
        return {
            "delivery_id": random.randrange(200),
            "epoch": random.choice(["hist", "daily"] * 10 + ["Daily"]),
            "dataset": random.choice(["train", "train", "test", None]),
            "batch_date": date(2025, 3, random.choice([3, 3, 3, 4, 5])),
            "scored_at": START + timedelta(minutes=random.randrange(9000)),
            **generate_trip(random),
            "actual_delayed": random.choice([0, 1] * 8 + [2, None]),
            "actual_delay_hours": maybe_missing(
                random, random.choice([0.0, 0.0, -1.0, 2.5, 3.0, 6.0, 11.0])
            ),
            "predict_delay": random.choice([int(severity > 0)] * 12 + [0, 1, -1, None]),
            "predict_severity": random.choice([severity] * 15 + [4, None]),
            "predict_severity_label": label,
            "delay_probability": maybe_missing(
                random, random.choice([0.5, round(random.random(), 2)])
            ),
            "predict_delay_hours": maybe_missing(random, random.uniform(0, 8)),
        }

    rows = [generate_row() for _ in range(500)]
    hot_key_row = {
        **rows[0],
        "epoch": "daily",
        "predict_delay": 1,
        "region": "east",
        "delivery_id": 107,
    }
    single_holdout_row = {
        **rows[1],
        "epoch": "hist",
        "dataset": "holdout",
        "actual_delayed": 1,
        "predict_delay": 0,
        "actual_delay_hours": 0.0,
    }
    no_delay_day_row = {
        **rows[2],
        "epoch": "daily",
        "batch_date": date(2025, 3, 1),
        "predict_delay": 0,
    }
    return rows + [hot_key_row] * 200 + [single_holdout_row, no_delay_day_row]


def whatif_scenarios(random: Random) -> list[dict]:
    def generate_conditions(columns: list[str], max_conditions: int) -> dict:
        return {
            column: random.choice(CATEGORY_VALUES[column] + ["unheard of"])
            for column in random.sample(columns, random.randint(0, max_conditions))
        }

    changeable_columns = ["delivery_mode", "weather_condition", "vehicle_type"]
    scenarios = [
        (
            json.dumps(generate_conditions(list(CATEGORY_VALUES), 2)),
            json.dumps(generate_conditions(changeable_columns, 3)),
        )
        for _ in range(50)
    ]
    rainy_change = '{"weather_condition": " Rainy"}'
    filters = [
        None,
        "",
        "[]",
        "null",
        '{"region": "east"',
        "{} {}",
        "{'region': 'east'}",
        '{"region": null}',
        '{"colour": 1}',
    ]
    filters += [
        json.dumps({"min_distance_km": minimum})
        for minimum in (120.5, " 200 ", "far", None, 1e9, "NaN")
    ]
    scenarios += [(text, rainy_change) for text in filters] + [
        ("{}", text) for text in (None, "rain", '{"region": "west"}')
    ]
    return [
        {"scenario_id": i, "filters": pair[0], "changes": pair[1]}
        for i, pair in enumerate(scenarios)
    ]


def generate_text(random: Random, num_words: int) -> str:
    return " ".join(random.choices(WORDS, k=num_words))


def policy_documents(random: Random) -> list[dict]:
    def generate_body() -> str:
        prefixes = ["# ", "## ", "### ", "#### ", "#", " # ", "", "", "", "\t"]
        lines = [
            random.choice(prefixes)
            + generate_text(random, random.choice([0, 2, 5, 5, 500]))
            for _ in range(random.randrange(14))
        ]
        return random.choice(["\n", "\r\n"]).join(lines)

    rows = [
        {
            "doc_id": doc_id,
            "fetched_at": START + timedelta(day),
            "path": "terms.md",
            "body": random.choice([text, text, generate_body(), None, " \n"]),
        }
        for doc_id, text in enumerate(generate_body() for _ in range(20))
        for day in random.sample(range(14), random.randint(1, 3))
    ]
    lengths = (1799, 2000, 2001, 3800, 3801)
    rows += [
        {
            "doc_id": length,
            "fetched_at": START,
            "path": "long.md",
            "body": ("😀é\rx" * length)[: length - 1] + ".",
        }
        for length in lengths
    ]
    return rows + rows[:5]


def vector(random: Random) -> list | None:
    valid = [random.gauss(0, 1) for _ in range(64)]
    invalid = [
        None,
        [],
        [0.0] * 64,
        valid[:63],
        [None, *valid[1:]],
        [nan, *valid[1:]],
        [-inf, *valid[1:]],
    ]
    return random.choice([valid] * 30 + invalid)


def policy_passages(random: Random) -> list[dict]:
    duplicate_vector = [float(random.randint(-3, 3)) for _ in range(64)]
    vectors = (
        [vector(random) for _ in range(80)]
        + [duplicate_vector] * 30
        + [[3 * x for x in duplicate_vector]] * 10
    )
    random.shuffle(vectors)
    return [
        {
            "passage_id": i - 5,
            "text": random.choice(
                [generate_text(random, 6)] * 5 + [None, "", "LATE DÉPÔT"]
            ),
            "embedding": embedding,
        }
        for i, embedding in enumerate(vectors)
    ]


def policy_queries(random: Random) -> list[dict]:
    texts = [None, " \t", "?!"] + [generate_text(random, 4) for _ in range(37)]
    return [
        {"query_id": i, "query_text": text, "embedding": vector(random)}
        for i, text in enumerate(texts)
    ]


def word_vectors(random: Random) -> list[dict]:
    words = [*WORDS, *WORDS[:5], "storm", "delivery", "region", "two hours", None]
    return [
        {"word_id": i, "word": word, "embedding": vector(random)}
        for i, word in enumerate(words)
    ]


def generate_tool_reply(random: Random, tool: str) -> str | None:
    def generate_record() -> object:
        base_id = random.choice([107, random.randrange(200)])
        delivery_id = random.choice(
            [
                f"{base_id}",
                f"{base_id}.0",
                f" {base_id}\t",
                f"0{base_id}",
                f"ORD-{base_id}",
                f"{base_id}.9",
                base_id,
            ]
        )
        fields = {
            "predict": {
                "delivery_id": delivery_id,
                "llm_insights": random.choice(
                    ["too short", "High Schedule_Risk", generate_text(random, 5)]
                ),
            },
            "diagnose": {
                **dict.fromkeys(["pattern_type", "pattern_description"], "x"),
                **dict.fromkeys(
                    ["total_deliveries", "delayed_count", "delay_rate_pct"], 12
                ),
                "risk_level": random.choice(["HIGH", "medium", "low", " high"]),
            },
            "simulate": {
                "delivery_id": delivery_id,
                "original_severity": random.choice(["Short", "Long", ""]),
                "simulated_severity": random.choice(["short", "Medium"]),
                "simulate_delay_reason": random.choice(
                    ["", " ", generate_text(random, 3)]
                ),
            },
            "recommend": {
                **{
                    name: generate_text(random, 2)
                    for name in ("action", "action_desc", "supporting_data")
                },
                "category": random.choice(
                    ["quick-win", "short-term", "long-term", "Quick Win", "someday"]
                ),
                "dimension": random.choice(
                    ["delivery_mode + region", " _region_ ", "a+b"]
                ),
                "sla_reference": random.choice(["SLA 4.2 ", "sla\t1.", "", "", " "])
                + generate_text(random, random.randrange(6)).replace("e ", "E\n "),
            },
            "email": {
                "email_content": random.choice(
                    ["Subject: Urgent", "SUBJECT: hi\nminor ", "Hello"]
                )
                + generate_text(random, random.choice([1, 30]))
            },
        }[tool]
        dirty_record = {
            name: maybe_missing(random, value, 0.03)
            for name, value in fields.items()
            if random.random() > 0.03
        }
        return random.choice(
            [dirty_record] * 25
            + [None, 5, "text", [dirty_record], json.dumps(dirty_record)]
        )

    records_key = {
        "predict": "delayed_orders",
        "diagnose": "high_risk_patterns",
        "simulate": "simulations",
        "recommend": "recommended_actions",
        "email": "content",
    }[tool]
    summary = random.choice(
        [
            None,
            "## Only a heading",
            "\n### Findings\r\n\r\n late ",
            "# Title\ntext",
            "#### Deep\ntext",
        ]
    )
    records = random.choice(
        [[generate_record() for _ in range(random.randrange(14))]] * 12
        + [None, "[]", generate_record()]
    )
    text = json.dumps(
        {"summary": summary, records_key: records}, ensure_ascii=random.random() < 0.5
    )
    corrupted = [
        None,
        "",
        " ",
        "{}",
        text[:-9],
        f"{text} or {{}}",
        f"{text}, {text}",
        f"{text}] {{}}",
        "} no {",
    ]
    return random.choice([text, f"Here:\n```json\n{text}\n```"] * 12 + corrupted)


def generate_evidence_report(random: Random) -> str | None:
    lines = [
        "## Overview",
        " highway ",
        "HIGH",
        "plain",
        "",
        "**" + generate_text(random, 30) + "\r",
        "### Retrieved Section 2",
        "### Retrieved Section x",
    ]
    report = "\n".join(
        random.choices(
            lines + ["--- SLA Knowledge Context ---"] * random.randrange(2),
            k=random.choice([0, 6, 120]),
        )
    )
    return maybe_missing(random, report)


def tool_outputs(random: Random) -> list[dict]:
    arguments = [
        None,
        "",
        "plain " * 30,
        "{}",
        "[1]",
        '{"a": 1} x',
        ' {"B": "é\\n", "a": null, "c": [1, {"d": true}], "e": 2.5} ',
    ]
    arguments += [
        json.dumps({"path": "😀" * length, "more": "m" * 50}) for length in (10, 80, 81)
    ] + [
        '{"A": "x"}',
        '{"a": "X"} ',
    ]
    return [
        {
            "output_id": output_id,
            "tool": tool,
            "finished_at": START + timedelta(hours=random.randrange(5)),
            "scenario_id": maybe_missing(random, random.randrange(50)),
            "doc_id": maybe_missing(random, random.choice([3, random.randrange(24)])),
            "arguments": random.choice(arguments),
            "payload": (
                generate_evidence_report(random)
                if tool in ("evidence", "other")
                else generate_tool_reply(random, tool)
            ),
        }
        for output_id, tool in enumerate(
            [
                "predict",
                "diagnose",
                "simulate",
                "recommend",
                "email",
                "evidence",
                "other",
            ]
            * 40
        )
    ]


def chat_messages(random: Random) -> list[dict]:
    phrases = [
        "What",
        "whatever",
        "isé",
        "how\rto deliver",
        "how\nto deliver",
        "run all",
        "on-time",
        "fix",
        "email",
        "what if",
        "?",
        "EV\t bike",
        "bike",
    ]
    phrases += [
        "Stormy",
        "éeast",
        "east_",
        "north-west",
        "same\rday",
        "same\nday",
        "twoday",
        "good \n weather",
        "hotel",
        "mistake",
        "trend",
    ]
    short_replies = [
        None,
        "",
        " YES!! ",
        "ok.",
        "ok?",
        "let's go",
        "yes please",
        "Thank you !",
        "y\n",
    ]

    def generate_message(session_id: int, turn: int) -> dict:
        role = random.choice(["user"] * 5 + ["assistant"] * 4 + ["system"])
        assistant_text = random.choice(
            ["Done. Shall I proceed?"] * 3 + ["shall i proceed?", None, "yes"]
        )
        user_text = random.choice(
            [" ".join(random.choices(phrases, k=3)), random.choice(short_replies)]
        )
        return {
            "session_id": session_id,
            "turn": turn,
            "role": role,
            "text": user_text if role == "user" else assistant_text,
            "sent_at": START,
        }

    turns_by_session = {
        1: random.sample(range(-(10**5), 10**6), 300),
        **{session_id: range(random.randrange(30)) for session_id in range(2, 30)},
    }
    return [
        generate_message(session_id, turn)
        for session_id, turns in turns_by_session.items()
        for turn in turns
    ]


def app_log_lines(random: Random) -> list[dict]:
    def generate_line() -> str | None:
        timestamp = (
            f"{START + timedelta(minutes=20 * random.randrange(60)):%Y-%m-%d %H:%M:%S}"
        )
        event = random.choice(
            ["request.received", "tool.call.completed", "llm.usage"] * 4
            + ["tool.call.started", "run.completed", "run.failed", "tool=x"]
        )
        metric_values = [
            "7",
            "0300001",
            "600000",
            "600001",
            "None",
            "",
            "-1",
            "1.5",
            "9" * 19,
        ]
        fields = [
            f"{key}={random.choice(metric_values)}"
            for key in (
                "duration_ms",
                "duration_ms",
                "prompt_tokens",
                "completion_tokens",
                "total_tokens",
            )
        ]
        fields += [
            f"tool={random.choice(['predict', 'predict', 'diagnose', 'Predict', '', 'a=b'])}",
            "subtool=x",
            "|",
            "",
        ]
        fields.append(f"request_id={random.choice(['hot', 'hot', '', *range(40)])}")
        message = " ".join([event, *random.sample(fields, 9)])
        valid_line = f"{timestamp} | INFO | desk | {message}"
        malformed_lines = [
            None,
            "Traceback:",
            valid_line[:25],
            f"{timestamp} |  | desk | {message}",
            f"{timestamp} | INFO | desk | ",
            valid_line.replace("-03-03", "-02-30"),
        ]
        return random.choice([valid_line] * 40 + malformed_lines)

    rows = [
        {
            "log_file": random.choice(["hot.log", f"{line_no % 9}.log"]),
            "line_no": line_no,
            "line": generate_line(),
        }
        for line_no in range(600)
    ]
    return rows + rows[:40] + rows[:1] * 100


def eval_scores(random: Random) -> list[dict]:
    def generate_scores(criteria: str, values: list[float]) -> dict:
        return {
            criterion: maybe_missing(random, random.choice(values))
            for criterion in criteria.split()
        }

    def generate_row(score_id: int) -> dict:
        sheet = random.choice(["judge", "summary", "detail", "detail", "Judge"])
        judge_sheet_agents = [
            "Predict",
            "Predict — Notes — More",
            "Predict - Notes",
            "Diagnose",
            "Email",
            " — ",
            None,
        ]
        other_sheet_agents = [
            "Simulated prediction",
            "EMAIL diagnosis",
            "Recommendations",
            "",
            None,
        ]
        topic_scores = [
            maybe_missing(
                random,
                generate_scores(
                    "faithfulness answer_relevancy context_precision", [0.4, 0.6, 0.8]
                ),
                0.2,
            )
            for _ in range(random.randrange(3))
        ]
        return {
            "score_id": score_id,
            "run_id": random.choice([1, random.randrange(25), random.randrange(25)]),
            "scored_at": START + timedelta(random.randrange(14)),
            "sheet": sheet,
            "agent": random.choice(
                judge_sheet_agents if sheet == "judge" else other_sheet_agents
            ),
            **generate_scores(
                "relevance faithfulness safety",
                [0.0, 1.0, 2.5, 3.0, 3.0, 3.01, 4.0, 5.0, 6.0],
            ),
            "llm_snapshot": maybe_missing(
                random,
                generate_scores("relevance faithfulness safety", [2.0, 4.5]),
                0.2,
            ),
            "topic_scores": maybe_missing(random, topic_scores, 0.2),
        }

    return [generate_row(score_id) for score_id in range(600)]
