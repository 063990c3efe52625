"""Tests for order file ingestion. All order lines here, valid and malformed, are synthetic."""

import csv
import re

from latecast.plans.preparation import order_files_ingest
from latecast.sources.order_files import (
    ORDERS_TABLE,
    QUARANTINE_TABLE,
    load_orders,
    parse_order_lines,
    read_lines,
)
from latecast.sources.tables import ORDER_COLUMNS
from tests.support import (
    assert_same_rows,
    read_input_rows,
    records,
    settings,
    table,
    to_sorted_tuples,
)

HEADER = ",".join(ORDER_COLUMNS)
NUMERIC_COLUMNS = [name for name, dtype in ORDER_COLUMNS.items() if dtype == "double"]


def make_order_line(**fields: str) -> str:
    return ",".join(
        {**dict.fromkeys(ORDER_COLUMNS, ""), "delivery_id": "7.0", **fields}.values()
    )


EDGE_CASE_FILES = {
    "plain.csv": [
        HEADER,
        make_order_line(region=" East ", distance_km="-1.5", delivery_cost="+3"),
        make_order_line(
            region='"a, ""b"""',
            package_type='""',
            delivery_rating='"4"',
            vehicle_type='12" van',
        ),
        make_order_line(delivery_partner='"' + 'long, ""note"" ' * 20_000 + '"'),
        *[
            make_order_line(delivery_id=value)
            for value in ("", "7.5", "-7", " 7", "9" * 19, "9" * 18, "٧")
        ],
        *[
            make_order_line(distance_km=value)
            for value in ("NaN", "1e3", " 1", "1.2.3", '"1,5"', "1d")
        ],
        make_order_line(region='"never closed'),
        make_order_line() + ",",
        HEADER,
        "7.0,cut",
        " \t",
        None,
    ],
    "shuffled.csv": [
        ",".join(
            [
                '"Note, free"',
                *[
                    f" {name.replace('_', ' ').upper()} "
                    for name in reversed(ORDER_COLUMNS)
                ],
            ]
        ),
        "x,9.5" + "," * 14 + "0012",
    ],
    "short_header.csv": [HEADER.removesuffix(",delivery_cost"), make_order_line()[:-1]],
    "no_header.csv": [None, make_order_line()],
    "header_only.csv": [HEADER],
}
EDGE_CASE_LINES = [
    {"file_name": name, "line_no": line_no, "line": line}
    for name, lines in EDGE_CASE_FILES.items()
    for line_no, line in enumerate(lines, 1)
]


def parse_with_csv_module(lines: list[dict]) -> list[dict]:
    csv.field_size_limit(10**6)
    fields_by_line = {
        (row["file_name"], row["line_no"]): next(csv.reader([row["line"]]))
        for row in lines
        if (row["line"] or "").strip()
    }
    rows = []
    for (file_name, line_no), values in fields_by_line.items():
        header = [
            name.strip().lower().replace(" ", "_")
            for name in fields_by_line.get((file_name, 1), [])
        ]
        record, parsed = dict(zip(header, values)), dict.fromkeys(ORDER_COLUMNS)
        if not set(header) >= set(ORDER_COLUMNS):
            status = "missing_column"
        elif len(values) != len(header):
            status = "bad_shape"
        elif not re.fullmatch(r"[0-9]{1,18}(\.0)?", record["delivery_id"]):
            status = "bad_id"
        elif not all(
            re.fullmatch(r"([+-]?[0-9]+(\.[0-9]+)?)?", record[name])
            for name in NUMERIC_COLUMNS
        ):
            status = "bad_number"
        else:
            status = "ok"
            parsed |= {
                name: float(record[name]) if name in NUMERIC_COLUMNS else record[name]
                for name in parsed
                if record[name]
            }
            parsed["delivery_id"] = int(record["delivery_id"].removesuffix(".0"))
        if line_no > 1:
            rows.append(
                {"file_name": file_name, "line_no": line_no, "status": status, **parsed}
            )
    return rows


def test_sample_file_parsing_matches_csv_module(spark, medium_dir):
    assert_same_rows(
        records(order_files_ingest(spark, medium_dir)),
        parse_with_csv_module(read_input_rows(medium_dir, "order_file_lines")),
    )


def test_edge_case_parsing_matches_csv_module(spark, either_method):
    parsed = records(
        parse_order_lines(table(spark, "order_file_lines", EDGE_CASE_LINES)).drop(
            "line"
        )
    )
    assert {row["status"] for row in parsed} == {
        "ok",
        "missing_column",
        "bad_shape",
        "bad_id",
        "bad_number",
    }
    assert_same_rows(parsed, parse_with_csv_module(EDGE_CASE_LINES))


def test_reload_appends_only_new_lines(spark, store):
    lines_df = table(spark, "order_file_lines", EDGE_CASE_LINES)
    load_orders(store, lines_df.where("line_no < 4"))
    parsed_df = load_orders(store, lines_df)
    assert to_sorted_tuples(store.read(ORDERS_TABLE)) == to_sorted_tuples(
        parsed_df.where("status = 'ok'").drop("status", "line")
    )
    assert to_sorted_tuples(store.read(QUARANTINE_TABLE)) == to_sorted_tuples(
        parsed_df.where("status != 'ok'"), "file_name", "line_no", "status", "line"
    )
    assert ("bad_shape", "7.0,cut") in to_sorted_tuples(
        store.read(QUARANTINE_TABLE), "reason", "line"
    )
    assert ("distance_km", "double", 5, 4) in to_sorted_tuples(
        store.read("orders_profile"),
        "column_name",
        "data_type",
        "n_rows",
        "missing_count",
    )


def test_loads_new_file_at_previously_ingested_path(spark, store):
    for ids in ("123", "456", "456"):
        lines = [
            HEADER,
            *[make_order_line(delivery_id=delivery_id) for delivery_id in ids],
        ]
        rows = [
            {"file_name": "orders.csv", "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
        load_orders(store, table(spark, "order_file_lines", rows))
    assert to_sorted_tuples(store.read(ORDERS_TABLE), "delivery_id") == [
        (i,) for i in range(1, 7)
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "depot").mkdir()
    for name, line_ending in (("a.csv", "\n"), ("depot/b.csv", "\r\n")):
        (tmp_path / name).write_text(
            "".join(
                f"{line_no if line_no % 7 else ''}{line_ending}"
                for line_no in range(1, 301)
            ),
            newline="",
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = to_sorted_tuples(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert lines == [
        (line_no, f"{line_no if line_no % 7 else ''}")
        for line_no in range(1, 301)
        for _ in range(2)
    ]
