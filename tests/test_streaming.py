"""Test that streams produce the same tables regardless of how input arrives or when they are interrupted."""

from datetime import timedelta

import pytest

from latecast.domain import DAILY
from latecast.plans import streams
from latecast.plans.sql import load_statement
from latecast.sources.tables import stream_table
from latecast.sources.warehouse import prediction_table_name
from latecast.streaming.runner import start_stream
from tests.odd_tables import START
from tests.support import records, stop, to_sorted_tuples, write_table


def test_late_arriving_prediction_does_not_duplicate_alert(spark, tmp_path, store):
    prediction = {
        "delivery_id": 1,
        "epoch": DAILY,
        "predict_delay": 1,
        "region": "east",
        "scored_at": START,
    }
    streams.stream_delay_alerts(
        spark, write_table(tmp_path, "scored_deliveries", [prediction]), store.root.path
    )
    (queued_alert,) = records(store.read(streams.OUTBOX_TABLE))
    earlier_scored_at = START - timedelta(400)
    write_table(
        tmp_path,
        "scored_deliveries",
        [prediction | {"region": "west", "scored_at": earlier_scored_at}],
    )
    streams.stream_delay_alerts(spark, str(tmp_path), store.root.path)
    assert records(store.read(streams.OUTBOX_TABLE)) == [
        queued_alert | {"first_scored_at": earlier_scored_at}
    ]
    assert "the east region" in queued_alert["email_content"]
    assert any(
        (tmp_path / "store" / "checkpoints").rglob("*.changelog")
    ), "the state is not kept in RocksDB"


def test_stream_with_trigger_interval_keeps_processing_new_input(
    spark, tmp_path, store
):
    data_dir = write_table(tmp_path, "app_log_lines", [{"line_no": 1}])
    query = start_stream(
        stream_table(spark, data_dir, "app_log_lines"),
        store,
        "copy",
        "lines",
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path, "app_log_lines", [{"line_no": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(store.read("lines"), "line_no") == [(1,), (2,)]
