"""Tests for publishing and validating large prediction tables."""

from pathlib import Path

from latecast.domain import DAILY
from latecast.session import PLAIN_CSV_ROWS
from latecast.sources import warehouse
from tests.support import settings, to_sorted_tuples


def test_large_csv_export_is_gzipped_and_readable_with_uncompressed_exports(
    spark, store
):
    df = spark.range(30).selectExpr(
        "id AS delivery_id", "id / 7 AS distance_km", "'a, \"b\"' AS region"
    )
    with settings(spark, {PLAIN_CSV_ROWS.key: "10"}):
        warehouse.write_predictions(store, DAILY, df.where("delivery_id >= 10"))
        warehouse.write_predictions(
            store, DAILY, df.where("delivery_id < 10"), "append"
        )
    table_name = warehouse.prediction_table_name(DAILY)
    exports = store.exports("csv")
    suffixes = [
        {path.suffix for path in Path(folder).glob("part-*")}
        for folder in exports.folders(table_name)
    ]
    assert suffixes == [{".gz"}, {".csv"}]
    assert (
        to_sorted_tuples(exports.read(table_name, df.schema))
        == to_sorted_tuples(store.read(table_name))
        == to_sorted_tuples(df)
    )
