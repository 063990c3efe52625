import pytest

from latecast.domain import CATEGORICAL_COLUMNS, DAILY, HIST
from latecast.errors import InvalidSetting
from latecast.operators.summaries import summary_cells
from latecast.plans import summaries
from latecast.plans.sql import load_statement
from latecast.sources import warehouse
from latecast.sources.store import TableStore
from latecast.sources.tables import read_predictions, read_table
from latecast.sources.warehouse import prediction_table_name
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    records,
    run_sql,
    stop,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def production(spark, odd_dir, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("production")))
    store.write("hist_summary_by_region", spark.range(99))
    summaries.build_summary_tables(spark, odd_dir, store.root.path)
    return store


def test_build_summary_tables_overwrites_twelve_tables_per_epoch(production, odd_dir):
    assert (
        len(production.names("hist_summary_"))
        == len(production.names("daily_summary_"))
        == 12
    )
    cells = [
        cell
        for cell in run_sql(odd_dir, load_statement("summary_cells"))
        if (cell["epoch"], cell["summary"]) == (HIST, "region")
    ]
    expected = [
        (
            cell["value_a"],
            cell["delayed_count"],
            round(cell["avg_distance_km"], 2),
            round(cell["avg_schedule_risk"], 4),
        )
        for cell in cells
    ]
    assert to_sorted_tuples(
        production.read("hist_summary_by_region"),
        "region",
        "delayed_count",
        "avg_distance_km",
        "avg_schedule_risk",
    ) == sorted(expected)
    assert ("medium", "50-200 km") in to_sorted_tuples(
        production.read("daily_summary_by_distance_category"),
        "distance_category",
        "distance_range",
    )
    assert production.read("daily_summary_by_mode_distance").columns[:2] == [
        "delivery_mode",
        "distance_category",
    ]


def test_overall_delay_statistics_match_sql_reference(spark, odd_dir):
    overall = {
        cell["epoch"]: cell
        for cell in run_sql(odd_dir, load_statement("summary_cells"))
        if cell["summary"] == "overall"
    }
    stats = records(summaries.overall_delay_statistics(spark, odd_dir))
    assert (
        len(stats) == 18
        and len(
            {(row["stat_id"], row["stat_name"], row["description"]) for row in stats}
        )
        == 9
    )
    for row in stats:
        column = row["stat_id"] + "_count" * row["stat_id"].startswith("severity")
        assert row["stat_value"] == pytest.approx(overall[row["epoch"]][column])


def test_seed_evaluation_store_overwrites_only_history_tables(
    spark, odd_dir, production, store
):
    store.write_all({"hist_summary_overall": spark.range(1), "notes": spark.range(2)})
    folders_before = {name: production.folders(name) for name in production.names()}
    copied = to_sorted_tuples(
        summaries.seed_evaluation_store(
            spark, odd_dir, store.root.path, production.root.path
        )
    )
    assert (
        all(matches_source for *_, matches_source in copied)
        and ("hist_summary_overall", 9, True) in copied
    )
    assert (
        store.names() == [*production.names("hist_"), "notes"]
        and store.read("notes").count() == 2
    )
    assert {
        name: production.folders(name) for name in production.names()
    } == folders_before


def test_checksum_depends_on_null_position_and_duplicates_but_not_row_order(spark):
    variants = [
        "(1, int(NULL))",
        "(int(NULL), 1)",
        "(1, 1), (1, 1), (2, 2)",
        "(1, 1), (2, 2), (2, 2)",
        "(2, 2), (1, 1), (2, 2)",
    ]
    checksums = [
        warehouse.compute_checksum(spark.sql(f"VALUES {rows}")).first()
        for rows in variants
    ]
    assert len(set(checksums)) == 4 and checksums[3] == checksums[4]


def test_retrying_failed_load_appends_batch_exactly_once(
    spark, small_dir, store, monkeypatch
):
    daily_df = read_predictions(spark, small_dir, DAILY)
    name = prediction_table_name(DAILY)
    store.write(prediction_table_name(HIST), spark.range(3))
    hist_folders = store.folders(prediction_table_name(HIST))
    warehouse.write_predictions(
        store, DAILY, daily_df.where("batch_date < '2025-03-10'")
    )
    batch_df = daily_df.where("batch_date >= '2025-03-10'")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(warehouse, "write_summaries", stop)
        warehouse.load_daily_predictions(store, batch_df, "append")
    warehouse.load_daily_predictions(store, batch_df, "append")

    assert to_sorted_tuples(store.read(name)) == to_sorted_tuples(
        daily_df.drop("epoch")
    )
    assert to_sorted_tuples(
        store.exports("csv").read(name, store.schema(name)).fillna("")
    ) == to_sorted_tuples(store.read(name).fillna(""))
    assert ("total_deliveries", daily_df.count()) in to_sorted_tuples(
        store.read("daily_summary_overall"), "stat_id", "stat_value"
    )
    assert ("daily_summary_by_region", "delay_rate", True) in to_sorted_tuples(
        store.read(warehouse.DICTIONARY_TABLE), "table_name", "column_name", "described"
    )
    assert (
        store.names(HIST) == [prediction_table_name(HIST)]
        and store.folders(prediction_table_name(HIST)) == hist_folders
    )
    with pytest.raises(InvalidSetting):
        warehouse.load_daily_predictions(store, batch_df, "merge")


def test_summary_refresh_is_incremental_on_append_and_full_on_replace(
    spark, odd_dir, store, monkeypatch
):
    daily_df = read_predictions(spark, odd_dir, DAILY)
    name = prediction_table_name(DAILY)
    scanned_counts = []
    monkeypatch.setattr(
        warehouse,
        "summary_cells",
        lambda df: scanned_counts.append(df.count()) or summary_cells(df),
    )
    early_df = daily_df.where("batch_date <= '2025-03-03'")
    late_df = daily_df.where("batch_date > '2025-03-03'")
    for batch_df, mode, expected_df in (
        (early_df, "replace", early_df),
        (late_df, "append", daily_df),
        (late_df, "replace", late_df),
    ):
        store.write(name, batch_df, mode)
        assert_same_rows(
            records(warehouse.refresh_summary_cells(store, DAILY)),
            records(summary_cells(expected_df)),
        )
    assert scanned_counts == [early_df.count(), late_df.count(), late_df.count()]


def test_refreshing_explicit_store_requires_mode_and_preserves_existing_rows_on_append(
    spark, small_dir, store
):
    daily_df = read_predictions(spark, small_dir, DAILY)
    name = prediction_table_name(DAILY)
    existing_df = daily_df.where("batch_date = '2025-03-04'")
    latest_df = daily_df.where("batch_date = '2025-03-16'")
    warehouse.write_predictions(store, DAILY, existing_df)
    with pytest.raises(InvalidSetting):
        summaries.refresh_daily_store(spark, small_dir, store.root.path)
    for mode, expected_df in (
        ("append", existing_df.union(latest_df)),
        ("replace", latest_df),
    ):
        result_df = summaries.refresh_daily_store(
            spark, small_dir, store.root.path, mode
        )
        assert set(to_sorted_tuples(result_df, "if_exists")) == {(mode,)}
        assert to_sorted_tuples(store.read(name)) == to_sorted_tuples(
            expected_df.drop("epoch")
        )


def test_column_dictionary_lists_every_table_except_itself(spark, small_dir, store):
    first_run, second_run = (
        to_sorted_tuples(summaries.column_dictionary(spark, small_dir, store.root.path))
        for _ in range(2)
    )
    expected = [
        (table, column, position, dtype)
        for table in ("deliveries", "daily_orders", "scored_deliveries")
        for position, (column, dtype) in enumerate(
            read_table(spark, small_dir, table).dtypes, 1
        )
    ]
    assert store.names() == [warehouse.DICTIONARY_TABLE], "no rows are copied"
    assert first_run == second_run and [row[:4] for row in first_run] == sorted(
        expected
    )
    assert all(
        described == (description != "") for *_, described, description in first_run
    )
    outcome_columns = {
        "actual_delayed",
        "actual_delay_hours",
        "predict_delay",
        "predict_severity",
        "predict_severity_label",
    }
    assert {row[1] for row in first_run if row[4]} == {
        "delivery_id",
        *CATEGORICAL_COLUMNS,
        "distance_km",
        "package_weight_kg",
        *outcome_columns,
    }
