import math

import pytest

from latecast.operators import profiling
from latecast.plans import exploration
from latecast.session import create_small_dataframe
from tests.support import read_input_rows, records, to_sorted_tuples


def test_feature_is_binned_at_sixteen_distinct_values(spark):
    df = create_small_dataframe(
        spark,
        [(min(i, 14) ** 2, i**2, i % 2) for i in range(16)],
        "few int, many int, late int",
    )
    rates = to_sorted_tuples(
        profiling.compute_outcome_rates(df, ["few", "many"], "late")
    )
    assert ("few", 15, 196, 196, 2, 50) in rates and ("many", 1, 0, 15, 4, 50) in rates


def test_exploration_writes_plot_data_tables(spark, small_dir, store):
    summary_df = exploration.explore_delivery_history(spark, small_dir, store.root.path)
    for stage in ("before", "after"):
        counts_df = (
            store.read(f"histograms_{stage}").groupBy("column_name").sum("n_values")
        )
        assert to_sorted_tuples(counts_df) == to_sorted_tuples(
            summary_df.where(f"stage = '{stage}'"), "column_name", "n_values"
        )
    assert to_sorted_tuples(store.read("top_categories_before")) == to_sorted_tuples(
        exploration.category_pareto(spark, small_dir)
    )
    store.require(
        "top_categories_after",
        "outliers_before",
        "history_without_outliers",
        "correlations_after",
    )


def test_correlations_apply_custom_filter_and_exclude_binary_columns(spark, odd_dir):
    correlations_df = exploration.late_delivery_correlations(
        spark, odd_dir, "delivery_rating < 3", ["delivery_rating", "distance_km"]
    )
    assert to_sorted_tuples(correlations_df, "column_a", "column_b") == [
        ("distance_km", "distance_km")
    ]
    assert exploration.late_delivery_correlations(spark, odd_dir, "false").isEmpty()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_quartiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = read_input_rows(data_dir, "deliveries")
    for profile in records(exploration.approximate_numeric_profile(spark, data_dir)):
        values = sorted(
            value
            for row in history
            if (value := row[profile["column_name"]]) is not None
            and math.isfinite(value)
        )
        count = len(values)
        assert (profile["n_values"], profile["min_value"], profile["max_value"]) == (
            count,
            values[0],
            values[-1],
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (
                values[math.floor((quantile - 0.001) * count) - 1]
                <= profile[name]
                <= values[math.ceil((quantile + 0.001) * count)]
            )
        assert profile["upper_bound"] == pytest.approx(
            2.5 * profile["p75"] - 1.5 * profile["p25"]
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_distinct_counts_are_within_three_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    orders = read_input_rows(data_dir, "daily_orders")
    batch_counts = to_sorted_tuples(
        exploration.approximate_distinct_deliveries(spark, data_dir)
    )
    assert {batch for batch, *_ in batch_counts} == {
        str(row["batch_date"]) for row in orders
    } | {"all"}
    for batch, n_rows, estimate in batch_counts:
        ids = [
            row["delivery_id"]
            for row in orders
            if batch in ("all", str(row["batch_date"]))
        ]
        assert estimate <= n_rows == len(ids) and estimate == pytest.approx(
            len(set(ids)), rel=0.03, abs=2
        )


def test_raw_table_overview_matches_input_data(spark, small_dir):
    for overview in records(exploration.raw_table_overview(spark, small_dir)):
        rows = read_input_rows(small_dir, overview["table_name"])
        assert (overview["n_rows"], overview["distinct_ids"]) == (
            len(rows),
            len({row["delivery_id"] for row in rows}),
        )
        assert overview["complete_rows"] == sum(
            None not in row.values() for row in rows
        )
        assert sorted(
            overview["numeric_columns"]
            + overview["categorical_columns"]
            + overview["datetime_columns"]
        ) == sorted(rows[0])
