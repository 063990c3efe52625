from collections import Counter
from datetime import date

import pytest

from latecast.errors import UnusableInput
from latecast.operators import cleaning, features, sampling
from latecast.operators.encoding import Indicators, Standardiser
from latecast.plans import preparation
from latecast.plans.sql import load_statement
from latecast.session import create_small_dataframe
from latecast.sources.scratch import Sized
from latecast.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA, read_table
from tests.support import (
    read_input_rows,
    get_query_plan,
    records,
    run_sql,
    table,
    to_sorted_tuples,
    write_table,
)


def hours(count: int) -> str:
    return f"1970-01-01 00:00:00.{count:09d}"


def test_missing_value_thresholds_are_inclusive_upper_bounds(spark):
    null_counts = {
        "a": 0,
        "b": 5,
        "c": 6,
        "d": 20,
        "e": 21,
        "f": 40,
        "g": 41,
        "delayed": 90,
    }
    rows = [
        [None if i < null_count else float(i) for null_count in null_counts.values()]
        for i in range(100)
    ]
    cleaned = cleaning.handle_missing_values(
        create_small_dataframe(
            spark, rows, ", ".join(f"{name} double" for name in null_counts)
        ),
        cleaning.HISTORY_POLICY,
    )
    assert dict(to_sorted_tuples(cleaned.strategies, "column_name", "strategy")) == {
        "a": "complete",
        "b": "drop_rows",
        "c": "impute",
        "d": "impute",
        "e": "manual_analysis_required",
        "f": "manual_analysis_required",
        "g": "drop_column",
        "delayed": "skipped",
    }
    cleaned_rows = to_sorted_tuples(cleaned.rows)
    assert len(cleaned_rows) == 95 and cleaned_rows[0] == (
        5.0,
        5.0,
        52.5,
        59.5,
        None,
        None,
        None,
        None,
    )


def test_cleaned_history_is_stored_without_dropped_columns(
    spark, small_dir, store, caplog
):
    cleaned_df = preparation.clean_delivery_history(
        spark, small_dir, store.root.path, unwanted=["region", "colour"]
    )
    assert set(cleaned_df.columns) - set(store.read("cleaned_history").columns) == {
        "delivery_status"
    }
    assert (
        "region" not in cleaned_df.columns and "absent columns: colour" in caplog.text
    )
    assert to_sorted_tuples(
        store.read("history_columns_to_analyse"), "column_name"
    ) == [("delivery_rating",)]
    assert ("package_weight_kg", "median") in to_sorted_tuples(
        store.read("history_cleaning_strategies"), "column_name", "method"
    )


def test_clean_history_normalises_column_names_and_requires_parseable_duration(spark):
    df = create_small_dataframe(
        spark,
        [("soon", None), (hours(3), hours(5))],
        "` Delivery Time Hours` string, `EXPECTED_time hours` string",
    )
    assert "slack_time" in cleaning.clean_history(df).rows.columns
    assert cleaning.clean_history(df.limit(0)).rows.isEmpty()
    with pytest.raises(UnusableInput, match="no duration"):
        cleaning.clean_history(df.limit(1))


def test_delay_imputation_uses_group_median_with_global_fallback(
    spark, tmp_path, store
):
    deliveries = [
        ("express", 5),
        ("express", 8),
        ("standard", 14),
        ("express", 4),
        ("two day", 1),
        (None, 4),
    ]
    rows = [
        {
            "delivery_id": i,
            "delivery_mode": mode,
            "weather_condition": "hot",
            "delayed": "Yes",
            "delivery_time_hours": hours(duration),
            "expected_time_hours": hours(4),
        }
        for i, (mode, duration) in enumerate(deliveries)
    ]
    targets_df = preparation.derive_delay_targets(
        spark, write_table(tmp_path, "deliveries", rows), store.root.path
    )
    assert to_sorted_tuples(
        targets_df.where("repaired"), "delivery_id", "delay_hours", "severity"
    ) == [
        (3, 2.5, 1),
        (4, 4.0, 2),
        (5, 4.0, 2),
    ]
    assert to_sorted_tuples(store.read("delay_target_repairs")) == [(6, 1, 2)]


def test_features_match_hand_computed_values(spark):
    order = {
        "delivery_partner": "p",
        "region": "r",
        "distance_km": 220.5,
        "package_weight_kg": 25.0,
        "delivery_cost": 500.0,
    }
    order |= {
        "expected_time_hours": hours(8),
        "weather_condition": "Stormy ",
        "delivery_mode": "same day",
        "vehicle_type": "truck",
    }
    (actual,) = to_sorted_tuples(
        features.with_features(table(spark, "deliveries", [order])),
        *features.ENGINEERED_FEATURES,
    )
    assert actual == pytest.approx(
        (
            5512.5,
            220.5 / 8.1,
            500 / 220.6,
            500 / 25.1,
            4,
            4,
            16,
            4,
            1378.125,
            27.2222,
            25.0,
            220.5,
        )
    )


def test_features_with_missing_source_columns_are_skipped_and_logged(
    spark, small_dir, caplog
):
    features_df = features.with_features(
        read_table(spark, small_dir, "deliveries").drop("package_weight_kg", "region")
    )
    skipped = set(features.ENGINEERED_FEATURES) - set(features_df.columns)
    assert skipped == {
        "weight_x_distance",
        "cost_per_kg",
        "vehicle_load_strain",
        "carrier_avg_weight",
        "region_avg_distance",
    }
    assert all(f"skipping feature {name}" in caplog.text for name in skipped)


def test_saved_indicators_reproduce_one_hot_encoding(spark, small_dir, store):
    expected_df = preparation.one_hot_encode_orders(spark, small_dir, store.root.path)
    actual_df = Indicators(Sized.of(store.read("trained_indicators"))).encode(
        read_table(spark, small_dir, "daily_orders")
    )
    assert to_sorted_tuples(actual_df, *expected_df.columns) == to_sorted_tuples(
        expected_df
    )


def test_scaling_handles_constant_and_all_null_columns(spark, tmp_path, store):
    write_table(
        tmp_path,
        "deliveries",
        [{"distance_km": 0.1, "delivery_cost": cost} for cost in (1.0, 5.0) * 3],
        files=2,
    )
    order = {
        "delivery_id": 1,
        "batch_date": date(2025, 3, 3),
        "distance_km": 2.1,
        "package_weight_kg": 1.0,
        "delivery_cost": 7.0,
    }
    scaled_df = preparation.standard_scale_orders(
        spark, write_table(tmp_path, "daily_orders", [order]), store.root.path
    )
    assert to_sorted_tuples(scaled_df)[0][2:] == (2.0, None, 2.0)
    assert ("delivery_cost", 3.0, 2.0) in to_sorted_tuples(store.read("trained_scales"))


def test_split_includes_each_labelled_delivery_once(spark, odd_dir):
    split_df = preparation.stratified_split(spark, odd_dir)
    expected = run_sql(odd_dir, load_statement("labelled_deliveries"))
    assert to_sorted_tuples(split_df, "delivery_id", "label") == sorted(
        (row["delivery_id"], row["delayed_flag"]) for row in expected
    )


def test_resampled_batches_contain_source_rows_in_exact_class_proportions(
    spark, small_dir, store
):
    sampled_rows = records(
        preparation.resample_daily_batches(spark, small_dir, store.root.path)
    )
    source_by_id = {
        row["delivery_id"]: row | {"delivery_status": None, "delivery_rating": None}
        for row in read_input_rows(small_dir, "deliveries")
    }
    assert all(
        {name: row[name] for name in ORDER_COLUMNS} == source_by_id[row["delivery_id"]]
        for row in sampled_rows
    )
    ids_per_batch = []
    for batch_no in (1, 2, 3):
        batch = sorted(
            (row for row in sampled_rows if row["batch_no"] == batch_no),
            key=lambda row: row["position"],
        )
        assert [row["position"] for row in batch] == list(range(1, 5001))
        assert Counter(row["delayed"] for row in batch) == {"yes": 1300, "no": 3700}
        assert 200 < sum(row["delayed"] == "yes" for row in batch[:1000]) < 320
        ids_per_batch.append(tuple(sorted((row["delivery_id"],) for row in batch)))
    assert len(set(ids_per_batch)) == 3
    assert (
        tuple(
            to_sorted_tuples(
                store.exports("csv").read("test_batch_2", ORDER_SCHEMA), "delivery_id"
            )
        )
        == ids_per_batch[1]
    )
    assert (3, "yes", 1300, 0.26) in to_sorted_tuples(store.read("test_batch_shares"))


@pytest.mark.parametrize("buckets", [3, sampling.DRAW_BUCKETS])
def test_sampling_is_uniform_over_duplicates_and_independent_of_input_order(
    spark, either_method, monkeypatch, buckets
):
    monkeypatch.setattr(sampling, "DRAW_BUCKETS", buckets)
    rows = [{"delivery_id": 1, "delayed": "yes"}] * 30 + [
        {"delivery_id": i, "delayed": "yes"} for i in range(2, 12)
    ]
    rows.append({"delivery_id": 99, "delayed": "Yes"})
    forward, backward = (
        to_sorted_tuples(
            sampling.sample_batches(
                table(spark, "deliveries", input_rows), {"yes": 2000}, [1]
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    id_counts = Counter(row[2] for row in forward)
    assert (
        forward == backward
        and set(id_counts) == set(range(1, 12))
        and id_counts[1] == pytest.approx(1500, abs=80)
    )
    with pytest.raises(UnusableInput, match="delayed = no"):
        sampling.sample_batches(
            table(spark, "deliveries", rows), {"yes": 1, "no": 1}, [1]
        )


def test_standardiser_computes_only_mean_and_population_stddev(spark, monkeypatch):
    df = spark.range(3).selectExpr("double(id) AS km")
    plans = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: plans.append(get_query_plan(self)) or original_collect(self),
    )
    assert Standardiser.fit(df, ["km"]).scales["km"] == pytest.approx(
        (1, (2 / 3) ** 0.5)
    )
    assert (
        len(plans) == 1 and "skewness" not in plans[0] and "stddev_samp" not in plans[0]
    )
