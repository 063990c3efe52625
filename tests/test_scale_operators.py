"""Test joins, ranking, quantiles and random splits against plain Python on the small- and large-data code paths."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, floor, lit, repeat, spark_partition_id

from latecast.operators.correlation import compute_correlation_matrix
from latecast.operators.joins import lookup_join
from latecast.operators.quantiles import exact_quantiles
from latecast.operators.ranking import (
    carry_forward,
    number_rows_distributed,
    number_rows,
    running_totals,
    top_k,
)
from latecast.operators.sampling import assign_random_splits, split_stratified
from latecast.session import HOT_KEY_ROWS, create_small_dataframe
from latecast.sources.scratch import Sized
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_query_plan,
    settings,
    to_sorted_tuples,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, either_method, how):
    df = create_small_dataframe(
        spark,
        [(1, "hot")] * 200 + [(2, None)] * 50 + [(3, "cold"), (4, "unknown")],
        "n int, key string",
    )
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert joined_df.columns[:2] == df.columns
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_large_lookup_is_not_broadcast_and_hot_key_duplicates_are_salted(spark):
    df = spark.range(0, 800, 1, 16).select(lit(7).alias("key"))
    lookup_df = spark.range(10).selectExpr("int(id) AS key")
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(Sized.of(df).rows, lookup_df, ["key"])
        assert re.search(r"SortMergeJoin \[key#\d+, _salt", get_query_plan(joined_df))
        rows_per_partition = Counter(
            partition
            for (partition,) in joined_df.select(spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 800 and max(rows_per_partition.values()) <= 500


def test_all_hot_keys_are_salted_regardless_of_key_count(spark):
    df = spark.range(0, 24_000, 1, 2).selectExpr("id % 12000 AS key")
    with settings(spark, {**LARGE_DATA_SETTINGS, HOT_KEY_ROWS.key: "1"}):
        joined_df = lookup_join(
            df,
            spark.range(12_000).selectExpr("id AS key", "2 AS n"),
            ["key"],
            "inner",
            "n",
        )
        key_partitions_df = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).distinct()
        # With four partitions, a key's two salted rows hash to the same partition 25% of the time.
        assert (
            joined_df.count() == 24_000
            and key_partitions_df.count() == pytest.approx(12_000 * 1.75, rel=0.02)
        )


def test_size_is_not_underestimated_for_repeated_values(spark):
    assert (
        Sized.of(
            spark.range(1000).select(repeat(lit("x"), 1000).alias("text"))
        ).size_bytes
        > 1_000_000
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 AS parity")
    top_df = top_k(df, ["parity"], [desc("id")], 2)
    assert to_sorted_tuples(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "Partial" in get_query_plan(top_df).rsplit("Exchange", 1)[1]


def test_row_numbers_are_consecutive_within_each_group(spark, either_method):
    rng = Random(1)
    groups = {
        "hot": [5] * 100 + rng.choices(range(10), k=100),
        None: [3, 1, 2],
        "single": [0],
    }
    df = create_small_dataframe(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        "g string, v int",
    )
    expected = [
        (group, value, position, len(values))
        for group, values in groups.items()
        for position, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert Counter(to_sorted_tuples(number_rows(df, ["g"], [desc("v")]))) == Counter(
        expected
    )
    assert number_rows(df.limit(0), [], ["v"]).isEmpty()


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = number_rows_distributed(
            spark.range(0, 400, 1, 8).selectExpr("int(id < 0) AS v"), [], ["v"]
        )
        assert len(numbered_df.where("v = 0").inputFiles()) > 3
        assert to_sorted_tuples(numbered_df, "position") == [
            (position,) for position in range(1, 401)
        ]


def test_running_totals(spark, either_method):
    weights = Random(2).choices(range(9), k=120)
    df = create_small_dataframe(
        spark,
        [(None, *pair) for pair in enumerate(weights)] + [("other", 0, 4)],
        "g string, v int, n bigint",
    )
    expected = [
        (None, value, cumsum, sum(weights))
        for value, cumsum in enumerate(accumulate(weights))
    ] + [("other", 0, 4, 4)]
    assert (
        to_sorted_tuples(
            running_totals(df, ["g"], ["v"], ["n"]), "g", "v", "running_n", "total_n"
        )
        == expected
    )


def test_exact_quantiles_match_numpy(spark, either_method):
    rng = Random(3)
    groups = {
        size: [rng.choice([1e9, rng.gauss(0, 5)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 11, 250)
    }
    groups[2001] = [round(rng.gauss(100, 1), 3) for _ in range(2001)]
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    fractions = {
        f"q{percent}": Fraction(percent, 100) for percent in (0, 10, 25, 50, 70, 100)
    }
    actual = to_sorted_tuples(
        exact_quantiles(
            create_small_dataframe(spark, rows, "g int, v double"),
            ["g"],
            "v",
            fractions,
        )
    )
    assert [row[0] for row in actual] == list(groups)
    for size, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[size], [float(q) for q in fractions.values()])
        )


def test_carry_forward_fills_across_blocks_without_values(spark):
    rng = Random(4)
    rows = [
        (key, step, step if rng.random() < 0.1 else None)
        for key in "ab"
        for step in rng.sample(range(-90, 90), 70)
    ]
    filled_df = carry_forward(
        create_small_dataframe(spark, rows, "key string, step int, v int"),
        ["key"],
        "step",
        ["v"],
        span=4,
    )
    expected = [
        (
            key,
            step,
            max(
                (
                    value
                    for other_key, other_step, value in rows
                    if other_key == key and other_step < step and value is not None
                ),
                default=None,
            ),
        )
        for key, step, _ in rows
    ]
    assert to_sorted_tuples(filled_df, "key", "step", "earlier_v") == sorted(expected)


def test_random_splits_have_exact_sizes_with_duplicates_and_ignore_partitioning(
    spark, either_method
):
    df = create_small_dataframe(
        spark,
        [("a", i) for i in range(100)] + [("a", 7)] * 200 + [("b", 1)],
        "g string, id int",
    )

    def collect_splits(source_df):
        return to_sorted_tuples(
            assign_random_splits(
                source_df,
                ["g"],
                ["id"],
                lambda count: [floor(count / 2), lit(0), floor(count / 10)],
            )
        )

    assignments = collect_splits(df)
    assert Counter((group, split) for group, _, split in assignments) == {
        ("a", 0): 150,
        ("a", 2): 30,
        ("a", 3): 120,
        ("b", 3): 1,
    }
    assert collect_splits(df.repartition(3)) == assignments


def test_stratified_split_has_exact_proportions_and_balanced_folds_for_any_stratum_size(
    spark,
):
    sizes = (1, 2, 3, 7, 13, 3000)
    df = create_small_dataframe(
        spark,
        [(size * 10_000 + i, size) for size in sizes for i in range(size)],
        "delivery_id bigint, s int",
    )
    split_rows = to_sorted_tuples(split_stratified(df, "s"))
    for size in sizes:
        fold_counts = Counter(
            fold for _, stratum, _, fold in split_rows if stratum == size
        )
        assert fold_counts.total() == size and fold_counts[None] == round(size * 0.2)
        assert (
            max(fold_counts[fold] for fold in range(3))
            - min(fold_counts[fold] for fold in range(3))
            <= 1
        )
    assert all(
        (dataset == "test") == (fold is None) for *_, dataset, fold in split_rows
    )

    test_ids = [(row[0],) for row in split_rows if row[2] == "test"]
    assert np.mean(
        [delivery_id % 10_000 for (delivery_id,) in test_ids]
    ) == pytest.approx(1500, abs=120)
    assert (
        to_sorted_tuples(
            split_stratified(df, "s", folds=5).where("dataset = 'test'"), "delivery_id"
        )
        == test_ids
    )
    assert (
        to_sorted_tuples(
            split_stratified(df, "s", seed=1).where("dataset = 'test'"), "delivery_id"
        )
        != test_ids
    )


def test_correlation_is_stable_for_large_offsets_and_null_for_constants(spark):
    noise = np.random.default_rng(5).normal(size=(300, 2))
    rows = [
        (1e9 + a, a + b, 0.1 if i % 2 else b, b if i % 2 else None)
        for i, (a, b) in enumerate(noise.tolist())
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matrix_df = compute_correlation_matrix(
            create_small_dataframe(
                spark, rows, "w double, x double, y double, z double"
            ),
            list("wxyz"),
        )
        actual = {(a, b): (count, value) for a, b, count, value in matrix_df.collect()}
    assert actual["w", "x"] == (
        300,
        pytest.approx(np.corrcoef(noise[:, 0], noise.sum(axis=1))[0, 1], abs=1e-6),
    )
    assert actual["y", "z"] == actual["z", "y"] == (150, None)
