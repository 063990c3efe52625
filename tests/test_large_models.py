"""Tests that large-table preparation, fitting, tuning and scoring match the small-table code paths."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import expr

from latecast.ml import families, growing, trees
from latecast.ml.binned_rows import BinnedRows, Splits
from latecast.ml.encoder import OrderEncoder
from latecast.ml.examples import build_delay_examples, held_for_fitting
from latecast.ml.fitted import with_model_output
from latecast.ml.routes import TreeRouter, make_split_mask_fn
from latecast.ml.tally import HistogramBuilder
from latecast.operators import metrics
from latecast.operators.copies import deduplicate_rows
from latecast.operators.packs import repartition_packed
from latecast.session import BLOCK_ROWS, BROADCAST_BYTES, DENSE_SLOTS, TREE_ROWS
from tests.support import (
    compute_pairwise_auc,
    get_query_plan,
    settings,
    stop,
    table,
    to_sorted_tuples,
)

LARGE_MODEL_SETTINGS = {TREE_ROWS.key: "0", BLOCK_ROWS.key: "5000"}


@pytest.fixture(scope="module")
def orders(spark):
    """Return synthetic orders whose `label`, in hours, depends on distance and weather."""
    rng = np.random.default_rng(1)
    rows = [
        {
            "delivery_id": i,
            "delivery_partner": f"carrier {rng.integers(5)}",
            "weather_condition": [None, "clear", " Clear", "rainy"][rng.integers(4)],
            "distance_km": rng.uniform(0, 300),
            "package_weight_kg": float(rng.integers(20)),
            "delivery_rating": rng.normal(),
        }
        for i in range(1_500)
    ]
    label_expr = "distance_km / 60 + 2 * int(weather_condition <=> 'rainy') + delivery_rating AS label"
    return table(spark, "deliveries", rows).selectExpr(
        "*", label_expr, "'train' AS dataset", "int(delivery_id % 2) AS fold"
    )


@pytest.fixture(scope="module")
def encoder(orders):
    return OrderEncoder.fit(orders, scaled=True)


@pytest.fixture
def hours(spark, encoder, orders):
    with (
        settings(spark, LARGE_MODEL_SETTINGS),
        held_for_fitting(encoder, orders, "fold") as train_df,
    ):
        yield train_df


@pytest.fixture
def delays(hours):
    return hours.withColumn("label", expr("int(label > 3)"))


@pytest.fixture
def grades(hours):
    return families.with_class_metadata(
        hours.withColumn("label", expr("int(label > 2) + int(label > 4)")), 3
    )


def record_calls(monkeypatch, target, name: str) -> list:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize("class_weights", [(1.0, 1.0, 1.0), ()])
def test_batching_small_nodes_preserves_histograms(monkeypatch, class_weights):
    rng = np.random.default_rng(2)
    splits = Splits([range(9), [], range(255)], [4, 0, 3])
    codes = np.array(
        [rng.integers(size + 1, size=3_000) for size in splits.per_input], np.uint8
    )
    block = {
        "number": 0,
        "lane": 0,
        "codes": codes,
        "label": rng.integers(3, size=3_000).astype(float),
    }
    params = growing.Rules(9, class_weights, "gini", slots_per_node=4, bootstrap=True)
    tree = growing.Tree(np.full(1, -1), np.full(1, -1), np.zeros(1))
    nodes = np.zeros(1, int)
    for depth in range(params.depth):
        level_pass = growing.LevelPass(splits, params, depth, 1, {0: (tree, nodes)})
        histograms = []
        for node_size_threshold in (1, 100, 10_000):
            monkeypatch.setattr("latecast.ml.routes.CROWD", node_size_threshold)
            histograms.append(next(level_pass.add_up(block))[1])
        assert np.array_equal(histograms[0], histograms[1]) and np.array_equal(
            histograms[0], histograms[2]
        )
        assert histograms[0].itemsize <= 2 or not class_weights
        tree, nodes = growing._split_nodes(
            tree, nodes, params, *level_pass.choose((0, histograms[0]))[1]
        )
    assert len(tree.split) > 50


def test_multi_pass_training_builds_same_forest_and_cleans_up_shuffles(
    hours, monkeypatch
):
    params = growing.Rules(3, slots_per_node=8, bootstrap=True)
    with BinnedRows(hours, 32) as binned_rows:
        expected = growing.grow_trees(binned_rows, params, 2)
        monkeypatch.setattr(growing, "FEW_CANDIDATES", 0)
        monkeypatch.setattr(growing, "CANDIDATES_PER_PASS", 1)
        shuffle_calls, cleanup_calls = (
            record_calls(monkeypatch, RDD, name)
            for name in ("reduceByKey", "cleanShuffleDependencies")
        )
        actual = growing.grow_trees(binned_rows, params, 2)
        assert len(shuffle_calls) == len(cleanup_calls) > params.depth
    assert [tree.split.tolist() for tree in actual] == [
        tree.split.tolist() for tree in expected
    ]


def test_deduplication_does_not_shuffle_unique_rows(spark):
    rows = [(i, "a") for i in range(50)] + [
        (3, "a"),
        (4, "b"),
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    with settings(spark, {BLOCK_ROWS.key: "10"}):
        deduped_df = deduplicate_rows(
            spark.createDataFrame(rows, "id long, value string"), "id"
        )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        set(rows), key=str
    )
    assert "LeftAnti" in get_query_plan(
        deduped_df
    ) and "hashpartitioning" not in get_query_plan(deduped_df)


def test_large_table_is_cached_without_vectors_and_yields_same_features(
    spark, encoder, orders, hours
):
    assert "UDF(" not in get_query_plan(hours.select("label"))
    with (
        settings(spark, {TREE_ROWS.key: "5000", DENSE_SLOTS.key: "0"}),
        held_for_fitting(encoder, orders) as small_df,
    ):
        assert hours.select("features", "label").collect() == small_df.collect()


def test_feature_vectors_can_be_cached_for_reuse(spark, encoder, orders):
    with (
        settings(spark, LARGE_MODEL_SETTINGS),
        held_for_fitting(encoder, orders, inputs=["features"]) as train_df,
    ):
        assert train_df.is_cached and train_df.columns == ["features", "label"]


def assert_same_scores(model, df) -> None:
    actual_df, expected_df = (
        with_model_output(model, input_df, "y").select("y")
        for input_df in (df, df.select("features"))
    )
    assert "UDF(" not in get_query_plan(actual_df) and "UDF(" in get_query_plan(
        expected_df
    )
    assert np.ravel(actual_df.collect()) == pytest.approx(
        np.ravel(expected_df.collect()), rel=1e-9, abs=1e-9
    )


@pytest.mark.parametrize(
    "family", ["lasso", "decision_tree", "random_forest", "boosted_trees"]
)
def test_regressor_column_scoring_matches_vector_scoring(hours, family):
    estimator = families.build_regressors()[family]
    assert_same_scores(with_fast_params(estimator).fit(hours), hours)


def with_fast_params(estimator):
    return estimator.setParams(
        **dict.fromkeys(
            filter(estimator.hasParam, ["maxIter", "numTrees", "maxDepth"]), 3
        )
    )


@pytest.mark.parametrize(
    "family",
    [
        "logistic",
        "decision_tree",
        "random_forest",
        "boosted_trees",
        "linear_svm",
        "naive_bayes",
    ],
)
def test_classifier_column_scoring_matches_vector_scoring(delays, family):
    assert_same_scores(
        with_fast_params(families.build_classifiers()[family]).fit(delays), delays
    )


def test_roc_auc_is_exact_without_ranking_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        (group, int(rng.integers(2)), round(rng.normal(), group))
        for group in (0, 3)
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [*rows, (0, 1, None), (7, 1, 0.5)], "side int, actual int, score double"
    )
    monkeypatch.setattr(metrics, "_score_ladder", stop)
    with settings(spark, {BLOCK_ROWS.key: "10"}):
        actual = dict(metrics.roc_auc(df, ["side"]).collect())
    expected = {
        group: compute_pairwise_auc(row[1:] for row in rows if row[0] == group)
        for group in (0, 3)
    }
    assert actual.pop(7) is None and actual == pytest.approx(expected, abs=1e-12)


def test_clean_and_dirty_categories_are_encoded_without_join(spark, encoder):
    weather_values = ["clear", " CLEAR ", "rainy", "Rainy!", "hail", "", None]
    rows = [
        {"delivery_id": i, "weather_condition": weather}
        for i, weather in enumerate(weather_values)
    ]
    input_df = table(spark, "deliveries", rows)
    encoded_df = encoder.indicators.with_codes(input_df)
    assert "Join" not in get_query_plan(encoded_df)
    assert to_sorted_tuples(encoded_df, "delivery_id", "_weather_condition") == list(
        enumerate([1, 1, 2, 2, 0, 0, 0])
    )
    with settings(spark, {DENSE_SLOTS.key: "0"}):
        assert to_sorted_tuples(
            encoder.indicators.with_codes(input_df)
        ) == to_sorted_tuples(encoded_df)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_repartition_packed_matches_repartition(spark):
    rows = [(i % 40, [None, "", "é"][i % 3], [None, 0.1][i % 2]) for i in range(200)]
    df = spark.createDataFrame(
        [*rows, (None, "a", float("inf"))], "id long, name string, value double"
    )
    actual, expected = (
        [
            sorted(partition, key=str)
            for partition in repartitioned_df.rdd.glom().collect()
        ]
        for repartitioned_df in (
            repartition_packed(df, 7, "id"),
            df.repartition(7, "id"),
        )
    )
    assert actual == expected


def test_training_data_shuffle_size_is_bounded(spark, encoder, orders):
    override_exprs = (
        "delivery_id * 40 + copy AS delivery_id",
        "round(300 * rand(1), 1) AS distance_km",
        "copy % 2 AS label",
    )
    large_df = orders.coalesce(1).withColumn("copy", expr("explode(sequence(0, 39))"))
    large_df = large_df.selectExpr(
        "* EXCEPT (delivery_id, distance_km, label)", *override_exprs
    )
    files_before = list_shuffle_files(spark)
    with (
        settings(spark, {TREE_ROWS.key: "0"}),
        held_for_fitting(encoder, large_df) as train_df,
    ):
        assert (
            sum(
                path.stat().st_size for path in list_shuffle_files(spark) - files_before
            )
            < 15 * train_df.count()
        )


def test_training_row_order_is_unchanged_with_shuffle_joins(
    spark, encoder, orders, hours
):
    with (
        settings(spark, {BROADCAST_BYTES.key: "0"}),
        held_for_fitting(encoder, orders, "fold") as joined_df,
    ):
        assert joined_df.collect() == hours.collect()


@pytest.mark.parametrize("count", [5, 3_001, 120_003])
def test_bitmask_routing_matches_row_by_row_traversal(count):
    rng, children = np.random.default_rng(4), [[-1, -1]]
    while len(children) < 600:
        if children[node := rng.integers(len(children))][0] < 0:
            children[node] = (len(children) + rng.permutation(2)).tolist()
            children += [[-1, -1], [-1, -1]]
    router = TreeRouter(
        rng.integers(12, size=601), rng.integers(1, 4, size=601), np.array(children), 8
    )
    codes = rng.integers(4, size=(12, count), dtype=np.uint8)

    def find_leaf(row: np.ndarray, node: int = 0) -> int:
        while children[node][0] >= 0:
            value = row[router.input[node]]
            code = router.code[node]
            node = children[node][
                int(
                    value >= code
                    if router.input[node] < router.numbers
                    else value == code
                )
            ]
        return node

    leaf_ids = router.leaves(codes)
    row_indices = np.arange(0, count, 2)
    assert leaf_ids[-4_000:].tolist() == list(map(find_leaf, codes.T[-4_000:]))
    rows_by_large_leaf, remaining_rows, remaining_leaf_ids = router.descend(
        codes, row_indices, make_split_mask_fn(codes, router.numbers)
    )
    assert np.array_equal(
        np.sort(np.concatenate([remaining_rows, *rows_by_large_leaf.values()])),
        row_indices,
    )
    assert np.array_equal(leaf_ids[remaining_rows], remaining_leaf_ids) and all(
        (leaf_ids[rows] == node).all() for node, rows in rows_by_large_leaf.items()
    )


def test_binned_rows_retain_no_shuffle_files_while_cached(spark, delays):
    with BinnedRows(delays.repartition(2), 32, class_weights=(1.0, 1.0)) as binned_rows:
        assert [block["label"].nbytes for block in binned_rows.blocks.collect()] == [
            delays.count()
        ]
        files_before = list_shuffle_files(spark)
        assert (
            binned_rows.blocks.count() == 1
            and list_shuffle_files(spark) <= files_before
        )
        # Evicted blocks are recomputed, which has to rewrite their shuffle files.
        assert (
            binned_rows.blocks.unpersist(blocking=True).count() == 1
            and list_shuffle_files(spark) - files_before
        )


def test_full_partitions_become_blocks_without_shuffle(spark, delays, monkeypatch):
    monkeypatch.setattr(RDD, "partitionBy", stop)
    with (
        settings(spark, {BLOCK_ROWS.key: "500"}),
        BinnedRows(delays.repartition(3), 32) as binned_rows,
    ):
        block_sizes = [
            (block["number"], len(block["label"]))
            for block in binned_rows.blocks.collect()
        ]
    assert block_sizes == [(0, 500), (1, 500), (2, 500)]


@pytest.mark.parametrize("classes", [0, 3])
def test_feature_bundling_preserves_per_feature_histograms(classes):
    rng = np.random.default_rng(5)
    bin_counts = [32, 1, 5_000, 256, 7, 4]
    row_indices = np.arange(0, 20_000, 2)
    codes = np.array(
        [rng.integers(n_bins, size=20_000) for n_bins in bin_counts], np.uint16
    )
    labels = rng.integers(3, size=20_000)
    sample_weights = rng.integers(9, size=len(row_indices))
    stride = classes or 1
    histograms = dict(
        HistogramBuilder(codes, bin_counts, labels, classes).sums(
            {0, 1, 2, 4, 5}, row_indices, [None, sample_weights]
        )
    )
    assert sorted(histograms) == [0, 1, 2, 4, 5]
    for feature, sums in histograms.items():
        bin_indices = (codes[feature] * stride + labels * bool(classes))[row_indices]
        assert np.array_equal(
            sums,
            [
                np.bincount(bin_indices, weights, bin_counts[feature] * stride)
                for weights in (None, sample_weights)
            ],
        )


def test_encoding_avoids_generate_node_and_reparsing_durations(spark, encoder):
    rows = [
        {"delivery_id": hours, "delayed": "no", "expected_time_hours": f"x.{hours}"}
        for hours in range(3)
    ]
    encoded_df = encoder.coded(build_delay_examples(table(spark, "deliveries", rows)))
    assert "Generate" not in get_query_plan(
        encoded_df
    ) and "RLIKE" not in get_query_plan(encoded_df, "formatted")
    assert to_sorted_tuples(encoded_df, "delivery_id", "expected_hours") == [
        (0, 0.0),
        (1, 1.0),
        (2, 2.0),
    ]


def test_linear_models_get_same_vectors_without_shuffle_or_assembler(
    encoder, orders, hours, monkeypatch
):
    monkeypatch.setattr("latecast.ml.examples.repartition_packed", stop)
    with held_for_fitting(encoder, orders, draws=False) as train_df:
        assert "UDF(" not in get_query_plan(train_df) and "Sort" not in get_query_plan(
            train_df
        )
        actual_df, expected_df = (
            df.select("label", "features")
            for df in (train_df, encoder.transform(orders))
        )
        assert dict(actual_df.collect()) == dict(expected_df.collect())
