"""Tests that tree models trained on binned rows (the large-table path) match Spark MLlib's."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from latecast.ml import families, ordinal, trees
from latecast.ml.encoder import OrderEncoder
from latecast.ml.examples import held_for_fitting
from latecast.ml.fitted import with_model_output
from latecast.session import BLOCK_ROWS, TREE_ROWS
from tests.support import compute_pairwise_auc, settings, table, to_sorted_tuples


@pytest.fixture(scope="module")
def orders(spark):
    """Return synthetic orders whose `label`, in hours, depends on distance, carrier and weather."""
    rng = np.random.default_rng(0)
    rows = [
        {
            "delivery_id": i,
            "delivery_partner": f"carrier {rng.integers(30)}",
            "weather_condition": [None, "clear", "rainy", "stormy"][rng.integers(4)],
            "distance_km": rng.uniform(0, 300),
            "package_weight_kg": float(rng.integers(20)),
            "expected_time_hours": f"x.{rng.integers(1, 9)}",
            "delivery_rating": rng.normal(),
        }
        for i in range(2_040)
    ]
    hours_expr = "distance_km / 60 + 2 * int(delivery_partner LIKE '%1') + 2 * int(weather_condition <=> 'rainy')"
    return table(spark, "deliveries", rows).selectExpr(
        "*", f"{hours_expr} + delivery_rating AS label", "'train' AS dataset"
    )


@pytest.fixture(scope="module")
def encoder(orders):
    return OrderEncoder.fit(orders)


@pytest.fixture(scope="module")
def hours(encoder, orders):
    with held_for_fitting(encoder, orders) as train_df:
        yield train_df


@pytest.fixture(scope="module")
def delays(hours):
    return hours.selectExpr("features", "int(label > 4) AS label")


@contextmanager
def as_large(spark):
    """Force the large-table path with multiple blocks, and fail if an MLlib tree learner is called."""
    with settings(
        spark, {TREE_ROWS.key: "0", BLOCK_ROWS.key: "1100"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(JavaEstimator, "_fit", forbid_tree_access(JavaEstimator._fit))
        yield


def forbid_tree_access(original_fit):
    def guarded_fit(estimator, df):
        assert type(estimator) not in trees.MODEL_CLASSES
        return original_fit(estimator, df)

    return guarded_fit


def collect_outputs(model, df) -> np.ndarray:
    return np.array(
        with_model_output(model, df, "output").select("output").collect()
    ).ravel()


def assert_same_model(actual, expected, df) -> None:
    assert type(actual) is type(expected)
    assert collect_outputs(actual, df) == pytest.approx(
        collect_outputs(expected, df), abs=1e-9
    )


def test_boosted_trees_match_mllib(spark, delays, monkeypatch):
    monkeypatch.setattr("latecast.ml.binned_rows.UPDATES_PER_CHECKPOINT", 3)
    estimator = families.boosted_trees(maxIter=4, maxDepth=3)
    with as_large(spark):
        actual = trees.fit_model(estimator, delays)
    expected = estimator.fit(delays)
    assert_same_model(actual, expected, delays)
    assert actual.featureImportances[0] == pytest.approx(expected.featureImportances[0])


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_classification_tree_matches_mllib(spark, delays, impurity):
    estimator = (
        families.build_classifiers()["decision_tree"]
        .setImpurity(impurity)
        .setMaxDepth(4)
    )
    with as_large(spark):
        actual = trees.fit_model(estimator, delays)
    assert_same_model(actual, estimator.fit(delays), delays)


@pytest.mark.parametrize(
    "family, setting",
    [("decision_tree", {"maxDepth": 7}), ("boosted_trees", {"maxIter": 3})],
)
def test_regression_trees_match_mllib(spark, hours, family, setting):
    estimator = families.build_regressors()[family].setParams(**setting)
    with as_large(spark):
        actual = trees.fit_model(estimator, hours)
    assert_same_model(actual, estimator.fit(hours), hours)


def test_ordinal_threshold_forests_train_on_binned_rows(spark, orders):
    examples_df = orders.selectExpr(
        "* EXCEPT (label)", "1 + int(label > 3) + int(label > 6) AS label"
    )
    with as_large(spark):
        scored_df = ordinal.predict(ordinal.fit(examples_df), examples_df)
    assert (
        compute_pairwise_auc(
            (label > 1, prob)
            for label, prob in to_sorted_tuples(scored_df, "label", "p_above_short")
        )
        > 0.85
    )


def test_training_partition_size_is_bounded(spark, orders, encoder):
    with settings(spark, {BLOCK_ROWS.key: "200"}), held_for_fitting(
        encoder, orders
    ) as train_df:
        assert max(train_df.select("label").rdd.glom().map(len).collect()) < 250
