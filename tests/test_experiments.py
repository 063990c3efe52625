"""Tests for baseline and challenger models, using held-out data or NumPy reference implementations."""

import json

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from latecast.ml import families, penalties
from latecast.ml.adaboost import BoostedStumps
from latecast.ml.examples import (
    build_delay_examples,
    encoded_for_fitting,
    build_hours_examples,
    get_train_split,
)
from latecast.ml.fitted import fit_models
from latecast.plans.sql import load_statement
from latecast.sources.tables import read_table
from tests.support import records, table, to_sorted_tuples, write_table


def collect_train_test_rows(df) -> tuple[list[dict], list[dict]]:
    rows = records(df)
    return [row for row in rows if row["dataset"] == "train"], [
        row for row in rows if row["dataset"] == "test"
    ]


def test_adaboost_matches_numpy_reference(spark, odd_dir):
    train_df = get_train_split(
        build_delay_examples(read_table(spark, odd_dir, "deliveries"))
    )
    model = BoostedStumps.fit(train_df, max_stumps=6)
    labels, slots, vote_shares = map(
        np.array,
        zip(
            *model.with_vote_share(train_df)
            .select("label", "slots", "vote_share")
            .collect()
        ),
    )
    split_masks = [
        ((slots >= split.start) & (slots < split.stop)).any(axis=1)
        for split in model.slots.candidate_splits()
    ]
    stumps = np.array(
        [predictions for mask in split_masks for predictions in (mask, ~mask)]
    )
    weights = np.ones(len(labels))
    positive_votes = 0
    total_votes = 0
    for _ in range(6):
        errors = ((stumps != labels) @ weights / weights.sum()).round(12)
        stump = stumps[errors.argmin()]
        odds = (1 - errors.min()) / errors.min()
        weights[stump != labels] *= odds
        positive_votes = positive_votes + np.log(odds) * stump
        total_votes = total_votes + np.log(odds)
    assert vote_shares == pytest.approx(positive_votes / total_votes)


def test_adaboost_stops_at_perfect_stump(spark):
    df = table(
        spark,
        "deliveries",
        [{"delivery_id": i, "distance_km": float(i)} for i in range(10)],
    )
    df = df.selectExpr("*", "int(delivery_id > 6) AS label")
    assert set(
        to_sorted_tuples(
            BoostedStumps.fit(df).with_vote_share(df), "label", "vote_share"
        )
    ) == {(0, 0), (1, 1)}


def test_ridge_and_lasso_satisfy_optimality_conditions(spark, odd_dir):
    with encoded_for_fitting(
        build_hours_examples(read_table(spark, odd_dir, "deliveries")), scaled=True
    ) as (_, train_df):
        features, target = map(
            np.array,
            zip(*train_df.select(vector_to_array("features"), "label").collect()),
        )

        def compute_coefs_and_neg_gradient(
            penalty: str, alpha: float
        ) -> tuple[np.ndarray, np.ndarray]:
            model = penalties.PenaltyGrid(families.least_squares(), {}).fit(
                train_df, {"penalty": penalty, "alpha": alpha}
            )
            residuals = (
                target - model.intercept - features @ model.coefficients.toArray()
            )
            assert residuals.mean() == pytest.approx(0, abs=1e-9)
            return model.coefficients.toArray(), features.T @ residuals

        ridge_coefs, neg_gradient = compute_coefs_and_neg_gradient("ridge", 10)
        assert neg_gradient == pytest.approx(10 * ridge_coefs, abs=1e-6)
        lasso_coefs, neg_gradient = compute_coefs_and_neg_gradient("lasso", 0.05)
    neg_gradient = neg_gradient / len(target)
    nonzero = lasso_coefs != 0
    assert 0 < nonzero.sum() < len(nonzero) and np.abs(neg_gradient).max() <= 0.0501
    assert neg_gradient[nonzero] == pytest.approx(
        0.05 * np.sign(lasso_coefs[nonzero]), abs=1e-4
    )


def test_high_cardinality_column_gets_one_feature_per_category(spark, tmp_path):
    rows = [
        {
            "delivery_id": i,
            "delivery_partner": f"carrier {i % 2000}",
            "expected_time_hours": "x.1",
            "delivery_time_hours": f"x.{2 + i % 2000 * 7919 % 23}",
            "delayed": "yes",
        }
        for i in range(24_000)
    ]
    examples_df = build_hours_examples(
        read_table(spark, write_table(tmp_path, "deliveries", rows), "deliveries")
    )
    fitted, _ = fit_models(
        examples_df, {"linear": families.least_squares(solver="l-bfgs")}, scaled=True
    )
    assert fitted.encoder.slot_inputs.count("delivery_partner") == 2000
    assert (
        dict(
            to_sorted_tuples(
                fitted.metrics(fitted.predictions(examples_df)), "dataset", "r2"
            )
        )["test"]
        > 0.99
    )


def test_stump_selection_uses_aggregated_rows(spark, monkeypatch):
    df = table(
        spark,
        "deliveries",
        [{"delivery_id": i, "distance_km": float(i)} for i in range(900)],
    )
    row_counts = []
    original_best_stump = BoostedStumps._best_stump

    def spy_best_stump(model, encoded_df, splits):
        row_counts.append(encoded_df.count())
        return original_best_stump(model, encoded_df, splits)

    monkeypatch.setattr(BoostedStumps, "_best_stump", spy_best_stump)
    BoostedStumps.fit(
        df.selectExpr("*", "int(delivery_id % 300 > 99) AS label"), max_stumps=2
    )
    assert len(row_counts) == 2 and max(row_counts) < 100
