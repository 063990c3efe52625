"""Test disk and cache usage when fitting models on a large table."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from latecast.ml import families
from latecast.ml.encoder import INPUT_COLUMNS, OrderEncoder
from latecast.ml.examples import build_delay_examples, held_for_fitting
from latecast.ml.fitted import fit_models
from latecast.operators.packs import repartition_packed
from latecast.session import DENSE_SLOTS, SHUFFLE_CLEANUP, TREE_ROWS, releasing_shuffles
from latecast.sources.files import Location
from latecast.sources.scratch import get_scratch_root
from tests.support import SimulatedJobFailure, settings, stop, table, to_sorted_tuples
from tests.test_large_models import list_shuffle_files

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def examples(spark):
    """Build training examples from synthetic deliveries across 50 carriers and 5 regions."""
    column_exprs = {
        "delivery_id": "id",
        "delivery_partner": "concat('carrier ', pmod(hash(id), 50))",
        "region": "concat('region ', pmod(hash(id, 1), 5))",
        "distance_km": "pmod(hash(id, 2), 300) / 10",
        "package_weight_kg": "pmod(hash(id, 3), 200) / 100",
        "delayed": "if(pmod(hash(id, 2), 300) > 200, 'yes', 'no')",
    }
    df = spark.range(0, ROW_COUNT, 1, 1).crossJoin(
        broadcast(table(spark, "deliveries", [{"delivery_id": 0}]))
    )
    return build_delay_examples(
        df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("id")
    )


@pytest.fixture(scope="module")
def encoder(examples):
    return OrderEncoder.fit(examples)


@pytest.fixture(autouse=True)
def large(spark):
    with settings(spark, {TREE_ROWS.key: "0"}):
        yield


def get_stored_bytes(df) -> int:
    return sum(Location(df.sparkSession, path).size() for path in df.inputFiles())


def get_cached_bytes(spark) -> dict[int, int]:
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


def test_examples_and_predictions_are_stored_compactly(examples):
    fitted, _ = fit_models(
        examples, {"forest": families.forest(numTrees=2, maxDepth=2)}
    )
    assert get_stored_bytes(examples) < 7 * ROW_COUNT
    assert get_stored_bytes(fitted.predictions(examples)) < 4 * ROW_COUNT


def test_training_cache_is_compact_and_retains_no_shuffle_data(
    spark, encoder, examples
):
    files_before = list_shuffle_files(spark)
    cached_before = get_cached_bytes(spark)
    with held_for_fitting(encoder, examples) as training_df:
        ((rdd_id, size_bytes),) = [
            entry
            for entry in get_cached_bytes(spark).items()
            if entry[0] not in cached_before
        ]
        assert size_bytes < 50 * ROW_COUNT
        assert (
            sum(
                path.stat().st_size for path in list_shuffle_files(spark) - files_before
            )
            < ROW_COUNT / 10
        )
        # Lost cache blocks are recomputed with the same rows in the same order.
        expected = training_df.drop("features").toArrow()
        spark.sparkContext._jsc.getPersistentRDDs()[rdd_id].unpersist(True)
        assert training_df.drop("features").toArrow() == expected


def test_packed_repartition_writes_compact_shuffle_files(spark, examples):
    files_before = list_shuffle_files(spark)
    repartitioned_df = repartition_packed(examples, 8, "delivery_id")
    assert repartitioned_df.toArrow().num_rows == ROW_COUNT
    assert (
        ROW_COUNT
        < sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 15 * ROW_COUNT
    )


@pytest.mark.parametrize("listed_groups", ["1000", "0"])
def test_condensed_inputs_round_trip_losslessly(spark, encoder, listed_groups):
    measurements = [
        (None, None),
        (0.0, -3.5),
        (1e200, 1e200),
        (float("nan"), 0.1),
        (1 / 3, 7.0),
    ]
    carriers = ["carrier 7", "Carrier 7", "unseen", None, "carrier 49"]
    rows = [
        {
            "delivery_id": i,
            "delivery_partner": carrier,
            "distance_km": km,
            "package_weight_kg": kg,
        }
        for i, (carrier, (km, kg)) in enumerate(zip(carriers, measurements))
    ]
    encoder_copy = OrderEncoder(encoder.fills, encoder.means, encoder.indicators)
    encoded_df = encoder_copy.coded(table(spark, "deliveries", rows)).select(
        "delivery_id", *INPUT_COLUMNS
    )
    with settings(spark, {DENSE_SLOTS.key: listed_groups}):
        restored_df = encoder_copy.expanded(encoder_copy.condensed(encoded_df)).select(
            encoded_df.columns
        )
    assert restored_df.dtypes == encoded_df.dtypes and to_sorted_tuples(
        restored_df
    ) == to_sorted_tuples(encoded_df)


def test_encoder_fit_releases_intermediate_scratch_tables(spark, examples):
    scratch_root = get_scratch_root(spark)
    size_before = scratch_root.size()
    OrderEncoder.fit(examples.withColumn("delivery_cost", col("delivery_id") / 7))
    assert scratch_root.size() - size_before < ROW_COUNT


def test_shuffle_files_are_deleted_after_action_completes(spark):
    files_before = list_shuffle_files(spark)
    deadline = time.monotonic() + 30
    with releasing_shuffles(spark):
        counts_df = spark.range(1_000).groupBy("id").count()
        assert len(counts_df.collect()) == 1_000
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before


def test_releasing_shuffles_preserves_session_config(spark):
    with pytest.raises(SimulatedJobFailure), releasing_shuffles(spark):
        stop()
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    with settings(spark, {SHUFFLE_CLEANUP: "false"}), releasing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
