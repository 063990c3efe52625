"""Tests for cleaning batches that are too large to rank in a single task."""

from latecast.operators.cleaning import SCORING_POLICY, fill_values
from latecast.session import SINGLE_TASK_BYTES
from latecast.sources.scratch import get_scratch_root
from tests.support import settings, to_sorted_tuples


def test_per_file_medians_use_bounded_scratch_space(spark):
    file_name_expr = (
        "concat('incoming/orders_of_depot_', id % 200, '.csv') AS file_name"
    )
    df = spark.range(60_000).selectExpr(
        file_name_expr, "double(id div 200) AS distance_km"
    )
    size_before = get_scratch_root(spark).size()
    with settings(spark, {SINGLE_TASK_BYTES.key: "500000"}):
        fill_values_df = fill_values(df, ["file_name"], ["distance_km"], SCORING_POLICY)
    assert to_sorted_tuples(fill_values_df, "fill_number") == [(149.5,)] * 200
    assert get_scratch_root(spark).size() - size_before < 20 * df.count()
