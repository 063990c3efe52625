"""Helpers for building input tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latecast import session
from latecast.sources.tables import SCHEMAS

# Force the large-data code paths: no small-input shortcuts, a low hot-key threshold and multi-partition sorts.
LARGE_DATA_SETTINGS = {
    session.BROADCAST_BYTES.key: "0",
    session.SINGLE_TASK_BYTES.key: "0",
    session.HOT_KEY_ROWS.key: "20",
    session.TILE_VECTORS.key: "25",
    session.DENSE_SLOTS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments, **options):
    raise SimulatedJobFailure


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(
    data_dir: Path | str, table_name: str, rows: Iterable[dict], files: int = 1
) -> str:
    """Append rows to an input table, round-robin across `files` new files, and return the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    rows = list(rows)
    table_dir.mkdir(parents=True, exist_ok=True)
    start_index = len(list(table_dir.iterdir()))
    for file_index in range(files):
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(table_name, rows[file_index::files]), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(
            table_dir / f"part-{start_index + file_index:03d}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.select(*columns or rows.columns).collect()), key=_sort_key
    )


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql).arrow()).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and small floating-point differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def compute_pairwise_auc(rows: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels, scores = map(np.array, zip(*rows))
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _sort_key(value) -> tuple:
    if isinstance(value, (dict, list, tuple)):
        return (
            3,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    if isinstance(value, (float, Decimal)):
        return (1, round(float(value), 7))
    return (
        (0,)
        if value is None
        else (1, value.timestamp() if isinstance(value, datetime) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
