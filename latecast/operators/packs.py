"""Repartitioning with compressed Parquet payloads to reduce shuffle disk usage."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from latecast.session import ship_to_executors

ship_to_executors(__name__)

BATCHES_PER_PAYLOAD = 25
# With more partitions, each payload would have too few rows to justify its Parquet metadata overhead.
MAX_PARTITIONS = 2_000


def repartition_packed(
    df: DataFrame, n_partitions: int, key: str, cleanup_stack: ExitStack | None = None
) -> DataFrame:
    """Partition like `df.repartition(n_partitions, key)`, but shuffle the rows as compressed Parquet payloads.

    The shuffle files are deleted when `cleanup_stack` closes. Reading the result after that recomputes them.
    """
    if n_partitions > MAX_PARTITIONS:
        return df.repartition(n_partitions, key)
    assigned_df = df.withColumn("_part", pmod(F.hash(key), lit(n_partitions)))
    payloads_df = assigned_df.mapInArrow(
        _serialise_batches, "part int, packed binary"
    ).repartitionById(n_partitions, "part")
    if cleanup_stack is not None:
        shuffled_rdd = payloads_df.rdd
        cleanup_stack.callback(shuffled_rdd.cleanShuffleDependencies, blocking=True)
        payloads_df = shuffled_rdd.toDF(payloads_df.schema)
    return payloads_df.mapInArrow(_deserialise_batches, df.schema)


def _serialise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_PAYLOAD)):
        table = pa.Table.from_batches(chunk)
        table = table.take(
            table["_part"].to_numpy().astype(np.uint16).argsort(kind="stable")
        )
        partition_ids, offsets, sizes = np.unique(
            table["_part"].to_numpy(), return_index=True, return_counts=True
        )
        payloads = [
            _to_parquet_bytes(table.drop_columns("_part").slice(offset, size))
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch(
            {"part": partition_ids, "packed": pa.array(payloads, pa.binary())}
        )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    string_cols = [field.name for field in table.schema if field.type == pa.string()]
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=string_cols,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["packed"]:
            yield from pq.ParquetFile(pa.BufferReader(payload.as_py())).read(
                use_threads=False
            ).to_batches()
