"""Write streams to store tables with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latecast.session import temporary_settings
from latecast.sources.store import TableStore

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Late rows are always included, so no watermark bounds the state. Keep it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    table: str,
    keys: Sequence[str] = (),
    finish: Callable[[DataFrame], DataFrame] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to `table` or, if `keys` is given, upsert the changed rows of a streaming aggregate.

    `finish` transforms each micro-batch before the write. The query processes the available data and stops,
    unless a trigger `interval` such as '1 minute' keeps it running. Its checkpoint is saved in the store
    under `name`, and micro-batches replayed after a restart are detected by batch ID. The query must be the
    table's only writer while it runs, which keeps a micro-batch's cost independent of the number before it.
    """
    store = store.as_sole_writer()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{name}-{batch_id}"
        if store.has_load(table, load_id):
            # Spark only commits streaming state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = finish(batch_df) if finish else batch_df
        if keys:
            store.upsert(table, output_df, keys, load_id)
        else:
            store.write(table, output_df, "append", load_id)

    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update" if keys else "append")
        .option("checkpointLocation", f"{store.root.path}/checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config at startup, so these settings only need to apply during start().
    spark = stream_df.sparkSession
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing_settings):
        return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
