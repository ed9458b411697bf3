"""Shared source, trigger and exactly-once sink for the streaming jobs.

No job sets a watermark. Rows can arrive months late and must still be counted, so every job keeps
state that never expires and can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from ebbwatch.operators.cleaning import to_event_log
from ebbwatch.schema import LOG_SCHEMA
from ebbwatch.sources.store import TableStore

# State grows with the number of customers, so keep it on executor disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads a landing folder recursively, in file arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_log_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet interaction files from a landing folder, dropping incomplete rows."""
    return to_event_log(
        create_file_reader(spark, LOG_SCHEMA, files_per_batch).parquet(landing_path)
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as "5 minutes", or `availableNow` if no interval is given."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_store_query(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    interval: str | None = None,
    **parameters: object,
) -> StreamingQuery:
    """Start a query that applies each batch of new or changed rows exactly once via `apply_batch`.

    Spark replays interrupted batches. The batch ID is committed atomically with the batch's writes,
    so a replay is skipped if the commit succeeded and reapplied otherwise.
    `parameters` are the values the state depends on; they must not change across restarts.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, folder)
    store.pin(**parameters)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch_id", -1):
            apply_batch(store, batch_df)
            store.commit(batch_id=batch_id)
        else:
            # Spark's state store only advances when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(apply_batch_once)
    )
    with _apply_state_defaults(spark):
        return with_trigger(writer, interval).start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
