"""Micro-batch sinks that write into the versioned warehouse exactly once.

Structured Streaming re-runs a micro-batch after a failure, so every write
records the batch id in its commit; a batch already committed is skipped on
replay. Together with the query's checkpoint this gives exactly-once output:
a restart neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater import model
from tidewater.sources.warehouse import STREAM_BATCHES, Warehouse

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def already_committed(wh: Warehouse, table: str, stream: str, batch_id: int) -> bool:
    v = wh.current(table)
    if v is None:
        return False
    done = v.meta.get(STREAM_BATCHES, {}).get(stream)
    return done is not None and int(done) >= batch_id


def commit_meta(wh: Warehouse, table: str, stream: str, batch_id: int) -> dict:
    v = wh.current(table)
    previous = dict(v.meta.get(STREAM_BATCHES, {})) if v is not None else {}
    previous[stream] = batch_id
    return {STREAM_BATCHES: previous}


def append_batch(wh: Warehouse, table: str, stream: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each micro-batch's rows to a table, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if already_committed(wh, table, stream, batch_id):
            return
        folder, rows = wh.write_data(table, batch)
        previous = wh.current(table)
        paths = [*(previous.paths if previous else ()), *([folder] if rows else [])]
        wh.publish(table, paths, (previous.rows if previous else 0) + rows, commit_meta(wh, table, stream, batch_id))

    return write


def start_stateful(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Starts a stream whose state grows with its keys: it is kept in RocksDB, on disk, and not in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        # The query takes over the settings as they are when it starts.
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_source(spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with its declared schema (types never inferred)."""
    reader = spark.readStream.schema(model.schema(ddl))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if path.endswith(".parquet"):
        # The file source takes a plain path as the partition base path, which
        # must be a folder. A one-file glob (last letter as a character class)
        # names the same single file without that requirement.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
