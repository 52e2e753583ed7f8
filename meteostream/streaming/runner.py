"""Running streaming queries: to completion, for a number of batches, or forever."""

from __future__ import annotations

import threading
import time
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meteostream.sinks.keyed_table import KeyedTable


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings = threading.Lock()


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB on the executors' disks.

    A micro-batch then costs what it changes.  Spark's default store copies the whole state in memory
    for each one, which suits few batches but not a state that grows over hundreds.
    """
    with _settings:
        before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
        try:
            for k, v in STATE_ON_DISK.items():
                spark.conf.set(k, v)
            yield
        finally:
            for k, v in before.items():
                spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None, available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint.  ``available_now`` processes what is
    there and stops; otherwise ``trigger`` is a processing-time interval."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger or "1 second")
    return w.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process all available input in as many micro-batches as the source limits allow."""
    return wait_for_end(start(writer, checkpoint, available_now=True, name=name))


def wait_for_end(q: StreamingQuery) -> StreamingQuery:
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def run_and_merge(writer: DataStreamWriter, checkpoint: str, table: KeyedTable, pause_s: float = 1.0) -> StreamingQuery:
    """Process all available input while ``table``, which the stream writes, is merged again and again."""
    q = start(writer, checkpoint, available_now=True)
    spark = SparkSession.getActiveSession()
    while not q.awaitTermination(pause_s):
        table.merge(spark)
    table.merge(spark)
    return q


def run_batches(writer: DataStreamWriter, checkpoint: str, batches: int = 1, timeout_s: float = 600.0,
                trigger: str = "1 hour") -> StreamingQuery:
    """Run until ``batches`` micro-batches have completed, then stop the query.

    With the default long trigger interval the query idles after its first
    batch, so it is stopped between batches rather than inside one."""
    q = start(writer, checkpoint, trigger=trigger, available_now=False)
    deadline = time.time() + timeout_s
    try:
        while True:
            if q.exception():
                raise q.exception()
            done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= batches or not q.isActive:
                break
            if time.time() > deadline:
                raise TimeoutError(f"{len(done)} of {batches} batches after {timeout_s:g} s")
            time.sleep(0.2)
    finally:
        q.stop()
    return q


def run_until_idle(writer: DataStreamWriter, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Run on a processing-time trigger until all input that is there has been processed, then stop.

    For finite landings processed with the production trigger; a live job
    keeps running instead (``start(..., available_now=False)``)."""
    q = start(writer, checkpoint, trigger=trigger, available_now=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return q
