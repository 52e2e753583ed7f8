"""Structured Streaming jobs.  Each builds a ``DataStreamWriter`` from a streaming
DataFrame; the caller picks the trigger through :mod:`meteostream.streaming.runner`.

All sinks are exactly-once or idempotent under replay: file sinks commit
through their metadata log, keyed sinks upsert by key inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteostream.functions import avro
from meteostream.functions import json as mj
from meteostream.operators import dedup as D
from meteostream.operators import windows as W
from meteostream.schema import READING_FIELDS
from meteostream.sinks.files import append_parquet
from meteostream.sinks.keyed_table import KeyedTable
from meteostream.sinks.row_writer import write_rows


def bridge(raw_stream: DataFrame, out_path: str) -> DataStreamWriter:
    """JSON messages to keyed bare Avro messages, one out per message in, appended to a folder."""
    readings = mj.with_reading(raw_stream.select("key", "value"))
    msgs = avro.with_payload(readings, "value", keep=["key"])
    return msgs.writeStream.format("parquet").option("path", out_path).outputMode("append")


def decoded_readings(avro_stream: DataFrame) -> DataFrame:
    return avro.with_decoded(avro_stream.select("kafka_partition", "kafka_offset", "key", "value"))


def avro_quarantine(avro_stream: DataFrame, out_path: str) -> DataStreamWriter:
    """Null or undecodable payloads with their offsets and reason, appended to a folder."""
    bad = (avro_stream.select("kafka_partition", "kafka_offset", "key", "value")
           .withColumn("reason", avro.payload_problem("value"))
           .where(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", "key", "reason", F.length("value").alias("byte_len")))
    return bad.writeStream.format("parquet").option("path", out_path).outputMode("append")


def aggregator(avro_stream: DataFrame, table: KeyedTable, window: str = "2 seconds",
               slide: str = "1 second", output_partitions: int | None = None) -> DataStreamWriter:
    """Decode, aggregate per station over sliding windows and upsert Celsius measure rows.

    Update mode with no watermark: every batch emits the groups it changed with
    their full values, and the keyed sink replaces them, so late readings of
    any age revise their windows and a replayed batch adds nothing.  With
    ``output_partitions`` the rows are spread evenly over that many before they are written.
    """
    valid = decoded_readings(avro_stream).where("valid").select(*READING_FIELDS)
    return measures_update(valid, table, window, slide, output_partitions)


def measures_by_row(avro_stream: DataFrame, writer, failed: str) -> DataStreamWriter:
    """The rows of :func:`aggregator`, handed one by one to the user's ``writer``."""
    valid = decoded_readings(avro_stream).where("valid").select(*READING_FIELDS)
    return write_rows(W.window_measures(valid), writer, failed)


def measures_update(readings: DataFrame, table: KeyedTable, window: str = "2 seconds", slide: str = "1 second",
                    output_partitions: int | None = None) -> DataStreamWriter:
    """Measure rows of a stream of readings, written as in :func:`aggregator`."""
    measures = W.window_measures(readings, window, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.repartition(output_partitions) if output_partitions else batch, batch_id)

    return measures.writeStream.outputMode("update").foreachBatch(write)


def store_update(readings: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Measure rows of a stream of readings merged into a store that keeps the time of each merge."""
    return W.window_measures(readings).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: table.upsert(df.withColumn("updated_at", F.current_timestamp()), bid))


def stats_complete(readings_stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Complete-mode sliding-window statistics; each batch's full result takes the place of the last one."""
    stats = W.sliding_window_stats(readings_stream)
    return stats.writeStream.outputMode("complete").foreachBatch(lambda df, bid: table.put(df))


def stats_update(readings_stream: DataFrame, table: KeyedTable, watermark: str | None = None) -> DataStreamWriter:
    """Update-mode statistics upserted into a keyed table; optionally with an event-time watermark,
    which evicts old windows from state and drops readings later than it."""
    df = W.with_event_time(readings_stream)
    if watermark:
        df = df.withWatermark(W.EVENT_TIME, watermark)
    stats = W.sliding_window_stats(df)
    return stats.writeStream.outputMode("update").foreachBatch(lambda d, bid: table.upsert(d, bid))


def hourly_stats_update(readings_stream: DataFrame, table: KeyedTable, delay: str = "3 days") -> DataStreamWriter:
    """Changed hours of each station upserted into a keyed table; hours older than ``delay`` leave the state."""
    timed = W.with_event_time(readings_stream.where("datetime != 0")).withWatermark(W.EVENT_TIME, delay)
    return (W.hourly_stats_by_event_time(timed).writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: table.upsert(df, bid)))


def stats_append(readings_stream: DataFrame, out_path: str, watermark: str = "10 seconds") -> DataStreamWriter:
    """Append mode: each window is written once, after the watermark passes its end."""
    df = W.with_event_time(readings_stream).withWatermark(W.EVENT_TIME, watermark)
    stats = W.sliding_window_stats(df)
    return stats.writeStream.format("parquet").option("path", out_path).outputMode("append")


def deployed_complete_append(avro_stream: DataFrame, out_path: str) -> DataStreamWriter:
    """The deployed sink: complete mode, every batch appends all groups seen so far, with rotated numbers."""
    valid = decoded_readings(avro_stream).where("valid").select(*READING_FIELDS)
    rows = W.as_deployed_measures(valid)
    return rows.writeStream.outputMode("complete").foreachBatch(lambda df, bid: append_parquet(df, out_path, bid))


def dedup_messages(raw_stream: DataFrame, out_path: str, columns=("key", "value"),
                   keep=("key", "value")) -> DataStreamWriter:
    """Stateful de-duplication across batches on ``columns``; first copies are appended to a folder."""
    uniq = raw_stream.dropDuplicates(list(columns)).select(*keep)
    return uniq.writeStream.format("parquet").option("path", out_path).outputMode("append")


def latest_per_station(readings_stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep each station's latest reading in state and upsert it into a table keyed by id."""
    latest = D.latest_reading_per_station(readings_stream)
    return latest.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid))


def sessions_complete(readings_stream: DataFrame, table: KeyedTable, gap: str = "10 minutes") -> DataStreamWriter:
    """Reporting sessions through session windows; complete output, since merges move session keys."""
    from meteostream.operators.series import session_window_sessions

    s = session_window_sessions(readings_stream, gap)
    return s.writeStream.outputMode("complete").foreachBatch(lambda df, bid: table.put(df))
