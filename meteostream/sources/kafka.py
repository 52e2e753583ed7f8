"""Kafka topics as streams with the landed tables' columns, and keyed Kafka sinks.

These need Spark's Kafka connector on the classpath.  The landed Parquet tables
carry the same columns, so every job runs unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, binary_value: bool = False,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Stream a topic as ``key, value, topic, kafka_partition, kafka_offset, kafka_ts``.

    ``value`` is text for the raw JSON topic and binary for the Avro topic.
    ``max_offsets_per_trigger`` limits the input of one micro-batch;
    ``min_partitions`` splits large topic partitions over more tasks.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    df = reader.load()
    value = F.col("value") if binary_value else F.col("value").cast("string")
    return df.select(F.col("key").cast("string").alias("key"), value.alias("value"), "topic",
                     F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"))


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> DataStreamWriter:
    """Append ``key, value`` rows to a topic (at-least-once; consumers dedupe on key and value)."""
    return (messages.select(F.col("key").cast("string"), "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .outputMode("append"))
