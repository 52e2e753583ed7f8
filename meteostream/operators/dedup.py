"""Deduplication and latest-value operators, all as partially aggregated groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostream.schema import READING_FIELDS

READING_COLUMNS = ("reading_id", *READING_FIELDS, "arrival_ts")


def first_arrival_per_reading(readings: DataFrame) -> DataFrame:
    """One row per distinct nine-field reading: the copy with the smallest reading_id and the copy count."""
    return (readings.groupBy(*READING_FIELDS)
            .agg(F.min(F.struct("reading_id", "arrival_ts")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("first.reading_id", *READING_FIELDS, "first.arrival_ts", "copies"))


def earliest_delivery_per_message(raw: DataFrame) -> DataFrame:
    """One row per distinct (key, value): the delivery with the smallest kafka_ts, then
    partition, then offset, and the number of deliveries.  Null keys or values group together."""
    return (raw.groupBy("key", "value")
            .agg(F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("key", "value", "first.kafka_partition", "first.kafka_offset", "first.kafka_ts", "copies"))


def latest_reading_per_station(readings: DataFrame) -> DataFrame:
    """Each station's reading with the largest datetime, ties to the largest reading_id."""
    others = [c for c in READING_COLUMNS if c not in ("datetime", "reading_id")]
    return (readings.groupBy("id")
            .agg(F.max(F.struct("datetime", "reading_id", *[c for c in others if c != "id"])).alias("last"))
            .select("last.reading_id", *[F.col(f"last.{c}") if c != "id" else F.col("id")
                                         for c in READING_FIELDS], "last.arrival_ts"))
