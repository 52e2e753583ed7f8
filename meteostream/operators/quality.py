"""Data-quality operators over readings, raw messages and the station register."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostream.functions import json as mj
from meteostream.functions.columns import materialize
from meteostream.functions.time import event_time, ts_hour_start, utc_date, whole_seconds_between
from meteostream.operators.dedup import first_arrival_per_reading
from meteostream.schema import READING_FIELDS

def range_checks() -> list[tuple[str, Column]]:
    """Range checks on one reading, in report order, with inclusive bounds."""
    return [
        ("no_station", F.col("id") == 0),
        ("no_time", F.col("datetime") == 0),
        ("temp_range", ~F.col("temp").between(180, 340)),
        ("pressure_range", ~F.col("pressure").between(850, 1100)),
        ("humidity_range", ~F.col("humidity").between(0, 100)),
        ("position_range", ~F.col("lon").between(-180, 180) | ~F.col("lat").between(-90, 90)),
        ("min_above_max", F.col("temp_min") > F.col("temp_max")),
    ]


def failed_range_checks(readings: DataFrame) -> DataFrame:
    """Readings failing at least one range check, with the failed check names in order."""
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in range_checks()]), lambda x: x.isNotNull())
    return (readings.select("reading_id", "id", failed.alias("failed"))
            .where(F.size("failed") > 0))


def unknown_station_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids in readings that the register lacks, with counts and first and last times.

    Readings are aggregated per id before the anti join, so only one row per id
    meets the register."""
    per_id = (readings.groupBy("id")
              .agg(F.count(F.lit(1)).alias("readings"), F.min("datetime").alias("t0"), F.max("datetime").alias("t1")))
    reg = stations.select(F.col("station_id").alias("id_l"))
    return (per_id.join(reg, per_id["id"].cast("bigint") == reg["id_l"], "left_anti")
            .select("id", "readings", event_time("t0").alias("first_seen"), event_time("t1").alias("last_seen")))


def position_counts(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("id", "lon", "lat")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("datetime").alias("t0"), F.max("datetime").alias("t1")))


def stations_with_several_positions(readings: DataFrame) -> DataFrame:
    """Per station with two or more distinct positions, one row per position."""
    pos = position_counts(readings)
    multi = pos.groupBy("id").agg(F.count(F.lit(1)).alias("positions")).where(F.col("positions") >= 2)
    return (pos.join(multi, "id", "left_semi")
            .select("id", "lon", "lat", "readings", event_time("t0").alias("first_seen"), event_time("t1").alias("last_seen")))


def position_mismatches(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """(id, lon, lat) groups whose position differs from the register's, truncated to whole degrees."""
    pos = readings.groupBy("id", "lon", "lat").agg(F.count(F.lit(1)).alias("readings"))
    reg = stations.select(F.col("station_id"), F.col("lon").alias("reg_lon"), F.col("lat").alias("reg_lat"))
    j = pos.join(reg, pos["id"].cast("bigint") == reg["station_id"])
    differs = (F.col("lon") != F.col("reg_lon").cast("int")) | (F.col("lat") != F.col("reg_lat").cast("int"))
    return j.where(differs).select("id", "lon", "lat", "readings", "reg_lon", "reg_lat")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC) of each string; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(name) -> Column:
    """NFC form, trimmed, runs of white space made one space; case kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.trim(F.regexp_replace(nfc(c), r"\s+", " "))


def clean_country(country) -> Column:
    c = F.col(country) if isinstance(country, str) else country
    return F.upper(F.trim(c))


def colliding_station_names(stations: DataFrame) -> DataFrame:
    """Normalised names (NFC, trimmed, single spaces, lower case) held by two or more stations."""
    norm = stations.select(F.lower(clean_name("name")).alias("norm_name"), "station_id")
    return (norm.groupBy("norm_name")
            .agg(F.count(F.lit(1)).alias("stations"), F.array_sort(F.collect_list("station_id")).alias("station_ids"))
            .where(F.col("stations") >= 2))


def late_readings_per_station(readings: DataFrame, late_after_s: int = 10) -> DataFrame:
    """Per station: readings with a time, how many arrived more than ``late_after_s`` late, and the largest delay."""
    delay = whole_seconds_between("arrival_ts", "datetime")
    return (readings.where(F.col("datetime") != 0)
            .select("id", delay.alias("delay"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_readings"),
                 F.max("delay").alias("max_delay_s")))


def late_window_groups(readings: DataFrame, window: str = "2 seconds", slide: str = "1 second",
                       allowed_s: int = 10) -> DataFrame:
    """Window groups that receive a reading more than ``allowed_s`` after the window's end."""
    df = readings.withColumn("__t", event_time("datetime"))
    w = F.window("__t", window, slide)
    late = F.col("arrival_ts") > F.col("w.end") + F.expr(f"INTERVAL {allowed_s} SECONDS")
    return (df.select(w.alias("w"), "id", "lon", "lat", "arrival_ts")
            .groupBy("w", "id", "lon", "lat")
            .agg(F.count(F.when(late, 1)).alias("late_readings"), F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("late_readings") > 0)
            .select(F.col("w.start").alias("window_start"), "id", "lon", "lat", "late_readings", "last_arrival"))


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Per station and UTC date: readings and the number of distinct hours holding one."""
    df = readings.where(F.col("datetime") != 0).select(
        "id", utc_date("datetime").alias("obs_date"), F.floor(F.col("datetime") / 3600).alias("h"))
    per_hour = df.groupBy("id", "obs_date", "h").agg(F.count(F.lit(1)).alias("n"))
    return (per_hour.groupBy("id", "obs_date")
            .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).cast("int").alias("hours_covered")))


# Raw topic quality.

def quarantine_reason(has_payload: Column, top: Column, states: Column) -> Column:
    """First reason a raw payload does not carry a clean reading, null when clean."""
    return (F.when(~has_payload, F.lit("no_payload"))
            .when(top.isNull(), F.lit("malformed"))
            .when(F.array_contains(states, F.lit("missing")), F.lit("missing_field"))
            .when(F.array_contains(states, F.lit("null")), F.lit("null_field"))
            .when(F.array_contains(states, F.lit("invalid")), F.lit("bad_value")))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason`` and the nine ``field_ints`` to raw messages: one JSON parse and one classification per row."""
    cols = list(raw.columns)
    parsed = materialize(raw, cols, {"__has": mj.has_payload("value"), "__top": mj.parse_top_level("value")})
    classified = mj.with_field_states(parsed, "__top", ["__top"])
    reason = quarantine_reason(F.col("__has"), F.col("__top"), F.col("field_states"))
    return classified.select(*cols, reason.alias("reason"), "field_ints")


def field_quality(raw: DataFrame) -> DataFrame:
    """Per reading field: how many object payloads carry it numeric, null, invalid or missing."""
    parsed = mj.with_top_level(raw.select("value"), name="m").select("m")
    # Payloads that are not objects have no states and drop out when these are listed.
    states = mj.with_field_states(parsed, "m")
    per_field = states.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(f) for f in READING_FIELDS]).alias("field"), F.col("field_states").alias("state"))).alias("s"))
    counts = per_field.groupBy(F.col("s.field").alias("field")).agg(*[
        F.count(F.when(F.col("s.state") == st, 1)).alias(name)
        for st, name in (("numeric", "numeric"), ("null", "nulls"), ("invalid", "invalid"), ("missing", "missing"))
    ])
    return counts.select("field", "numeric", "nulls", "invalid", "missing")


def extra_top_level_names(raw: DataFrame) -> DataFrame:
    """Top-level names other than the nine reading fields, with the number of payloads carrying them."""
    parsed = mj.with_top_level(raw.select("value"), name="m")
    names = parsed.select(F.explode(F.array_distinct(F.map_keys("m"))).alias("name"))
    known = F.array(*[F.lit(f) for f in READING_FIELDS])
    return (names.where(~F.array_contains(known, F.col("name")))
            .groupBy("name").agg(F.count(F.lit(1)).alias("messages")))


def quarantined_messages(classified: DataFrame) -> DataFrame:
    """Messages that fail, with their ``reason``."""
    return classified.where(F.col("reason").isNotNull()).drop("field_ints")


def clean_readings(classified: DataFrame) -> DataFrame:
    """The readings of all other messages, with the message's ``key``, ready for the bridge."""
    fields = [F.col("field_ints")[i].alias(f) for i, f in enumerate(READING_FIELDS)]
    return classified.where(F.col("reason").isNull()).select("key", *fields)


def messages_per_key(raw: DataFrame) -> DataFrame:
    """Messages per key, null keys as one row, and each key's share of all rows."""
    counts = raw.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return counts.select("key", "messages", (F.col("messages") / total).alias("share"))


def delivery_delays(raw: DataFrame) -> DataFrame:
    """Raw rows with their broker hour and delivery delay (null when datetime is missing)."""
    df = mj.with_reading(raw.select("kafka_ts", "value")).select("kafka_ts", "datetime")
    delay = F.when(F.col("datetime") != 0, whole_seconds_between("kafka_ts", "datetime"))
    return df.select(ts_hour_start("kafka_ts").alias("hour_start"), delay.alias("delay"))


def delivery_delay_by_hour(raw: DataFrame, late_after_s: int = 60) -> DataFrame:
    return (delivery_delays(raw).groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("delay").alias("timed"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late"),
                 F.max("delay").alias("max_delay_s")))


def offset_audit(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, range, gaps inside the range and replayed rows."""
    frames = [t.select("topic", "kafka_partition", "kafka_offset") for t in topics]
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    per_offset = allrows.groupBy("topic", "kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    agg = per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("offsets"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"))
    return agg.select("topic", "kafka_partition", "row_count", "offsets", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("missing"),
                      (F.col("row_count") - F.col("offsets")).alias("replayed"))


def judged_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct reading with its station's cleaned register entry and every reason to reject it."""
    register = stations.select("station_id", clean_name("name").alias("name"), clean_country("country").alias("country"), "utc_offset_s")
    known = first_arrival_per_reading(readings).join(register, F.col("id").cast("long") == F.col("station_id"), "left")
    checks = [*range_checks(), ("unknown_station", F.col("station_id").isNull())]
    reasons = F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]), lambda x: x.isNotNull())
    return known.select(
        "reading_id", F.col("id").cast("long").alias("station_id"), "name", "country", event_time("datetime").alias("observed_at"),
        utc_date(F.col("datetime").cast("long") + F.col("utc_offset_s")).alias("local_date"), "lon", "lat", (F.col("temp") - 273).alias("temp_c"),
        "pressure", "humidity", reasons.alias("reasons"))
