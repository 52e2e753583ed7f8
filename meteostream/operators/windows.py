"""Event-time window statistics per station and position.

All functions take readings with the nine int fields (batch or streaming)
and return DataFrames.  Sliding windows go through ``F.window``, which Catalyst
expands into one row per covering window before a partial (map-side) and a
final hash aggregate; the shuffle key includes the window start, so a station
that sends a large share of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostream.functions.time import event_time, utc_hour_start

EVENT_TIME = "event_time"
GROUP = ("id", "lon", "lat")


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, the reading's ``datetime`` as a timestamp, if missing."""
    if EVENT_TIME in readings.columns:
        return readings
    return readings.withColumn(EVENT_TIME, event_time("datetime"))


def _stats_aggs():
    return [
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.avg("pressure").alias("avg_pressure"),
        F.avg("humidity").alias("avg_humidity"),
    ]


def sliding_window_stats(readings: DataFrame, window: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Temperature range and mean pressure and humidity per window and (id, lon, lat).

    Windows are epoch-aligned and half-open.  Zero values and repeated readings
    count like any other; readings with a null time fall in no window.
    """
    df = with_event_time(readings)
    w = F.window(EVENT_TIME, window, slide)
    return (df.groupBy(w.alias("w"), *GROUP)
            .agg(*_stats_aggs())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *GROUP, "max_temp", "min_temp", "avg_pressure", "avg_humidity"))


def long_window_stats(readings: DataFrame, window: str, slide: str) -> DataFrame:
    """The same result as :func:`sliding_window_stats` for windows that are many slides long.

    ``slide`` must divide ``window``.  Readings are first reduced to one row per slide and group,
    so only those rows are copied into every window that covers them.
    """
    step = F.window(EVENT_TIME, slide)
    steps = (with_event_time(readings).groupBy(step.alias("step"), *GROUP)
             .agg(F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp"),
                  *(f(c).alias(f"{c}_{name}") for c in ("pressure", "humidity") for name, f in (("sum", F.sum), ("n", F.count))))
             .withColumn("step_start", F.col("step.start")))

    def mean(c: str):
        return F.try_divide(F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}_n")).alias(f"avg_{c}")

    return (steps.groupBy(F.window("step_start", window, slide).alias("w"), *GROUP)
            .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"), mean("pressure"), mean("humidity"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *GROUP, "max_temp", "min_temp", "avg_pressure", "avg_humidity"))


def measure_rows(stats: DataFrame) -> DataFrame:
    """Window statistics as measure-table rows: Celsius extremes (minus the integer 273)
    and means narrowed to 32-bit floats, keyed by window start, station and position."""
    return stats.select(
        F.col("window_start").alias("start_window"),
        F.col("id").alias("idcity"), "lon", "lat",
        (F.col("max_temp") - 273).alias("maxtemp"),
        (F.col("min_temp") - 273).alias("mintemp"),
        F.col("avg_humidity").cast("float").alias("avghumed"),
        F.col("avg_pressure").cast("float").alias("avgpres"),
    )


def window_measures(readings: DataFrame, window: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    return measure_rows(sliding_window_stats(readings, window, slide))


def as_deployed_measures(readings: DataFrame, window: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """The numbers of the deployed job, whose decoder rotated the reading's columns.

    Its groups are (window, temp_max, id, lon); it stored temp_max - 273 as the
    maximum, the smallest latitude - 273 as the minimum, the mean temperature as
    humidity and the mean pressure as pressure.
    """
    df = with_event_time(readings)
    w = F.window(EVENT_TIME, window, slide)
    return (df.groupBy(w.alias("w"), "temp_max", "id", "lon")
            .agg(F.min("lat").alias("min_lat"), F.avg("temp").alias("avg_temp"), F.avg("pressure").alias("avg_pressure"))
            .select(F.col("w.start").alias("start_window"),
                    F.col("id").alias("idcity"),
                    (F.col("temp_max") - 273).alias("maxtemp"),
                    "lon",
                    (F.col("min_lat") - 273).alias("mintemp"),
                    F.col("avg_temp").cast("float").alias("avghumed"),
                    F.col("avg_pressure").cast("float").alias("avgpres")))


def measure_documents(stats: DataFrame) -> DataFrame:
    """Document rows: kelvin extremes, coordinates kept (longitude as ``log``), double means."""
    return stats.select(
        F.col("max_temp").alias("maxtemp"), "lat", F.col("id").alias("idcity"), F.col("lon").alias("log"),
        F.col("min_temp").alias("mintemp"), F.col("avg_humidity").alias("avghumed"),
        F.col("avg_pressure").alias("avgpres"), F.col("window_start").alias("start_window"))


def window_starts(readings: DataFrame, window: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Distinct window starts that hold at least one reading."""
    df = with_event_time(readings)
    return df.select(F.window(EVENT_TIME, window, slide).start.alias("start_window")).distinct()


def hourly_stats_by_event_time(readings: DataFrame) -> DataFrame:
    """:func:`hourly_station_stats` over event-time windows, so that a watermark lets old hours go."""
    return (with_event_time(readings).groupBy(F.window(EVENT_TIME, "1 hour").alias("w"), *GROUP)
            .agg(F.count(F.lit(1)).alias("readings"), *_stats_aggs())
            .select(F.col("w.start").alias("hour_start"), *GROUP, "readings", "max_temp", "min_temp", "avg_pressure", "avg_humidity"))


def hourly_station_stats(readings: DataFrame) -> DataFrame:
    """Per tumbling UTC hour and (id, lon, lat): count, temperature range, mean pressure and humidity."""
    return (readings.groupBy(utc_hour_start("datetime").alias("hour_start"), *GROUP)
            .agg(F.count(F.lit(1)).alias("readings"), *_stats_aggs()))
