"""Per-station time-series operators: spikes, gaps, sessions, fills and hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostream.functions.time import event_time, utc_hour_start
from meteostream.operators.ordered import carry_forward, previous_row


def temperature_spikes(readings: DataFrame, min_jump: int = 10, max_gap_s: int = 600) -> DataFrame:
    """Readings whose temp differs by ``min_jump`` or more from the station's previous
    reading (by datetime, then reading_id) taken at most ``max_gap_s`` earlier.
    Missing temperatures and times (0) are left out first."""
    df = readings.where((F.col("temp") != 0) & (F.col("datetime") != 0)).select("reading_id", "id", "datetime", "temp")
    prev = previous_row(df, ["id"], ["datetime", "reading_id"], ["datetime", "temp"], "datetime")
    return (prev.where((F.abs(F.col("temp") - F.col("prev_temp")) >= min_jump)
                       & (F.col("datetime") - F.col("prev_datetime") <= max_gap_s))
            .select("reading_id", "id", event_time("datetime").alias("observed_at"), "prev_temp", "temp"))


def reporting_gaps(readings: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive distinct reading times of a station."""
    times = readings.where(F.col("datetime") != 0).select("id", "datetime").distinct()
    prev = previous_row(times, ["id"], ["datetime"], ["datetime"], "datetime", bucket_seconds=86400)
    gap = F.col("datetime").cast("bigint") - F.col("prev_datetime")
    return (prev.where(gap > min_gap_s)
            .select("id", event_time("prev_datetime").alias("gap_start"), event_time("datetime").alias("gap_end"),
                    gap.alias("gap_s")))


def reporting_sessions(readings: DataFrame, gap_s: int = 600) -> DataFrame:
    """Sessions of readings whose spans [t, t + gap_s) overlap, per station.

    Batch form, over distinct (station, time) pairs with their counts: a time
    opens a session when the station's previous time is ``gap_s`` or more
    earlier; each time carries the latest opening forward, and sessions are
    plain (partially aggregated) groups.
    """
    times = readings.groupBy("id", "datetime").agg(F.count(F.lit(1)).alias("n"))
    prev = previous_row(times, ["id"], ["datetime"], ["datetime"], "datetime")
    opens = F.col("prev_datetime").isNull() | (F.col("datetime") - F.col("prev_datetime") >= gap_s)
    carried = carry_forward(prev, ["id"], ["datetime"], F.when(opens, F.col("datetime")),
                            "session_start_s", "datetime")
    return (carried.groupBy("id", "session_start_s")
            .agg(F.max("datetime").alias("last_s"), F.sum("n").alias("readings"))
            .select("id", event_time("session_start_s").alias("session_start"),
                    F.timestamp_seconds(F.col("last_s").cast("bigint") + gap_s).alias("session_end"), "readings"))


def session_window_sessions(readings: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """The same sessions through ``F.session_window``; this form also runs on streams."""
    df = readings.withColumn("__t", event_time("datetime"))
    return (df.groupBy("id", F.session_window("__t", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "readings"))


def fill_forward_temp(readings: DataFrame) -> DataFrame:
    """Replace temp 0 by the station's nearest earlier non-zero temp (by datetime, reading_id)."""
    df = readings.select("reading_id", "id", "datetime", "temp")
    filled = carry_forward(df, ["id"], ["datetime", "reading_id"], F.when(F.col("temp") != 0, F.col("temp")),
                           "temp_filled", "datetime")
    return filled.select("reading_id", "id", "datetime", "temp_filled", (F.col("temp") == 0).alias("filled"))


def hourly_means(readings: DataFrame, value: str, by=("id",)) -> DataFrame:
    """Mean of ``value`` per station and UTC hour, leaving out zeros (missing values)."""
    return (readings.where(F.col(value) != 0)
            .groupBy(*by, utc_hour_start("datetime").alias("hour_start"))
            .agg(F.avg(value).alias(f"mean_{value}")))


def hourly_temperature_anomalies(readings: DataFrame, z_limit: float = 3.0, min_hours: int = 3) -> DataFrame:
    """Station hours whose mean temp is more than ``z_limit`` population standard
    deviations from the station's mean of hourly means."""
    hourly = hourly_means(readings, "temp")
    per_station = (hourly.groupBy("id")
                   .agg(F.avg("mean_temp").alias("mu"), F.stddev_pop("mean_temp").alias("sigma"),
                        F.count(F.lit(1)).alias("hours")))
    z = (F.col("mean_temp") - F.col("mu")) / F.col("sigma")
    return (hourly.join(per_station, "id")
            .where((F.col("hours") >= min_hours) & (F.col("sigma") > 0))
            .select("id", "hour_start", "mean_temp", z.alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


def pressure_tendency(readings: DataFrame, hours_back: int = 3) -> DataFrame:
    """Change of hourly mean pressure against ``hours_back`` hours earlier."""
    hourly = hourly_means(readings, "pressure")
    earlier = hourly.select("id", (F.col("hour_start") + F.expr(f"INTERVAL {hours_back} HOURS")).alias("hour_start"),
                            F.col("mean_pressure").alias("earlier"))
    return (hourly.join(earlier, ["id", "hour_start"])
            .select("id", "hour_start", "mean_pressure", (F.col("mean_pressure") - F.col("earlier")).alias("tendency_3h")))


def interpolated_hourly_temps(readings: DataFrame) -> DataFrame:
    """Every hour from each station's first to last hour with data; gaps filled by
    straight-line interpolation between the nearest hours with data."""
    clean = readings.where((F.col("temp") != 0) & (F.col("datetime") != 0))
    hourly = (clean.groupBy("id", (F.col("datetime") - F.pmod(F.col("datetime"), F.lit(3600))).cast("bigint").alias("h"))
              .agg(F.avg("temp").alias("mean_temp")))
    span = hourly.groupBy("id").agg(F.min("h").alias("h0"), F.max("h").alias("h1"))
    grid = span.select("id", F.explode(F.sequence("h0", "h1", F.lit(3600).cast("bigint"))).alias("h"))
    series = grid.join(hourly, ["id", "h"], "left")
    w_before = Window.partitionBy("id").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_after = Window.partitionBy("id").orderBy("h").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known_h = F.when(F.col("mean_temp").isNotNull(), F.col("h"))
    s = series.select(
        "id", "h", "mean_temp",
        F.last(known_h, ignorenulls=True).over(w_before).alias("h_a"),
        F.last("mean_temp", ignorenulls=True).over(w_before).alias("v_a"),
        F.first(known_h, ignorenulls=True).over(w_after).alias("h_b"),
        F.first("mean_temp", ignorenulls=True).over(w_after).alias("v_b"),
    )
    frac = (F.col("h") - F.col("h_a")) / (F.col("h_b") - F.col("h_a"))
    value = F.when(F.col("mean_temp").isNotNull(), F.col("mean_temp")).otherwise(
        F.col("v_a") + (F.col("v_b") - F.col("v_a")) * frac)
    return s.select("id", F.timestamp_seconds("h").alias("hour_start"), value.alias("mean_temp"),
                    F.col("mean_temp").isNull().alias("interpolated"))
