"""Jobs over the decoded readings table and the station register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meteostream.functions.time import utc_date, utc_hour_start
from meteostream.operators import dedup as D
from meteostream.operators import quality as Q
from meteostream.operators import series as S
from meteostream.operators.spatial import neighbour_temperatures
from meteostream.schema import READING_FIELDS
from meteostream.session import run_dir
from meteostream.sinks.files import append_parquet
from meteostream.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_readings")


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated readings collapsed to their first arrival, with the copy count."""
    return D.first_arrival_per_reading(_readings(spark, folder))


READING_DEDUP_SQL = """
SELECT min(reading_id) AS reading_id, lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime,
       arg_min(arrival_ts, reading_id) AS arrival_ts, count(*) AS copies
FROM station_readings GROUP BY lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime
"""


def latest_reading_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's most recent reading by observation time (ties to the larger reading_id)."""
    return D.latest_reading_per_station(_readings(spark, folder))


LATEST_READING_PER_STATION_SQL = """
SELECT reading_id, lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime, arrival_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY datetime DESC, reading_id DESC) AS rn
      FROM station_readings) WHERE rn = 1
"""


def reading_range_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Readings failing physical or default-value checks, written to a quarantine table."""
    flagged = Q.failed_range_checks(_readings(spark, folder))
    out = out or run_dir(spark, "reading-quarantine")
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


READING_RANGE_VALIDATION_SQL = """
SELECT reading_id, id, failed FROM (
  SELECT reading_id, id, list_filter([
      CASE WHEN id = 0 THEN 'no_station' END,
      CASE WHEN datetime = 0 THEN 'no_time' END,
      CASE WHEN temp NOT BETWEEN 180 AND 340 THEN 'temp_range' END,
      CASE WHEN pressure NOT BETWEEN 850 AND 1100 THEN 'pressure_range' END,
      CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity_range' END,
      CASE WHEN lon NOT BETWEEN -180 AND 180 OR lat NOT BETWEEN -90 AND 90 THEN 'position_range' END,
      CASE WHEN temp_min > temp_max THEN 'min_above_max' END], lambda x: x IS NOT NULL) AS failed
  FROM station_readings)
WHERE len(failed) > 0
"""


def unknown_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids in readings the register does not know."""
    return Q.unknown_station_readings(_readings(spark, folder), _stations(spark, folder))


UNKNOWN_STATION_READINGS_SQL = """
SELECT id, count(*) AS readings, to_timestamp(min(datetime)) AS first_seen, to_timestamp(max(datetime)) AS last_seen
FROM station_readings WHERE id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY id
"""


def station_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stations reporting from more than one position, one row per position."""
    return Q.stations_with_several_positions(_readings(spark, folder))


STATION_POSITION_CHANGES_SQL = """
SELECT id, lon, lat, count(*) AS readings, to_timestamp(min(datetime)) AS first_seen,
       to_timestamp(max(datetime)) AS last_seen
FROM station_readings
WHERE id IN (SELECT id FROM (SELECT DISTINCT id, lon, lat FROM station_readings) GROUP BY id HAVING count(*) >= 2)
GROUP BY id, lon, lat
"""


def station_position_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Reading positions that disagree with the station's registered position (whole degrees)."""
    return Q.position_mismatches(_readings(spark, folder), _stations(spark, folder))


STATION_POSITION_MISMATCH_SQL = """
SELECT r.id, r.lon, r.lat, count(*) AS readings, any_value(s.lon) AS reg_lon, any_value(s.lat) AS reg_lat
FROM station_readings r JOIN stations s ON r.id = s.station_id
WHERE r.lon <> CAST(trunc(s.lon) AS INT) OR r.lat <> CAST(trunc(s.lat) AS INT)
GROUP BY r.id, r.lon, r.lat
"""


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than an hour between consecutive reading times of a station."""
    return S.reporting_gaps(_readings(spark, folder))


READING_GAPS_SQL = """
SELECT id, to_timestamp(prev) AS gap_start, to_timestamp(datetime) AS gap_end, datetime - prev AS gap_s
FROM (SELECT id, datetime, lag(datetime) OVER (PARTITION BY id ORDER BY datetime) AS prev
      FROM (SELECT DISTINCT id, datetime FROM station_readings WHERE datetime <> 0))
WHERE datetime - prev > 3600
"""


def station_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC date: readings and hours covered."""
    return Q.daily_completeness(_readings(spark, folder))


STATION_DAILY_COMPLETENESS_SQL = """
SELECT id, CAST(to_timestamp(datetime) AT TIME ZONE 'UTC' AS DATE) AS obs_date, count(*) AS readings,
       CAST(count(DISTINCT datetime // 3600) AS INT) AS hours_covered
FROM station_readings WHERE datetime <> 0 GROUP BY 1, 2
"""


def station_register_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Register names that collide once spacing, case and Unicode form are normalised."""
    return Q.colliding_station_names(_stations(spark, folder))


STATION_REGISTER_VALIDATION_SQL = """
SELECT norm_name, count(*) AS stations, list(station_id ORDER BY station_id) AS station_ids
FROM (SELECT station_id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS norm_name FROM stations)
GROUP BY norm_name HAVING count(*) >= 2
"""


def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: readings, readings more than 10 s late and the largest delay."""
    return Q.late_readings_per_station(_readings(spark, folder))


LATE_READING_REPORT_SQL = """
SELECT id, count(*) AS readings, count(*) FILTER (WHERE delay > 10) AS late_readings, max(delay) AS max_delay_s
FROM (SELECT id, CAST(floor((epoch_us(arrival_ts) - CAST(datetime AS BIGINT) * 1000000) / 1000000) AS BIGINT) AS delay
      FROM station_readings WHERE datetime <> 0)
GROUP BY id
"""


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Celsius summary per station from distinct readings, ignoring missing temperatures."""
    distinct = _readings(spark, folder).where(F.col("temp") != 0).select(*READING_FIELDS).distinct()
    return (distinct.groupBy("id", utc_date("datetime").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("readings"), (F.min("temp") - 273).alias("min_temp_c"),
                 (F.max("temp") - 273).alias("max_temp_c"), (F.avg("temp") - 273).alias("mean_temp_c")))


STATION_DAILY_SUMMARY_SQL = """
SELECT id, CAST(to_timestamp(datetime) AT TIME ZONE 'UTC' AS DATE) AS obs_date, count(*) AS readings,
       min(temp) - 273 AS min_temp_c, max(temp) - 273 AS max_temp_c, avg(temp) - 273 AS mean_temp_c
FROM (SELECT DISTINCT lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime
      FROM station_readings WHERE temp <> 0)
GROUP BY 1, 2
"""


def country_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature and reporting summary per country of the register.

    Readings are first reduced to one row per (station, date) so that only
    partial sums meet the register in the join."""
    r = _readings(spark, folder).where(F.col("temp") != 0)
    per_station = (r.groupBy("id", utc_date("datetime").alias("obs_date"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("temp").alias("s")))
    reg = _stations(spark, folder).select("station_id", Q.clean_country("country").alias("country"))
    j = per_station.join(reg, per_station["id"].cast("bigint") == reg["station_id"])
    return (j.groupBy("country", "obs_date")
            .agg(F.count(F.lit(1)).alias("stations"), F.sum("n").alias("readings"),
                 (F.sum("s") / F.sum("n") - 273).alias("mean_temp_c")))


COUNTRY_DAILY_SUMMARY_SQL = """
SELECT upper(trim(s.country)) AS country, CAST(to_timestamp(r.datetime) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
       count(DISTINCT r.id) AS stations, count(*) AS readings, avg(r.temp) - 273 AS mean_temp_c
FROM station_readings r JOIN stations s ON r.id = s.station_id
WHERE r.temp <> 0 GROUP BY 1, 2
"""


def grid_cell_hourly_temps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean temperature on a 10-degree grid, with reading and station counts."""
    r = _readings(spark, folder).where(F.col("temp") != 0)
    cells = r.select((F.floor(F.col("lon") / 10) * 10).cast("int").alias("cell_lon"),
                     (F.floor(F.col("lat") / 10) * 10).cast("int").alias("cell_lat"),
                     utc_hour_start("datetime").alias("hour_start"), "id", "temp")
    per_station = cells.groupBy("cell_lon", "cell_lat", "hour_start", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("s"))
    return (per_station.groupBy("cell_lon", "cell_lat", "hour_start")
            .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("stations"),
                 (F.sum("s") / F.sum("n")).alias("mean_temp")))


GRID_CELL_HOURLY_TEMPS_SQL = """
SELECT CAST(floor(lon / 10) * 10 AS INT) AS cell_lon, CAST(floor(lat / 10) * 10 AS INT) AS cell_lat,
       to_timestamp(datetime - ((datetime % 3600) + 3600) % 3600) AS hour_start,
       count(*) AS readings, count(DISTINCT id) AS stations, avg(temp) AS mean_temp
FROM station_readings WHERE temp <> 0 GROUP BY 1, 2, 3
"""


def top_hottest_stations(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Per UTC date, the ``places`` stations with the highest temperature (ties by id).

    The ranking runs over one row per (date, station), so each date's task
    holds at most one row per station."""
    per_station = (_readings(spark, folder).where(F.col("id") != 0)
                   .groupBy(utc_date("datetime").alias("obs_date"), "id")
                   .agg((F.max("temp") - 273).alias("max_temp_c")))
    w = Window.partitionBy("obs_date").orderBy(F.col("max_temp_c").desc(), F.col("id").asc())
    return (per_station.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
            .select("obs_date", F.col("place").cast("int"), "id", "max_temp_c"))


TOP_HOTTEST_STATIONS_SQL = """
SELECT obs_date, CAST(place AS INT) AS place, id, max_temp_c FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY max_temp_c DESC, id ASC) AS place
  FROM (SELECT CAST(to_timestamp(datetime) AT TIME ZONE 'UTC' AS DATE) AS obs_date, id, max(temp) - 273 AS max_temp_c
        FROM station_readings WHERE id <> 0 GROUP BY 1, 2))
WHERE place <= 10
"""


def temperature_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps of 10 K or more between consecutive readings of a station within ten minutes."""
    return S.temperature_spikes(_readings(spark, folder))


TEMPERATURE_SPIKE_ALERTS_SQL = """
SELECT reading_id, id, to_timestamp(datetime) AS observed_at, prev_temp, temp FROM (
  SELECT reading_id, id, datetime, temp,
         lag(temp) OVER (PARTITION BY id ORDER BY datetime, reading_id) AS prev_temp,
         lag(datetime) OVER (PARTITION BY id ORDER BY datetime, reading_id) AS prev_dt
  FROM station_readings WHERE temp <> 0 AND datetime <> 0)
WHERE abs(temp - prev_temp) >= 10 AND datetime - prev_dt <= 600
"""


def zero_temp_fill_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Missing temperatures replaced by the station's last known temperature, marked as filled."""
    return S.fill_forward_temp(_readings(spark, folder))


ZERO_TEMP_FILL_FORWARD_SQL = """
SELECT reading_id, id, datetime,
       CASE WHEN temp <> 0 THEN temp ELSE last_value(CASE WHEN temp <> 0 THEN temp END IGNORE NULLS)
            OVER (PARTITION BY id ORDER BY datetime, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS temp_filled,
       temp = 0 AS filled
FROM station_readings
"""


def station_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting sessions per station, split by silences of ten minutes or more."""
    return S.reporting_sessions(_readings(spark, folder))


STATION_REPORTING_SESSIONS_SQL = """
WITH t AS (SELECT id, datetime, count(*) AS n FROM station_readings GROUP BY id, datetime),
     f AS (SELECT *, CASE WHEN lag(datetime) OVER w IS NULL OR datetime - lag(datetime) OVER w >= 600
                          THEN 1 ELSE 0 END AS opens
           FROM t WINDOW w AS (PARTITION BY id ORDER BY datetime)),
     s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY datetime
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT id, to_timestamp(min(datetime)) AS session_start, to_timestamp(max(datetime) + 600) AS session_end,
       CAST(sum(n) AS BIGINT) AS readings
FROM s GROUP BY id, sid
"""


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Registered stations that never reported, or whose last reading is over an hour older than the newest of all."""
    readings = _readings(spark, folder).where("datetime != 0")
    newest = readings.select(F.max("datetime").cast("bigint")).scalar()
    last = readings.groupBy("id").agg(F.max("datetime").cast("bigint").alias("last"))
    register = _stations(spark, folder).select("station_id", "name", "country")
    return (register.join(last, register["station_id"] == last["id"].cast("bigint"), "left")
            .select("station_id", "name", "country", F.timestamp_seconds("last").alias("last_seen"), (newest - F.col("last")).alias("silent_s"))
            .where("last_seen is null or silent_s > 3600"))


SILENT_STATIONS_SQL = """
WITH r AS (SELECT id, max(datetime) AS last FROM station_readings WHERE datetime <> 0 GROUP BY id)
SELECT station_id, name, country, to_timestamp(last) AS last_seen, (SELECT max(last) FROM r) - last AS silent_s
FROM stations LEFT JOIN r ON station_id = id
WHERE last IS NULL OR (SELECT max(last) FROM r) - last > 3600
"""


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily mean temperature against that of the stations within 500 km."""
    usable = _readings(spark, folder).where("temp != 0 AND datetime != 0")
    daily = usable.groupBy("id", utc_date("datetime").alias("obs_date")).agg(F.avg("temp").alias("mean_temp"))
    return neighbour_temperatures(daily, _stations(spark, folder))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = """
WITH s AS (SELECT DISTINCT station_id, radians(lon) AS lon, radians(lat) AS lat FROM stations WHERE lon + lat IS NOT NULL),
     pairs AS (SELECT DISTINCT a.station_id AS id, b.station_id AS neighbour FROM s a JOIN s b ON a.station_id <> b.station_id
               WHERE 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                     + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 500),
     daily AS (SELECT id, CAST(to_timestamp(datetime) AT TIME ZONE 'UTC' AS DATE) AS obs_date, avg(temp) AS mean_temp
               FROM station_readings WHERE temp <> 0 AND datetime <> 0 GROUP BY ALL)
SELECT d.id, d.obs_date, count(*) AS neighbours, any_value(d.mean_temp) AS mean_temp, avg(o.mean_temp) AS neighbour_temp
FROM daily d JOIN pairs p ON p.id = d.id JOIN daily o ON o.id = p.neighbour AND o.obs_date = d.obs_date
GROUP BY d.id, d.obs_date
"""


def curated_reading_table(spark: SparkSession, folder: str, out: str | None = None, input_id: int = 0) -> DataFrame:
    """Clean readings with their station's name, country and local date; the others set aside with every reason.

    All are written at once, by outcome and local date, so that a reading is in one place only.
    ``input_id`` names the input: curating it again replaces its own rows and adds none.
    """
    out = out or run_dir(spark, "curated-readings")
    judged = Q.judged_readings(_readings(spark, folder), _stations(spark, folder))
    rows = judged.withColumn("outcome", F.when(F.size("reasons") == 0, "kept").otherwise("rejected"))
    append_parquet(rows, out + "/readings", input_id, "outcome", "local_date")
    written = spark.read.schema(StructType([*rows.schema, StructField("batch_id", IntegerType())])).parquet(out + "/readings")
    return written.where("outcome = 'kept'").select([c for c in judged.columns if c != "reasons"])


CURATED_READING_TABLE_SQL = """
SELECT r.reading_id, s.station_id, trim(regexp_replace(nfc_normalize(s.name), '\\s+', ' ', 'g')) AS name, upper(trim(s.country)) AS country,
       to_timestamp(r.datetime) AS observed_at, CAST(to_timestamp(r.datetime + s.utc_offset_s) AT TIME ZONE 'UTC' AS DATE) AS local_date,
       r.lon, r.lat, r.temp - 273 AS temp_c, r.pressure, r.humidity
FROM (SELECT min(reading_id) AS reading_id, lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime
      FROM station_readings GROUP BY ALL) r JOIN stations s ON r.id = s.station_id
WHERE r.id <> 0 AND r.datetime <> 0 AND r.temp BETWEEN 180 AND 340 AND r.pressure BETWEEN 850 AND 1100 AND r.humidity BETWEEN 0 AND 100
  AND r.lon BETWEEN -180 AND 180 AND r.lat BETWEEN -90 AND 90 AND r.temp_min <= r.temp_max
"""
