"""Window-statistics jobs over the landed ``station_readings`` table.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostream.functions.time import utc_date_parts
from meteostream.operators import quality as Q
from meteostream.operators import windows as W
from meteostream.session import run_dir
from meteostream.sinks.files import write_documents
from meteostream.sinks.keyed_table import KeyedTable
from meteostream.sources.tables import read_table

READING_COLS = ("id", "lon", "lat", "temp", "pressure", "humidity", "datetime")


def _readings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "station_readings").select(*(cols or READING_COLS))


def station_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and position: temperature range, mean pressure and humidity over 2 s windows every 1 s."""
    return W.sliding_window_stats(_readings(spark, folder))


STATION_WINDOW_STATS_SQL = """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 2) AS window_end, id, lon, lat,
       max(temp) AS max_temp, min(temp) AS min_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
GROUP BY s, id, lon, lat
"""


def station_window_stats_30m(spark: SparkSession, folder: str) -> DataFrame:
    """The same statistics over 30-minute windows starting every minute."""
    return W.long_window_stats(_readings(spark, folder), "30 minutes", "1 minute")


STATION_WINDOW_STATS_30M_SQL = """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 1800) AS window_end, id, lon, lat,
       max(temp) AS max_temp, min(temp) AS min_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM (SELECT r.*, (r.datetime - ((r.datetime % 60) + 60) % 60) - 60 * k AS s
      FROM station_readings r, range(30) t(k))
GROUP BY s, id, lon, lat
"""


def station_window_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics as measure-table rows (Celsius extremes, float means)."""
    return W.window_measures(_readings(spark, folder))


STATION_WINDOW_MEASURES_SQL = """
SELECT to_timestamp(s) AS start_window, id AS idcity, lon, lat,
       max(temp) - 273 AS maxtemp, min(temp) - 273 AS mintemp,
       CAST(avg(humidity) AS FLOAT) AS avghumed, CAST(avg(pressure) AS FLOAT) AS avgpres
FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
GROUP BY s, id, lon, lat
"""


def station_window_stats_as_deployed(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed job's numbers, with its rotated columns, for comparison with tables it filled."""
    return W.as_deployed_measures(_readings(spark, folder, "id", "lon", "lat", "temp", "pressure", "temp_max", "datetime"))


STATION_WINDOW_STATS_AS_DEPLOYED_SQL = """
SELECT to_timestamp(s) AS start_window, id AS idcity, temp_max - 273 AS maxtemp, lon,
       min(lat) - 273 AS mintemp, CAST(avg(temp) AS FLOAT) AS avghumed, CAST(avg(pressure) AS FLOAT) AS avgpres
FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
GROUP BY s, temp_max, id, lon
"""


def window_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC year, month and day of every window start that holds readings."""
    starts = W.window_starts(_readings(spark, folder, "datetime"))
    y, m, d = utc_date_parts("start_window")
    return starts.select("start_window", y.alias("win_year"), m.alias("win_month"), d.alias("win_day"))


WINDOW_DATE_PARTS_SQL = """
SELECT DISTINCT to_timestamp(s) AS start_window,
       CAST(year(to_timestamp(s) AT TIME ZONE 'UTC') AS INT) AS win_year,
       CAST(month(to_timestamp(s) AT TIME ZONE 'UTC') AS INT) AS win_month,
       CAST(day(to_timestamp(s) AT TIME ZONE 'UTC') AS INT) AS win_day
FROM (SELECT unnest([datetime - 1, datetime]) AS s FROM station_readings)
"""


def station_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tumbling UTC hour and (id, lon, lat): reading count, temperature range, mean pressure and humidity."""
    return W.hourly_station_stats(_readings(spark, folder))


STATION_HOURLY_STATS_SQL = """
SELECT to_timestamp(h) AS hour_start, id, lon, lat, count(*) AS readings, max(temp) AS max_temp,
       min(temp) AS min_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM (SELECT *, datetime - ((datetime % 3600) + 3600) % 3600 AS h FROM station_readings)
GROUP BY h, id, lon, lat
"""


def measure_document_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one JSON document per window group (kelvin, coordinates kept) and read them back."""
    docs = W.measure_documents(W.sliding_window_stats(_readings(spark, folder)))
    out = out or run_dir(spark, "measure-documents")
    write_documents(docs, out)
    return spark.read.schema(docs.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(out)


MEASURE_DOCUMENT_EXPORT_SQL = """
SELECT max(temp) AS maxtemp, lat, id AS idcity, lon AS log, min(temp) AS mintemp,
       avg(humidity) AS avghumed, avg(pressure) AS avgpres, to_timestamp(s) AS start_window
FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
GROUP BY s, id, lon, lat
"""


def measure_document_upsert(spark: SparkSession, folder: str, first_run: str = "2026-02-04 00:00:00+00:00",
                            out: str | None = None) -> DataFrame:
    """Documents keyed by window group, exported at ``first_run`` and again when all readings are there.

    The second run replaces the documents of the first instead of adding to them.
    """
    readings = _readings(spark, folder, "id", "lon", "lat", "temp", "pressure", "humidity", "datetime", "arrival_ts")
    documents = W.measure_documents(W.sliding_window_stats(readings))
    store = KeyedTable(out or run_dir(spark, "measure-documents"), ["start_window", "idcity", "log", "lat"],
                       documents.columns, documents.schema)
    arrived = readings.where(F.col("arrival_ts") < F.lit(first_run).cast("timestamp"))
    store.upsert(W.measure_documents(W.sliding_window_stats(arrived)))
    store.upsert(documents)
    return store.read()


MEASURE_DOCUMENT_UPSERT_SQL = MEASURE_DOCUMENT_EXPORT_SQL


def station_window_measures_named(spark: SparkSession, folder: str) -> DataFrame:
    """Measure rows with the register's cleaned station name and country (null when unknown).

    The register is aggregated to one cleaned row per station before the join,
    and AQE broadcasts it when its measured size allows."""
    measures = W.window_measures(_readings(spark, folder))
    reg = read_table(spark, folder, "stations").select(
        F.col("station_id"), Q.clean_name("name").alias("name"), Q.clean_country("country").alias("country"))
    j = measures.join(reg, measures["idcity"].cast("bigint") == reg["station_id"], "left")
    return j.select("start_window", "idcity", "lon", "lat", "maxtemp", "mintemp", "avghumed", "avgpres",
                    "name", "country")


def late_window_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Window groups receiving readings more than 10 s after the window closed."""
    return Q.late_window_groups(_readings(spark, folder, "id", "lon", "lat", "datetime", "arrival_ts"))


LATE_WINDOW_REVISIONS_SQL = """
SELECT to_timestamp(s) AS window_start, id, lon, lat,
       count(*) FILTER (WHERE arrival_ts > to_timestamp(s + 2 + 10)) AS late_readings,
       max(arrival_ts) AS last_arrival
FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
GROUP BY s, id, lon, lat
HAVING count(*) FILTER (WHERE arrival_ts > to_timestamp(s + 2 + 10)) > 0
"""
