"""Jobs that maintain the keyed measure store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostream.operators import store as ST
from meteostream.operators import windows as W
from meteostream.operators.revisions import daily_revisions
from meteostream.schema import MEASURE_KEY, MEASURE_STORE
from meteostream.session import run_dir
from meteostream.sinks.keyed_table import KeyedTable
from meteostream.sources.tables import read_table
from meteostream.streaming import jobs as J
from meteostream.streaming.runner import run_and_merge

STORE_COLS = [f.name for f in MEASURE_STORE.fields]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_readings").select("id", "lon", "lat", "temp", "pressure", "humidity", "datetime")


def _recomputed(spark: SparkSession, folder: str) -> DataFrame:
    return W.window_measures(_readings(spark, folder))


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measure_store").select(*STORE_COLS)


def measure_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Window keys missing from, extra in, or different in the store against measures recomputed from readings."""
    # A reading lies in the windows that start in its own second and the one before.
    first, last = _readings(spark, folder).agg(F.min("datetime") - 1, F.max("datetime")).first()
    if first is None:  # no readings, no range: an empty one
        first, last = 1, 0
    return ST.reconcile(_recomputed(spark, folder), _stored(spark, folder), first, last)


MEASURE_STORE_RECONCILIATION_SQL = """
WITH n AS (SELECT to_timestamp(s) AS start_window, id AS idcity, lon, lat,
                  max(temp) - 273 AS maxtemp, min(temp) - 273 AS mintemp,
                  CAST(avg(humidity) AS FLOAT) AS avghumed, CAST(avg(pressure) AS FLOAT) AS avgpres
           FROM (SELECT *, unnest([datetime - 1, datetime]) AS s FROM station_readings)
           GROUP BY s, id, lon, lat),
     o AS (SELECT * FROM measure_store
           WHERE start_window BETWEEN (SELECT min(start_window) FROM n) AND (SELECT max(start_window) FROM n))
SELECT start_window, idcity, lon, lat,
       CASE WHEN o.maxtemp IS NULL THEN 'missing' WHEN n.maxtemp IS NULL THEN 'extra' ELSE 'differs' END AS status
FROM n FULL OUTER JOIN o USING (start_window, idcity, lon, lat)
WHERE o.maxtemp IS NULL OR n.maxtemp IS NULL OR n.maxtemp <> o.maxtemp OR n.mintemp <> o.mintemp
   OR n.avghumed <> o.avghumed OR n.avgpres <> o.avgpres
"""


def measure_store(spark: SparkSession, folder: str, out: str | None, **settings) -> KeyedTable:
    """The store below ``out``.  Its first state is the landed table, which is never written to."""
    return KeyedTable((out or run_dir(spark, "measure-store")) + "/store", MEASURE_KEY, STORE_COLS, base=_stored(spark, folder), **settings)


def _midnight(day: str | dt.date) -> int:
    """Epoch second at which a UTC day begins."""
    return (dt.date.fromisoformat(str(day)) - dt.date(1970, 1, 1)).days * 86400


def _between(first: int, end: int) -> str:
    """SQL condition for windows that start from one epoch second on and before another."""
    return f"start_window >= timestamp_seconds({first}) AND start_window < timestamp_seconds({end})"


def measure_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The store after merging freshly computed measures: new values for recomputed keys, other rows unchanged."""
    store = measure_store(spark, folder, out)
    store.upsert(_recomputed(spark, folder).withColumn("updated_at", F.current_timestamp()))
    return store.read()


def measure_store_backfill(spark: SparkSession, folder: str, day: str | dt.date = "2026-02-03", out: str | None = None) -> DataFrame:
    """The store with one UTC day replaced by measures recomputed from readings.

    Only that day's rows are written, and they take the place of the old ones in one step.
    """
    store, midnight = measure_store(spark, folder, out), _midnight(day)
    # The day's last window also covers the first second of the next day.
    of_day = _readings(spark, folder).where(F.col("datetime").between(midnight, midnight + 86400))
    where = _between(midnight, midnight + 86400)
    store.replace(W.window_measures(of_day).where(where).withColumn("updated_at", F.current_timestamp()), where)
    return store.read()


def measure_store_downsample(spark: SparkSession, folder: str, day: str | dt.date = "2026-02-02", out: str | None = None) -> DataFrame:
    """The store with measures from before ``day`` merged into hourly rows, which take their place in one step."""
    columns = ["start_window", "span_s", *STORE_COLS[1:]]
    store = KeyedTable((out or run_dir(spark, "measure-store")) + "/store", ["start_window", "span_s", "idcity", "lon", "lat"], columns,
                       base=_stored(spark, folder).withColumn("span_s", F.lit(2)))
    where = f"start_window < timestamp_seconds({_midnight(day)})"
    store.replace(ST.downsample(store.read().where(where), F.timestamp_seconds(F.lit(_midnight(day))), F.current_timestamp()), where)
    return store.read()


def merged_measure_store(spark: SparkSession, folder: str, readings_stream: DataFrame, out: str) -> DataFrame:
    """The store kept up to date by a stream of readings, while its folders are merged again and again."""
    store = measure_store(spark, folder, out)
    run_and_merge(J.store_update(readings_stream, store), out + "/checkpoint", store)
    return store.read()


def daily_report_revisions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every published version of the daily station figures, kept in a history table below ``out``.

    A run adds the versions that the table lacks and never changes those that it has.
    """
    key = ["id", "obs_date", "published_on"]
    history = KeyedTable((out or run_dir(spark, "daily-report")) + "/revisions", key)
    revisions = daily_revisions(read_table(spark, folder, "station_readings"))
    if history.exists(spark):
        revisions = revisions.join(history.read().select(*key), key, "left_anti")
    history.upsert(revisions)
    return history.read()


DAILY_REPORT_REVISIONS_SQL = """
WITH first AS (SELECT id, temp, datetime // 86400 AS observed, min(epoch_us(arrival_ts)) // 86400000000 AS arrived
               FROM station_readings WHERE temp <> 0 AND datetime <> 0
               GROUP BY lon, lat, temp, pressure, humidity, temp_min, temp_max, id, datetime),
     published AS (SELECT DISTINCT id, observed, greatest(observed, arrived) + 1 AS day FROM first)
SELECT p.id, DATE '1970-01-01' + CAST(p.observed AS INTEGER) AS obs_date, DATE '1970-01-01' + CAST(p.day AS INTEGER) AS published_on,
       CAST(row_number() OVER (PARTITION BY p.id, p.observed ORDER BY p.day) AS INTEGER) AS revision, count(*) AS readings,
       min(temp) - 273 AS min_temp_c, max(temp) - 273 AS max_temp_c, avg(temp) - 273 AS mean_temp_c
FROM published p JOIN first f ON f.id = p.id AND f.observed = p.observed AND f.arrived < p.day
GROUP BY p.id, p.observed, p.day
"""
