"""Versions of daily figures as late readings change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostream.functions.time import utc_date
from meteostream.schema import READING_FIELDS


def daily_revisions(readings: DataFrame) -> DataFrame:
    """Each station's temperature figures for a UTC date, once for every midnight that changed them.

    Figures are published at 00:00 UTC of every later date from the readings that had arrived before.
    Repeated readings count once, from their first arrival; missing temperatures and times do not.
    Readings are summed up per publication before anything is ordered, so a busy station stays cheap.
    """
    first = (readings.where("temp != 0 AND datetime != 0").groupBy(*READING_FIELDS)
             .agg(F.min(F.unix_seconds("arrival_ts")).alias("arrived")))
    observed = utc_date("datetime")
    added = (first.groupBy("id", observed.alias("obs_date"),
                           F.date_add(F.greatest(observed, utc_date("arrived")), 1).alias("published_on"))
             .agg(F.count("*").alias("n"), F.min("temp").alias("low"), F.max("temp").alias("high"), F.sum("temp").alias("total")))
    in_order = Window.partitionBy("id", "obs_date").orderBy("published_on")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    readings_so_far = F.sum("n").over(so_far)
    return added.select("id", "obs_date", "published_on", F.row_number().over(in_order).alias("revision"), readings_so_far.alias("readings"),
                        (F.min("low").over(so_far) - 273).alias("min_temp_c"), (F.max("high").over(so_far) - 273).alias("max_temp_c"),
                        (F.sum("total").over(so_far) / readings_so_far - 273).alias("mean_temp_c"))
