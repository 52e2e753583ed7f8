"""Measure-store maintenance: reconcile and downsample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostream.functions.time import ts_hour_start
from meteostream.schema import MEASURE_KEY

VALUE_COLS = ("maxtemp", "mintemp", "avghumed", "avgpres")


def reconcile(recomputed: DataFrame, stored: DataFrame, first_second: int, last_second: int) -> DataFrame:
    """Keys missing from, extra in, or different in the store, for windows that start between two
    epoch seconds, both included."""
    lo, hi = (F.timestamp_seconds(F.lit(x)) for x in (first_second, last_second))
    s = stored.where(F.col("start_window").between(lo, hi))
    n = recomputed.select(*MEASURE_KEY, *[F.col(c).alias(f"n_{c}") for c in VALUE_COLS], F.lit(True).alias("in_new"))
    o = s.select(*MEASURE_KEY, *[F.col(c).alias(f"o_{c}") for c in VALUE_COLS], F.lit(True).alias("in_old"))
    j = n.join(o, list(MEASURE_KEY), "full_outer")
    differs = F.lit(False)
    for c in VALUE_COLS:
        differs = differs | ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    status = (F.when(F.col("in_old").isNull(), F.lit("missing"))
              .when(F.col("in_new").isNull(), F.lit("extra"))
              .when(differs, F.lit("differs")))
    return j.select(*MEASURE_KEY, status.alias("status")).where(F.col("status").isNotNull())


def downsample(stored: DataFrame, before, now_col) -> DataFrame:
    """Store with the rows that start before a time merged into one per UTC hour, station and position.

    ``span_s`` is the time a row covers.  Rows that are hourly already keep their values.
    """
    rows = stored if "span_s" in stored.columns else stored.withColumn("span_s", F.lit(2))
    hourly = (rows.where(F.col("start_window") < before)
              .groupBy(ts_hour_start("start_window").alias("start_window"), "idcity", "lon", "lat")
              .agg(F.max("maxtemp").alias("maxtemp"), F.min("mintemp").alias("mintemp"),
                   *(F.avg(c).cast("float").alias(c) for c in ("avghumed", "avgpres")))
              .withColumns({"span_s": F.lit(3600), "updated_at": now_col}))
    return rows.where(F.col("start_window") >= before).unionByName(hourly)
