"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Each is a mergeable aggregate, so partial results are combined map-side and
only small sketches cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostream.functions.time import utc_date, utc_hour_start
from meteostream.operators.quality import clean_country, delivery_delays
from meteostream.sinks.keyed_table import KeyedTable

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error;
# small cardinalities stay in the sketch's exact list and set modes.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_stations_per_hour(readings: DataFrame) -> DataFrame:
    """Estimated distinct station ids per UTC hour from an HLL sketch per hour."""
    return (readings.groupBy(utc_hour_start("datetime").alias("hour_start"))
            .agg(F.hll_sketch_agg("id", HLL_LG_K).alias("sketch"))
            .select("hour_start", F.hll_sketch_estimate("sketch").cast("double").alias("stations_est")))


def daily_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate daily median and 90th percentile of temp per station; zeros left out."""
    q = F.percentile_approx("temp", [0.5, 0.9], QUANTILE_ACCURACY)
    return (readings.where(F.col("temp") != 0)
            .groupBy("id", utc_date("datetime").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("id", "obs_date", "readings", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def delivery_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile delivery delay per broker hour."""
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (delivery_delays(raw).where(F.col("delay").isNotNull())
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hour_start", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]))


def heavy_hitter_keys(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with estimated message counts.

    One pass with a fixed number of counters a task.  Counts are off by far less than a quarter of
    the share, so every key that reaches it is found and none with half of it.
    """
    least = 0.75 * min_share
    top = F.expr(f"approx_top_k(key, {math.ceil(1 / least)}, {math.ceil(100 / min_share)}) FILTER (WHERE key IS NOT NULL)")
    return (raw.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
            .where(F.col("count") >= least * F.col("n"))
            .select(F.col("item").alias("key"), F.col("count").cast("double").alias("messages_est")))


# Size of the stored quantile summaries: about 0.7 % error in rank.
KLL_K = 400


def summary_table(path: str) -> KeyedTable:
    """Table of one temperature summary of bounded size per country and UTC hour."""
    return KeyedTable(path, ["country", "hour_start"], ["country", "hour_start", "summary"])


def add_to_summaries(table: KeyedTable, readings: DataFrame, stations: DataFrame) -> None:
    """Add readings to the summaries of their own hours; no other summary is written.

    Readings are summed up per station before they meet the register.  Unknown stations and
    missing temperatures or times are left out.  Null country codes form a group.
    """
    spark = readings.sparkSession
    per_station = (readings.where("temp != 0 AND datetime != 0").groupBy("id", utc_hour_start("datetime").alias("hour_start"))
                   .agg(F.kll_sketch_agg_bigint(F.col("temp").cast("long"), KLL_K).alias("summary")))
    register = stations.select("station_id", clean_country("country").alias("country"))
    new = per_station.join(register, per_station["id"].cast("long") == register["station_id"]).select("country", "hour_start", "summary")
    if table.exists(spark):
        new = new.unionByName(table.read().join(new.select(F.col("country").alias("c"), F.col("hour_start").alias("h")).distinct(),
                                                F.col("country").eqNullSafe(F.col("c")) & (F.col("hour_start") == F.col("h")), "left_semi"))
    table.upsert(new.groupBy("country", "hour_start").agg(F.kll_merge_agg_bigint("summary", KLL_K).alias("summary")))


def rolling_bands(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """10th, 50th and 90th percentile over the ``hours`` that end with each hour a country has readings in."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    spread = (summaries.withColumn("later", later)
              .select("country", F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("later") * 3600).alias("hour_start"), "summary",
                      (F.col("later") == 0).alias("own")))
    period = (spread.groupBy("country", "hour_start").agg(F.kll_merge_agg_bigint("summary", KLL_K).alias("summary"), F.max("own").alias("own"))
              .where("own"))
    return period.select("country", "hour_start", F.kll_sketch_get_n_bigint("summary").alias("readings"),
                         *(F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).cast("double").alias(f"p{round(100 * q)}") for q in (0.1, 0.5, 0.9)))
