"""Sensors whose readings begin to stay above or below their usual level (cumulative sums)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteostream.functions.time import event_time
from meteostream.operators.dedup import first_arrival_per_reading
from meteostream.operators.ordered import BUCKET, add_bucket

SERIES = ["id", "direction"]


def _with_earlier_buckets(rows: DataFrame, **carried: tuple[Column, Column]) -> DataFrame:
    """Add to each row what the earlier buckets of its series add up to.

    Each name stands for an aggregate within a bucket and the one that joins those of the earlier
    buckets; the latter may refer to columns of the names before it.
    """
    each = rows.groupBy(*SERIES, BUCKET).agg(*(inside.alias(name) for name, (inside, _) in carried.items()))
    before = Window.partitionBy(*SERIES).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    names = list(carried)
    for name, (_, over) in carried.items():
        each = each.withColumn(f"{name}_before", F.coalesce(over.over(before), F.lit(0)))
    return rows.join(each.drop(*names), [*SERIES, BUCKET])


def cumulative_sums(steps: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``total``, which starts at 0 and becomes ``max(0, total + step)`` at each row, and ``zeros``,
    the number of rows of the series so far at which it is 0.

    ``steps`` has ``id``, ``direction``, ``datetime``, ``reading_id`` and ``step``.  The total is the
    plain running sum less the lowest one so far, so that a series can be cut into buckets of time
    and only one row of each bucket meets the others.
    """
    so_far = Window.partitionBy(*SERIES, BUCKET).orderBy("datetime", "reading_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = add_bucket(steps, "datetime", bucket_seconds).withColumn("sum", F.sum("step").over(so_far))
    rows = rows.withColumn("lowest", F.min("sum").over(so_far))
    rows = _with_earlier_buckets(rows, whole=(F.sum("step"), F.sum("whole")), dip=(F.min("sum"), F.min(F.col("whole_before") + F.col("dip"))))
    lowest = F.least(F.lit(0), "dip_before", F.col("whole_before") + F.col("lowest"))
    rows = rows.select(*steps.columns, BUCKET, (F.col("whole_before") + F.col("sum") - lowest).alias("total"))
    at_zero = F.when(F.col("total") == 0, 1).otherwise(0)
    rows = _with_earlier_buckets(rows.withColumn("zeros", F.sum(at_zero).over(so_far)), found=(F.max("zeros"), F.sum("found")))
    return rows.select(*steps.columns, "total", (F.col("found_before") + F.col("zeros")).alias("zeros"))


def pressure_drift_alarms(readings: DataFrame, slack: int = 2, alarm: int = 20) -> DataFrame:
    """Episodes in which a station's pressure stays off its median by more than ``slack`` for long.

    What exceeds the slack is summed up; an episode lasts while the sum is above 0 and counts once it
    is over ``alarm``.  Repeated readings count once.
    """
    once = first_arrival_per_reading(readings.where("id != 0 AND datetime != 0 AND pressure != 0")).select("reading_id", "id", "datetime", "pressure")
    usual = once.groupBy("id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY pressure)").cast("long").alias("usual"))
    off = F.col("pressure") - F.col("usual")
    both = F.array(*(F.struct(F.lit(name).alias("direction"), (way - slack).alias("step")) for name, way in (("up", off), ("down", -off))))
    sums = cumulative_sums(once.join(usual, "id").select("reading_id", "id", "datetime", F.inline(both)))
    place = F.struct("datetime", "reading_id")
    return (sums.where("total > 0").groupBy(*SERIES, "zeros")
            .agg(F.min("datetime").alias("start"), F.min(F.when(F.col("total") > alarm, place)).alias("first"), F.max("total").alias("peak"))
            .where("first IS NOT NULL")
            .select("first.reading_id", "id", "direction", event_time("start").alias("drift_start"), event_time("first.datetime").alias("alarm_at"), "peak"))
