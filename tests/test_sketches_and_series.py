"""Approximate summaries stay within their bounds; hot-key splitting equals plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from meteostream.operators.drift import cumulative_sums
from meteostream.operators.ordered import carry_forward, previous_row


def _hot_key_rows(spark):
    # Made-up readings: station 1 holds most rows and spans many hours; ties in time included.
    rows = [(i, 1, 1000 + 37 * i - (i % 5 == 0) * 37, (i * 7) % 11) for i in range(3000)]
    rows += [(5000 + i, 2, 500 + 4000 * i, 0 if i % 3 else 9) for i in range(40)]
    return spark.createDataFrame(rows, "reading_id long, id int, datetime int, temp int")


def test_previous_row_equals_plain_window(spark):
    df = _hot_key_rows(spark)
    got = previous_row(df, ["id"], ["datetime", "reading_id"], ["datetime", "temp"], "datetime", bucket_seconds=600)
    w = Window.partitionBy("id").orderBy("datetime", "reading_id")
    want = df.select("*", F.lag("datetime").over(w).alias("prev_datetime"), F.lag("temp").over(w).alias("prev_temp"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_carry_forward_equals_plain_window(spark):
    df = _hot_key_rows(spark)
    value = F.when(F.col("temp") != 0, F.col("temp"))
    got = carry_forward(df, ["id"], ["datetime", "reading_id"], value, "filled", "datetime", bucket_seconds=600)
    w = Window.partitionBy("id").orderBy("datetime", "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.last(value, ignorenulls=True).over(w).alias("filled"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("bucket_seconds", [7, 3600, 10**9])
def test_cumulative_sums_equal_a_plain_loop(spark, bucket_seconds):
    # Steps made up for the test: one series of many rows, two short ones.
    rng = random.Random(bucket_seconds)
    rows = [(i, 1 if i % 40 else 2, "up" if i % 17 else "down", rng.randint(0, 300), rng.randint(-5, 4)) for i in range(1500)]
    steps = spark.createDataFrame(rows, "reading_id long, id int, direction string, datetime int, step long")
    got = {r.reading_id: (r.total, r.zeros) for r in cumulative_sums(steps, bucket_seconds).collect()}
    state = {}
    for reading, station, direction, _, step in sorted(rows, key=lambda r: (r[3], r[0])):
        total, zeros = state.get((station, direction), (0, 0))
        total = max(0, total + step)
        state[station, direction] = total, zeros + (total == 0)
        assert got[reading] == state[station, direction]


def check_bands(bands, usable):
    """Every band against all temperatures of its 24 hours."""
    temps = {}
    for r in usable.collect():
        temps.setdefault((r.country, r.hour), []).append(r.temp)
    assert {(r.country, int(r.hour_start.timestamp()) // 3600) for r in bands} == set(temps)
    for r in bands:
        hour = int(r.hour_start.timestamp()) // 3600
        period = [t for h in range(hour - 23, hour + 1) for t in temps.get((r.country, h), [])]
        n = len(period)
        assert r.readings == n and r.p10 <= r.p50 <= r.p90
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert value in period
            assert sum(t < value for t in period) <= (q + 0.02) * n + 1 and sum(t <= value for t in period) >= (q - 0.02) * n - 1
