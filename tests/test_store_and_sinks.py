"""Keyed measure table: upserts replace by key, replays change nothing, a backfill replaces one day."""

import datetime as dt
import pathlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from meteostream.functions.time import ts_utc_date
from meteostream.operators import store as ST
from meteostream.operators import windows as W
from meteostream.plans import readings, store
from meteostream.schema import MEASURE_KEY
from meteostream.session import run_dir
from meteostream.sinks.keyed_table import KeyedTable, measure_table
from meteostream.sources.tables import read_table, stream_table
from meteostream.streaming import jobs as J
from meteostream.streaming.runner import run_to_end
from tests.helpers import assert_same_rows, duck


def _measures(spark, folder):
    r = read_table(spark, folder, "station_readings")
    return W.window_measures(r)


def test_upsert_replaces_by_key_and_replay_is_idempotent(spark, data_dir):
    m = _measures(spark, data_dir)
    first = m.where(F.col("idcity") % 3 != 0)
    # A second batch that revises some keys of the first and adds new ones (values made up for the test).
    second = m.where(F.col("idcity") % 2 == 0).withColumn("maxtemp", F.col("maxtemp") + 100)
    table = measure_table(run_dir(spark, "upsert-test"))
    table.upsert(first)
    table.upsert(second)
    after = table.read().checkpoint()
    expected = first.join(second.select(*MEASURE_KEY), list(MEASURE_KEY), "left_anti").unionByName(second)
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0
    table.upsert(second)
    again = table.read()
    assert again.exceptAll(after).count() == 0 and after.exceptAll(again).count() == 0


def test_measure_upsert_keeps_old_rows_and_replaces_new_keys(spark, data_dir):
    merged = store.measure_upsert(spark, data_dir)
    new = _measures(spark, data_dir)
    old = read_table(spark, data_dir, "measure_store")
    assert merged.groupBy(*MEASURE_KEY).count().where("count > 1").count() == 0
    cols = [c for c in new.columns]
    assert merged.select(*cols).join(new.select(*MEASURE_KEY), list(MEASURE_KEY), "left_semi") \
        .exceptAll(new).count() == 0
    untouched = old.join(new.select(*MEASURE_KEY), list(MEASURE_KEY), "left_anti")
    assert untouched.exceptAll(merged).count() == 0
    assert merged.count() == untouched.count() + new.count()


def test_backfill_replaces_only_the_chosen_day(spark, data_dir):
    day = dt.date(2026, 2, 3)
    out = store.measure_store_backfill(spark, data_dir, day=day)
    old = read_table(spark, data_dir, "measure_store")
    new = _measures(spark, data_dir)
    on_day = ts_utc_date("start_window") == F.lit(day)
    assert old.where(~on_day).exceptAll(out.where(~on_day)).count() == 0
    assert out.where(~on_day).count() == old.where(~on_day).count()
    got_day = out.where(on_day).drop("updated_at")
    assert got_day.exceptAll(new.where(on_day)).count() == 0
    assert new.where(on_day).exceptAll(got_day).count() == 0
    rerun = store.measure_store_backfill(spark, data_dir, day=day).drop("updated_at")
    assert rerun.exceptAll(out.drop("updated_at")).count() == 0


def test_reconciliation_statuses(spark, data_dir):
    rec = store.measure_store_reconciliation(spark, data_dir)
    assert set(r.status for r in rec.select("status").distinct().collect()) <= {"missing", "extra", "differs"}


def test_replayed_and_half_written_batches_leave_the_table_unchanged(spark):
    # Rows made up for the test.
    table = measure_table(run_dir(spark, "replay-test"), ["k", "v"], key=["k"])
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    table.upsert(first, 0)
    table.upsert(second.limit(1), 1)  # stands for a write that was cut off
    table.upsert(second, 1)
    table.upsert(second, 1)
    want = [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, table.read().collect())) == want
    table.merge(spark)
    assert sorted(map(tuple, table.read().collect())) == want


def test_folder_table_behind_another_scheme_streams_all_its_rows(spark, data_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    landing = run_dir(spark, "folder-table")
    rows = read_table(spark, data_dir, "station_readings")
    rows.repartition(3).write.parquet(landing + "/station_readings.parquet")
    conf.set("fs.viewfs.mounttable.shop.link./in", "file://" + landing.removeprefix("file://"))
    stream = stream_table(spark, "viewfs://shop/in", "station_readings")
    query = stream.writeStream.format("memory").queryName("folder_table").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_table").count() == rows.count()


DOWNSAMPLED_SQL = """
SELECT start_window, 2 AS span_s, idcity, lon, lat, maxtemp, mintemp, avghumed, avgpres
FROM measure_store WHERE start_window >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
UNION ALL
SELECT date_trunc('hour', start_window), 3600, idcity, lon, lat, max(maxtemp), min(mintemp),
       CAST(avg(avghumed) AS FLOAT), CAST(avg(avgpres) AS FLOAT)
FROM measure_store WHERE start_window < TIMESTAMPTZ '2026-02-02 00:00:00+00' GROUP BY ALL
"""


def test_downsampled_store_and_its_rerun(spark, data_dir):
    reduced = store.measure_store_downsample(spark, data_dir)
    assert_same_rows(reduced.drop("updated_at").toPandas(), duck(data_dir).execute(DOWNSAMPLED_SQL).df())
    again = ST.downsample(reduced, F.timestamp_seconds(F.lit(1769990400)), F.current_timestamp()).select(reduced.columns)
    assert again.drop("updated_at").exceptAll(reduced.drop("updated_at")).count() == 0
    assert again.count() == reduced.count()


def data_files(path):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(path.removeprefix("file:")).rglob("part-*")}


def test_backfill_writes_only_its_day(spark, data_dir):
    out = run_dir(spark, "one-day")
    store.measure_store_backfill(spark, data_dir, out=out)
    days = spark.read.parquet(out + "/store").select(ts_utc_date("start_window").cast("string").alias("day")).distinct().collect()
    assert [r.day for r in days] == ["2026-02-03"]


def test_many_batches_leave_few_folders(spark):
    # Rows made up for the test: batch i writes keys i and i + 1.
    table = KeyedTable(run_dir(spark, "many-batches"), ["k"], merge_at=4, readers_s=0)
    for i in range(50):
        table.upsert(spark.createDataFrame([(i, i), (i + 1, i)], "k int, v int").coalesce(1), i)
    assert sorted(map(tuple, table.read().collect())) == [*((i, i) for i in range(50)), (50, 49)]
    assert len(table.folders(spark)) <= 9
    table.merge(spark)
    assert len(table.folders(spark)) == 1 and table.read().count() == 51


def test_conditions_hide_only_earlier_rows_also_after_merges(spark):
    # Rows made up for the test.
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v string")

    table = KeyedTable(run_dir(spark, "conditions"), ["k"], base=rows((1, "a"), (2, "a"), (3, "a")), merge_at=2)
    table.replace(rows((2, "b"), (7, "b")), "k >= 2")
    before = table.read()
    table.upsert(rows((3, "c")))
    want = [(1, "a"), (2, "b"), (3, "c"), (7, "b")]
    assert sorted(map(tuple, table.read().collect())) == want
    assert sorted(map(tuple, before.collect())) == [(1, "a"), (2, "b"), (7, "b")]
    table.merge(spark)
    assert sorted(map(tuple, table.read().collect())) == want
    table.put(rows((9, "d")))
    assert table.read().collect() == [(9, "d")]


def test_a_merge_that_is_cut_off_loses_nothing(monkeypatch, spark):
    table = KeyedTable(run_dir(spark, "cut-off"), ["k"])
    for i in range(3):  # made up for the test
        table.upsert(spark.createDataFrame([(i, i)], "k int, v int"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(table, "_switch", stop)
        with pytest.raises(RuntimeError):
            table.merge(spark)
    assert table.read().count() == 3
    table.merge(spark)
    assert table.read().count() == 3


def test_writes_and_merges_at_once(spark):
    table = KeyedTable(run_dir(spark, "at-once"), ["k"], merge_at=3)
    table.upsert(spark.createDataFrame([(-1, 0)], "k int, v int"))  # made up for the test

    def write(i):
        table.upsert(spark.createDataFrame([(i, i)], "k int, v int").coalesce(1))

    with ThreadPoolExecutor(4) as pool:
        done = [pool.submit(write, i) for i in range(12)] + [pool.submit(table.merge, spark) for _ in range(4)]
    assert all(f.exception() is None for f in done)
    assert sorted(r.k for r in table.read().collect()) == list(range(-1, 12))


def test_every_reading_is_curated_or_rejected_with_its_reasons(spark, data_dir):
    out = run_dir(spark, "curated")
    kept = readings.curated_reading_table(spark, data_dir, out)
    rejected = spark.read.parquet(out + "/readings").where("outcome = 'rejected'")
    distinct = read_table(spark, data_dir, "station_readings").drop("reading_id", "arrival_ts").distinct().count()
    assert kept.count() + rejected.count() == distinct and rejected.where("size(reasons) = 0").count() == 0
    assert {"temp_range", "unknown_station"} <= {r.col for r in rejected.selectExpr("explode(reasons)").distinct().collect()}


@pytest.mark.parametrize("partitions", [1, 3])
def test_rebalanced_rows_reach_the_sink_in_even_partitions(spark, data_dir, partitions):
    sizes = []

    class Counting(KeyedTable):
        def upsert(self, batch, batch_id=None):
            sizes.append([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()])

    out = run_dir(spark, "even")
    run_to_end(J.measures_update(stream_table(spark, data_dir, "station_readings"), Counting(out + "/table", ["k"]), output_partitions=partitions), out + "/ck")
    assert len(sizes[0]) == partitions and max(sizes[0]) - min(sizes[0]) <= 8
