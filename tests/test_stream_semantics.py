"""Late data, watermarks and restarts on a small made-up sequence of landed files.

One station sends (time, temp) pairs, times in seconds after 2017-11-20 21:00 UTC, one
file per micro-batch: (0, 280), (1, 284) | (60, 290) | (61, 291) | (0, 270), the last late.
"""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from meteostream.schema import READING_FIELDS
from meteostream.session import run_dir
from meteostream.sinks.keyed_table import measure_table
from meteostream.sources.tables import stream_folder
from meteostream.streaming import jobs as J
from meteostream.streaming.runner import run_to_end

T0 = 1511211600
BATCHES = [[(0, 280), (1, 284)], [(60, 290)], [(61, 291)], [(0, 270)]]
STATS = ["window_start", "window_end", "id", "lon", "lat", "max_temp", "min_temp", "avg_pressure", "avg_humidity"]


def _land(folder, index, rows):
    n = len(rows)
    cols = {"reading_id": pa.array([index * 10 + i for i in range(n)], pa.int64())}
    values = {"lon": 3, "lat": 43, "pressure": 1021, "humidity": 80, "temp_min": 0, "temp_max": 0, "id": 3028258}
    for f in READING_FIELDS:
        if f == "temp":
            cols[f] = pa.array([t for _, t in rows], pa.int32())
        elif f == "datetime":
            cols[f] = pa.array([T0 + s for s, _ in rows], pa.int32())
        else:
            cols[f] = pa.array([values[f]] * n, pa.int32())
    cols["arrival_ts"] = pa.array([dt.datetime(2017, 11, 20, 21, 5, tzinfo=dt.timezone.utc)] * n,
                                  pa.timestamp("us", tz="UTC"))
    path = os.path.join(folder, f"batch-{index}.parquet")
    pq.write_table(pa.table(cols), path)
    stamp = time.time() - 100 + index
    os.utime(path, (stamp, stamp))


def _windows(df):
    return sorted((int(r.window_start.timestamp()) - T0, r.min_temp, r.max_temp) for r in df.collect())


def _landing(spark, label, batches):
    folder = run_dir(spark, label).replace("file:", "")
    for i in batches:
        _land(folder, i, BATCHES[i])
    return folder


def _stats_table(path):
    return measure_table(path, STATS, key=("window_start", "id", "lon", "lat"))


def test_update_without_watermark_revises_late_windows(spark):
    folder = _landing(spark, "late-update", range(4))
    out = run_dir(spark, "late-update-out")
    table = _stats_table(out + "/stats")
    run_to_end(J.stats_update(stream_folder(spark, folder, "station_readings", 1), table), out + "/ck")
    assert _windows(table.read()) == [(-1, 270, 280), (0, 270, 284), (1, 284, 284),
                                      (59, 290, 290), (60, 290, 291), (61, 291, 291)]


def test_watermark_drops_the_late_reading(spark):
    folder = _landing(spark, "late-watermark", range(4))
    out = run_dir(spark, "late-watermark-out")
    table = _stats_table(out + "/stats")
    run_to_end(J.stats_update(stream_folder(spark, folder, "station_readings", 1), table, watermark="10 seconds"),
               out + "/ck")
    assert _windows(table.read()) == [(-1, 280, 280), (0, 280, 284), (1, 284, 284),
                                      (59, 290, 290), (60, 290, 291), (61, 291, 291)]


def test_append_emits_only_windows_the_watermark_passed(spark):
    folder = _landing(spark, "late-append", range(4))
    out = run_dir(spark, "late-append-out")
    run_to_end(J.stats_append(stream_folder(spark, folder, "station_readings", 1), out + "/stats"), out + "/ck")
    assert _windows(spark.read.parquet(out + "/stats")) == [(-1, 280, 280), (0, 280, 284), (1, 284, 284)]


def test_restart_from_checkpoint_revises_with_the_late_file(spark):
    folder = _landing(spark, "restart", [0])
    out = run_dir(spark, "restart-out")
    table = _stats_table(out + "/stats")
    run_to_end(J.stats_update(stream_folder(spark, folder, "station_readings", 1), table), out + "/ck")
    assert _windows(table.read()) == [(-1, 280, 280), (0, 280, 284), (1, 284, 284)]
    _land(folder, 3, BATCHES[3])
    run_to_end(J.stats_update(stream_folder(spark, folder, "station_readings", 1), table), out + "/ck")
    assert _windows(table.read()) == [(-1, 270, 280), (0, 270, 284), (1, 284, 284)]
