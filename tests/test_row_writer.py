"""Rows handed one by one to a writer: every row once, failures set aside, replays without effect."""

import json

import pytest
from pyspark.sql import Row, functions as F
from meteostream.session import run_dir
from meteostream.sinks.row_writer import KeyedRows, RowFile, _EachRow, failed_rows, write_rows
from meteostream.sources.tables import read_table, stream_folder
from meteostream.streaming.runner import run_to_end


class Fussy(KeyedRows):
    """Fails on every reading of 80 % humidity (made up for the test)."""

    def write(self, row):
        if row.humidity == 80:
            raise ValueError("humidity 80")
        super().write(row)


def test_failed_rows_are_set_aside_and_the_others_written(spark, data_dir):
    out = run_dir(spark, "fussy")
    rows = read_table(spark, data_dir, "station_readings")
    rows.repartition(4).write.parquet(out + "/landing")
    stream = stream_folder(spark, out + "/landing", "station_readings", 2)
    writer = Fussy(out + "/rows", stream.schema, ["reading_id"])
    run_to_end(write_rows(stream, writer, out + "/failed", "append"), out + "/checkpoint")
    good, bad = rows.where("humidity != 80"), rows.where("humidity = 80")
    kept = writer.read(spark)
    assert kept.exceptAll(good).count() == 0 and kept.count() == good.count()
    failed = failed_rows(spark, out + "/failed")
    assert failed.select(F.get_json_object("row", "$.reading_id").cast("long")).exceptAll(bad.select("reading_id")).count() == 0
    assert failed.count() == bad.count() > 0
    assert [r.error for r in failed.select("error").distinct().collect()] == ["ValueError('humidity 80')"]


def run_batch(writer, failed, parts, epoch):
    for partition, rows in enumerate(parts):
        each = _EachRow(writer, failed)
        each.open(partition, epoch)
        for row in rows:
            each.process(row)
        each.close(None)


def test_a_replayed_batch_adds_no_rows(spark):
    # Rows made up for the test.
    out = run_dir(spark, "replayed")
    first, second = [Row(k=1, v="a"), Row(k=2, v="b")], [Row(k=2, v="c"), Row(k=3, v="d")]
    writer = KeyedRows(out + "/rows", spark.createDataFrame(first, "k int, v string").schema, ["k"])
    run_batch(writer, out + "/failed", [first], 0)
    run_batch(writer, out + "/failed", [second], 1)
    want = [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, writer.read(spark).collect())) == want
    run_batch(writer, out + "/failed", [second[:1], second[1:]], 1)  # the same rows, dealt over two partitions
    assert sorted(map(tuple, writer.read(spark).collect())) == want


def test_the_writer_is_closed_after_an_error_and_leaves_nothing(spark, tmp_path):
    calls = []

    class Noted:
        def open(self, partition, epoch):
            calls.append(("open", partition, epoch))

        def write(self, row):
            calls.append(row.k)

        def close(self, error):
            calls.append(("close", str(error)))
            raise OSError("gone")

    each = _EachRow(Noted(), str(tmp_path / "failed"))
    each.open(3, 7)
    each.process(Row(k=1))
    with pytest.raises(OSError):
        each.close(ValueError("lost"))
    assert calls == [("open", 3, 7), 1, ("close", "lost")]
    file = RowFile(str(tmp_path / "rows"))
    file.open(0, 0)
    file.write({"k": 1})
    file.close(ValueError("lost"))
    assert not list((tmp_path / "rows").rglob("*.*")) and not list((tmp_path / "rows").rglob("_*"))
    file.open(0, 0)
    file.write({"k": 2})
    file.close(None)
    assert [json.loads(p.read_text()) for p in (tmp_path / "rows").rglob("*.json")] == [{"k": 2}]
