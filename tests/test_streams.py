"""Streaming jobs run to the end of their input give the batch results."""

import pytest
from pyspark.sql import functions as F
from meteostream.operators import dedup as D
from meteostream.plans import  readings
from meteostream.sources.tables import read_table


def same(a, b):
    assert a.schema.fieldNames() == b.schema.fieldNames()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_latest_is_a_reading_of_each_station(spark, data_dir):
    latest = D.latest_reading_per_station(read_table(spark, data_dir, "station_readings"))
    assert latest.count() == read_table(spark, data_dir, "station_readings").select("id").distinct().count()


def test_a_newer_null_replaces_a_value_in_a_keyed_table(spark, tmp_path):
    from meteostream.sinks.keyed_table import KeyedTable

    table = KeyedTable(str(tmp_path / "t"), ["id"])
    for rows in ([(1, 5, "a"), (2, 6, "b")], [(1, None, "c")]):
        table.upsert(spark.createDataFrame(rows, "id int, temp int, name string"))
    assert sorted(map(tuple, table.read().collect())) == [(1, None, "c"), (2, 6, "b")]
