"""The history of published daily figures over two runs, with made-up readings of one station."""

import datetime as dt

from meteostream.plans.store import daily_report_revisions

NOON = 1770033600  # 2026-02-02 12:00 UTC
SCHEMA = ("lon int, lat int, temp int, pressure int, humidity int, temp_min int, temp_max int, id int, datetime int, "
          "reading_id long, arrival_ts timestamp")


def reading(temp, hours_late, second=0):
    arrived = dt.datetime.fromtimestamp(NOON + second + hours_late * 3600, dt.timezone.utc)
    return (1, 2, temp, 1000, 50, temp, temp, 7, NOON + second, 0, arrived)


def test_a_later_run_adds_revisions_and_a_rerun_adds_none(spark, tmp_path):
    def run(name, rows):
        folder = tmp_path / name
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/station_readings.parquet")
        found = daily_report_revisions(spark, str(folder), out=str(tmp_path / "history")).orderBy("published_on").collect()
        return [(str(r.published_on), r.revision, r.readings, r.min_temp_c, r.max_temp_c, r.mean_temp_c) for r in found]

    # The second arrives at midnight sharp, after that day's publication; the third repeats the first.
    early = [reading(280, 0), reading(290, 12), reading(280, 30), reading(0, 0, second=5)]
    first = [("2026-02-03", 1, 1, 7, 7, 7.0), ("2026-02-04", 2, 2, 7, 17, 12.0)]
    assert run("early", early) == first
    assert run("again", early) == first
    assert run("later", [*early, reading(270, 50, second=9)]) == [*first, ("2026-02-05", 3, 3, -3, 17, 7.0)]
