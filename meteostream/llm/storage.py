"""Intermediate tables that every executor can read again after another one is lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meteostream.session import run_dir

MOST_BUCKETS = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which also cuts its lineage."""
    path = run_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_groups(df: DataFrame, groups: int, key: str, label: str) -> DataFrame:
    """Like :func:`stored`, with equal values of ``key`` in one bucket.

    Grouping or joining the result by ``key`` then reads the rows where they are, without a shuffle.
    Only the catalog knows buckets, so it lists the table until the result is resolved.
    """
    spark, buckets = df.sparkSession, min(groups, MOST_BUCKETS)
    path = run_dir(spark, label) + "/table"
    name = f"{label}_{uuid.uuid4().hex}".replace("-", "_")
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files, at a path of their own, stay
    return table
