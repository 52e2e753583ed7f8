"""Append-only folder sinks: quarantine folders, document folders and message folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_parquet(df: DataFrame, path: str, batch_id: int | None = None, *partitions: str) -> None:
    """Append rows to a Parquet folder, tagging them with the micro-batch that wrote them.

    On a replayed batch the rows of that batch id are written again into their
    own ``batch_id`` partition with overwrite, so a replay never duplicates them.
    """
    if batch_id is None:
        df.write.mode("append").partitionBy(*partitions).parquet(path)
        return
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partitions).parquet(path))


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row, timestamps in ISO-8601 UTC."""
    (df.write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
     .json(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Append rows to a relational table over JDBC, one connection per task and batched inserts.

    Upserting into an external database is done by appending each batch to a
    staging table and merging it with the database's own statement.
    """
    w = df if num_partitions is None else df.coalesce(num_partitions)
    (w.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
