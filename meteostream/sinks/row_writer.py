"""Streamed rows handed one by one to a writer of the user's own, for sinks that take single rows.

A writer is any object with ``open(partition, epoch)``, ``write(row)`` and ``close(error)``.  It runs
where the rows are, one copy for each partition and batch, and must be picklable.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from meteostream.sinks.fs import make_folder


def _plain(value):
    """Timestamps as UTC text, which reads back the same in any time zone."""
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(value, dt.datetime) else str(value)


class RowFile:
    """JSON lines of one partition and batch, in the file system that the folder's address names.

    Lines go to a file of another name first, which takes its place when the partition is done: what
    a lost task has written is never read, and a replayed batch replaces its own file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition: int, epoch: int) -> None:
        self.system, folder = pafs.FileSystem.from_uri(self.folder)
        self.system.create_dir(f"{folder}/epoch={epoch}")
        self.target = f"{folder}/epoch={epoch}/{partition}.json"
        self.unfinished = f"{folder}/epoch={epoch}/_{partition}-{uuid.uuid4().hex}"
        self.lines = None

    def write(self, row: dict) -> None:
        line = json.dumps(row, default=_plain).encode() + b"\n"
        self.lines = self.lines or self.system.open_output_stream(self.unfinished)
        self.lines.write(line)

    def close(self, error: Exception | None) -> None:
        if self.lines is None:
            return
        self.lines.close()
        if error is None:
            self.system.move(self.unfinished, self.target)
        else:
            self.system.delete_file(self.unfinished)


class KeyedRows:
    """A writer that keeps rows in a table by key; a later batch's row replaces an earlier one."""

    def __init__(self, folder: str, schema: StructType, key: list[str]):
        self.folder, self.schema, self.key = folder, schema, key
        self.file = RowFile(folder)

    def open(self, partition: int, epoch: int) -> None:
        self.file.open(partition, epoch)

    def write(self, row: Row) -> None:
        self.file.write(row.asDict(recursive=True))

    def close(self, error: Exception | None) -> None:
        self.file.close(error)

    def read(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self.folder)
        names = self.schema.fieldNames()
        rows = spark.read.schema(StructType([*self.schema, StructField("epoch", LongType())])).json(self.folder)
        newest = F.max_by(F.struct(*(c for c in names if c not in self.key)), "epoch").alias("newest")
        return rows.groupBy(*self.key).agg(newest).select(*(c if c in self.key else F.col("newest")[c].alias(c) for c in names))


class _EachRow:
    """Calls the writer once for each row and sets aside the rows that it fails on, with the error."""

    def __init__(self, writer, failed: str):
        self.writer, self.failed = writer, RowFile(failed)

    def open(self, partition: int, epoch: int) -> bool:
        self.failed.open(partition, epoch)
        self.writer.open(partition, epoch)
        return True

    def process(self, row: Row) -> None:
        try:
            self.writer.write(row)
        except Exception as error:
            self.failed.write({"row": json.dumps(row.asDict(recursive=True), default=_plain), "error": repr(error)})

    def close(self, error: Exception | None) -> None:
        try:
            self.writer.close(error)
        finally:
            self.failed.close(error)


def write_rows(stream: DataFrame, writer, failed: str, output_mode: str = "update") -> DataStreamWriter:
    """Hand every row that a batch gives out to ``writer``.

    Rows on which it raises go to the folder ``failed``; the others are written.  After a failure
    Spark runs the last batch again, with the same rows but perhaps other partitions, so a writer
    should tell rows apart by a key or by the batch's number.
    """
    return stream.writeStream.outputMode(output_mode).foreach(_EachRow(writer, failed))


def failed_rows(spark: SparkSession, failed: str) -> DataFrame:
    """``row`` (as JSON), ``error`` and ``epoch`` of the rows set aside."""
    make_folder(spark, failed)
    return spark.read.schema("row string, error string, epoch long").json(failed)
