"""Small file-system helpers that go through Hadoop, so paths may be local or remote."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a whole small file at ``path`` in one step; false if there is one already."""
    fs, p = _fs_and_path(spark, path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(unfinished, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    done = not fs.exists(p) and fs.rename(unfinished, p)
    if not done:
        fs.delete(unfinished, False)
    return bool(done)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder.  Callers pass only what they have made themselves."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
