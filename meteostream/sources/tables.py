"""Readers for the landed tables, batch and streaming, under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteostream.schema import TABLE_SCHEMAS
from meteostream.sinks.fs import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    The table may be a single Parquet file or a folder of files named
    ``<name>.parquet``; in both cases the stream lists ``folder`` and keeps only
    matching files, so newly landed files are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files that hold rows of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
