"""What the document operators share: reading the table, and its id and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.sources.tables import read_table

# ASCII white space, which separates words in every operator that speaks of words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def whole_text(docs: DataFrame) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(docs["text"], F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
