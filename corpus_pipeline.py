"""Turns the raw documents into tokenized training data, one stage after another.

Bad documents go first, so that later stages compare fewer texts.  Repeated runs of lines are cut
before near-duplicate documents are sought, which leaves one document of each group; documents that
quote benchmark items are dropped before the rest is encoded.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from meteostream.llm import bpe, decontamination, line_dedup, quality, simhash
from meteostream.llm.storage import stored
from meteostream.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, read_table(spark, folder, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    shorter = line_dedup.remove_repeated_lines(docs).select(*docs.columns)
    return shorter.withColumns({c: F.char_length("text").cast("long") for c in docs.columns if c == "n_chars"})


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.read_vocabulary(spark, bpe.default_vocabulary()))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that pass every stage, with ``token_ids`` and ``decoded_text``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
