"""Count the tokens of each document in flat files of token ids.

Such a file holds the ids of many documents one after another, each closed by an end-of-document
id, and has no index.  The files are read in blocks of fixed size, in parallel; each block is
searched for the end id at once.  What is left after a block's last end id belongs to a document
that goes on in a later block; a prefix scan over the blocks of a file carries it there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from meteostream.llm.storage import stored

BLOCK_BYTES = 4 << 20


def _scan_blocks(end_id: int, id_type: str, block_bytes: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, block in zip(batch["path"], batch["block"]):
                store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(block_bytes, int(block) * block_bytes), dtype=id_type)
                ends = np.flatnonzero(ids == end_id)
                lengths = np.diff(ends, prepend=-1) - 1
                rest = len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pd.DataFrame({"path": [path], "block": [block], "lengths": [lengths], "n_ends": [len(ends)], "rest": [rest]})

    return scan


def count_document_tokens(files: DataFrame, end_id: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``place`` (from 0) and ``n_tokens`` for each document of ``files`` (path, bytes).

    The end id is not counted.  Ids after the last end id of a file make one more document; an
    empty file has none.  A file named twice is read once.  ``block_bytes`` must be a multiple of
    the id's size.
    """
    if block_bytes % np.dtype(id_type).itemsize:
        raise ValueError("a block must hold whole ids")
    last_block = F.floor((F.col("bytes") - 1) / block_bytes)
    blocks = (files.where("path is not null and bytes > 0").dropDuplicates(["path"])
              .select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block")))
    scanned = stored(blocks.repartition("path", "block").mapInPandas(
        _scan_blocks(end_id, id_type, block_bytes),
        "path string, block long, lengths array<long>, n_ends long, rest long"), "token-blocks")

    # Ids carried into a block: all that was left over before it, less what was left over before
    # the last block that closed a document.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("path").orderBy("block")
    scan = (scanned.select("path", "block", "n_ends", "rest")
            .withColumn("place", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
            .withColumn("left_over", F.coalesce(F.sum("rest").over(before), F.lit(0)))
            .withColumn("used", F.coalesce(F.max(F.when(F.col("n_ends") > 0, F.col("left_over"))).over(before), F.lit(0)))
            .withColumn("carried", F.col("left_over") - F.col("used"))
            .withColumn("is_last", F.lead("block").over(in_order).isNull()))
    unclosed = F.col("rest") + F.when(F.col("n_ends") == 0, F.col("carried")).otherwise(0)
    closed = (scanned.select("path", "block", F.posexplode("lengths").alias("i", "length"))
              .join(scan.select("path", "block", "place", "carried"), ["path", "block"])
              .select("path", (F.col("place") + F.col("i")).alias("place"),
                      (F.col("length") + F.when(F.col("i") == 0, F.col("carried")).otherwise(0)).alias("n_tokens")))
    return closed.unionByName(scan.where(F.col("is_last") & (unclosed > 0)).select(
        "path", (F.col("place") + F.col("n_ends")).alias("place"), unclosed.alias("n_tokens")))
