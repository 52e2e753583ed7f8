"""Pack documents into fixed-length rows of token ids for training.

Each partition is packed by best-fit-decreasing: pieces are placed longest first, each into the
fullest row that still has room.  A segment tree over the possible remaining capacities finds that
row in a few steps.  Documents longer than a row are split into pieces, so every id is written once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from meteostream.llm.bpe import read_vocabulary
from meteostream.llm.documents import documents, id_and_text
from meteostream.llm.token_ids import ID_TYPE, DocumentEncoder, default_vocabulary

ROW_LENGTH = 2048
BLOCK_IDS = 8_000_000

PACKED = ("ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, piece_starts array<long>")


class CapacityTree:
    """Counts of open rows by remaining capacity, with search for the least capacity that fits."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def least_from(self, capacity: int) -> int | None:
        """The smallest capacity of an open row that is ``capacity`` or more."""
        node = capacity + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child has nothing to its right under the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; lengths are between 1 and ``row_length``."""
    tree, rows, open_rows = CapacityTree(row_length), [], {}
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        capacity = tree.least_from(length)
        if capacity is None:
            row, capacity = len(rows), row_length
            rows.append([])
        else:
            row = open_rows[capacity].pop()
            tree.add(capacity, -1)
        rows[row].append(piece)
        if capacity > length:
            open_rows.setdefault(capacity - length, []).append(row)
            tree.add(capacity - length, 1)
    return rows


def pack(doc_ids: list, ids: list[np.ndarray], row_length: int, padding: int) -> pd.DataFrame:
    """Pack one block of documents; a column for each field of ``PACKED``."""
    pieces = [(doc, start, x[start:start + row_length]) for doc, x in zip(doc_ids, ids) for start in range(0, len(x), row_length)]
    out = []
    for row in best_fit_decreasing(np.array([len(x) for _, _, x in pieces], dtype=np.int64), row_length):
        parts = [pieces[i] for i in row]
        ends = np.cumsum([0] + [len(x) for _, _, x in parts])
        room = row_length - int(ends[-1])
        line = np.concatenate([x for _, _, x in parts] + [np.full(room, padding, dtype=ID_TYPE)])
        places = np.concatenate([np.arange(len(x), dtype=ID_TYPE) for _, _, x in parts] + [np.zeros(room, dtype=ID_TYPE)])
        out.append((line.tobytes(), places.tobytes(), ends.astype(np.int32), [d for d, _, _ in parts], [s for _, s, _ in parts]))
    return pd.DataFrame(out, columns=["ids", "positions", "segment_ends", "doc_ids", "piece_starts"])


def pack_documents(docs: DataFrame, ranks: str, row_length: int = ROW_LENGTH) -> DataFrame:
    """One row for each packed line of ``row_length`` ids.

    ``ids`` is the line as little-endian 16-bit numbers, so the column written in order is the id
    matrix; ``positions`` counts from 0 again at each segment; ``segment_ends`` are the cumulative
    segment lengths from 0 on; ``doc_ids`` and ``piece_starts`` say which ids of which document a
    segment holds.  Every document ends in the end-of-document id, which also fills the rest of a
    line, so null and empty texts take one id.  Repeated rows are packed each.
    """
    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = DocumentEncoder(ranks)
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                doc_ids.append(None if doc is None else int(doc))
                ids.append(encoder.encode(text))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pack(doc_ids, ids, row_length, encoder.end)
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pack(doc_ids, ids, row_length, encoder.end)

    return id_and_text(docs).mapInPandas(pack_partition, PACKED).select(F.monotonically_increasing_id().alias("line"), "*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed lines of token ids."""
    return pack_documents(documents(spark, folder), read_vocabulary(spark, default_vocabulary()))
