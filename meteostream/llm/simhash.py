"""Near-duplicate documents by SimHash, with links found by pigeonring filtering.

A document's 64-bit fingerprint takes each bit from the majority of its word shingles' hashes.
The fingerprint is read as a ring of four 16-bit segments.  If two fingerprints differ in at most
three bits, then from some segment on the differences along the ring stay within their share of
the budget: none in the first segment, at most one in the first two, two in the first three.
Candidates therefore agree in a whole segment; of the 48 bits that follow, at least one quarter
agrees too, which makes join keys of 28 bits.  The chain of budgets then prunes candidates before
all 64 bits count.

Equal fingerprints are merged first.  A key that many distinct fingerprints share is split again
by quarters of its remaining bits, so no group outgrows a task and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from meteostream.llm.common_keys import join_by_key
from meteostream.llm.components import connected_components
from meteostream.llm.documents import documents, whole_text
from meteostream.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENT = 16
LARGEST_GROUP = 1000
LAST = 2**63 - 1


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    n = max(len(words) - shingle_words + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@F.pandas_udf(T.LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(x) for x in texts], dtype="int64")


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _quarters(mask: int) -> list[int]:
    """``mask`` joined with each quarter of the bits it leaves free."""
    free = [i for i in range(63, -1, -1) if not mask >> i & 1]
    return [mask | sum(1 << i for i in part.tolist()) for part in np.array_split(free, 4)]


def _key_masks() -> Iterator[list[int]]:
    """Masks of the join keys, coarse to fine: each mask's four children follow in order."""
    masks = [((1 << SEGMENT) - 1) << (64 - SEGMENT)]
    while len(masks) < 1024:
        masks = [m for parent in masks for m in _quarters(parent)]
        yield masks


def _from_segment(value: Column, i: int) -> Column:
    """The ring read from segment ``i`` on."""
    shift = SEGMENT * i
    return value if not i else F.shiftleft(value, shift).bitwiseOR(F.shiftrightunsigned(value, 64 - shift))


def _keys(parents: DataFrame, masks: list[int]) -> DataFrame:
    """Rows of ``start, mask, ring`` for each of a parent mask's four children."""
    table = F.lit([_signed(m) for m in masks])
    child = F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda j: (F.col("mask") * 4 + j).cast("int")))
    return (parents.select("start", "ring", child.alias("mask"))
            .withColumn("key", F.col("ring").bitwiseAND(F.get(table, F.col("mask")))))


def _link_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the near fingerprints of each group, each to the first of its component there."""
    for batch in batches:
        out = []
        for start, ring in zip(batch["start"], batch["rings"]):
            ring = np.sort(np.asarray(ring, dtype=np.int64)).view(np.uint64)
            apart = ring[:, None] ^ ring[None, :]
            near = np.bitwise_count(apart >> np.uint64(2 * SEGMENT)) <= 1
            near &= np.bitwise_count(apart >> np.uint64(SEGMENT)) <= 2
            near &= np.bitwise_count(apart) <= MAX_BITS
            label = near.argmax(axis=1)
            while True:
                smaller = np.where(near, label[None, :], len(ring)).min(axis=1)
                smaller = smaller[smaller]
                if (smaller == label).all():
                    break
                label = smaller
            linked = np.flatnonzero(label != np.arange(len(ring)))
            turn = np.uint64(SEGMENT * int(start))
            back = (ring >> turn) | (ring << (np.uint64(64) - turn)) if start else ring
            out.append(np.stack([back[linked], back[label[linked]]], axis=1).view(np.int64))
        pairs = np.concatenate(out) if out else np.zeros((0, 2), dtype=np.int64)
        yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links that connect all of ``distinct.fingerprint`` at up to three bits apart.

    Links within a group form a forest, not all pairs, and connect the same fingerprints.
    """
    rings = F.array(*(F.struct(F.lit(i).alias("start"), _from_segment(F.col("fingerprint"), i).alias("ring")) for i in range(4)))
    parents = distinct.select(F.inline(rings)).withColumn("mask", F.lit(0))
    links = None
    for masks in _key_masks():
        keys = _keys(parents, masks)
        shared = keys.groupBy("start", "mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        grouped = stored(keys.join(shared, ["start", "mask", "key"]), "fingerprint-groups")
        # The finest masks leave 15 bits free, so even their fullest groups are small.
        small = grouped.where(F.col("n") <= LARGEST_GROUP) if len(masks) < 1024 else grouped
        found = (small.groupBy("start", "mask", "key").agg(F.collect_list("ring").alias("rings"))
                 .select("start", "rings").mapInPandas(_link_groups, "a long, b long"))
        links = found if links is None else links.unionByName(found)
        parents = grouped.where(F.col("n") > LARGEST_GROUP)
        if len(masks) == 1024 or parents.isEmpty():
            return links


def _row_name(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(whole_text(docs)).alias("version")]


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc`` (id; the largest number for null), ``version`` (hash of the text), ``fingerprint``,
    ``component`` and ``component_version``.

    Documents belong together when a chain of links joins them, each of at most three differing
    bits; ``component`` is the smallest id among them.  Ids may repeat or be null, so only
    ``component`` and ``component_version`` together name a group: its first row by id and text.
    Texts without words share the fingerprint zero and are linked like any other.
    """
    marked = stored(docs.select(*_row_name(docs), fingerprint(whole_text(docs)).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(F.struct("doc", "version")).alias("first"), F.count("*").alias("n"))
    roots = connected_components(fingerprint_links(distinct), "a", "b")
    linked = stored(distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "first", "root"), "linked")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    joined = linked.join(smallest, "root").select("fingerprint", "component")
    classes = stored(distinct.join(joined, "fingerprint", "left")
                     .select("fingerprint", "n", F.coalesce("component", "first").alias("component")), "fingerprint-classes")
    return join_by_key(marked, classes, ["fingerprint"]).select("doc", "version", "fingerprint", F.col("component.doc").alias("component"),
                                                      F.col("component.version").alias("component_version"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group, the first by id and text."""
    names = docs.columns
    kept = (near_duplicate_groups(docs).where("doc = component and version = component_version")
            .select("doc", "version").distinct())
    rows = docs.select(*_row_name(docs), F.struct(*(docs[c] for c in names)).alias("row"))
    return rows.join(kept, ["doc", "version"], "left_semi").dropDuplicates(["doc", "version"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    def as_id(c: str) -> Column:
        return F.when(F.col(c) != LAST, F.col(c))

    return near_duplicate_groups(documents(spark, folder)).select(
        as_id("doc").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        as_id("component").alias("component_id"))
