"""Find documents that contain passages of benchmark items.

A prefix-filtered join of item windows with documents.  A window occurs only where each of its
word shingles does, so it is enough to look for one of them; taking the one that is rarest in the
corpus leaves few places to verify.  The shingle's place in the window fixes where the window must
start, positions that stick out of the document are dropped, and the rest is compared word by word.

Items are taken in blocks of bounded size; each block is sent to the executors and meets every
document there, so neither side of the join is shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.llm.documents import documents, whole_text
from meteostream.sources.tables import read_table

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 8 << 20
LAST = 2**63 - 1

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def fold_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _shingles(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(size)))


def _item_shingles(items: list[tuple[str | None, list[bytes]]]) -> dict[int, set]:
    """The items' distinct shingles by size; an item shorter than a shingle is one itself."""
    found = defaultdict(set)
    for _, words in items:
        size = min(SHINGLE, len(words))
        found[size].update(_shingles(words, size))
    return dict(found)


def _corpus_counts(rows: DataFrame, shingles: dict[int, set]) -> dict[tuple[bytes, ...], int]:
    """How often each of ``shingles`` occurs in all documents."""
    sent = rows.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = fold_words(text)
                for size, wanted in sent.value.items():
                    counts.update(x for x in _shingles(words, size) if x in wanted)
        yield pd.DataFrame({"shingle": [b" ".join(x) for x in counts], "n": list(counts.values())})

    found = (rows.select("text").mapInPandas(count, "shingle binary, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    return {tuple(bytes(s).split(b" ")): n for s, n in zip(found["shingle"], found["n"])}


def _prefix_index(items, counts) -> dict[int, dict[tuple[bytes, ...], list[tuple[int, int, int]]]]:
    """By shingle size: rarest shingle of each window -> (item, window start, place in the window)."""
    index: dict = defaultdict(lambda: defaultdict(list))
    for number, (_, words) in enumerate(items):
        size = min(SHINGLE, len(words))
        shingles = list(_shingles(words, size))
        rarity = [(counts.get(x, 0), x) for x in shingles]
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1):
            at = min(range(start, start + length - size + 1), key=rarity.__getitem__)
            if rarity[at][0]:  # a shingle that no document has rules its windows out
                index[size][shingles[at]].append((number, start, at - start))
    return {size: dict(places) for size, places in index.items()}


def _match(words: list[bytes], items, index) -> tuple[list[tuple[int, int]], set[int]]:
    """Spans of document words inside item windows, and the items they come from."""
    spans, found = [], set()
    for size, places in index.items():
        hits = [(i, x) for i, x in enumerate(_shingles(words, size)) if x in places]
        for i, shingle in hits:
            for number, start, offset in places[shingle]:
                item = items[number][1]
                length, begin = min(WINDOW, len(item)), i - offset
                if 0 <= begin <= len(words) - length and words[begin:begin + length] == item[start:start + length]:
                    found.add(number)
                    if spans and spans[-1][0] <= begin <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], begin + length))
                    else:
                        spans.append((begin, begin + length))
    return spans, found


def _match_block(rows: DataFrame, items: list[tuple[str | None, list[bytes]]]) -> DataFrame:
    counts = _corpus_counts(rows, _item_shingles(items)) if items else {}
    sent = rows.sparkSession.sparkContext.broadcast((items, _prefix_index(items, counts)))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, index = sent.value
        for batch in batches:
            n_words, spans, ids = [], [], []
            for text in batch["text"]:
                words = fold_words(text)
                hit, found = _match(words, known, index)
                n_words.append(len(words))
                spans.append([{"begin": a, "end": b} for a, b in hit])
                ids.append(sorted({known[i][0] for i in found if known[i][0] is not None}))
            yield batch[["doc", "version"]].assign(n_words=n_words, spans=spans, items=ids)

    return rows.mapInPandas(match, "doc long, version long, n_words long, "
                                   "spans array<struct<begin: long, end: long>>, items array<string>")


def _covered(spans: Column) -> Column:
    """How many words lie in the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda so_far, x: F.struct(
        F.greatest(so_far["end"], x["end"]).alias("end"),
        (so_far["n"] + F.greatest(x["end"] - F.greatest(so_far["end"], x["begin"]), F.lit(0))).alias("n")))["n"]


def _rows(docs: DataFrame) -> DataFrame:
    text = whole_text(docs)
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an occurring window), the ``items`` found,
    the ``spans`` they cover and ``contaminated`` (a twentieth of the words or more are hit).

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, in lower
    case.  A window is 13 consecutive words of an item, or the whole of a shorter one.  Null texts
    have no words, items without words are ignored, and items without an id mark words but are not
    listed.  ``doc`` and ``version`` (a hash of the text) identify the row; null ids are the
    largest number.
    """
    rows = _rows(docs)
    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for k in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toPandas()
        items = [(i, words) for i, text in zip(block["item"], block["text"]) if (words := fold_words(text))]
        part = _match_block(rows, items)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        copies = F.sequence(F.lit(1).cast("long"), (F.count("*") / blocks).cast("long"))  # of a repeated row
        found = found.groupBy("doc", "version").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), copies.alias("copies")
        ).withColumn("copy", F.explode("copies")).drop("copy", "copies")
    n_hit = _covered(F.col("spans"))
    return (found.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    names = docs.columns
    bad = contamination(docs, benchmark).where("contaminated").select("doc", "version").distinct()
    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64(whole_text(docs)).alias("version"), F.struct(*(docs[c] for c in names)).alias("row"))
    return rows.join(bad, ["doc", "version"], "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated", "items", "spans")
