"""Importance resampling: draw the documents that look most like a target collection.

A text becomes its runs of one and two words, hashed into buckets.  A bucket gains as much as it
is more common in the target texts than in the corpus; a document weighs the mean gain of its
runs.  Weights plus noise that is fixed by the document's id (the Gumbel trick) make the highest
scores a weighted draw without replacement.

Every text is split into words once.  What the later passes read are bucket numbers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from meteostream.llm.documents import documents, whole_text
from meteostream.llm.storage import stored
from meteostream.sources.tables import read_table

BUCKETS = 10_000
MOST_WORDS = 2
SEED = 7
LEAST_WORDS = 20
PERCENT = 25
# Everything but ASCII letters and digits separates words; the rest of Unicode belongs to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class RunHasher:
    """Bucket numbers of all runs of up to ``most_words`` consecutive words of a text."""

    def __init__(self, buckets: int, most_words: int):
        self.buckets, self.most_words = buckets, most_words
        self.kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")
        self.splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")

    def words(self, text: str) -> list[bytes]:
        """Words with A-Z in lower case, cut from the text at the splitter's byte offsets."""
        raw = text.encode("utf-8", "replace").lower()
        pieces = PreTokenizedString(raw.decode())
        self.splitter.pre_tokenize(pieces)
        return [raw[a:b] for _, (a, b), _ in pieces.get_splits("original", "byte") if b > a]

    def __call__(self, text: str) -> tuple[int, bytes]:
        words = self.words(text)
        state = list(map(zlib.crc32, words))
        found, spaced = [np.array(state, dtype=np.int64)], [b" " + w for w in words]
        for length in range(1, min(self.most_words, len(words))):
            # A run's checksum goes on from that of the run without its last word.
            state = list(map(zlib.crc32, spaced[length:], state))
            found.append(np.array(state, dtype=np.int64))
        return len(words), (np.concatenate(found) % self.buckets).astype(self.kind).tobytes()


def hashed_runs(text: Column, hasher: RunHasher) -> Column:
    """A struct of ``n_words`` and ``runs``, the bucket numbers as little-endian integers."""
    buckets, most_words = hasher.buckets, hasher.most_words

    @F.pandas_udf("n_words long, runs binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher(buckets, most_words)
        for texts in batches:
            yield pd.DataFrame([hasher(x) for x in texts], columns=["n_words", "runs"])

    return hashed.asNondeterministic()(text)


def bucket_counts(runs: DataFrame, hasher: RunHasher) -> np.ndarray:
    """How often each bucket occurs in all of ``runs.runs``.  Only sums for each bucket leave the tasks."""
    buckets, kind = hasher.buckets, hasher.kind

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for runs in batch["runs"]:
                total += np.bincount(np.frombuffer(runs, kind), minlength=buckets) if len(runs) > buckets else 0
            small = b"".join(runs for runs in batch["runs"] if len(runs) <= buckets)
            total += np.bincount(np.frombuffer(small, kind), minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    summed = runs.select("runs").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[summed["bucket"].to_numpy(dtype=np.int64)] = summed["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the log of its share of the target over its share of the corpus, floored."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def mean_gain(runs: Column, gain: np.ndarray, hasher: RunHasher) -> Column:
    kind = hasher.kind

    @F.pandas_udf("long")
    def mean(batch: pd.Series) -> pd.Series:
        numbers = (np.frombuffer(x, kind) for x in batch)
        return pd.Series([int(gain[x].sum()) // len(x) if len(x) else 0 for x in numbers], dtype="int64")

    return mean.asNondeterministic()(runs)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, fixed by the id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the rows that may be drawn; others get null.

    Scores are whole numbers in a range that does not grow with the corpus.  Their counts give the
    rank at which each score starts, so only rows of equal score are sorted together.
    """
    spark = scored.sparkSession
    counts = scored.where("may_draw").groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    starts = [(int(s), int(b)) for s, b in zip(counts["score"], counts["before"]) if b < drawn]
    lowest = starts[-1][0] if starts else None
    candidate = F.col("may_draw") & (F.col("score") >= lowest) if starts else F.lit(False)
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight")
    rank = F.col("before") + F.row_number().over(within)
    high = (scored.where(candidate).join(F.broadcast(spark.createDataFrame(starts, "score long, before long")), "score")
            .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")))
    rest = scored.where(~candidate).withColumn("rank", F.lit(None).cast("long"))
    return high.select(*rest.columns).unionByName(rest)


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     buckets: int = BUCKETS, most_words: int = MOST_WORDS, seed: int = SEED, with_rows: bool = False) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``rank`` counts the drawn rows from 1, by falling score and then rising id; it is null for the
    rest.  Texts of fewer than ``least_words`` words are never drawn.  Null and empty texts have no
    features and weigh 0.  Repeated rows are ranked one by one, rows without an id after the others
    of their score.  ``with_rows`` adds the input row as the struct ``row``.
    """
    hasher = RunHasher(buckets, most_words)
    row = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if with_rows else []
    split = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), hashed_runs(whole_text(docs), hasher).alias("split"), *row)
                   .select("doc_id", "split.*", *(["row"] if with_rows else [])), "word-runs")
    wanted = target.select(hashed_runs(whole_text(target), hasher).alias("split")).select("split.*")
    gain = gains(bucket_counts(split, hasher), bucket_counts(wanted, hasher))
    scored = split.select("doc_id", "n_words", (F.octet_length("runs") / hasher.kind.itemsize).cast("long").alias("n_features"),
                          mean_gain(F.col("runs"), gain, hasher).alias("weight"), *(["row"] if with_rows else []))
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("may_draw", F.col("n_words") >= least_words)
    return _ranked(stored(scored, "resampling-scores"), percent).drop("may_draw")


def draw_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn rows of ``docs``, with their columns as they were."""
    return resampling_ranks(docs, target, with_rows=True, **settings).where("rank is not null").select("row.*")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents towards the benchmark's texts."""
    ranks = resampling_ranks(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
