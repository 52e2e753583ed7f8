"""Document quality from its lines: a chain model marks every line good or bad.

A line is seen by what it is made of and by the lines before and after it; the model also knows
how likely a good line is to follow a good or a bad one.  A document's score is the share of its
text that lies in good lines: each line's probability, weighted by its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.llm import chain_field
from meteostream.llm.documents import documents, whole_text
from meteostream.sources.tables import read_table

GOOD_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
SYMBOLS = b"#*$%&|<>!?~^=_@/\\{}[]+"
PUNCTUATION = b".,;:"
DIGITS = b"0123456789"

# What a line is made of, each a small number that is 0 for an empty line.
OWN = ("symbols", "capitals", "digits", "punctuation", "distinct_words", "distinct_for_length", "log_words", "word_length", "repeated")


def _share(line: bytes, chars: bytes, of: int) -> float:
    return (len(line) - len(line.translate(None, chars))) / of


def _lines(text: str) -> tuple[list[tuple[float, ...]], list[int]]:
    """Features named in ``OWN`` and the length of every line that is not blank; one empty line if all are."""
    lines = [x for x in text.encode("utf-8", "replace").split(b"\n") if x and not x.isspace()] or [b""]
    seen, rows = set(), []
    for line in lines:
        words = line.decode().split()
        n, distinct, chars = max(len(words), 1), len(set(words)), max(len(line) - len(words) + 1, 1)
        rows.append((_share(line, SYMBOLS, n), sum(map(str.isupper, words)) / n, _share(line, DIGITS, chars), _share(line, PUNCTUATION, n),
                     distinct / n, distinct / n**0.8, np.log1p(len(words)), chars / n, float(line in seen)))
        seen.add(line)
    return rows, [max(len(line), 1) for line in lines]


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the lines of all texts, one after another: features, lengths; and the number of lines of each text.

    A row has a constant, the line's own features, and those of the lines before and after it, which
    are 0 beyond either end of the text.
    """
    found = [_lines(x) for x in texts]
    count = np.array([len(size) for _, size in found], dtype=np.int64)
    own = np.array([row for rows, _ in found for row in rows], dtype=np.float64).reshape(-1, len(OWN))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = count.cumsum() - 1
    before[last - count + 1], after[last] = 0, 0
    return np.hstack([np.ones((len(own), 1)), own, before, after]), np.array([s for _, size in found for s in size], dtype=np.float64), count


@dataclass
class LineQuality:
    """The chain model and the scale of its features."""

    field: chain_field.ChainField
    scale: np.ndarray

    def score(self, texts) -> np.ndarray:
        """Length-weighted mean over each text's lines of the probability that a line is good."""
        if not len(texts):
            return np.zeros(0)
        x, size, count = line_features(texts)
        good = chain_field.marginals(self.field, x / self.scale, count)
        first = count.cumsum() - count
        return np.clip(np.add.reduceat(good * size, first) / np.add.reduceat(size, first), 0, 1)


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from; a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_line_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = 4000, most_lines: int = 500) -> LineQuality:
    """Fit the model to labelled documents outside the held-out fold.

    All lines of a document take its label.  At most ``sample_documents`` labels are used, picked by a
    hash of the id, and of these the documents with at most ``most_lines`` lines, so that what reaches
    the driver is bounded: features only, never texts.  Null labels and those without a document are
    ignored.  With no label at all every document scores 0.5.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_documents))

    @F.pandas_udf("x binary, n_lines long")
    def features(texts: pd.Series) -> pd.DataFrame:
        x, _, count = line_features(texts)
        parts = np.split(x, count.cumsum()[:-1])
        return pd.DataFrame({"x": [p.tobytes() if len(p) <= most_lines else b"" for p in parts], "n_lines": count})

    rows = (docs.select(docs["doc_id"].cast("long").alias("labelled_id"), whole_text(docs).alias("text")).join(F.broadcast(picked), "labelled_id")
            .select("quality", features.asNondeterministic()("text").alias("found")).select("quality", "found.*").where(F.col("n_lines") <= most_lines)
            .limit(2 * sample_documents).toPandas())
    width = 1 + 3 * len(OWN)
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float64).reshape(-1, width)
    scale = x.std(axis=0) if len(x) else np.ones(width)
    scale = np.where(scale > 1e-9, scale, 1)
    count = rows["n_lines"].to_numpy(dtype=np.int64)
    label = np.repeat(rows["quality"].to_numpy(dtype=np.int64), count)
    return LineQuality(chain_field.fit(x / scale, label, count), scale)


def line_quality(text: Column, model: LineQuality) -> Column:
    """Score of a text column, from 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: LineQuality, least_score: float = GOOD_SCORE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; ``predicted`` is 1 from ``least_score`` on.

    A null or blank text counts as one empty line.  Repeated rows score alike.
    """
    scored = docs.select(docs["doc_id"].cast("long").alias("doc_id"), held_out(docs["doc_id"]).alias("held_out"),
                         line_quality(whole_text(docs), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model of the labelled ones."""
    docs = documents(spark, folder)
    return score_documents(docs, fit_line_quality(docs, read_table(spark, folder, "labels")))
