"""Quality rules: which documents are worth training on.

Each document is reduced to a few statistics in one pass over its whole text.  Fixed rules
reject very short and highly repetitive documents; boosted trees over the statistics, fitted to
labelled documents, judge the rest.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.llm import boosted_trees
from meteostream.llm.documents import WHITE_SPACE, documents, whole_text
from meteostream.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The statistics the trees see, with the direction of the score as each grows: more symbols,
# repeated lines or repeated words never make a document better.
FEATURES = {"word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "distinct_words": 0, "digits": 0, "capitals": 0}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the features of one text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = _repeated_words(words)
    digits = sum(map(raw.count, b"0123456789"))
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    some, some_chars = max(n, 1), max(chars, 1)
    return ([n, chars, symbols, repeated_lines, repeated_words],
            [chars / some, symbols / some, repeated_lines / max(len(lines), 1), repeated_words / some,
             len(set(words)) / some, digits / some_chars, capitals / some_chars])


def _statistics(texts) -> tuple[np.ndarray, np.ndarray]:
    rows = [text_statistics(x) for x in texts]
    counts = np.array([r[0] for r in rows], dtype=np.int64).reshape(len(rows), len(COUNTS))
    return counts, np.array([r[1] for r in rows], dtype=np.float64).reshape(len(rows), len(FEATURES))


def fails_rules(n_words, n_repeat_words):
    """Too short, or more than a fifth of the words repeated."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> boosted_trees.BoostedTrees:
    """Fit the trees to at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Only ids, labels and statistics of the sample reach the driver, never texts.  Labels that are
    null or name no document are ignored; without any, the model accepts every document.
    """
    picked = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_rows).toPandas())

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(text)[1]))

    if picked.empty:
        x, y = np.zeros((0, len(FEATURES))), np.zeros(0)
    else:
        sample = docs.sparkSession.createDataFrame(picked)
        rows = (docs.select(F.col("doc_id").cast("long").alias("labelled_id"), whole_text(docs).alias("text"))
                .join(F.broadcast(sample), "labelled_id")
                .select("quality", features("text").alias("x")).toPandas())
        x, y = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(dtype=float)
    return boosted_trees.fit(x, y, list(FEATURES.values()))


def quality(text: Column, model: boosted_trees.BoostedTrees, least_score: float = 0.5) -> Column:
    """A struct with the counts, ``base_failed``, ``score`` (probability of good quality) and ``kept``."""
    kinds = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(f"{kinds}, base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts, features = _statistics(texts)
        out = pd.DataFrame(counts, columns=list(COUNTS))
        out["base_failed"] = fails_rules(out["n_words"], out["n_repeat_words"])
        out["score"] = model.probability(features)
        out["kept"] = ~out["base_failed"] & (out["score"] >= least_score)
        return out

    # Marked as not deterministic so that a later filter on a field does not judge texts twice.
    return judge.asNondeterministic()(text)


def judge_documents(docs: DataFrame, model: boosted_trees.BoostedTrees) -> DataFrame:
    """``doc_id`` with the fields of :func:`quality`, one row per input row.

    Null and empty texts have no words and fail the rules; repeated rows are judged alike.
    """
    return (docs.select(docs["doc_id"], quality(whole_text(docs), model).alias("judged"))
            .select("doc_id", "judged.*"))


def keep_good_documents(docs: DataFrame, model: boosted_trees.BoostedTrees) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    names = docs.columns
    judged = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), quality(whole_text(docs), model).alias("judged"))
    return judged.where("judged.kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with trees fitted to the labelled ones."""
    docs = documents(spark, folder)
    return judge_documents(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))
