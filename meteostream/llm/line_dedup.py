"""Remove runs of lines that an earlier place in the corpus already has.

Lines are hashed, and of every ``run_lines`` consecutive lines the smallest hash is selected as a
fingerprint (winnowing).  Equal runs select the same line of theirs, so places that repeat each
other always share a fingerprint, and only the places of shared fingerprints are compared.  From
there a match is extended backward and forward to each run that selected the fingerprint; longer
matches go on at the next fingerprint, which is less than ``run_lines`` away.  A run whose lines
all occur earlier loses them.  A line as long as a paragraph is a fingerprint and a run by itself.

All of it is DataFrame work.  Places are never paired with each other but with the first place of
their run, and those of very common lines are compared where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.llm.common_keys import join_by_key
from meteostream.llm.documents import documents, whole_text
from meteostream.llm.storage import stored

LAST = 2**63 - 1
PARAGRAPH_WORDS = 50


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with the id (null last) and a hash of the text: together they name a document."""
    text = whole_text(docs)
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def _spaces(content: Column) -> Column:
    return F.char_length(content) - F.char_length(F.replace(content, F.lit(" "), F.lit("")))


def _content(line: Column) -> Column:
    return F.trim(F.translate(line, "\t\r", "  "))


def _fingerprints(docs: DataFrame, run_lines: int) -> DataFrame:
    """One row for each selected line of a document: its hash, whether it is a paragraph, and the
    ``hashes`` and ``numbers`` of it and up to ``run_lines - 1`` lines on each side, blank ones skipped."""
    contents = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("number"), _content(line).alias("content")))
    lines = F.transform(F.filter(contents, lambda x: x["content"] != ""), lambda x, i: F.struct(
        F.xxhash64(x["content"]).alias("hash"), i.alias("at"), x["number"].alias("number"),
        (_spaces(x["content"]) >= PARAGRAPH_WORDS - 1).alias("paragraph")))
    with_lines = _keyed(docs).select("doc", "version", lines.alias("lines"))
    starts = F.slice(F.sequence(F.lit(1), F.size("lines") + 1), 1, F.greatest(F.size("lines") - run_lines + 1, F.lit(0)))
    minima = F.transform(starts, lambda start: F.array_min(F.slice("lines", start, run_lines))["at"])
    selected = F.array_union(minima, F.filter("lines", lambda x: x["paragraph"])["at"])

    def with_neighbours(at: Column) -> Column:
        before = F.least(at, F.lit(run_lines - 1))
        line, around = F.get("lines", at), F.slice("lines", at - before + 1, before + run_lines)
        return F.struct(line["hash"].alias("fingerprint"), line["number"].alias("number"), line["paragraph"].alias("paragraph"),
                        around["hash"].alias("hashes"), around["number"].alias("numbers"))

    return with_lines.select("doc", "version", F.inline(F.transform(selected, with_neighbours)))


def _extended(places: DataFrame, run_lines: int) -> DataFrame:
    """The runs that selected each place's fingerprint: a hash of their lines, and their line ``numbers``."""
    def run(start: Column) -> Column:
        hashes = F.slice("hashes", start, run_lines)
        return F.struct(F.xxhash64(hashes).alias("run"), F.slice("numbers", start, run_lines).alias("numbers"),
                        (F.array_min(hashes) == F.col("fingerprint")).alias("selected"))

    itself = F.struct(F.xxhash64(F.array("fingerprint")).alias("run"), F.array("number").alias("numbers"), F.col("paragraph").alias("selected"))
    starts = F.slice(F.sequence(F.lit(1), F.size("hashes") + 1), 1, F.greatest(F.size("hashes") - run_lines + 1, F.lit(0)))
    runs = F.filter(F.concat(F.transform(starts, run), F.array(itself)), lambda x: x["selected"])
    return places.select("fingerprint", "doc", "version", F.inline(runs)).drop("selected")


def repeated_lines(docs: DataFrame, run_lines: int = 2) -> DataFrame:
    """``doc``, ``version`` and the numbers of the lines that a repeated run covers."""
    places = stored(_fingerprints(docs, run_lines), "line-fingerprints")
    shared = stored(places.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1"), "shared-lines")
    runs = stored(_extended(join_by_key(places, shared, ["fingerprint"]), run_lines), "line-runs")
    key, place = ["fingerprint", "run"], F.struct("doc", "version", F.get("numbers", F.lit(0)).alias("start"))
    first = stored(runs.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "first-runs")
    later = join_by_key(runs, first, key).where(place > F.col("first"))
    return (later.select("doc", "version", F.explode("numbers").alias("line"))
            .groupBy("doc", "version").agg(F.collect_set("line").alias("repeated")))


def remove_repeated_lines(docs: DataFrame, run_lines: int = 2, counts: str | None = None) -> DataFrame:
    """``docs`` with the later copies of repeated runs cut out of ``text``.

    A run is ``run_lines`` or more consecutive lines, blank ones skipped and outer white space
    ignored, or one line of 50 words or more; shorter repeats, such as a single heading, stay.  Of
    equal runs the one in the smallest ``doc_id`` stays (in one document, the topmost).  No row is
    dropped: a document that repeats earlier ones throughout keeps a text without lines.  Rows that
    agree in id and text are one document and change alike; null ids come last; a null text stays
    null.  ``counts`` names a struct of ``n_lines`` and ``n_removed`` to add; it replaces a column
    of that name.
    """
    names = [c for c in docs.columns if not counts or c.lower() != counts.lower()]
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64(whole_text(docs)).alias("version"))
    joined = rows.join(repeated_lines(docs, run_lines), ["doc", "version"], "left")
    joined = joined.withColumn("parts", F.when(F.col("repeated").isNotNull(), F.split(F.col("row")["text"], "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("repeated"))
    text = F.when(F.col("repeated").isNull(), F.col("row")["text"]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n"))
    columns = [(text if c == "text" else F.col("row")[c]).alias(c) for c in names]
    if counts:
        n_lines = F.coalesce(F.size(F.split(F.col("row")["text"], "\n")), F.lit(0)).cast("long")
        n_removed = F.coalesce(F.size("repeated"), F.lit(0)).cast("long")
        columns.append(F.struct(n_lines.alias("n_lines"), n_removed.alias("n_removed")).alias(counts))
    return joined.select(*columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated runs of lines, with line counts."""
    docs = documents(spark, folder).select("doc_id", "text")
    return remove_repeated_lines(docs, counts="counts").select("doc_id", "counts.*", "text")
