"""Join rows with what is known of their key, however many rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MOST_COMMON = 1000


def join_by_key(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` inner-joined with ``known``, which has one row for each key and their number ``n``.

    At most ``MOST_COMMON`` keys can each have that share of the rows.  Theirs are joined by
    broadcast where the rows lie; only rows of rarer keys move.  Both tables are read more than
    once, so they should be stored ones.
    """
    total = known.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * MOST_COMMON >= total
    often = F.broadcast(known.where(common).drop("n"))
    rarer = rows.join(F.broadcast(known.where(common).select(*keys)), keys, "left_anti")
    return rows.join(often, keys).unionByName(rarer.join(known.where(~common).drop("n"), keys))
