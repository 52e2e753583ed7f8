"""Connected components of a link table, as joins and aggregates over ever flatter stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meteostream.llm.storage import stored


def _to_smallest_neighbour(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every ``a`` (and ``a`` itself) to the smallest of them."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = pairs.join(smallest, "a")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
        smallest.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of a link.

    Each pass hangs larger neighbours, then smaller ones, on the smallest neighbour known, until
    nothing changes; passes grow with the logarithm of the longest chain.  A hub's links are
    aggregated before they are joined, so no node's neighbours are gathered in one place.
    """
    def tidy(df: DataFrame) -> DataFrame:  # larger end first
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    edges, before = stored(tidy(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        flatter = tidy(_to_smallest_neighbour(both, only_larger=True))
        edges, before = stored(tidy(_to_smallest_neighbour(flatter, only_larger=False)), "links"), now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
