"""Per-key ordered operations that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task.  Here rows are first ordered inside (key, time bucket) partitions;
only one summary row per bucket crosses bucket borders, so a station holding a
large share of all readings is still split over as many tasks as it has
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def add_bucket(df: DataFrame, seconds_col: str, bucket_seconds: int) -> DataFrame:
    s = F.col(seconds_col).cast("bigint")
    return df.withColumn(BUCKET, ((s - F.pmod(s, F.lit(bucket_seconds))) / bucket_seconds).cast("bigint"))


def previous_row(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 seconds_col: str, bucket_seconds: int = 3600, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``cols``: its value on the previous row of
    the same key in ``order`` (null on the key's first row)."""
    key, order, cols = list(key), list(order), list(cols)
    b = add_bucket(df, seconds_col, bucket_seconds)
    w_in = Window.partitionBy(*key, BUCKET).orderBy(*order)
    first = F.lag(F.lit(1)).over(w_in).isNull()
    rows = b.select("*", first.alias("__first"), *[F.lag(c).over(w_in).alias(f"__lag_{c}") for c in cols])
    carried = order + [c for c in cols if c not in order]
    tails = b.groupBy(*key, BUCKET).agg(F.max(F.struct(*[F.col(c) for c in carried])).alias("__tail"))
    w_b = Window.partitionBy(*key).orderBy(BUCKET)
    before = tails.select(*key, BUCKET, F.lag("__tail").over(w_b).alias("__before"))
    joined = rows.join(before, [*key, BUCKET], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("__first"), F.col("__before")[c]).otherwise(F.col(f"__lag_{c}")).alias(prefix + c)
          for c in cols],
    )
    return out


def carry_forward(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, out: str,
                  seconds_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the key up to and
    including the current one, in ``order``."""
    key, order = list(key), list(order)
    b = add_bucket(df, seconds_col, bucket_seconds).withColumn("__v", value)
    w_in = (Window.partitionBy(*key, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = b.withColumn("__in", F.last("__v", ignorenulls=True).over(w_in))
    tails = (b.where(F.col("__v").isNotNull())
             .groupBy(*key, BUCKET).agg(F.max(F.struct(*[F.col(c) for c in order], F.col("__v"))).alias("__t"))
             .select(*key, BUCKET, F.col("__t.__v").alias("__tv")))
    all_buckets = b.select(*key, BUCKET).distinct()
    w_b = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = (all_buckets.join(tails, [*key, BUCKET], "left")
              .select(*key, BUCKET, F.last("__tv", ignorenulls=True).over(w_b).alias("__before")))
    joined = rows.join(before, [*key, BUCKET], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("__in", "__before").alias(out))
