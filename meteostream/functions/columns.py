"""Column helpers shared by the function modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, keep, named: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus the ``named`` expressions, evaluated once per row.

    The expressions pass through a one-row ``inline``; the optimizer does not
    merge projections across it, so costly expressions (a JSON parse, a
    decoder) are not copied into every later expression that references them.
    """
    packed = F.struct(*[c.alias(n) for n, c in named.items()])
    return df.select(*keep, F.inline(F.array(packed)))
