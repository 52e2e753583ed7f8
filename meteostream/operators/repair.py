"""Readings recovered from raw messages whose producer used another layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostream.functions import json as mj
from meteostream.functions.columns import materialize
from meteostream.schema import READING_FIELDS

_OBJECT = T.MapType(T.StringType(), T.StringType())

# Where the weather service's own layout keeps a reading field: an object and a name in it.
NESTED = {"lon": ("coord", "lon"), "lat": ("coord", "lat"), "temp": ("main", "temp"), "pressure": ("main", "pressure"),
          "humidity": ("main", "humidity"), "temp_min": ("main", "temp_min"), "temp_max": ("main", "temp_max")}


def _object(value) -> Column:
    """Names and values of the payload's object; an array of exactly one object counts as that object."""
    text = mj.clean_payload(value)
    listed = F.from_json(text, T.ArrayType(_OBJECT), mj.PARSE_OPTIONS)
    return F.when(text.startswith("["), F.when(F.size(listed) == 1, listed[0])).otherwise(F.from_json(text, _OBJECT, mj.PARSE_OPTIONS))


def _last(names: Column, values: Column, name: Column) -> Column:
    """The value of a name; both lists run from the end of the text."""
    return F.get(values, F.array_position(names, name).cast("int") - 1)


def _value_in(top: str, name: str) -> Column:
    """The last value of a name in an object."""
    return _last(F.reverse(F.map_keys(top)), F.reverse(F.map_values(top)), F.lit(name))


def with_recovered_fields(messages: DataFrame) -> DataFrame:
    """Add ``recovered``, the nine reading fields in order, to messages with a ``value``; null if one is not found.

    A field is the first of these that holds a number within 32 bits: its own name, the name in
    other letter case, its place in the nested layout.  Fractions are cut off, and nothing is defaulted.
    """
    cols = list(messages.columns)
    fields = F.array(*[F.lit(f) for f in READING_FIELDS])
    df = materialize(messages, cols, {"__top": _object("value")})
    df = materialize(df, cols, {"__names": F.reverse(F.map_keys("__top")), "__values": F.reverse(F.map_values("__top"))})
    other_case = F.transform("__names", lambda n: F.when(~F.array_contains(fields, n), F.lower(n)))
    inner = {f"__{name}": F.from_json(_last(F.col("__names"), F.col("__values"), F.lit(name)), _OBJECT, mj.PARSE_OPTIONS) for name in ("coord", "main")}
    df = materialize(df, [*cols, "__names", "__values"], {"__other_names": other_case, **inner})
    nested = [_value_in(f"__{NESTED[f][0]}", NESTED[f][1]) if f in NESTED
              else _last(F.col("__names"), F.col("__values"), F.lit("dt")) if f == "datetime" else F.lit(None).cast("string") for f in READING_FIELDS]
    df = materialize(df, cols, {"__texts": F.flatten(F.array(
        F.transform(fields, lambda f: _last(F.col("__names"), F.col("__values"), f)),
        F.transform(fields, lambda f: _last(F.col("__other_names"), F.col("__values"), f)),
        F.array(*nested)))})
    df = materialize(df, cols, {"__numbers": F.transform("__texts", mj.numeric_double)})
    df = materialize(df, cols, {"__ints": F.transform("__numbers", mj.int_of_double)})
    n = len(READING_FIELDS)
    found = F.transform(fields, lambda _, i: F.coalesce(*(F.get("__ints", i + n * place) for place in range(3))))
    df = materialize(df, cols, {"__found": found})
    return df.select(*cols, F.when(~F.exists("__found", lambda x: x.isNull()), F.col("__found")).alias("recovered"))


def recovered_readings(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the reading fields of the messages that were repaired."""
    return (messages.where(F.col("recovered").isNotNull())
            .select(*keep, *(F.col("recovered")[i].alias(f) for i, f in enumerate(READING_FIELDS))))
