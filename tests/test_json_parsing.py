"""JSON payloads to readings: a case table, and a plain-Python version of the rules run over whole tables."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F
from meteostream.operators import quality as Q
from meteostream.schema import READING_FIELDS
from meteostream.sources.tables import read_table

# Payload and the temperature the rules give for it.
CASES = [
    ('{"temp":279}', 279, False), ('{"temp":null}', 0, False), ("{}", 0, False), ('{"TEMP":5}', 0, False),
    ('{"main":{"temp":5}}', 0, False), ('{"temp":5', 0, True), ('{"temp":"hot"}', 0, False),
    ('{"temp":279.9}', 279, False), ('{"temp":-26.7}', -26, False), ('{"temp":2.8e2}', 280, False),
    ('{"temp":"279"}', 279, False), ('{"temp":"279.9"}', 279, False), ('{"temp":true}', 0, False),
    ('{"temp":3000000000}', 0, False), ('[{"temp":5}]', 0, True), ('{"temp":1,"temp":2}', 2, False),
    ("{'temp':5}", 5, False), ('{"temp":5} x', 5, False), ("{temp:5}", 5, False),
    ('﻿{"temp":7}', 7, False), ('  \n {"temp":8}\n', 8, False), ("", 0, True), (None, 0, True),
    ("hello", 0, True), ('{"temp":[1,2]}', 0, False), ('{"temp":"2.81e2"}', 281, False),
    ('{"temp":2147483647.5}', 2147483647, False), ('{"temp":-2147483648}', -2147483648, False),
    ('{"temp":-2147483649}', 0, False), ('{"temp":-0.5}', 0, False), ("   ", 0, True),
]


NUMERIC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _number(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        if not NUMERIC.match(v):
            return None
        v = float(v)
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    t = int(v)
    return t if -(2**31) <= t < 2**31 else None


def _object(value):
    """The top-level object of a payload by the rules, or None when malformed."""
    if value is None:
        return None
    s = value.lstrip("﻿").lstrip()
    if not s:
        return None
    decoder = json.JSONDecoder(object_pairs_hook=dict)
    try:
        obj, _ = decoder.raw_decode(s)
    except ValueError:
        # Unquoted or single-quoted names are accepted: quote them and try again.
        quoted = re.sub(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', s)
        quoted = re.sub(r"'([^'\\]*)'", r'"\1"', quoted)
        try:
            obj, _ = decoder.raw_decode(quoted)
        except ValueError:
            return None
    return obj if isinstance(obj, dict) else None


def python_reading(value):
    obj = _object(value)
    if obj is None:
        return tuple([0] * 9) + (True,)
    return tuple(_number(obj.get(f)) or 0 for f in READING_FIELDS) + (False,)


def python_reason(value):
    if value is None or not value.strip(" \t\r\n﻿"):
        return "no_payload"
    obj = _object(value)
    if obj is None:
        return "malformed"
    if any(f not in obj for f in READING_FIELDS):
        return "missing_field"
    if any(obj[f] is None for f in READING_FIELDS):
        return "null_field"
    if any(_number(obj[f]) is None for f in READING_FIELDS):
        return "bad_value"
    return None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quarantine_reasons_match_plain_python(spark, data_dir, odd_dir, which):
    raw = read_table(spark, data_dir if which == "sf" else odd_dir, "raw_messages")
    rows = Q.with_quarantine_reason(raw.select("value")).collect()
    bad = [(r.value, r.reason, python_reason(r.value)) for r in rows if r.reason != python_reason(r.value)]
    assert not bad, bad[:3]


def test_field_quality_adds_up(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_messages")
    q = {r.field: r for r in Q.field_quality(raw).collect()}
    objects = sum(1 for r in raw.select("value").collect() if _object(r.value) is not None)
    assert set(q) == set(READING_FIELDS)
    for r in q.values():
        assert r.numeric + r.nulls + r.invalid + r.missing == objects


def test_extra_keys_match_plain_python(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_messages")
    got = {r.name: r.messages for r in Q.extra_top_level_names(raw).collect()}
    want = {}
    for r in raw.select("value").collect():
        obj = _object(r.value)
        for k in (obj or {}):
            if k not in READING_FIELDS:
                want[k] = want.get(k, 0) + 1
    assert got == want


def test_a_repeated_name_counts_by_its_last_value(spark):
    from meteostream.operators import quality as Q

    # Messages made up for the test.
    rest = "".join(f', "{f}": 1' for f in READING_FIELDS if f != "temp")
    raw = spark.createDataFrame([(1, '{"temp": null, "temp": 279' + rest + "}"), (2, '{"temp": 279, "temp": "hot", "x": 1, "x": 2' + rest + "}")], "n int, value string")
    assert [r.n for r in Q.quarantined_messages(Q.with_quarantine_reason(raw)).collect()] == [2]
    temp = Q.field_quality(raw).where("field = 'temp'").first()
    assert (temp.numeric, temp.nulls, temp.invalid) == (1, 0, 1)
    assert [tuple(r) for r in Q.extra_top_level_names(raw).collect()] == [("x", 1)]
