"""Repair of quarantined messages against a plain version, over whole tables and cases made up for the test."""

import json

import pytest
from meteostream.operators.repair import recovered_readings, with_recovered_fields
from meteostream.schema import READING_FIELDS
from tests.test_json_parsing import _number

PLACE = ["kafka_partition", "kafka_offset"]


def plain_repair(value):
    """The nine fields, or None; only for text that is strict JSON."""
    try:
        top, _ = json.JSONDecoder(object_pairs_hook=tuple).raw_decode((value or "").lstrip("﻿ \t\r\n"))
    except ValueError:
        return None
    # An object reads as a tuple of pairs, a list as a list.
    if isinstance(top, list):
        top = top[0] if len(top) == 1 else None
    if not isinstance(top, tuple):
        return None

    def inside(name, field):
        pairs = dict(top).get(name)
        return dict(pairs).get(field) if isinstance(pairs, tuple) else None

    found = []
    for f in READING_FIELDS:
        other = [v for k, v in top if k != f and k.lower() == f]
        nested = inside("coord", f) if f in ("lon", "lat") else dict(top).get("dt") if f == "datetime" else inside("main", f) if f != "id" else None
        numbers = [_number(None if isinstance(v, tuple) else v) for v in (dict(top).get(f), other[-1] if other else None, nested)]
        found.append(next((n for n in numbers if n is not None), None))
    return None if None in found else tuple(found)



REST = {f: 1 for f in READING_FIELDS if f != "temp"}
CASES = [  # value, temperature recovered or None
    (json.dumps(REST | {"TEMP": 280}), 280), (json.dumps(REST | {"temp": None, "Temp": "279.9"}), 279),
    (json.dumps(REST | {"TEMP": 280, "Temp": 281}), 281), (json.dumps(REST | {"TEMP": 280, "Temp": "hot"}), None),
    (json.dumps(REST | {"Temp": "hot", "main": {"temp": -3.9}}), -3), (json.dumps(REST | {"main": {"TEMP": 3}}), None),
    (json.dumps([REST | {"temp": 0}]), 0), (json.dumps([REST | {"temp": 5}, {}]), None), (json.dumps([]), None),
    (json.dumps(REST | {"temp": 3e9, "main": {"temp": 7}}), 7), (json.dumps(REST)[:-1] + ', "temp": 1, "temp": 2}', 2),
    (json.dumps(REST | {"main": 5}), None), (json.dumps({"coord": {"lon": 1, "lat": 1}, "main": REST | {"temp": 9}, "dt": 1, "id": 1}), 9),
    (json.dumps({"coord": {"lon": 1, "lat": 1}, "main": REST | {"temp": 9}, "dt": 1}), None), ("", None), (None, None), ("hello", None), ("[1]", None),
]


def test_cases(spark):
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "n int, value string")
    got = {r.n: r.temp for r in recovered_readings(with_recovered_fields(rows), ["n"]).collect()}
    assert [got.get(i) for i in range(len(CASES))] == [t for _, t in CASES]
    plain = [plain_repair(v) for v, _ in CASES]
    assert [p and p[2] for p in plain] == [t for _, t in CASES]
