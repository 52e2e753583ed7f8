"""Pairs by distance equal a check of all pairs, also around the poles and the 180th meridian."""

import math
import random

from meteostream.operators.spatial import pairs_within

PLACES = [(1, 0.0, 89.9), (2, 180.0, 89.0), (3, -90.0, 87.0), (4, 179.9, 0.0), (5, -179.9, 0.5), (6, -180.0, -3.0), (7, 180.0, -3.0),
          (8, 10.0, -90.0), (9, -170.0, -86.0), (10, 0.0, 0.0), (11, 4.49, 0.0), (12, 4.5, 0.0)]


def km(a, b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[1:], *b[1:]))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    places = PLACES + [(100 + i, rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(300)]
    table = spark.createDataFrame([*places, places[0], (999, None, 1.0)], "id long, lon double, lat double")
    for reach in (500.0, 3000.0):
        want = sorted((a[0], b[0]) for a in places for b in places if a[0] != b[0] and km(a, b) <= reach)
        assert sorted(map(tuple, pairs_within(table, reach, "id").collect())) == want
    near = {frozenset(map(int, r)) for r in pairs_within(table, 500.0, "id").collect()}
    assert {frozenset(p) for p in ((1, 2), (4, 5), (6, 7), (8, 9), (10, 11))} <= near and frozenset((10, 12)) not in near
