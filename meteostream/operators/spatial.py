"""Joins by distance on the globe."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lon_a, lat_a, lon_b, lat_b) -> Column:
    """Distance along the sphere between two positions in degrees (haversine)."""
    north = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    east = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    h = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(side: float) -> list[Column]:
    """The cell of a position in a grid of cubes through the globe, whose radius is 1.

    Straight distances through the globe know neither poles nor a border at 180 degrees.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / side).cast("int").alias(name) for axis, name in zip(axes, "xyz")]


def pairs_within(places: DataFrame, km: float, key: str) -> DataFrame:
    """``key`` and ``neighbour`` for every ordered pair of different places at most ``km`` apart.

    ``places`` has ``key``, ``lon`` and ``lat``; rows without a position are left out and repeated
    ones give each pair once.  Places meet only those of their own and the adjoining cubes, whose
    side is the straight line that belongs to ``km``; the exact distance decides.
    """
    side = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2) * 1.000001
    here = places.select(F.col(key), "lon", "lat").dropna().distinct().select(key, "lon", "lat", *_cube(side))
    around = here.select(F.col(key).alias("neighbour"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = great_circle_km("lon", "lat", "lon_b", "lat_b") <= km
    return here.join(around, ["x", "y", "z"]).where((F.col(key) != F.col("neighbour")) & near).select(key, "neighbour").distinct()


def neighbour_temperatures(daily: DataFrame, stations: DataFrame, km: float = 500.0) -> DataFrame:
    """Each station's daily mean beside the unweighted mean of its neighbours' of that day.

    ``daily`` has one row of ``id, obs_date, mean_temp`` per station and day.  Days on which no
    neighbour has a mean are left out.
    """
    pairs = pairs_within(stations.select(F.col("station_id").alias("id"), "lon", "lat"), km, "id")
    others = daily.select(F.col("id").cast("long").alias("neighbour"), "obs_date", "mean_temp")
    around = (pairs.join(others, "neighbour").groupBy(F.col("id").alias("of"), F.col("obs_date").alias("on"))
              .agg(F.count(F.lit(1)).alias("neighbours"), F.avg("mean_temp").alias("neighbour_temp")))
    return (daily.join(around, (F.col("id").cast("long") == F.col("of")) & (F.col("obs_date") == F.col("on")))
            .select("id", "obs_date", "neighbours", "mean_temp", "neighbour_temp"))
