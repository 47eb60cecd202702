"""The nearest of many places on a sphere, without comparing all pairs.

Places become points on the unit sphere and fall into cubes of a grid, so that
the poles and the 180th meridian need no care.  A search looks at the cube of a
point and those around it: every target within one cube's width is there.
Points that find none that near go on to a grid with wider cubes, until the
cubes span the sphere.  The first grid is as wide as keeps the targets in each
cube few, so crowded areas are searched in small cubes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize

EARTH_KM = 6371.0
#: The widest cubes span the sphere; each finer grid has cubes a quarter as wide.
SPAN, FACTOR, GRIDS = 2.0, 4, 12
#: Targets in a cube of the first grid, at most.
CROWD = 200
#: Decimals of a kilometre that count when distances are compared.
DECIMALS = 9


def valid_position(latitude: str, longitude: str) -> Column:
    within = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    return F.coalesce(within, F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance (haversine)."""
    up, across = (F.pow(F.sin(F.radians(x - y) / 2), 2) for x, y in ((lat, other_lat), (lon, other_lon)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across)))


def _cube(width: float, lat: str = "lat", lon: str = "lon") -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [F.floor(x / width) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def _first_width(targets: DataFrame) -> float:
    """The widest cubes that hold no more than CROWD targets, else the narrowest."""
    widths = [SPAN / FACTOR ** i for i in range(GRIDS)]
    cubes = F.explode(F.array(*(F.struct(F.lit(w).alias("width"), *(c.alias(x) for c, x in zip(_cube(w), "xyz", strict=True)))
                                for w in widths))).alias("cube")
    most = targets.select(cubes).groupBy("cube").count().groupBy("cube.width").agg(F.max("count").alias("most"))
    return most.where(F.col("most") <= CROWD).agg(F.max("width")).first()[0] or widths[-1]


def nearest_places(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``target`` and ``km``, the nearest target of each place.

    Both tables are (id, latitude, longitude) with unique ids.  Equal distances
    take the smaller id; a place without a valid position has nulls, as all have
    where no target has one."""
    named = {"latitude": "lat", "longitude": "lon"}
    spots = materialize(targets.where(valid_position("latitude", "longitude"))
                        .groupBy(F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
                        .agg(F.min("id").alias("target")), "targets")
    left = materialize(places.where(valid_position("latitude", "longitude")).withColumnsRenamed(named), "places")
    nothing = [F.lit(None).cast(dict(targets.dtypes)["id"]).alias("target"), F.lit(None).cast("double").alias("km")]
    if spots.isEmpty():
        return places.select("id", *nothing)
    found = [places.where(~valid_position("latitude", "longitude")).select("id", *nothing)]
    width = _first_width(spots.select(F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon")))
    near = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
    while not left.isEmpty():
        cubes = left.select("id", "lat", "lon", *(c.alias(x) for c, x in zip(_cube(width), "xyz", strict=True)))
        for axis in "xyz":
            cubes = cubes.withColumn("_step", near).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        there = spots.select("*", *(c.alias(x) for c, x in zip(_cube(width, "to_lat", "to_lon"), "xyz", strict=True)))
        km = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        best = cubes.join(there, ["x", "y", "z"]).withColumn("km", km).groupBy("id") \
            .agg(F.min(F.struct(F.round("km", DECIMALS).alias("about"), "target", "km")).alias("best"))
        # Within a chord of one cube's width no target can be missed.
        reach = math.inf if width >= SPAN else 2 * EARTH_KM * math.asin(width / 2) * (1 - 1e-9)
        looked = materialize(left.join(best.where(F.col("best.km") <= reach), "id", "left"), "nearest")
        found.append(looked.where("best IS NOT NULL").select("id", "best.target", "best.km"))
        left, width = looked.where("best IS NULL").select("id", "lat", "lon"), width * FACTOR
    return reduce(DataFrame.unionByName, found)
