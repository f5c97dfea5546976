"""Distances between places, and joins of near ones.

Positions become points of a sphere in space, which is cut into cubes. Whatever
lies within some distance of a point is in its own cube or in one beside it, at the
date line and the poles as anywhere else. So near places meet in an equi-join.
"""

from __future__ import annotations

from itertools import product
from math import ceil, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ["x", "y", "z"]


def with_points(places: DataFrame, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """``places`` that have a position, with its point ``x``, ``y``, ``z`` in km from the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    points = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return places.where(F.col(latitude).isNotNull() & F.col(longitude).isNotNull()).withColumns({a: EARTH_KM * p for a, p in points.items()})


def straight_km(km: float) -> float:
    """The straight line through the earth between two places ``km`` apart on its surface."""
    return 2 * EARTH_KM * sin(km / 2 / EARTH_KM)


def distance_km(one: str, two: str) -> Column:
    """Great-circle distance of the points of two aliased DataFrames."""
    squares = sum(((F.col(f"{one}.{a}") - F.col(f"{two}.{a}")) ** 2 for a in AXES), F.lit(0.0))
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(squares) / (2 * EARTH_KM), F.lit(1.0)))


def cube(side: float, shift: Column | None = None) -> Column:
    """The number of the cube that holds a point, or of the one beside it in the direction ``shift``."""
    per_axis = 2 * ceil(EARTH_KM / side) + 8
    number = F.lit(0).cast("bigint")
    for axis in AXES:
        at = F.floor(F.col(axis) / side) + per_axis // 2
        number = number * per_axis + (at + shift[axis] if shift is not None else at)
    return number


def around(reach: int, half: bool = False) -> Column:
    """The directions to all cubes up to ``reach`` away, the cube itself included; with ``half``, one of each two opposite ones, without it."""
    steps = [s for s in product(range(-reach, reach + 1), repeat=3) if not half or s > (0, 0, 0)]
    return F.array(*[F.struct(*[F.lit(n).alias(a) for n, a in zip(step, AXES, strict=True)]) for step in steps])


def nearest(places: DataFrame, others: DataFrame, km: float, key: str) -> DataFrame:
    """``key`` of every place that has another within ``km``, the nearest of these as ``other`` and its ``distance_km``.

    Both sides have ``key`` and a point. Ties go to the smallest key.
    """
    side = straight_km(km)
    asked = places.select(key, *AXES, F.explode(around(1)).alias("shift")).withColumn("cube", cube(side, F.col("shift")))
    pairs = asked.alias("p").join(others.select(key, *AXES, cube(side).alias("cube")).alias("o"), "cube")
    pairs = pairs.select(F.col(f"p.{key}").alias(key), F.struct(distance_km("p", "o").alias("distance_km"), F.col(f"o.{key}").alias("other")).alias("found"))
    best = pairs.where(F.col("found.distance_km") <= km).groupBy(key).agg(F.min("found").alias("found"))
    return best.select(key, "found.other", "found.distance_km")


def near_cubes(members: DataFrame, km: float, within: str) -> tuple[DataFrame, DataFrame]:
    """``members`` with the ``cube`` they are in, and pairs ``a``, ``b`` of cubes that hold members within ``km`` of each other.

    Only members with the same value of ``within`` are compared. Those in one cube are always that near, so a graph
    of near members is one of cubes. Pairs carry ``within``.
    """
    side = straight_km(km) / sqrt(3)
    members = members.withColumn("cube", cube(side))
    corner = [F.first(a).alias(a) for a in AXES]
    cubes = members.groupBy(within, "cube").agg(*corner)
    beside = cubes.withColumn("shift", F.explode(around(2, half=True))).select(within, F.col("cube").alias("a"), cube(side, F.col("shift")).alias("cube"))
    beside = beside.join(cubes.select(within, "cube"), [within, "cube"]).withColumnRenamed("cube", "b")
    ones = members.select(within, F.col("cube").alias("a"), *AXES)
    twos = members.select(within, F.col("cube").alias("b"), *AXES)
    pairs = beside.join(ones, [within, "a"]).alias("p").join(twos.alias("o"), [within, "b"]).where(distance_km("p", "o") <= km)
    return members, pairs.select(within, "a", "b").distinct()
