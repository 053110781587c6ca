"""Settlements grouped by the nearest department centre of their country.

Places are points on the unit sphere, sorted into cubes: whatever lies within
one cube edge of a settlement is in its own cube or one of the 26 around it.
That holds at the date line and at the poles as well. Settlements that find no
centre this near go on to larger cubes.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import trim_ws
from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

EARTH_KM = 6371.0
SETTLEMENT, DEPARTMENT = "place", "admin_4"
# Each round's cubes are this many times as long as the last one's.
GROWTH = 2
# The first round's cubes have edges of 1 / 2^n for an n up to this one, about 50 metres.
FINEST = 17


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    apart = F.abs(lon_a - lon_b)
    half_lon = F.radians(F.least(apart, 360 - apart)) / 2
    half_lat = F.radians(F.abs(lat_a - lat_b)) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), square)))


def _cube(edge: float | Column) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(c / edge).alias(name) for name, c in place.items()]


def _first_edge(departments: DataFrame) -> float:
    """The longest edge at which a department shares its cube with one other at most, on average."""
    each = departments.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    shared = (each.groupBy("level", "country_code", *_cube(F.pow(F.lit(0.5), F.col("level")))).agg(F.count("*").alias("n"))
              .groupBy("level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("together"))
              .where("together <= 2").agg(F.min("level")).first()[0])
    return 0.5 ** (FINEST if shared is None else shared)


def _neighbours(departments: DataFrame, edge: float) -> DataFrame:
    """For each cube, the departments that may be near to places in it."""
    steps = F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip(step, ("dx", "dy", "dz"))])
                      for step in itertools.product((-1, 0, 1), repeat=3)])
    return (departments.select("*", *_cube(edge), F.explode(steps).alias("step"))
            .select("country_code", *[(F.col(c) + F.col(f"step.d{c}")).alias(c) for c in "xyz"],
                    F.struct(F.col("osm_id").alias("department_id"), trim_ws(F.col("name")).alias("department"),
                             F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("centre"))
            .groupBy("country_code", "x", "y", "z").agg(F.collect_list("centre").alias("centres")))


def nearest_departments(places: DataFrame) -> DataFrame:
    """The department of every settlement: that of its country with the nearest centre.

    ``places`` holds each valid place once. Returns ``osm_id``, ``country_code``,
    ``department_id``, ``department``, ``distance_km`` and ``population``; equal
    distances go to the smaller id, and settlements of countries without
    departments have no department. Each round is written before the next.
    """
    spark = places.sparkSession
    out = new_run_dir(spark, "nearest-departments")
    rows = places.where(F.col("data_type").isin(SETTLEMENT, DEPARTMENT)).select(
        "osm_id", "country_code", "name", "latitude", "longitude", "population", "data_type")
    rows = rewritten(rows, f"{out}/places")
    # Of departments with one centre, the smallest id is the nearest.
    departments = (rows.where(F.col("data_type") == DEPARTMENT).groupBy("country_code", "latitude", "longitude")
                   .agg(F.min(F.struct("osm_id", "name")).alias("first"))
                   .select("country_code", "latitude", "longitude", "first.*"))
    departments = rewritten(departments, f"{out}/centres")
    settlements = rows.where(F.col("data_type") == SETTLEMENT).drop("data_type", "name")
    countries = departments.select("country_code").distinct()
    left = settlements.join(countries, "country_code", "left_semi")
    kept = ["osm_id", "country_code", "population"]
    found = [settlements.join(countries, "country_code", "left_anti").select(
        *kept, F.lit(None).cast("struct<distance_km:double,department_id:bigint,department:string>").alias("best"))]
    edge, number = _first_edge(departments), 0
    # The distances of a settlement are compared where they are computed: pairs are neither shuffled nor sorted.
    best = F.array_min(F.transform("centres", lambda c: F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), c["lat"], c["lon"]).alias("distance_km"),
        c["department_id"].alias("department_id"), c["department"].alias("department"))))
    while not left.isEmpty():
        tried = rewritten(left.select("*", *_cube(edge)).join(
            _neighbours(departments, edge), ["country_code", "x", "y", "z"], "left")
            .select(*left.columns, best.alias("best")), f"{out}/round-{number}")
        # Centres outside the cubes are farther than an edge, as a chord through the sphere.
        whole = edge >= 2
        reach = math.inf if whole else 2 * EARTH_KM * math.asin(edge / 2) * (1 - 1e-9)
        near = F.coalesce(F.col("best.distance_km") <= reach, F.lit(False))
        found.append(tried.where(near).select(*kept, "best"))
        left = tried.where(~near).drop("best")
        if whole:
            break
        edge, number = edge * GROWTH, number + 1
    return reduce(DataFrame.union, found).select(
        "osm_id", "country_code", "best.department_id", "best.department", "best.distance_km", "population")


def department_totals(assigned: DataFrame) -> DataFrame:
    """Settlements of every department and the sum of their stated populations."""
    return (assigned.where("department_id IS NOT NULL").groupBy("country_code", "department_id", "department")
            .agg(F.count("*").alias("settlements"), F.sum(F.when(F.col("population") >= 0, F.col("population")))
                 .alias("population")))
