"""Stations that are listed under several ids, which country figures would count more than once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.components import connected_components
from brisa.plans.analysis import EARTH_RADIUS_KM
from brisa.plans.loads import ingest_locations
from brisa.session import new_run_dir
from brisa.sinks.warehouse import Warehouse
from brisa.sources.tables import read_table

SAME_PLACE_KM = 0.1
CUBE = ["name", "c0", "c1", "c2"]


def same_stations(stations: DataFrame, store: Callable[[DataFrame, str], DataFrame], km: float = SAME_PLACE_KM) -> DataFrame:
    """Groups of ids with equal names that lie at most ``km`` apart, directly or in chains.

    ``stations`` has one row per ``location_id``. Names are compared without case and
    outer spaces; rows without a name or a valid place are in no group. Space is cut
    into cubes so small that all stations of one name in a cube belong together.
    So only neighbouring cubes are compared, by their distinct places, and a
    thousand ids at one place cost no more than one.
    """
    edge = 0.99 * km / 3**0.5  # the diagonal stays below km
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    placed = stations.withColumn("name", F.lower(F.trim("name"))).filter(valid & (F.col("name") != "")).select(
        "location_id", "name", lat.alias("lat"), lon.alias("lon"),
        *[F.floor(x * (EARTH_RADIUS_KM / edge)).alias(f"c{k}") for k, x in enumerate(point)],
    )
    placed = store(placed, "placed")
    cubes = store(placed.groupBy(*CUBE).agg(F.min("location_id").alias("cube")), "cubes")

    # Of two neighbouring cubes, only the one before the other looks for it.
    steps = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    around = F.array(*[F.struct(*[(F.col(f"c{k}") + by).alias(f"c{k}") for k, by in enumerate(step)]) for step in steps])
    shared = cubes.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    asking = cubes.join(shared, "name").select("name", F.col("cube").alias("a"), F.explode(around).alias("_c")).select("name", "a", "_c.*")
    neighbours = asking.join(cubes, CUBE).select("a", F.col("cube").alias("b"))

    places = placed.join(cubes, CUBE).select("cube", "lat", "lon").distinct()
    left = places.select(F.col("cube").alias("a"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    pairs = neighbours.join(left, "a").join(places.withColumnRenamed("cube", "b"), "b")
    half = F.pow(F.sin((F.col("lat") - F.col("_lat")) / 2), F.lit(2)) + F.cos("lat") * F.cos("_lat") * F.pow(
        F.sin((F.col("lon") - F.col("_lon")) / 2), F.lit(2)
    )
    near = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half))) <= km
    links = store(pairs.filter(near).select("a", "b").distinct(), "links")

    groups = connected_components(links, lambda df: store(df, "components")).withColumnRenamed("node", "cube")
    group = F.coalesce("component", "cube").alias("group_id")
    grouped = placed.join(cubes, CUBE).join(groups, "cube", "left").select("location_id", group)
    members = grouped.groupBy("group_id").agg(F.count("*").alias("members")).filter("members > 1")
    return grouped.join(members, "group_id").select("location_id", "group_id", "members")


def duplicate_stations(spark: SparkSession, root: str) -> DataFrame:
    """Ids under which the landed details list one and the same station."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return same_stations(ingest_locations(wh, read_table(spark, root, "responses"), "replace"), wh.scratch)
