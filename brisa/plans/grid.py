"""Maps of pm25: levels between the stations, estimated on a grid of the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.operators.dimension import current_locations
from brisa.plans.analysis import EARTH_RADIUS_KM, stored_daily_pm25
from brisa.sources.tables import read_table

#: Edge of a cell in degrees; cells are named by their centres.
CELL = 0.5
REACH_KM = 200.0
NEAREST = 5
#: Stations this much farther away than the last of the nearest count as equally near.
SAME_KM = 0.001
#: Cells are looked for a little beyond the reach, so that rounding loses none.
SLACK_DEGREES = 1e-6


def _centre(index: Column, first: float) -> Column:
    return index * CELL + (first + CELL / 2)


def _between(low: Column, high: Column, first: float) -> tuple[Column, Column]:
    """First and last index of the cells whose centres lie between two coordinates."""
    return tuple(f((x - (first + CELL / 2)) / CELL).cast("int") for f, x in ((F.ceil, low), (F.floor, high)))


def _indexes(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last))


def cells_in_reach(stations: DataFrame, km: float = REACH_KM) -> DataFrame:
    """Cells whose centre is at most ``km`` from a station: ``location_id``, ``latitude``, ``longitude``, ``km``.

    For each row of cells near a station, the longitudes in reach follow from the
    spherical law of cosines, so no other cells are looked at. Near a pole a row
    is in reach all around.
    """
    angle = km / EARTH_RADIUS_KM
    placed = stations.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "location_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    high = F.degrees(F.lit(angle)) + SLACK_DEGREES
    first, last = _between(F.col("_lat") - high, F.col("_lat") + high, -90.0)
    rows = placed.select("*", F.explode(_indexes(F.greatest(first, F.lit(0)), F.least(last, F.lit(int(180 / CELL) - 1)))).alias("_row"))
    rows = rows.withColumn("latitude", _centre(F.col("_row"), -90.0))

    own, other = F.radians("_lat"), F.radians("latitude")
    turn = (F.cos(F.lit(angle)) - F.sin(own) * F.sin(other)) / (F.cos(own) * F.cos(other))
    wide = F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), turn)))) + SLACK_DEGREES
    around = int(360 / CELL)
    first, last = _between(F.col("_lon") - wide, F.col("_lon") + wide, -180.0)
    columns = _indexes(first, F.least(last, first + (around - 1)))
    cells = rows.select("*", F.explode(columns).alias("_column"))
    cells = cells.withColumn("longitude", _centre(F.pmod("_column", F.lit(around)), -180.0))

    half = F.pow(F.sin((own - other) / 2), F.lit(2)) + F.cos(own) * F.cos(other) * F.pow(
        F.sin(F.radians(F.col("_lon") - F.col("longitude")) / 2), F.lit(2)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))
    return cells.select("location_id", "latitude", "longitude", distance.alias("km")).filter(F.col("km") <= km)


def map_levels(daily: DataFrame, stations: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Estimated pm25 of each ``date`` and cell: the ``nearest`` stations' mean, weighted by 1 / distance squared.

    ``daily`` has one ``pm25`` per ``location_id`` and ``date``, ``stations`` one row per
    station. Only stations that measured on the date count. Distances below a kilometre weigh as one.
    """
    cell = ["date", "latitude", "longitude"]
    reached = daily.join(cells_in_reach(stations), "location_id")
    by_distance = Window.partitionBy(*cell).orderBy("km").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = reached.withColumn("_last", F.nth_value("km", nearest).over(by_distance))
    used = ranked.filter(F.col("_last").isNull() | (F.col("km") <= F.col("_last") + SAME_KM))
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), F.lit(2))
    mean = F.sum(F.col("pm25") * weight) / F.sum(weight)
    # Rounding must not carry the mean past the values it is made of.
    level = F.greatest(F.min("pm25"), F.least(F.max("pm25"), mean))
    return used.groupBy(*cell).agg(
        level.alias("pm25"), F.count(F.lit(1)).alias("stations"), F.min("km").alias("nearest_km")
    )


def pm25_grid(spark: SparkSession, root: str) -> DataFrame:
    """Map of pm25 for every stored day, from the stations nearest to each cell."""
    stations = current_locations(read_table(spark, root, "locations"))
    return map_levels(stored_daily_pm25(read_table(spark, root, "aq_measurements")), stations)
