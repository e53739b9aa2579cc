"""Analysis jobs over station readings: drift, guideline limits, hourly series, lasting shifts, neighbours.

Each job first reduces the polls to one row per station and hour or day with
map-side partial aggregation. The ordered windows then run over those rows, so
a station's group is bounded by the calendar, not by how often it is polled.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from brisa.functions.timefmt import epoch_micros
from brisa.operators import readings as rd
from brisa.operators.dimension import current_locations
from brisa.operators.segments import level_shifts
from brisa.schemas import MEASURES
from brisa.sources.tables import read_table

#: The value that sensors send when they have none.
NO_DATA = -999.0
#: Smaller values and differences are rounding errors.
TINY = 1e-9
#: WHO 2021 guidelines for the 24-hour mean, in micrograms per cubic metre.
GUIDELINES = {"pm25": 15.0, "pm10": 45.0}
#: A mean this close above a guideline still meets it.
GUIDELINE_MARGIN = 1e-6
EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 50.0
MICROS_PER_HOUR = 3_600_000_000


def _without_noise(value: Column) -> Column:
    return F.when(F.abs(value) < TINY, F.lit(0.0)).otherwise(value)


def _measured(name: str) -> Column:
    """The measure's value, null where the sensor had none."""
    return F.when(F.col(name) != NO_DATA, F.col(name))


def daily_means(polls: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Plain mean per station, UTC day and measure: ``location_id``, ``date``, ``parameter``, ``daily_mean``.

    ``measures`` maps a parameter to the column to average, null where a value does not count.
    """
    daily = polls.groupBy("location_id", F.to_date("fetched_at").alias("date")).agg(
        *[F.avg(value).alias(name) for name, value in measures.items()]
    )
    long = daily.unpivot(["location_id", "date"], list(measures), "parameter", "daily_mean")
    return long.filter(F.col("daily_mean").isNotNull())


def day_over_day(polls: DataFrame) -> DataFrame:
    """Change of each daily mean from the calendar day before, and how unusual it is for the station.

    ``z_score`` compares a change with the station's earlier ones. It is null with
    fewer than two of them, or if they are all alike.
    """
    days = Window.partitionBy("location_id", "parameter").orderBy("date")
    means = daily_means(polls, {m: _measured(m) for m in MEASURES})
    paired = means.withColumn("_day", F.lag("date").over(days)).withColumn("_mean", F.lag("daily_mean").over(days))
    changes = paired.filter(F.datediff("date", "_day") == 1).withColumn(
        "change", _without_noise(F.col("daily_mean") - F.col("_mean"))
    )
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    judged = changes.select(
        "location_id",
        "parameter",
        "date",
        "daily_mean",
        "change",
        F.count("change").over(earlier).alias("history"),
        F.avg("change").over(earlier).alias("_usual"),
        F.stddev_samp("change").over(earlier).alias("_spread"),
    )
    z_score = _without_noise(F.col("change") - F.col("_usual")) / F.col("_spread")
    telling = (F.col("history") >= 2) & (F.col("_spread") >= TINY)
    return judged.withColumn("z_score", F.when(telling, z_score)).drop("_usual", "_spread")


def days_over_guideline(polls: DataFrame) -> DataFrame:
    """Per station and particulate measure: days over its guideline and their longest unbroken run."""
    limit = F.create_map(*[F.lit(x) for pair in GUIDELINES.items() for x in pair])[F.col("parameter")]
    daily = daily_means(polls, {m: F.when(F.col(m) >= 0, F.col(m)) for m in GUIDELINES})
    daily = daily.withColumn("_over", F.col("daily_mean") > limit + GUIDELINE_MARGIN)
    # Along a run of days over the guideline, the date and the number of such days so far grow together.
    days = Window.partitionBy("location_id", "parameter").orderBy("date")
    run = F.datediff("date", F.lit(dt.date(1970, 1, 1))) - F.count(F.when(F.col("_over"), 1)).over(days)
    runs = daily.withColumn("_run", run).groupBy("location_id", "parameter", "_over", "_run").agg(
        F.count(F.lit(1)).alias("_days"), F.max("daily_mean").alias("_highest")
    )
    over = F.when(F.col("_over"), F.col("_days")).otherwise(F.lit(0).cast("bigint"))
    return runs.groupBy("location_id", "parameter").agg(
        F.sum("_days").alias("days"),
        F.sum(over).alias("days_over"),
        F.max(over).alias("longest_run"),
        F.max("_highest").alias("highest_mean"),
    )


def _nearest(name: str, side: WindowSpec) -> Column:
    """Hour and value of the last row in ``side`` that has the measure."""
    return F.last(F.when(_measured(name).isNotNull(), F.struct("_hour", F.col(name).alias("value"))), True).over(side)


def fill_hours(hourly: DataFrame) -> DataFrame:
    """A row for every hour from a station's first to its last, gaps in each measure interpolated.

    ``hourly`` has at most one row per ``location_id`` and hour (``date``); ``polled``
    tells its hours from the added ones. A missing value lies on the straight line
    between the nearest values before and after it, and stays null without both.
    """
    station = Window.partitionBy("location_id")
    ahead, back = station.orderBy("_hour"), station.orderBy(F.col("_hour").desc())
    # Hours are numbered once, so that the 13 interpolations below are plain arithmetic.
    numbered = hourly.withColumn("_hour", (epoch_micros(F.col("date")) / MICROS_PER_HOUR).cast("bigint"))
    known = numbered.select(
        "*",
        F.lead("_hour").over(ahead).alias("_next"),
        *[_nearest(m, ahead.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_before_{m}") for m in MEASURES],
        *[_nearest(m, back.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_after_{m}") for m in MEASURES],
    )
    hours = F.sequence("_hour", F.coalesce(F.col("_next") - 1, F.col("_hour")))
    every = known.withColumn("_at", F.explode(hours)).withColumn("polled", F.col("_at") == F.col("_hour"))

    def filled(name: str) -> Column:
        before, after = F.col(f"_before_{name}"), F.col(f"_after_{name}")
        share = (F.col("_at") - before["_hour"]) / (after["_hour"] - before["_hour"])
        line = before["value"] + (after["value"] - before["value"]) * share
        # Rounding must not carry the line past its ends.
        line = F.greatest(F.least(before["value"], after["value"]), F.least(line, F.greatest(before["value"], after["value"])))
        between = F.when(before.isNotNull() & after.isNotNull(), _without_noise(line))
        return F.when(F.col("polled") & _measured(name).isNotNull(), F.col(name)).otherwise(between).alias(name)

    date = F.timestamp_add("HOUR", F.col("_at") - F.col("_hour"), F.col("date")).alias("date")
    return every.select("location_id", date, "polled", *map(filled, MEASURES))


def lasting_shifts(hourly: DataFrame) -> DataFrame:
    """Hours at which a measure of a station moves to a new level, with the means before and after.

    ``hourly`` has at most one row per ``location_id`` and hour (``date``). Missing
    values are left out, infinite ones too. A station's hours are split in one
    task; the calendar bounds them.
    """

    def shifts(station: pd.DataFrame) -> pd.DataFrame:
        station, found = station.sort_values("date"), []
        for name in MEASURES:
            known = station[station[name].abs().lt(float("inf")) & station[name].ne(NO_DATA)]
            values = known[name].to_numpy(float)
            starts = level_shifts(values)
            means = [values[a:b].mean() for a, b in zip(starts, [*starts[1:], None])] if len(starts) > 1 else []
            for k in range(1, len(means)):
                found.append((station["location_id"].iat[0], name, known["date"].iat[starts[k]], means[k - 1], means[k]))
        return pd.DataFrame(found, columns=["location_id", "parameter", "date", "mean_before", "mean_after"])

    schema = "location_id long, parameter string, date timestamp_ntz, mean_before double, mean_after double"
    return hourly.groupBy("location_id").applyInPandas(shifts, schema)


def nearby_stations(stations: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Pairs ``location_id``, ``neighbour`` of different stations at most ``km`` apart, each in both orders.

    The globe is cut into cubes with edges of ``km``. Stations that near lie in the
    same cube or in touching ones, across the date line and at the poles too, so
    each station only meets those of 27 cubes.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(x * (EARTH_RADIUS_KM / km)).cast("int") for x in point]
    placed = stations.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "location_id", lat.alias("lat"), lon.alias("lon"), *[x.alias(f"c{k}") for k, x in enumerate(cube)]
    )
    around = F.array(*[F.struct(*[(F.col(f"c{k}") + step).alias(f"c{k}") for k, step in enumerate(steps)])
                       for steps in product((-1, 0, 1), repeat=3)])
    asking = placed.select("location_id", "lat", "lon", F.explode(around).alias("_cube")).select("location_id", "lat", "lon", "_cube.*")
    others = placed.select(F.col("location_id").alias("neighbour"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "c0", "c1", "c2")
    half = F.pow(F.sin((F.col("lat") - F.col("_lat")) / 2), F.lit(2)) + F.cos("lat") * F.cos("_lat") * F.pow(
        F.sin((F.col("lon") - F.col("_lon")) / 2), F.lit(2)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))
    pairs = asking.join(others, ["c0", "c1", "c2"]).filter((F.col("location_id") != F.col("neighbour")) & (distance <= km))
    return pairs.select("location_id", "neighbour")


def stored_daily_pm25(measurements: DataFrame) -> DataFrame:
    """Mean pm25 per ``location_id`` and ``date``; exact copies of a measurement count once."""
    rows = measurements.filter(F.col("location_id").isNotNull() & F.col("date").isNotNull()).distinct()
    usable = rows.filter((F.col("pm25") >= 0) & ~F.isnan("pm25"))
    return usable.groupBy("location_id", "date").agg(F.avg("pm25").alias("pm25"))


def compare_neighbours(measurements: DataFrame, stations: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each station's daily pm25 beside the median of the stations around it.

    ``stations`` has one row per station. Exact copies of a measurement count
    once; days without a neighbour that measured pm25 give no row.
    """
    daily = stored_daily_pm25(measurements)
    theirs = daily.select(F.col("location_id").alias("neighbour"), "date", F.col("pm25").alias("_pm25"))
    around = nearby_stations(stations, km).join(theirs, "neighbour").groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("neighbours"), F.median("_pm25").alias("neighbours_pm25")
    )
    return daily.join(around, ["location_id", "date"])


def sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of every station's daily means, to flag faulty or drifting sensors."""
    return day_over_day(rd.accepted_readings(read_table(spark, root, "responses")))


def guideline_exceedances(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a station's particulate level exceeds the WHO guideline for 24 hours."""
    return days_over_guideline(rd.accepted_readings(read_table(spark, root, "responses")))


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """One complete hourly series per station from its irregular polls, for charts and forecasts."""
    polls = rd.pivot_readings(read_table(spark, root, "responses"), keep=("body",))
    return fill_hours(rd.latest_per_key(polls, "hour"))


def change_points(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts in every station's hourly readings, as a repair, a move or a failing sensor leaves them."""
    polls = rd.pivot_readings(read_table(spark, root, "responses"), keep=("body",))
    return lasting_shifts(rd.latest_per_key(polls, "hour"))


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily pm25 of each station against its surroundings, to find sensors that disagree."""
    stations = current_locations(read_table(spark, root, "locations"))
    return compare_neighbours(read_table(spark, root, "aq_measurements"), stations)
