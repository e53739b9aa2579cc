"""Forecasts of the coming day's pm25, and a replay of past days that shows how good they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.operators import readings as rd
from brisa.plans.analysis import daily_means
from brisa.sources.tables import read_table

REPLAY_FROM = dt.date(2024, 3, 16)
REPLAY_TO = dt.date(2024, 4, 1)
#: Days with a mean that a station needs before it gets a forecast.
LEAST_HISTORY = 7
#: Each rule takes the mean or the median of a station's level over so many days before.
RECENT_DAYS = (1, 3, 7, 14, 28)


def forecast_days(daily: DataFrame, first: dt.date, last: dt.date, least: int = LEAST_HISTORY) -> DataFrame:
    """``forecast`` and ``actual`` level of each station and date from ``first`` to ``last``.

    ``daily`` has one ``daily_mean`` per ``location_id`` and ``date``, none negative. Several
    simple rules forecast every day from the days before it. For each date, the
    rule is taken whose forecasts for all stations had the least mean error on the dates
    before. So a forecast depends on nothing that was measured on its date or later.
    """
    station = Window.partitionBy("location_id").orderBy("date")
    known = daily.filter(F.col("daily_mean") < float("inf"))  # neither infinite nor NaN
    ready = known.withColumn("_nth", F.row_number().over(station)).filter(F.col("_nth") == least)
    start = F.date_add("date", 1)
    dates = ready.filter(start <= F.lit(last)).select("location_id", F.explode(F.sequence(start, F.lit(last))).alias("date"))

    days = known.join(dates.withColumn("_asked", F.lit(True)), ["location_id", "date"], "full")
    days = days.withColumn("_day", F.datediff("date", F.lit(dt.date(1970, 1, 1))))
    line = Window.partitionBy("location_id").orderBy("_day")
    ever = F.avg("daily_mean").over(line.rangeBetween(Window.unboundedPreceding, -1))
    rules = {"mean_ever": ever}
    for n in RECENT_DAYS:
        before = line.rangeBetween(-n, -1)
        rules[f"mean_{n}"] = F.coalesce(F.avg("daily_mean").over(before), ever)
        rules[f"median_{n}"] = F.coalesce(F.percentile("daily_mean", F.lit(0.5)).over(before), ever)
    tried = days.select("location_id", "date", "daily_mean", "_asked", *[rule.alias(name) for name, rule in rules.items()])
    tried = tried.filter("_asked").unpivot(["location_id", "date", "daily_mean"], list(rules), "rule", "forecast")

    # One row per date and rule, however many stations there are.
    errors = tried.groupBy("date", "rule").agg(
        F.sum(F.abs(F.col("forecast") - F.col("daily_mean"))).alias("_error"), F.count("daily_mean").alias("_n")
    )
    past = Window.partitionBy("rule").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    record = errors.select("date", "rule", (F.sum("_error").over(past) / F.nullif(F.sum("_n").over(past), F.lit(0))).alias("_mean_error"))
    # Without a record yet, all rules tie and the mean of all days is taken.
    order = F.struct(F.coalesce("_mean_error", F.lit(0.0)), F.col("rule") != "mean_ever", "rule")
    chosen = record.groupBy("date").agg(F.min_by("rule", order).alias("rule"))
    shown = tried.filter(F.col("date") >= F.lit(first)).join(chosen, ["date", "rule"])
    return shown.select("location_id", "date", "forecast", F.col("daily_mean").alias("actual"))


def pm25_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of every station's mean pm25 for the coming day, replayed over the last days landed."""
    polls = rd.accepted_readings(read_table(spark, root, "responses"))
    daily = daily_means(polls, {"pm25": F.when(F.col("pm25") >= 0, F.col("pm25"))})
    return forecast_days(daily.select("location_id", "date", "daily_mean"), REPLAY_FROM, REPLAY_TO)
