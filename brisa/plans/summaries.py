"""Percentiles over any period from small daily summaries, without reading the responses again.

A summary is a sketch of one day's values of a measure in a country. Its size is
bounded, however many readings the day has, and sketches can be merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators import readings as rd
from brisa.operators.dimension import current_locations
from brisa.operators.report import with_country_name, with_locations
from brisa.schemas import DAILY_SUMMARIES, MEASURES
from brisa.session import new_run_dir
from brisa.sinks.warehouse import SUMMARIES_TABLE, Warehouse
from brisa.sources.tables import read_table

#: The value that sensors send when they have none.
NO_DATA = -999.0
#: Size parameter of the sketches: ranks are off by about 0.2 per cent of the values, and a sketch takes some 25 KB at most.
SKETCH_SIZE = 1_500
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
PERIOD_DAYS = 7


def summarize_days(polls: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """One summary per UTC day, country and measure that has a value.

    ``polls`` has one row per accepted poll, ``stations`` one per station. Polls of
    other stations drop out. A null country is a country of its own.
    """
    placed = with_country_name(with_locations(polls, stations), countries)
    known = {m: F.when(F.col(m) != NO_DATA, F.col(m)) for m in MEASURES}
    daily = placed.groupBy(F.to_date("fetched_at").alias("date"), "country").agg(
        *[F.struct(F.count(v).alias("readings"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch")).alias(m) for m, v in known.items()]
    )
    long = daily.unpivot(["date", "country"], list(MEASURES), "parameter", "_summary")
    return long.select("date", "country", "parameter", "_summary.*").filter("readings > 0").select(*DAILY_SUMMARIES.fieldNames())


def percentiles_of_periods(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Number of values and percentiles of the ``days`` that end with each summarized day."""
    key = ["date", "country", "parameter"]
    ends = F.posexplode(F.sequence("date", F.date_add("date", days - 1), F.expr("INTERVAL 1 DAY")))
    reaching = summaries.select(ends.alias("_age", "_end"), "country", "parameter", "readings", "sketch")
    merged = reaching.withColumnRenamed("_end", "date").groupBy(*key).agg(
        F.min("_age").alias("_age"), F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_sketch")
    )
    ranked = [F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return merged.filter("_age = 0").select(*key, "readings", *ranked)


def read_periods(wh: Warehouse, first: dt.date, last: dt.date, days: int = PERIOD_DAYS) -> DataFrame:
    """Percentiles of the periods that end from ``first`` to ``last``, from the stored summaries of these days alone."""
    span = (last - first).days + days
    wanted = [last - dt.timedelta(days=k) for k in range(span)]
    return percentiles_of_periods(wh.read(SUMMARIES_TABLE, wanted), days).filter(F.col("date").between(first, last))


def period_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries of everything landed, then answer each day's seven-day period from them."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    polls = rd.accepted_readings(read_table(spark, root, "responses"))
    stations = current_locations(read_table(spark, root, "locations"))
    wh.write(summarize_days(polls, stations, read_table(spark, root, "countries")), SUMMARIES_TABLE)
    return percentiles_of_periods(wh.read(SUMMARIES_TABLE))
