"""Readings: unnest, pivot to the 13 stored measures, and keep the latest poll per key.

The pivot is a per-row array expression, so turning a payload into a wide row
never shuffles. Choosing the poll a load keeps is a hash aggregation whose
partial (map-side) phase leaves one candidate per key and task, which keeps a
busy station from landing all its polls in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.functions.payload import keep_rows, numeric_value
from brisa.functions.timefmt import stamp
from brisa.operators.responses import parse_latest
from brisa.schemas import MEASURES

# Characters stripped from both ends of a parameter name.
PARAMETER_BLANKS = " \t\n\r"


def normalize_parameter(name: Column) -> Column:
    """Parameter names compare trimmed and lower-cased: ' PM25 ' is pm25."""
    return F.btrim(F.lower(name), F.lit(PARAMETER_BLANKS))


def measure_columns(readings: Column, measures: Sequence[str] = MEASURES) -> list[Column]:
    """One column per measure: the value of its last entry in list order, even a null."""
    cols = []
    for m in measures:
        last = F.try_element_at(F.filter(readings, lambda x: x["parameter"] == F.lit(m)), F.lit(-1))
        cols.append(last["value"].alias(m))
    return cols


def normalized_readings(readings: Column) -> Column:
    return F.transform(
        readings,
        lambda x: F.struct(
            normalize_parameter(x["parameter"]).alias("parameter"),
            numeric_value(x["value"]).alias("value"),
        ),
    )


def pivot_readings(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One wide row per accepted ``latest`` response (copies of a request included).

    Columns: ``request_id``, the requested ``location_id``, ``fetched_at``, any
    extra ``keep`` columns, then the 13 measures.
    """
    base = ["request_id", "location_id", "fetched_at", *keep]
    parsed = parse_latest(responses.filter(F.col("status") == 200)).select(*base, "first", "reason")
    accepted = keep_rows(parsed, F.col("reason").isNull())
    normalized = accepted.select(*base, normalized_readings(F.col("first.measurements")).alias("_r"))
    return normalized.select(*base, *measure_columns(F.col("_r")))


def accepted_readings(responses: DataFrame) -> DataFrame:
    """Pivoted accepted ``latest`` responses, one row per request (copies removed)."""
    return pivot_readings(responses).dropDuplicates(["request_id"])


def latest_per_key(pivoted: DataFrame, grain: str = "day") -> DataFrame:
    """The poll a load keeps per (location_id, grain of fetched_at).

    The latest ``fetched_at`` wins; a tie goes to the greater body. Input needs
    ``body``; output is the fact table's columns. Copies of one request are
    identical, so they need no removal first.
    """
    keyed = pivoted.withColumn("date", stamp(F.col("fetched_at"), grain))
    best = F.max_by(F.struct(*MEASURES), F.struct("fetched_at", "body")).alias("_best")
    return keyed.groupBy("location_id", "date").agg(best).select(
        "location_id", "date", *[F.col(f"_best.{m}").alias(m) for m in MEASURES]
    )


def explode_readings(responses: DataFrame) -> DataFrame:
    """One row per entry of the first result's measurements, for every decodable poll.

    Rows: ``request_id``, requested ``location_id``, ``fetched_at``, 0-based
    ``pos``, ``parameter`` as given, ``value`` as a number or null.
    """
    parsed = parse_latest(responses.filter(F.col("status") == 200))
    usable = keep_rows(parsed, F.col("json_ok") & (F.col("n_results") > 0)).select(
        "request_id", "location_id", "fetched_at", F.col("first.measurements").alias("_list")
    )
    exploded = usable.dropDuplicates(["request_id"]).select(
        "request_id", "location_id", "fetched_at", F.posexplode("_list").alias("pos", "_m")
    )
    return exploded.select(
        "request_id",
        "location_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("_m.parameter").alias("parameter"),
        numeric_value(F.col("_m.value")).alias("value"),
    )


def pivot_long(long: DataFrame, keys: Sequence[str], parameters: Sequence[str] | None = None) -> DataFrame:
    """Pivot long readings ``(keys..., pos, parameter, value)`` into one column per parameter.

    Parameter names are normalized first so ``PM25`` and ``pm25`` share a column.
    The last entry by ``pos`` wins, even a null. When ``parameters`` is not given,
    the columns are every parameter seen, in sorted order; that costs one extra
    small aggregation job to find them.
    """
    norm = long.filter(F.col("parameter").isNotNull()).withColumn(
        "parameter", normalize_parameter(F.col("parameter"))
    )
    reserved = set(keys)
    if parameters is None:
        found = [r[0] for r in norm.select("parameter").distinct().orderBy("parameter").collect()]
        parameters = [p for p in found if p not in reserved and p != ""]
    clash = reserved.intersection(parameters)
    if clash:
        raise ValueError(f"parameters {sorted(clash)} collide with key columns")
    pick = F.max_by(F.struct(F.col("value")), F.col("pos"))
    return (
        norm.groupBy(*keys)
        .pivot("parameter", list(parameters))
        .agg(pick.alias("_v"))
        .select(*keys, *[F.col(f"`{p}`.value").alias(p) for p in parameters])
    )
