"""Extract jobs: decoded views of the landed responses and the station registry.

Each job reads the landed ``responses`` table (and the registry where needed)
under a root folder and returns a DataFrame; none writes except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.payload import json_integer, keep_rows
from brisa.functions.timefmt import parse_utc
from brisa.operators import readings as rd
from brisa.operators.layout import preview
from brisa.operators import responses as rs
from brisa.operators.stations import flatten_locations as flatten_snapshots
from brisa.schemas import MEASURES
from brisa.session import new_run_dir
from brisa.sources.registry import request_urls as build_urls
from brisa.sources.tables import read_table

# Base URL of the readings API the request URLs are built for.
DEFAULT_API_BASE = "https://api.example.org/v2"


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def reject_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that cannot be loaded, once per request, with the first failing reason.

    The rejects are also written to a fresh quarantine table in the shared folder.
    """
    rejects = rs.reject_responses(_responses(spark, root))
    out = new_run_dir(spark, "rejects") + "/rejects.parquet"
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.schema(rejects.schema).parquet(out)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests per UTC day of fetch, endpoint and reason."""
    rejects = rs.reject_responses(_responses(spark, root))
    return rejects.groupBy(F.to_date("fetched_at").alias("date"), "endpoint", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def explode_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement entry of every decodable ``latest`` poll."""
    return rd.explode_readings(_responses(spark, root))


def pivot_readings(spark: SparkSession, root: str) -> DataFrame:
    """One wide row of the 13 measures per accepted ``latest`` request."""
    return rd.accepted_readings(_responses(spark, root))


def pivot_readings_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """Accepted polls pivoted to one column per parameter seen (normalized names, sorted).

    Keys are ``request_id, location_id, fetched_at``; a parameter outside the 13
    stored measures becomes a column of its own. One small aggregation finds the
    parameter names; the pivot itself is a per-row array expression, as for the
    13 measures, so it needs no shuffle. A parameter without a name, or with that
    of a key column, gets a column named ``parameter_`` and its name.
    """
    keys = ["request_id", "location_id", "fetched_at"]
    accepted = keep_rows(rs.parse_latest(_responses(spark, root).filter(F.col("status") == 200)),
                         F.col("reason").isNull())
    normalized = accepted.select(*keys, rd.normalized_readings(F.col("first.measurements")).alias("_r"))
    names = normalized.select(F.explode("_r.parameter").alias("p")).distinct()
    found = sorted(r.p for r in names.collect() if r.p is not None)
    columns = [
        column.alias(f"parameter_{name}") if name in ("", *keys) else column
        for name, column in zip(found, rd.measure_columns(F.col("_r"), found))
    ]
    return normalized.select(*keys, *columns).dropDuplicates(["request_id"])


def preview_extract(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` pivoted polls by station, fetch time and request, for a person to inspect."""
    rows = rd.accepted_readings(_responses(spark, root))
    return preview(rows, ["location_id", "fetched_at", "request_id"], n)


def latest_poll_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day, the poll a day-grain load keeps and how many accepted polls the key had."""
    rows = rd.pivot_readings(_responses(spark, root), keep=("body",)).withColumn("date", F.to_date("fetched_at"))
    pick = F.max_by(F.struct("request_id", "fetched_at"), F.struct("fetched_at", "body", -F.col("request_id")))
    return rows.groupBy("location_id", "date").agg(
        pick.alias("_best"), F.countDistinct("request_id").alias("polls")
    ).select("location_id", "date", "_best.request_id", "_best.fetched_at", "polls")


def flatten_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted station-detail response as a typed row: a history of station snapshots."""
    return flatten_snapshots(_responses(spark, root))


def parse_last_updated(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted station payload's ``lastUpdated`` text and its UTC timestamp."""
    parsed = rs.parse_locations(_responses(spark, root).filter(F.col("status") == 200), require_id=False,
                                check_width=False)
    return (
        keep_rows(parsed, F.col("reason").isNull())
        .select("request_id", F.col("first.lastUpdated").alias("last_updated_text"))
        .dropDuplicates(["request_id"])
        .withColumn("last_updated", parse_utc(F.col("last_updated_text")))
    )


def payload_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Accepted station payloads whose own id is missing or differs from the requested id."""
    parsed = rs.parse_locations(_responses(spark, root).filter(F.col("status") == 200), require_id=False,
                                check_width=False)
    rows = keep_rows(parsed, F.col("reason").isNull()).select(
        "request_id", F.col("location_id").alias("requested_id"), json_integer(F.col("first.id")).alias("payload_id")
    )
    return rows.filter(~F.col("payload_id").eqNullSafe(F.col("requested_id"))).dropDuplicates(["request_id"])


def coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Station snapshots with missing or impossible coordinates."""
    flat = flatten_snapshots(_responses(spark, root))
    missing = F.col("longitude").isNull() | F.col("latitude").isNull()
    out_of_range = (F.abs(F.col("latitude")) > 90) | (F.abs(F.col("longitude")) > 180)
    return flat.filter(missing | out_of_range).select(
        "request_id",
        "requested_id",
        "longitude",
        "latitude",
        F.when(missing, F.lit("missing")).otherwise(F.lit("out_of_range")).alias("problem"),
    )


def request_urls(spark: SparkSession, root: str, base: str = DEFAULT_API_BASE) -> DataFrame:
    """The request URL of both endpoints for every registry row."""
    return build_urls(read_table(spark, root, "stations"), base)


def registry_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Stations the registry lists under more than one label, with the labels in code-point order."""
    stations = read_table(spark, root, "stations")
    return (
        stations.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("labels"), F.array_join(F.array_sort(F.collect_list("label")), ",").alias("label_list"))
        .filter(F.col("labels") >= 2)
    )


def stations_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows whose station never delivered an accepted readings payload."""
    accepted = rd.pivot_readings(_responses(spark, root)).select("location_id").distinct()
    return read_table(spark, root, "stations").join(accepted, "location_id", "left_anti").select("label", "location_id")


def unregistered_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Station ids that were fetched but are missing from the registry."""
    responses = _responses(spark, root).select("request_id", "location_id", "fetched_at")
    registry = read_table(spark, root, "stations").select("location_id").distinct()
    return (
        responses.join(registry, "location_id", "left_anti")
        .groupBy("location_id")
        .agg(F.countDistinct("request_id").alias("requests"), F.max("fetched_at").alias("last_fetch"))
    )


def unknown_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Reported parameters without a stored column: entries and distinct stations per name."""
    long = rd.explode_readings(_responses(spark, root)).filter(F.col("parameter").isNotNull())
    names = long.withColumn("parameter", rd.normalize_parameter(F.col("parameter")))
    return (
        names.filter(~F.col("parameter").isin(*MEASURES))
        .groupBy("parameter")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("location_id").alias("stations"))
    )


def sentinel_readings(spark: SparkSession, root: str) -> DataFrame:
    """Negative readings (such as the -999 no-data sentinel) per station and parameter."""
    long = rd.explode_readings(_responses(spark, root))
    neg = long.filter(F.col("parameter").isNotNull() & (F.col("value") < 0)).withColumn(
        "parameter", rd.normalize_parameter(F.col("parameter"))
    )
    return neg.groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("entries"), F.min("value").alias("min_value")
    )


def reject_examples(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of fetch, endpoint and reject reason: how many requests, and one example.

    The example is the rejected request with the smallest id, with its status,
    error and whole body, so a new kind of dirt can be inspected without
    scanning the landing table.
    """
    landed = _responses(spark, root)
    groups = rs.reject_responses(landed).groupBy(F.to_date("fetched_at").alias("date"), "endpoint", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("request_id").alias("example_request_id")
    )
    # The few chosen ids are written first, so the planner knows their size and leaves the bodies in place.
    out = new_run_dir(spark, "rejects") + "/examples.parquet"
    groups.write.parquet(out)
    chosen = spark.read.schema(groups.schema).parquet(out)
    bodies = landed.select(
        F.col("request_id").alias("example_request_id"),
        F.col("status").alias("example_status"),
        F.col("error").alias("example_error"),
        F.col("body").alias("example_body"),
    )
    examples = bodies.join(chosen.select("example_request_id"), "example_request_id", "left_semi")
    return chosen.join(examples.dropDuplicates(["example_request_id"]), "example_request_id", "left").select(
        "date", "endpoint", "reason", "rejected", "example_request_id", "example_status", "example_error", "example_body"
    )
