"""Station payloads: flatten the first result into the dimension's typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.payload import json_double, json_integer, keep_rows
from brisa.functions.timefmt import parse_utc
from brisa.operators.responses import parse_locations


def flat_columns(first_col: str = "first") -> list:
    """The dimension's eight columns read from the decoded first result ``first_col``."""
    first = F.col(first_col)
    return [
        json_integer(first["id"]).alias("location_id"),
        first["name"].alias("name"),
        first["country"].alias("country"),
        first["city"].alias("city"),
        first["sensorType"].alias("sensor_type"),
        json_double(first["coordinates"]["longitude"]).alias("longitude"),
        json_double(first["coordinates"]["latitude"]).alias("latitude"),
        parse_utc(first["lastUpdated"]).alias("last_updated"),
    ]


def station_snapshots(responses: DataFrame, require_id: bool = False, check_width: bool = False) -> DataFrame:
    """Every accepted station-detail response flattened, copies of a request included.

    Columns: ``request_id``, ``requested_id`` (the id asked for), ``fetched_at``,
    ``body`` and the dimension's columns, whose ``location_id`` is the payload's
    own id. ``require_id`` and ``check_width`` apply the load checks.
    """
    parsed = parse_locations(responses.filter(F.col("status") == 200), require_id, check_width)
    return keep_rows(parsed, F.col("reason").isNull()).select(
        "request_id",
        F.col("location_id").alias("requested_id"),
        "fetched_at",
        "body",
        *flat_columns(),
    )


def flatten_locations(responses: DataFrame) -> DataFrame:
    """One typed row per accepted station-detail request: a history of station snapshots."""
    return station_snapshots(responses).drop("body").dropDuplicates(["request_id"])
