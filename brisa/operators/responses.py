"""Landed responses: deduplication and the accept / reject decision.

A landed response is loaded only if it passes every check of its endpoint. The
first failing check names the reason it is quarantined, so accepted plus
rejected always covers every request exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.functions.payload import (
    LATEST_ELEMENT,
    LOCATIONS_ELEMENT,
    is_bad_value,
    json_integer,
    keep_rows,
    with_first_result,
)
from brisa.schemas import LOCATION_TEXT_COLUMNS, MAX_TEXT_BYTES

LATEST = "latest"
LOCATIONS = "locations"

# Reject reasons, in the order the checks run.
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_RESULTS = "no_results"
NO_MEASUREMENTS = "no_measurements"
BAD_READING = "bad_reading"
NO_ID = "no_id"
TOO_LONG = "too_long"


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per ``request_id``; re-landed copies are identical, so any copy is kept."""
    return responses.dropDuplicates(["request_id"])


def ok_responses(responses: DataFrame) -> DataFrame:
    """Fetches that returned HTTP 200; the rest are quarantined as ``http_error``."""
    return responses.filter(F.col("status") == 200)


def first_result(responses: DataFrame, element_ddl: str = LATEST_ELEMENT) -> DataFrame:
    """Decodable bodies whose ``results`` list has a first element, decoded as ``first``.

    Bodies that are missing, not JSON, or have a missing, null, non-list or
    empty ``results`` drop out; only element 0 is kept.
    """
    decoded = with_first_result(responses, element_ddl)
    return keep_rows(decoded, F.col("json_ok") & (F.col("n_results") > 0))


def with_measurements(decoded: DataFrame) -> DataFrame:
    """Rows of ``first_result`` whose first element has a non-empty ``measurements`` list."""
    readings = F.col("first.measurements")
    return keep_rows(decoded, readings.isNotNull() & (F.size(readings) > 0))


def _ok_body(responses: DataFrame) -> DataFrame:
    # Only bodies of successful fetches are decoded; error pages never are.
    return responses.withColumn("_body", F.when(F.col("status") == 200, F.col("body")))


def _http_failed() -> Column:
    return F.col("status").isNull() | (F.col("status") != 200)


def latest_reason(prefix: str = "") -> Column:
    """Why a decoded ``latest`` response cannot be loaded; null when it is accepted."""
    readings = F.col(prefix + "first.measurements")
    return (
        F.when(_http_failed(), F.lit(HTTP_ERROR))
        .when(~F.col(prefix + "json_ok"), F.lit(BAD_JSON))
        .when(F.col(prefix + "n_results") == 0, F.lit(NO_RESULTS))
        .when(readings.isNull() | (F.size(readings) == 0), F.lit(NO_MEASUREMENTS))
        .when(
            ~F.forall(readings, lambda x: x["parameter"].isNotNull() & ~is_bad_value(x["value"])),
            F.lit(BAD_READING),
        )
    )


def locations_reason(prefix: str = "", require_id: bool = True, check_width: bool = True) -> Column:
    """Why a decoded ``locations`` response cannot be loaded; null when it is accepted."""
    reason = (
        F.when(_http_failed(), F.lit(HTTP_ERROR))
        .when(~F.col(prefix + "json_ok"), F.lit(BAD_JSON))
        .when(F.col(prefix + "n_results") == 0, F.lit(NO_RESULTS))
    )
    if require_id:
        reason = reason.when(json_integer(F.col(prefix + "first.id")).isNull(), F.lit(NO_ID))
    if check_width:
        reason = reason.when(too_long(F.col(prefix + "first")), F.lit(TOO_LONG))
    return reason


def parse_latest(responses: DataFrame) -> DataFrame:
    """Decode ``latest`` responses; adds ``first`` (the first result) and ``reason``.

    ``reason`` is null for an accepted response: status 200, a JSON body whose
    ``results`` has a first element with a non-empty ``measurements`` list, where
    every entry names a parameter and every present value is a number.
    """
    parsed = with_first_result(
        _ok_body(responses.filter(F.col("endpoint") == LATEST)), LATEST_ELEMENT, "_body"
    )
    return parsed.withColumn("reason", latest_reason()).drop("_body")


def too_long(first: Column) -> Column:
    """True when a station text field exceeds the declared width in UTF-8 bytes."""
    fields = {"name": "name", "country": "country", "city": "city", "sensor_type": "sensorType"}
    checks = [F.coalesce(F.octet_length(first[fields[c]]) > MAX_TEXT_BYTES, F.lit(False)) for c in LOCATION_TEXT_COLUMNS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def parse_locations(responses: DataFrame, require_id: bool = True, check_width: bool = True) -> DataFrame:
    """Decode ``locations`` responses; adds ``first`` and ``reason``.

    Accepted means status 200 and a JSON body whose ``results`` has a first
    element. ``require_id`` rejects a payload without an integer id (``no_id``);
    ``check_width`` rejects text wider than the declared columns (``too_long``).
    """
    parsed = with_first_result(
        _ok_body(responses.filter(F.col("endpoint") == LOCATIONS)), LOCATIONS_ELEMENT, "_body"
    )
    return parsed.withColumn("reason", locations_reason("", require_id, check_width)).drop("_body")


REJECT_COLUMNS = ("request_id", "endpoint", "location_id", "fetched_at", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows of a parsed batch, one per request, with the reason."""
    return dedupe_responses(keep_rows(parsed.select(*REJECT_COLUMNS), F.col("reason").isNotNull()))


def reject_responses(responses: DataFrame) -> DataFrame:
    """Every landed response that cannot be loaded, once per request, with its reason.

    Both endpoints are decoded in one pass over the landing table: each body is
    parsed with its endpoint's schema, the other parse sees a null.
    """
    ok = F.col("status") == 200
    both = responses.withColumn("_lb", F.when(ok & (F.col("endpoint") == LATEST), F.col("body"))).withColumn(
        "_sb", F.when(ok & (F.col("endpoint") == LOCATIONS), F.col("body"))
    )
    both = with_first_result(both, LATEST_ELEMENT, "_lb", prefix="l_")
    both = with_first_result(both, LOCATIONS_ELEMENT, "_sb", prefix="s_")
    reason = F.when(F.col("endpoint") == LATEST, latest_reason("l_")).when(
        F.col("endpoint") == LOCATIONS, locations_reason("s_")
    )
    decided = both.select(*REJECT_COLUMNS[:-1], reason.alias("reason"))
    return dedupe_responses(keep_rows(decided, F.col("reason").isNotNull()))
