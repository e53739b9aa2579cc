"""History of the stations' details: every version with its period of validity.

Versions come from ordered scans over the landed snapshots, and polls find theirs in
one more scan over versions and polls together. All of them are cut into hours, so
neither a busy station nor one whose details keep changing lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.timefmt import epoch_micros, stamp
from brisa.operators.scan import max_before
from brisa.plans.loads import decoded_stations, reduce_decoded, reduced_readings, rejects_of
from brisa.schemas import LOCATIONS, STATION_VERSIONS
from brisa.session import new_run_dir
from brisa.sinks.warehouse import STATION_VERSIONS_TABLE, Warehouse
from brisa.sources.tables import read_table

DETAILS = ("name", "country", "city", "sensor_type", "longitude", "latitude")
REPORTED = ("humidity", "pm10", "pm25", "pm1")
MICROS_PER_HOUR = 3_600_000_000


def station_versions(snapshots: DataFrame) -> DataFrame:
    """Runs of successive snapshots with equal details: ``location_id``, the details, ``valid_from`` and ``valid_to``.

    ``snapshots`` has at most one row per ``location_id`` and ``fetched_at``. Details
    that return to an earlier state start a new version.
    """
    hour = stamp(F.col("fetched_at"), "hour")
    scanned = max_before(snapshots, ["location_id"], "fetched_at", F.struct("fetched_at", *DETAILS), hour, "_last")
    changed = F.col("_last").isNull()
    for name in DETAILS:
        changed = changed | ~F.col(name).eqNullSafe(F.col("_last")[name])
    started = scanned.filter(changed).select("location_id", *DETAILS, F.col("fetched_at").alias("valid_from"))

    # Backwards in time, the next version is the latest one passed.
    back = started.withColumn("_back", -epoch_micros(F.col("valid_from")))
    next_start = F.struct("_back", "valid_from")
    ended = max_before(back, ["location_id"], "_back", next_start, F.floor(F.col("_back") / MICROS_PER_HOUR), "_next")
    return ended.withColumn("valid_to", F.col("_next.valid_from")).select(*STATION_VERSIONS.fieldNames())


def with_valid_details(polls: DataFrame, versions: DataFrame) -> DataFrame:
    """Each poll with the version of its station that holds at its ``fetched_at``, nulls without one.

    ``polls`` has a unique ``request_id`` beside ``location_id`` and ``fetched_at``.
    """
    valid = [f for f in STATION_VERSIONS.fieldNames() if f != "location_id"]
    version = F.struct("valid_from", *[c for c in valid if c != "valid_from"])
    starts = versions.select("location_id", F.col("valid_from").alias("fetched_at"), version.alias("_version"))
    line = polls.withColumn("_poll", F.lit(1)).unionByName(starts.withColumn("_poll", F.lit(0)), allowMissingColumns=True)
    # A version that starts when a poll is fetched holds for that poll already.
    line = line.withColumn("_at", F.struct("fetched_at", "_poll", "request_id"))
    hour = stamp(F.col("fetched_at"), "hour")
    placed = max_before(line, ["location_id"], "_at", F.col("_version"), hour, "_valid").filter("_poll = 1")
    return placed.select(*polls.columns, *[F.col("_valid")[c].alias(c) for c in valid])


def build_station_history(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Write the station versions of everything landed, and show each accepted poll with its version.

    Responses that cannot be loaded are quarantined. Returns one row per accepted poll.
    """
    stations = reduce_decoded(decoded_stations(responses), ["location_id", "fetched_at"], LOCATIONS.fieldNames())
    stations = wh.scratch(stations, "snapshots")
    polls = wh.scratch(reduced_readings(responses, wh.grain, "append"), "polls")
    wh.quarantine(rejects_of(stations).unionByName(rejects_of(polls)), staged=True)

    accepted = F.col("_accepted")
    wh.write(station_versions(stations.filter(accepted).select("location_id", "fetched_at", *DETAILS)), STATION_VERSIONS_TABLE)
    polls = polls.filter(accepted).select("request_id", F.col("requested_id").alias("location_id"), "fetched_at", *REPORTED)
    shown = with_valid_details(polls, wh.read(STATION_VERSIONS_TABLE))
    return shown.select("request_id", "location_id", "fetched_at", *DETAILS, "valid_from", "valid_to", *REPORTED)


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted poll with the station details that held at its time."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return build_station_history(wh, read_table(spark, root, "responses"))
