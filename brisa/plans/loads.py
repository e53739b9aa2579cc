"""Load jobs: landed responses into the station dimension and the readings table.

Every load decodes the landed bodies once and reduces them in one aggregation
to the rejected requests plus one row per load key; that compact result is
written to a work table that both the quarantine and the batch read. The load
then stages the batch and publishes the table. Three load
modes exist: ``upsert`` (the intended whole-row replacement by key),
``append`` (what a loader that skips the key comparison does) and ``replace``
(full refresh).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.timefmt import stamp
from brisa.operators.readings import measure_columns, normalized_readings
from brisa.functions.payload import LATEST_ELEMENT, LOCATIONS_ELEMENT, with_first_result
from brisa.operators.responses import (
    LATEST,
    LOCATIONS as LOCATIONS_ENDPOINT,
    REJECT_COLUMNS,
    dedupe_responses,
    latest_reason,
    locations_reason,
    parse_latest,
    parse_locations,
)
from brisa.operators.stations import flat_columns
from brisa.schemas import LOCATIONS, MEASURES
from brisa.session import new_run_dir
from brisa.sinks.warehouse import LOCATIONS_TABLE, MEASUREMENTS_TABLE, Warehouse
from brisa.sources.tables import read_table


# -- decoded batches -----------------------------------------------------------
def decoded_readings(responses: DataFrame) -> DataFrame:
    """``latest`` responses decoded once: reject columns, ``requested_id``, ``body``
    and the 13 measures. Measures and body are filled for accepted rows only."""
    parsed = parse_latest(responses)
    accepted = F.col("reason").isNull()
    normalized = parsed.select(
        *REJECT_COLUMNS,
        F.col("location_id").alias("requested_id"),
        F.when(accepted, F.col("body")).alias("body"),
        F.when(accepted, normalized_readings(F.col("first.measurements"))).alias("_r"),
    )
    return normalized.select(*REJECT_COLUMNS, "requested_id", "body", *measure_columns(F.col("_r")))


def decoded_stations(responses: DataFrame, require_id: bool = True, check_width: bool = True) -> DataFrame:
    """``locations`` responses decoded once: reject columns (the asked-for id as
    ``requested_id``), ``body`` and the dimension's columns (payload id as ``location_id``)."""
    parsed = parse_locations(responses, require_id, check_width)
    return parsed.select(
        "request_id",
        "endpoint",
        F.col("location_id").alias("requested_id"),
        "fetched_at",
        "reason",
        F.when(F.col("reason").isNull(), F.col("body")).alias("body"),
        *flat_columns(),
    )


DECISION = ("request_id", "endpoint", "requested_id", "fetched_at", "reason")


def reduce_decoded(decoded: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per rejected request and one per load key of the accepted rows.

    Rejected rows group by request (re-landed copies are identical); accepted
    rows group by ``keys`` and keep the row with the latest ``fetched_at``, a
    tie going to the greater body. It is a single aggregation with map-side
    partial aggregation, so the quarantine and the batch come from one decode
    and one shuffle, and a busy key never gathers its polls in one task.
    Output: ``_accepted``, the decision columns and ``values``.
    """
    ok = F.col("reason").isNull()
    group = [ok.alias("_accepted"), F.when(~ok, F.col("request_id")).alias("_request")]
    group += [F.when(ok, F.col(k)).alias(f"_key_{i}") for i, k in enumerate(keys)]
    rank = F.struct(F.col("fetched_at"), F.coalesce(F.col("body"), F.lit("")))
    best = F.max_by(F.struct(*DECISION, *values), rank).alias("_best")
    return decoded.groupBy(*group).agg(best).select("_accepted", "_best.*")


def rejects_of(reduced: DataFrame) -> DataFrame:
    """The quarantine rows of a reduced batch."""
    return reduced.filter(~F.col("_accepted")).select(
        "request_id", "endpoint", F.col("requested_id").alias("location_id"), "fetched_at", "reason"
    )


# -- loads into a warehouse ----------------------------------------------------
def reduced_readings(responses: DataFrame, grain: str, mode: str = "upsert", keep_poll: bool = False) -> DataFrame:
    """Decoded and reduced ``latest`` responses: rejects plus one row per load key.

    The key is the station and the grain of ``fetched_at``, or the request for
    ``append``. ``keep_poll`` keeps the winner's ``fetched_at`` and ``body``.
    """
    decoded = decoded_readings(responses).withColumn("date", stamp(F.col("fetched_at"), grain))
    keys = ["request_id"] if mode == "append" else ["requested_id", "date"]
    values = ["date", *MEASURES, *(["body"] if keep_poll else [])]
    return reduce_decoded(decoded, keys, values)


def ingest_measurements(wh: Warehouse, responses: DataFrame, mode: str = "upsert") -> DataFrame:
    """Load accepted ``latest`` responses into ``aq_measurements`` at the warehouse's grain.

    ``upsert`` and ``replace`` keep, per station and grain of ``fetched_at``, the
    latest poll (ties to the greater body); ``append`` adds one row per accepted
    request. The reduced batch is written once to a work table, then both the
    quarantine and the load read it. Returns the published table.
    """
    reduced = wh.scratch(reduced_readings(responses, wh.grain, mode), "aq_measurements_decoded")
    wh.quarantine(rejects_of(reduced), staged=True)
    batch = reduced.filter(F.col("_accepted")).select(F.col("requested_id").alias("location_id"), "date", *MEASURES)
    loaded = wh.load(batch, MEASUREMENTS_TABLE, mode)
    wh.tidy()
    return loaded


def reduced_stations(responses: DataFrame, mode: str = "upsert", keep_poll: bool = False) -> DataFrame:
    """Decoded and reduced station details: rejects plus one row per payload id
    (per request for ``append``, which does not require a payload id)."""
    decoded = decoded_stations(responses, require_id=(mode != "append"))
    keys = ["request_id"] if mode == "append" else ["location_id"]
    values = [*LOCATIONS.fieldNames(), *(["body"] if keep_poll else [])]
    return reduce_decoded(decoded, keys, values)


def ingest_locations(wh: Warehouse, responses: DataFrame, mode: str = "upsert") -> DataFrame:
    """Load accepted station-detail responses into ``locations``.

    ``upsert`` and ``replace`` keep, per payload id, the latest snapshot (ties to
    the greater body); ``append`` adds one row per accepted request and does not
    require a payload id. Returns the published table.
    """
    reduced = wh.scratch(reduced_stations(responses, mode), "locations_decoded")
    wh.quarantine(rejects_of(reduced), staged=True)
    batch = reduced.filter(F.col("_accepted")).select(*LOCATIONS.fieldNames())
    loaded = wh.load(batch, LOCATIONS_TABLE, mode)
    wh.tidy()
    return loaded


def reduced_landing(responses: DataFrame, grain: str, mode: str = "upsert", keep_poll: bool = False) -> DataFrame:
    """Both endpoints decoded and reduced in one pass over the landing table.

    Each body is parsed with its endpoint's schema (the other parse sees a
    null). One aggregation leaves the rejected requests, one row per station
    and grain for the readings, and one row per payload id for the station
    details (per request for ``append``). The landing, whose bodies dominate
    its size, is read once for both loads.
    """
    ok = F.col("status") == 200
    is_latest = F.col("endpoint") == LATEST
    is_station = F.col("endpoint") == LOCATIONS_ENDPOINT
    both = responses.withColumn("_lb", F.when(ok & is_latest, F.col("body"))).withColumn(
        "_sb", F.when(ok & is_station, F.col("body"))
    )
    both = with_first_result(both, LATEST_ELEMENT, "_lb", prefix="l_")
    both = with_first_result(both, LOCATIONS_ELEMENT, "_sb", prefix="s_")
    reason = F.when(is_latest, latest_reason("l_")).when(is_station, locations_reason("s_", mode != "append"))
    accepted = reason.isNull()
    stations = [c.alias("st_" + name) for c, name in zip(flat_columns("s_first"), LOCATIONS.fieldNames())]
    decoded = both.select(
        *REJECT_COLUMNS[:-1],
        reason.alias("reason"),
        F.col("location_id").alias("requested_id"),
        F.when(accepted, F.col("body")).alias("body"),
        stamp(F.col("fetched_at"), grain).alias("date"),
        F.when(accepted & is_latest, normalized_readings(F.col("l_first.measurements"))).alias("_r"),
        *stations,
    )
    decoded = decoded.select(
        *[c for c in decoded.columns if c != "_r"], *measure_columns(F.col("_r"))
    )
    if mode == "append":
        key1, key2 = F.col("request_id"), F.lit(None)
    else:
        key1 = F.when(F.col("endpoint") == LATEST, F.col("requested_id")).otherwise(F.col("st_location_id"))
        key2 = F.when(F.col("endpoint") == LATEST, F.col("date"))
    keyed = decoded.withColumn("_k1", key1).withColumn("_k2", key2)
    values = ["date", *MEASURES, *["st_" + n for n in LOCATIONS.fieldNames()], *(["body"] if keep_poll else [])]
    # Group by endpoint too, so a station's readings and details never share a key.
    return reduce_decoded(keyed.withColumn("_ep", F.col("endpoint")), ["_ep", "_k1", "_k2"], values)


def readings_batch(reduced: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The readings rows of a reduced landing (plus ``extra`` columns such as the poll)."""
    return reduced.filter(F.col("_accepted") & (F.col("endpoint") == LATEST)).select(
        F.col("requested_id").alias("location_id"), "date", *MEASURES, *extra
    )


def stations_batch(reduced: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The station rows of a reduced landing (plus ``extra`` columns such as the poll)."""
    return reduced.filter(F.col("_accepted") & (F.col("endpoint") == LOCATIONS_ENDPOINT)).select(
        *[F.col("st_" + n).alias(n) for n in LOCATIONS.fieldNames()], *extra
    )


# -- jobs over a root folder of landed and stored tables -------------------------
def seeded_warehouse(spark: SparkSession, root: str, grain: str = "day",
                     tables: tuple[str, ...] = (LOCATIONS_TABLE, MEASUREMENTS_TABLE)) -> Warehouse:
    """A fresh warehouse in the shared folder holding the stored tables found under ``root``."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), grain)
    for name in tables:
        wh.adopt(name, read_table(spark, root, name))
    return wh


def load_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the landed readings into the stored fact table; returns the published table."""
    wh = seeded_warehouse(spark, root, tables=(MEASUREMENTS_TABLE,))
    return ingest_measurements(wh, read_table(spark, root, "responses"), "upsert")


def append_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Append every accepted poll to the stored fact table without comparing keys."""
    wh = seeded_warehouse(spark, root, tables=(MEASUREMENTS_TABLE,))
    return ingest_measurements(wh, read_table(spark, root, "responses"), "append")


def replace_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the fact table from all landed readings; stored rows are discarded."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return ingest_measurements(wh, read_table(spark, root, "responses"), "replace")


def load_measurements_hourly(spark: SparkSession, root: str) -> DataFrame:
    """A new hour-grain readings table from all landed readings, partitioned by day."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), grain="hour")
    return ingest_measurements(wh, read_table(spark, root, "responses"), "replace")


def load_locations(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the landed station details into the stored dimension; returns the published table."""
    wh = seeded_warehouse(spark, root, tables=(LOCATIONS_TABLE,))
    return ingest_locations(wh, read_table(spark, root, "responses"), "upsert")


def append_locations(spark: SparkSession, root: str) -> DataFrame:
    """Append one row per accepted station-detail response to the stored dimension."""
    wh = seeded_warehouse(spark, root, tables=(LOCATIONS_TABLE,))
    return ingest_locations(wh, read_table(spark, root, "responses"), "append")


def replace_locations(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the dimension: one row per payload id from all landed details."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return ingest_locations(wh, read_table(spark, root, "responses"), "replace")


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create missing targets and staging twins, keeping stored rows: ``table_name, row_count``."""
    return seeded_warehouse(spark, root).ensure_tables()


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Recreate both targets and staging twins empty: ``table_name, row_count``."""
    return seeded_warehouse(spark, root).reset_tables()


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the fact table partitioned by day, with separate station ranges in a day's files; returns it read back."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.write(read_table(spark, root, MEASUREMENTS_TABLE), MEASUREMENTS_TABLE, "overwrite", ranges=True)
    return wh.read(MEASUREMENTS_TABLE)


def dedupe_locations(spark: SparkSession, root: str) -> DataFrame:
    """Collapse the stored dimension to one current row per station and publish it."""
    from brisa.operators.dimension import current_locations

    wh = seeded_warehouse(spark, root, tables=(LOCATIONS_TABLE,))
    current = current_locations(wh.read(LOCATIONS_TABLE))
    return wh.rewrite(current, LOCATIONS_TABLE)


def dedupe_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Remove exact duplicate rows from the stored fact table and publish it."""
    wh = seeded_warehouse(spark, root, tables=(MEASUREMENTS_TABLE,))
    return wh.rewrite(wh.read(MEASUREMENTS_TABLE).distinct(), MEASUREMENTS_TABLE)


def dedupe_responses_table(spark: SparkSession, root: str) -> DataFrame:
    """Compact the landing table so every fetch appears once; returns the compacted table."""
    out = new_run_dir(spark, "landing") + "/responses.parquet"
    dedupe_responses(read_table(spark, root, "responses")).write.mode("overwrite").parquet(out)
    return spark.read.schema(read_table(spark, root, "responses").schema).parquet(out)
