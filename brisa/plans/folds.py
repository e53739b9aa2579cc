"""Folding newly landed responses into stored tables, in whatever order they land.

A batch is decoded once and reduced to the rejects plus, per key, the poll with
the latest ``fetched_at`` (ties to the greater body). That candidate is compared
with the key's current winner in a side table (``<table>_polls``), and only a
candidate at least as new is upserted. Picking the greatest (fetched_at, body) is
commutative, so the tables equal one load of everything landed, however the
responses fall into batches. A late landing never overwrites a newer poll,
re-landed copies change nothing, and repeating a batch applies the same rows.

Scheduled runs and streams share these side tables, so they can take turns on one
warehouse. The tables are partitioned alike, so a batch reads and rewrites only the
days and station buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.operators.responses import reject_responses
from brisa.plans.loads import readings_batch, reduced_landing, reduced_readings, reduced_stations, rejects_of, stations_batch
from brisa.schemas import LOCATIONS, MEASURES
from brisa.sinks.warehouse import (
    LOCATION_POLLS_TABLE,
    LOCATIONS_REJECTS_TABLE,
    LOCATIONS_TABLE,
    MEASUREMENT_POLLS_TABLE,
    MEASUREMENTS_TABLE,
    READINGS_REJECTS_TABLE,
    Warehouse,
)

POLL = ("fetched_at", "body")


def _newer_than_current(wh: Warehouse, candidates: DataFrame, polls: str, key: list[str]) -> DataFrame:
    """Candidates at least as new as the key's current winner (or for keys without one).

    The winners carry their bodies, so they are joined by shuffle and never pass through the driver.
    """
    if not wh.exists(polls):
        return candidates
    current = wh.read(polls, wh.touched(candidates, polls)).select(*key, F.struct(*POLL).alias("_current"))
    joined = candidates.join(current.hint("merge"), key, "left")
    keep = F.col("_current").isNull() | (F.struct(*POLL) >= F.col("_current"))
    return joined.filter(keep).drop("_current")


def _fold_winners(wh: Warehouse, candidates: DataFrame, polls: str, table: str) -> None:
    """Upsert the candidates at least as new as the current winners, the table first.

    If the job stops between the two, repeating the batch finds the same winners. They
    are compared with the snapshot of the polls from before, which publishing leaves alone.
    """
    winners = _newer_than_current(wh, candidates, polls, list(wh.spec(polls).key))
    wh.upsert(winners.drop(*POLL), table, staged=True)
    wh.upsert(winners, polls, staged=True)


def fold_readings(wh: Warehouse, batch: DataFrame) -> None:
    """Fold landed responses into the readings table at the warehouse's grain."""
    reduced = wh.scratch(reduced_readings(batch, wh.grain, "upsert", keep_poll=True), "folded_readings")
    wh.quarantine(rejects_of(reduced), staged=True, table=READINGS_REJECTS_TABLE)
    candidates = reduced.filter(F.col("_accepted")).select(
        F.col("requested_id").alias("location_id"), "date", *MEASURES, *POLL
    )
    _fold_winners(wh, candidates, MEASUREMENT_POLLS_TABLE, MEASUREMENTS_TABLE)
    wh.tidy()


def fold_locations(wh: Warehouse, batch: DataFrame) -> None:
    """Fold landed station details into the locations dimension."""
    reduced = wh.scratch(reduced_stations(batch, "upsert", keep_poll=True), "folded_locations")
    wh.quarantine(rejects_of(reduced), staged=True, table=LOCATIONS_REJECTS_TABLE)
    candidates = reduced.filter(F.col("_accepted")).select(*LOCATIONS.fieldNames(), *POLL)
    _fold_winners(wh, candidates, LOCATION_POLLS_TABLE, LOCATIONS_TABLE)
    wh.tidy()


def fold_all(wh: Warehouse, batch: DataFrame) -> None:
    """Fold landed responses into both tables, decoding each body once."""
    reduced = wh.scratch(reduced_landing(batch, wh.grain, "upsert", keep_poll=True), "folded_landing")
    wh.quarantine(rejects_of(reduced), staged=True)
    _fold_winners(wh, stations_batch(reduced, POLL), LOCATION_POLLS_TABLE, LOCATIONS_TABLE)
    _fold_winners(wh, readings_batch(reduced, POLL), MEASUREMENT_POLLS_TABLE, MEASUREMENTS_TABLE)
    wh.tidy()


def fold_rejects(wh: Warehouse, batch: DataFrame) -> None:
    """Append the batch's rejected requests that the rejects table does not hold yet."""
    wh.quarantine(reject_responses(batch))
