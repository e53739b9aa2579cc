"""Station versions and the polls' details against a plain reading of the rules."""

from __future__ import annotations

import datetime as dt
import random

from brisa.operators.readings import accepted_readings
from brisa.plans.history import DETAILS, build_station_history, station_versions, with_valid_details
from brisa.sinks.warehouse import STATION_VERSIONS_TABLE, Warehouse
from brisa.sources.tables import read_table

START = dt.datetime(2024, 3, 1)
SNAPSHOTS = "location_id long, fetched_at timestamp_ntz, name string, country string, city string, sensor_type string, longitude double, latitude double"


def test_polls_meet_the_details_of_their_time(spark):
    """Snapshots made up for the test: details flap within an hour, return to earlier states and hold nulls."""
    rng = random.Random(5)
    snapshots, polls = [], []
    for station in (1, 2, 3):
        minutes = sorted(rng.sample(range(600), 60))
        for minute in minutes:
            details = (rng.choice(["A", "A", "a", None]), "AR", None, "x", rng.choice([1.0, 1.0, None]), 2.0)
            snapshots.append((station, START + dt.timedelta(minutes=minute), *details))
        for number in range(150):
            polls.append((1000 * station + number, station, START + dt.timedelta(minutes=rng.randrange(-30, 700)), 1.5))
    polls.append((9, 4, START, None))  # a station without any snapshot

    versions = {}
    for station, at, *details in snapshots:
        known = versions.setdefault(station, [])
        if not known or known[-1][1] != details:
            known.append((at, details))
    expected = {}
    for request, station, at, _ in polls:
        known = versions.get(station, [])
        held = [k for k, (since, _) in enumerate(known) if since <= at]
        if held:
            since, details = known[held[-1]]
            until = known[held[-1] + 1][0] if held[-1] + 1 < len(known) else None
            expected[request] = (*details, since, until)
        else:
            expected[request] = (None,) * 8

    rng.shuffle(snapshots)
    found = station_versions(spark.createDataFrame(snapshots, SNAPSHOTS))
    assert found.count() == sum(map(len, versions.values()))
    asked = spark.createDataFrame(polls, "request_id long, location_id long, fetched_at timestamp_ntz, pm25 double")
    rows = with_valid_details(asked, found).select("request_id", *DETAILS, "valid_from", "valid_to").collect()
    assert len(rows) == len(polls) and {r[0]: tuple(r[1:]) for r in rows} == expected


def test_history_of_a_landing(spark, odd, tmp_path):
    """Every accepted poll stays once, the versions are stored without gaps, and the rest is quarantined."""
    responses = read_table(spark, odd, "responses")
    wh = Warehouse(spark, str(tmp_path))
    found = {r.request_id: r for r in build_station_history(wh, responses).collect()}
    polls = {r.request_id: r for r in accepted_readings(responses).collect()}
    assert found.keys() == polls.keys()
    assert all(found[k].pm25 == polls[k].pm25 and found[k].location_id == polls[k].location_id for k in polls)
    by_station = {}
    for r in wh.read(STATION_VERSIONS_TABLE).orderBy("location_id", "valid_from").collect():
        by_station.setdefault(r.location_id, []).append(r)
    for known in by_station.values():
        assert [r.valid_to for r in known] == [*[r.valid_from for r in known[1:]], None]
    assert wh.rejected().count() > 0
    assert all(r.valid_from is None or r.valid_from <= r.fetched_at for r in found.values())
