"""Alarms for silent stations: any batches and a restart give the silences of the whole landing."""

from __future__ import annotations

import datetime as dt
import json
import random

from brisa.schemas import RESPONSES
from brisa.sinks.warehouse import SILENCES_TABLE, Warehouse
from brisa.streaming.silence import watch_batch, watch_stations

START = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(days=1)


def made_up_landing() -> tuple[list[tuple], dict]:
    """Responses in landing order, and the silences in them as (station, last heard): resumed."""
    rng = random.Random(8)
    rows, heard, silences = [], {}, {}
    at = START
    for number in range(400):
        at += dt.timedelta(minutes=rng.randrange(0, 120))
        station = rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 3, 4])
        kind = rng.choice(["fresh", "fresh", "untimed", "repeated", "failed", "details"])
        updated = {"fresh": at, "repeated": at - 2 * DAY}.get(kind)
        entry = {"parameter": "pm25", "value": 1.0, **({"lastUpdated": updated.isoformat() + "Z"} if updated else {})}
        body = json.dumps({"results": [{"measurements": [entry]}]})
        endpoint = "locations" if kind == "details" or station == 4 else "latest"
        rows.append((number, endpoint, station, at, 500 if kind == "failed" else 200, body, 1, None, at))
        if endpoint == "latest" and kind in ("fresh", "untimed"):
            if station in heard and at - heard[station] > DAY:
                silences[station, heard[station]] = at
            heard[station] = at
    silences |= {(station, last): None for station, last in heard.items() if at - last > DAY}
    return rows, silences


def stored(wh: Warehouse) -> dict:
    rows = wh.read(SILENCES_TABLE).collect()
    found = {(r.location_id, r.last_heard): r.resumed_at for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_stream_with_a_restart_finds_every_silence(spark, tmp_path):
    rows, silences = made_up_landing()
    assert None in silences.values() and len(silences) > 5
    landing, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh"))
    for part in (rows[:150], rows[150:290], rows[280:]):  # some rows land twice
        spark.createDataFrame(part, RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        watch_stations(spark, landing, wh, str(tmp_path / "checkpoint")).awaitTermination()
    assert stored(wh) == silences


def test_alarms_come_during_the_silence_and_only_once(spark, tmp_path):
    """The second batch holds nothing of the station, the third is repeated after its end."""

    def batch(*polls):
        body = '{"results": [{"measurements": [{"parameter": "pm25", "value": 1}]}]}'
        at = [START + dt.timedelta(hours=hour) for _, hour in polls]
        return spark.createDataFrame(
            [(hour, "latest", station, t, 200, body, 1, None, t) for (station, hour), t in zip(polls, at)], RESPONSES
        )

    wh = Warehouse(spark, str(tmp_path))
    watch_batch(wh, batch((1, 0), (2, 0)))
    assert stored(wh) == {}
    watch_batch(wh, batch((2, 20), (2, 25)))
    assert stored(wh) == {(1, START): None}
    for _ in range(2):
        watch_batch(wh, batch((1, 40), (2, 41)))
        assert stored(wh) == {(1, START): START + dt.timedelta(hours=40)}
