"""Decoding compared with the brute-force rules on many generated payloads.

The payloads are made up for the test from a fixed seed: random parameter
names (case, padding, unknown names, nulls, missing keys), values (numbers,
numeric text, junk text, booleans, nulls, missing keys) and broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from brisa.operators import readings as rd
from brisa.operators.responses import parse_latest
from brisa.schemas import RESPONSES

import brute

NAMES = ["pm25", "PM25", " pm10 ", "humidity", "Temperature", "um003", "o3", "no2", "", None]
VALUES = [1, 0, -999, 12.5, 1e-05, 123456789.0, "12.5", " 7 ", "1e3", "-2.5E-1", "x", "", "n/a", "--", True, None]


def random_body(rng: random.Random) -> str | None:
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return rng.choice(["", "{}", '{"results": null}', '{"results": []}', "[1, 2]", "null"])
    entries = []
    for _ in range(rng.randint(0, 6)):
        entry = {}
        if rng.random() > 0.05:
            entry["parameter"] = rng.choice(NAMES[:-1]) if rng.random() > 0.03 else None
        if rng.random() > 0.05:
            entry["value"] = rng.choice(VALUES)
        entries.append(entry)
    first = {"measurements": entries} if rng.random() > 0.05 else {"location": "x"}
    results = [first] + ([{"measurements": []}] if rng.random() < 0.1 else [])
    text = json.dumps({"meta": {"found": len(results)}, "results": results})
    if rng.random() < 0.05:
        text = text[: rng.randint(1, len(text) - 1)]
    return text


@pytest.fixture(scope="module")
def generated(spark):
    rng = random.Random(20240315)
    t0 = dt.datetime(2024, 3, 15, 12)
    rows = []
    for i in range(600):
        status = 200 if rng.random() > 0.05 else rng.choice([500, None])
        rows.append((i, "latest", 7, t0 + dt.timedelta(minutes=i), status, random_body(rng), 1, None, t0))
    return rows, spark.createDataFrame(rows, RESPONSES)


def test_reject_reasons_agree(generated):
    rows, df = generated
    got = {r.request_id: r.reason for r in parse_latest(df).select("request_id", "reason").collect()}
    want = {r[0]: brute.latest_reason(r[4], r[5]) for r in rows}
    assert got == want


def test_pivot_agrees(generated):
    rows, df = generated
    got = {r.request_id: r.asDict() for r in rd.pivot_readings(df).collect()}
    accepted = [r for r in rows if brute.latest_reason(r[4], r[5]) is None]
    assert set(got) == {r[0] for r in accepted}
    for r in accepted:
        want = brute.pivot(r[5])
        assert {m: got[r[0]][m] for m in brute.MEASURES} == want, r[5]


def test_iso_timestamps_agree(spark):
    from pyspark.sql import functions as F

    from brisa.functions.timefmt import parse_utc

    # Made-up update times: ISO-8601 with and without offsets, and other text.
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        base = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 600_000), microseconds=rng.choice([0, 500_000]))
        stamp = base.strftime("%Y-%m-%dT%H:%M:%S") + (".5" if base.microsecond else "")
        zone = rng.choice(["", "Z", "+00:00", "-03:00", "+05:30", "-0500", "+14:00"])
        texts.append(rng.choice([stamp + zone, stamp.replace("T", " ") + zone, base.strftime("%d/%m/%Y %H:%M"),
                                 "unknown", stamp[:16] + zone, "2024-02-30T10:00:00Z"]))
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc(F.col("t")).alias("u"))
    got = {r.t: r.u for r in df.collect()}
    assert got == {t: brute.parse_utc(t) for t in texts}
