"""Analysis jobs against a plain Python reading of their rules, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, median, stdev

import pytest

from brisa.plans import analysis
from brisa.schemas import MEASURES

START = dt.datetime(2024, 2, 27)
READINGS = ", ".join(f"{m} double" for m in MEASURES)


def made_up_polls(seed: int, days: int = 25) -> list[tuple]:
    """Polls of three stations with missing days, no-data values, nulls and values on the guideline."""
    rng = random.Random(seed)
    values = [None, -999.0, -1.0, 0.0, 15.0, 15.0, 45.0, 20.0, 50.0, 61.7]
    rows = []
    for station in (1, 2, 3):
        for day in range(days):
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = START + dt.timedelta(days=day, seconds=rng.randrange(86_400))
                rows.append((station, at, *[rng.choice(values) for _ in MEASURES]))
    return rows


def means_by_day(polls: list[tuple], counts) -> dict:
    found = defaultdict(list)
    for station, at, *values in polls:
        for name, value in zip(MEASURES, values):
            if value is not None and counts(value):
                found[station, name, at.date()].append(value)
    return {key: mean(values) for key, values in found.items()}


def same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(found, expected: dict, keys: int) -> None:
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(expected)
    for row in rows:
        assert all(map(same, row[keys:], expected[row[:keys]])), (row, expected[row[:keys]])


def test_day_over_day_changes(spark):
    polls = made_up_polls(1)
    means = means_by_day(polls, lambda value: value != -999)
    expected, earlier = {}, defaultdict(list)
    for station, name, day in sorted(means):
        before = means.get((station, name, day - dt.timedelta(days=1)))
        if before is None:
            continue
        value, past = means[station, name, day], earlier[station, name]
        change = value - before if abs(value - before) >= 1e-9 else 0.0
        spread = stdev(past) if len(past) > 1 else 0.0
        z_score = (change - mean(past)) / spread if spread >= 1e-9 else None
        expected[station, name, day] = (value, change, len(past), z_score)
        past.append(change)
    frame = spark.createDataFrame(polls, f"location_id long, fetched_at timestamp_ntz, {READINGS}")
    assert_rows(analysis.day_over_day(frame), expected, 3)


def test_days_over_the_guideline(spark):
    polls = made_up_polls(2)
    means = means_by_day(polls, lambda value: value >= 0)
    expected = {}
    for station in (1, 2, 3):
        for name, limit in (("pm25", 15), ("pm10", 45)):
            days = {day: value for (s, n, day), value in means.items() if (s, n) == (station, name)}
            over = {day for day, value in days.items() if value > limit + 1e-6}
            longest = 0
            for day in over:
                length = 0
                while day + dt.timedelta(days=length) in over:
                    length += 1
                longest = max(longest, length)
            expected[station, name] = (len(days), len(over), longest, max(days.values()))
    frame = spark.createDataFrame(polls, f"location_id long, fetched_at timestamp_ntz, {READINGS}")
    assert_rows(analysis.days_over_guideline(frame), expected, 2)


def test_hours_are_filled_between_values_only(spark):
    rng = random.Random(3)
    hours = {1: sorted(rng.sample(range(60), 20)), 2: [5], 3: [0, 1, 40]}
    rows = {
        (station, START + dt.timedelta(hours=hour)): [rng.choice([None, None, -999.0, 0.0, 7.5, 12.1]) for _ in MEASURES]
        for station, polled in hours.items()
        for hour in polled
    }
    expected = {}
    for station, polled in hours.items():
        for hour in range(polled[0], polled[-1] + 1):
            at, filled = START + dt.timedelta(hours=hour), []
            for k in range(len(MEASURES)):
                known = {h: rows[station, START + dt.timedelta(hours=h)][k] for h in polled}
                known = {h: value for h, value in known.items() if value not in (None, -999.0)}
                before, after = [h for h in known if h < hour], [h for h in known if h > hour]
                if hour in known:
                    filled.append(known[hour])
                elif before and after:
                    a, b = max(before), min(after)
                    filled.append(known[a] + (known[b] - known[a]) * (hour - a) / (b - a))
                else:
                    filled.append(None)
            expected[station, at] = (hour in polled, *filled)
    frame = spark.createDataFrame([(*key, *values) for key, values in rows.items()], f"location_id long, date timestamp_ntz, {READINGS}")
    assert_rows(analysis.fill_hours(frame), expected, 2)


def kilometres(a: tuple, b: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in point] for point in (a, b))
    half = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("centre", [(-58.4, -34.6), (180.0, 10.0), (0.0, 89.9), (0.0, 0.0)])
def test_neighbours_across_cells_poles_and_date_line(spark, centre):
    rng = random.Random(4)
    places = {}
    for station in range(40):
        lon = (centre[0] + rng.uniform(-0.9, 0.9) + 180) % 360 - 180
        places[station] = (lon, min(90.0, centre[1] + rng.uniform(-0.9, 0.9)))
    day = dt.date(2024, 3, 1)
    values = {station: rng.choice([None, -1.0, float("nan"), 3.0, 4.5, 8.0]) for station in places}
    usable = {station: value for station, value in values.items() if value is not None and value >= 0}
    expected = {}
    for station, value in usable.items():
        near = [usable[other] for other in usable if other != station and kilometres(places[station], places[other]) <= 50]
        if near:
            expected[station, day] = (value, len(near), median(near))
    assert expected
    measured = [(station, day, value) for station, value in values.items()] * 2  # exact copies count once
    placed = [(station, *place) for station, place in places.items()] + [(98, None, 1.0), (99, 181.0, 10.0)]
    found = analysis.compare_neighbours(
        spark.createDataFrame(measured, "location_id long, date date, pm25 double"),
        spark.createDataFrame(placed, "location_id long, longitude double, latitude double"),
    )
    assert_rows(found, expected, 2)
