"""Forecasts of daily levels: who gets one, what they may know, and how good they are."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from brisa.plans.forecast import forecast_days

START = dt.date(2024, 3, 1)
FIRST, LAST = dt.date(2024, 3, 12), dt.date(2024, 3, 26)


def day(number: int) -> dt.date:
    return START + dt.timedelta(days=number)


def made_up_levels() -> list[tuple]:
    """Noise around a level of each station's own, with gaps; station 0 has too few days."""
    rng = random.Random(5)
    rows = [(0, day(k), 9.0) for k in range(6)]
    for station in range(1, 30):
        level = rng.uniform(5, 60)
        rows += [(station, day(k), max(0.0, rng.gauss(level, 5))) for k in range(25) if rng.random() < 0.85]
    return rows


def forecasts(spark, rows) -> dict:
    daily = spark.createDataFrame(rows, "location_id long, date date, daily_mean double")
    found = forecast_days(daily, FIRST, LAST).collect()
    shown = {(r.location_id, r.date): (r.forecast, r.actual) for r in found}
    assert len(shown) == len(found)
    return shown


def test_every_station_with_a_week_of_history_gets_each_date(spark):
    rows = made_up_levels()
    levels = {(s, d): v for s, d, v in rows}
    dates = [FIRST + dt.timedelta(days=k) for k in range((LAST - FIRST).days + 1)]
    expected = {(s, d) for s in range(30) for d in dates if sum(k[0] == s and k[1] < d for k in levels) >= 7}
    found = forecasts(spark, rows)
    assert found.keys() == expected
    assert all(value >= 0 and actual == levels.get(key) for key, (value, actual) in found.items())


def test_forecasts_beat_repeating_the_last_level(spark):
    rows = made_up_levels()
    ours, repeated = 0.0, 0.0
    for (station, date), (value, actual) in forecasts(spark, rows).items():
        if actual is not None:
            ours += abs(value - actual)
            repeated += abs(max((d, v) for s, d, v in rows if s == station and d < date)[1] - actual)
    assert ours < 0.85 * repeated


def test_later_days_change_no_forecast(spark):
    rows, cut = made_up_levels(), dt.date(2024, 3, 18)
    before = {key: value for key, (value, _) in forecasts(spark, rows).items() if key[1] <= cut}
    changed = [(s, d, v if d < cut else 1000.0 - v) for s, d, v in rows if d < cut or s % 2]
    after = {key: value for key, (value, _) in forecasts(spark, changed).items() if key[1] <= cut}
    assert before and after == pytest.approx(before)
