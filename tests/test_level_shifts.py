"""Lasting shifts against every possible split of small series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from brisa.operators.segments import level_shifts
from brisa.plans.analysis import lasting_shifts
from brisa.schemas import MEASURES


def cost(values, starts) -> float:
    price = 2 * np.var(values, ddof=1) * np.log(len(values))
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((part - part.mean()) ** 2).sum() + price for part in parts)


def least_cost(values, shortest: int) -> float:
    """Cost of the best split, trying every start of every segment."""
    price = 2 * np.var(values, ddof=1) * np.log(len(values))
    best = [0.0] + [np.inf] * len(values)
    for end in range(shortest, len(values) + 1):
        for start in range(end - shortest + 1):
            part = values[start:end]
            best[end] = min(best[end], best[start] + ((part - part.mean()) ** 2).sum() + price)
    return best[-1]


@pytest.mark.parametrize("noise", [0.0, 0.3, 1.0, 3.0])
def test_splits_are_the_cheapest(noise):
    rng = np.random.default_rng(round(noise * 10))
    split = 0
    for turn in range(25):
        levels = np.repeat(rng.integers(0, 9, 20), rng.integers(5, 60, 20))[: rng.integers(24, 260)]
        values = levels + noise * rng.normal(size=len(levels))
        if values.min() == values.max():
            continue
        starts = level_shifts(values)
        assert starts[0] == 0 and min(np.diff([*starts, len(values)])) >= 12
        assert cost(values, starts) <= least_cost(values, 12) * (1 + 1e-9)
        assert starts == level_shifts(values * 3.7) == level_shifts(values * 1e-7)
        split += len(starts) > 1
    assert split > 5


def test_short_and_constant_series_are_one_segment():
    assert level_shifts(np.array([])) == level_shifts(np.full(100, 7.0)) == [0]
    assert level_shifts(np.array([0.0] * 11 + [9.0] * 12)) == [0]
    assert level_shifts(np.array([0.0] * 12 + [9.0] * 12)) == [0, 12]


def test_shifts_of_stations(spark):
    """Hours without a value, or with the no-data value, don't part a level."""
    start = dt.datetime(2024, 3, 1)
    rows = []
    for station, shift in ((1, 40), (2, None)):
        for hour in range(80):
            value = 50.0 if shift and hour >= shift else 10.0
            value = [None, -999.0, value, value + 1, value - 1, value][hour % 6]
            values = [value if m == "pm25" else 5.0 if m == "pm10" else None for m in MEASURES]
            rows.append((station, start + dt.timedelta(hours=hour), *values))
    schema = "location_id long, date timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    found = [tuple(r) for r in lasting_shifts(spark.createDataFrame(rows[::-1], schema)).collect()]
    before = np.mean([r[2 + MEASURES.index("pm25")] for r in rows[:40] if r[2 + MEASURES.index("pm25")] not in (None, -999.0)])
    after = np.mean([r[2 + MEASURES.index("pm25")] for r in rows[40:80] if r[2 + MEASURES.index("pm25")] not in (None, -999.0)])
    assert found == [(1, "pm25", start + dt.timedelta(hours=40), pytest.approx(before), pytest.approx(after))]
    assert lasting_shifts(spark.createDataFrame([], schema)).count() == 0
