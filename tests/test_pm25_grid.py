"""The map of pm25 against distances from every cell of the globe, on stations made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from brisa.plans.grid import map_levels

LATITUDES, LONGITUDES = np.arange(-89.75, 90, 0.5), np.arange(-179.75, 180, 0.5)


def kilometres(lon: float, lat: float) -> np.ndarray:
    """Distance of every cell's centre from a place, from the angle between their directions."""
    y, x = np.meshgrid(np.radians(LATITUDES), np.radians(LONGITUDES), indexing="ij")
    cells = np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)], -1)
    lon, lat = np.radians(lon), np.radians(lat)
    place = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    return 6371 * np.arctan2(np.linalg.norm(np.cross(cells, place), axis=-1), cells @ place)


@pytest.mark.parametrize("centre", [(-58.4, -34.6), (179.9, 10.0), (20.0, 89.5), (-100.0, -89.9), (0.0, 90.0)])
def test_every_cell_matches_the_distances(spark, centre):
    rng = random.Random(7)
    places = {1: centre, 2: centre}  # two stations at one place are equally near
    for station in range(3, 15):
        lon = (centre[0] + rng.uniform(-2, 2) + 180) % 360 - 180
        places[station] = (lon, max(-90.0, min(90.0, centre[1] + rng.uniform(-2, 2))))
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    levels = {(s, d): rng.choice([0.0, 3.0, 8.5, 40.0]) for s in places for d in days if d == days[0] or s % 4 == 1}

    distances = {station: kilometres(*place) for station, place in places.items()}
    expected = {}
    for day in days:
        measured = [s for s in places if (s, day) in levels]
        stacked = np.stack([distances[s] for s in measured])
        for row, column in np.argwhere(stacked.min(0) <= 200):
            near = sorted((stacked[k, row, column], levels[s, day]) for k, s in enumerate(measured) if stacked[k, row, column] <= 200)
            used = [(d, v) for d, v in near if len(near) <= 5 or d <= near[4][0] + 0.001]
            weights = [1 / max(d, 1) ** 2 for d, _ in used]
            mean = sum(w * v for w, (_, v) in zip(weights, used)) / sum(weights)
            expected[day, LATITUDES[row], LONGITUDES[column]] = (mean, len(used), near[0][0])

    daily = spark.createDataFrame([(*key, value) for key, value in levels.items()], "location_id long, date date, pm25 double")
    stations = [(s, *place) for s, place in places.items()] + [(98, None, 1.0), (99, 181.0, 10.0)]
    found = map_levels(daily, spark.createDataFrame(stations, "location_id long, longitude double, latitude double")).collect()
    assert {tuple(r[:3]) for r in found} == expected.keys() and len(found) == len(expected)
    for row in found:
        mean, count, nearest = expected[tuple(row[:3])]
        assert row.stations == count
        assert (row.pm25, row.nearest_km) == (pytest.approx(mean, abs=1e-6), pytest.approx(nearest, abs=1e-4))
