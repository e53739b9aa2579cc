"""Duplicate stations against a comparison of all pairs, on stations made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from brisa.plans.duplicates import same_stations
from brisa.session import new_run_dir
from brisa.sinks.warehouse import Warehouse

SCHEMA = "location_id long, name string, latitude double, longitude double"


def metres(a, b) -> float:
    """Distance of two places from the angle between their directions."""
    (y1, x1), (y2, x2) = [(math.radians(lat), math.radians(lon)) for lat, lon in (a, b)]
    half = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def groups_by_pairs(rows) -> dict[int, tuple[int, int]]:
    usable = [r for r in rows if r[1] and r[1].strip(" ") and r[2] is not None and r[3] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    group = {r[0]: r[0] for r in usable}
    for a in usable:
        for b in usable:
            alike = a[1].strip(" ").lower() == b[1].strip(" ").lower()
            if alike and group[a[0]] != group[b[0]] and metres(a[2:], b[2:]) <= 100:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if v == high else v for k, v in group.items()}
    sizes = Counter(group.values())
    return {k: (v, sizes[v]) for k, v in group.items() if sizes[v] > 1}


@pytest.mark.parametrize("centre", [(-34.6, -58.4), (10.0, 180.0), (89.9999, 20.0)])
def test_groups_match_all_pairs(spark, centre):
    rng = random.Random(11)
    wide = 0.006 / max(math.cos(math.radians(centre[0])), 0.001)
    rows = []
    for station in range(1, 160):
        lat = min(90.0, centre[0] + rng.uniform(-0.006, 0.006) * (0.02 if centre[0] > 80 else 1))
        lon = (centre[1] + rng.uniform(-wide, wide) + 180) % 360 - 180
        rows.append((station, rng.choice(["Plaza", " plaza ", "PLAZA", "Plaça", "Pla za"]), lat, lon))
    rows += [(200, None, *centre), (201, "  ", *centre), (202, "Plaza", None, centre[1]), (203, "Plaza", centre[0], 181.0)]
    rows += [(300 + k, "same place", *centre) for k in range(50)]
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    found = same_stations(spark.createDataFrame(rows, SCHEMA), wh.scratch).collect()
    expected = groups_by_pairs(rows)
    assert len(found) == len(expected) > 60
    assert {r.location_id: (r.group_id, r.members) for r in found} == expected


def test_no_stations_give_no_groups(spark):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    assert same_stations(spark.createDataFrame([], SCHEMA), wh.scratch).count() == 0
