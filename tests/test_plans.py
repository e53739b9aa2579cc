"""Physical plan properties that matter on large inputs."""

from __future__ import annotations

import datetime as dt

from brisa.operators import readings as rd
from brisa.plans import monitoring
from brisa.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_poll_choice_aggregates_map_side(spark, sf001):
    rows = rd.pivot_readings(read_table(spark, sf001, "responses"), keep=("body",))
    plan = plan_of(rd.latest_per_key(rows))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_station_scans_window_per_station_hour(spark, sf001):
    plan = plan_of(monitoring.outage_runs(spark, sf001))
    assert "Window" in plan
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines and all("_b#" in line for line in window_lines if "location_id" in line and "_key" in line)


def test_landing_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(monitoring.fetch_health(spark, sf001))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
