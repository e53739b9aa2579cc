"""Late landings of one busy station against a comparison of all its polls."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from brisa.plans.monitoring import hours_after, late_landings
from brisa.schemas import RESPONSES


def test_busy_station_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1, 9, 30)
    polls = []
    for number in range(400):  # made-up polls: some within one second, some hours apart
        fetched = start + dt.timedelta(microseconds=rng.choice([rng.randrange(3_000_000), rng.randrange(4 * 3_600_000_000)]))
        polls.append((number, fetched, fetched + dt.timedelta(seconds=rng.choice([0, 1, 2, 4000]))))
    rows = [(n, "latest", 1, fetched, 200, None, 1, None, landed) for n, fetched, landed in polls]
    spark.createDataFrame(rows, RESPONSES).write.parquet(str(tmp_path / "responses.parquet"))
    want = {n: sum(f > fetched and l < landed for _, f, l in polls) for n, fetched, landed in polls}
    found = {r.request_id: r.overtaken for r in late_landings(spark, str(tmp_path)).collect()}
    assert found == {n: count for n, count in want.items() if count}


def test_backlog_of_weeks_matches_brute_force(spark, tmp_path):
    start = dt.datetime(2024, 2, 1, 7, 15)
    # Made-up outage: 60 days of polls land together, newest first, after a poll that landed in time.
    polls = [(n, start + dt.timedelta(hours=n, seconds=n % 50)) for n in range(1440)]
    end = start + dt.timedelta(days=61)
    landed = {n: end + dt.timedelta(seconds=2 * (1440 - n)) for n, _ in polls} | {1440: end}
    polls.append((1440, end - dt.timedelta(hours=1)))
    rows = [(n, "latest", 1, fetched, 200, None, 1, None, landed[n]) for n, fetched in polls]
    spark.createDataFrame(rows, RESPONSES).write.parquet(str(tmp_path / "responses.parquet"))
    found = {r.request_id: r.overtaken for r in late_landings(spark, str(tmp_path)).collect()}
    assert found == {n: 1440 - n for n in range(1440)}


def test_a_late_response_takes_few_blocks(spark):
    blocks = F.concat(*hours_after(F.lit(473_353), F.lit(473_353) + F.col("id")).values())
    sizes = [r[0] for r in spark.range(24 * 1500).select(F.size(blocks)).collect()]
    # The hours left of a day, the days left of 32, the spans left of 1,024 days, and whole ones of these.
    assert sizes[0] == 0 and max(sizes) <= 23 + 31 + 31 + 2
