"""Streaming loads: stop and resume over files landed in order, compared with one batch load."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from brisa.plans.loads import ingest_locations, ingest_measurements
from brisa.sinks.warehouse import Warehouse
from brisa.sources.tables import read_table, table_path
from brisa.streaming.ingest import start_ingest


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def land_in_order(src_root, landing, parts):
    """Split the landing table into ``parts`` files by landed_at, oldest first."""
    table = pq.read_table(table_path(src_root, "responses")).sort_by("landed_at")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = landing / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.mark.parametrize("kind", ["readings", "locations", "rejects"])
def test_stream_resumes_and_equals_batch_load(spark, odd, tmp_path, kind):
    staging = tmp_path / "all"
    staging.mkdir()
    files = land_in_order(odd, staging, 6)
    landing = tmp_path / "landing"
    landing.mkdir()

    streamed = Warehouse(spark, str(tmp_path / "streamed"))
    stored = {"readings": "aq_measurements", "locations": "locations", "rejects": "locations"}[kind]
    streamed.adopt(stored, read_table(spark, odd, stored))
    checkpoint = str(tmp_path / "checkpoint")

    for f in files[:3]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, kind, max_files_per_trigger=1).awaitTermination()
    for f in files[3:]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, kind, max_files_per_trigger=2).awaitTermination()

    batch = Warehouse(spark, str(tmp_path / "batch"))
    batch.adopt(stored, read_table(spark, odd, stored))
    responses = read_table(spark, odd, "responses")
    if kind == "rejects":
        from brisa.operators.responses import reject_responses

        assert bag(streamed.read("rejects")) == bag(reject_responses(responses))
        return
    if kind == "readings":
        want = ingest_measurements(batch, responses, "upsert")
    else:
        want = ingest_locations(batch, responses, "upsert")
    assert bag(streamed.read(stored)) == bag(want)
    assert bag(streamed.read(f"rejects_{kind}")) == bag(streamed.rejected()) == bag(batch.read("rejects"))


def test_late_landing_never_replaces_newer_poll(spark, tmp_path):
    import datetime as dt
    from brisa.schemas import RESPONSES

    # Made-up polls of one station on one day: the newer one lands first.
    def body(pm25):
        return '{"results": [{"measurements": [{"parameter": "pm25", "value": %s}]}]}' % pm25

    t_new = dt.datetime(2024, 3, 2, 20, 0)
    t_old = dt.datetime(2024, 3, 2, 8, 0)
    rows_first = [(1, "latest", 7, t_new, 200, body(30), 1, None, dt.datetime(2024, 3, 2, 20, 1))]
    rows_late = [(2, "latest", 7, t_old, 200, body(10), 1, None, dt.datetime(2024, 3, 3, 9, 0)),
                 (1, "latest", 7, t_new, 200, body(30), 1, None, dt.datetime(2024, 3, 3, 9, 0))]
    landing = tmp_path / "landing"
    spark.createDataFrame(rows_first, RESPONSES).write.parquet(str(landing / "a"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    start_ingest(spark, str(landing / "*"), wh, ck).awaitTermination()
    spark.createDataFrame(rows_late, RESPONSES).write.parquet(str(landing / "b"))
    start_ingest(spark, str(landing / "*"), wh, ck).awaitTermination()
    got = wh.read("aq_measurements").select("location_id", "date", "pm25").collect()
    assert [tuple(r) for r in got] == [(7, dt.date(2024, 3, 2), 30.0)]


def test_hourly_stream_resumes_and_equals_batch_load(spark, odd, tmp_path):
    staging = tmp_path / "all"
    staging.mkdir()
    files = land_in_order(odd, staging, 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    streamed = Warehouse(spark, str(tmp_path / "streamed"), grain="hour")
    checkpoint = str(tmp_path / "checkpoint")
    for f in files[:2]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, max_files_per_trigger=1).awaitTermination()
    batch = Warehouse(spark, str(tmp_path / "batch"), grain="hour")
    want = ingest_measurements(batch, read_table(spark, odd, "responses"), "replace")
    assert bag(streamed.read("aq_measurements")) == bag(want)


def test_combined_stream_equals_both_batch_loads(spark, odd, tmp_path):
    from brisa.operators.responses import reject_responses

    staging = tmp_path / "all"
    staging.mkdir()
    files = land_in_order(odd, staging, 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    streamed = Warehouse(spark, str(tmp_path / "streamed"))
    for name in ("locations", "aq_measurements"):
        streamed.adopt(name, read_table(spark, odd, name))
    checkpoint = str(tmp_path / "checkpoint")
    for f in files[:2]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, "all", max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        f.rename(landing / f.name)
    start_ingest(spark, str(landing), streamed, checkpoint, "all", max_files_per_trigger=1).awaitTermination()

    batch = Warehouse(spark, str(tmp_path / "batch"))
    for name in ("locations", "aq_measurements"):
        batch.adopt(name, read_table(spark, odd, name))
    responses = read_table(spark, odd, "responses")
    assert bag(streamed.read("aq_measurements")) == bag(ingest_measurements(batch, responses, "upsert"))
    assert bag(streamed.read("locations")) == bag(ingest_locations(batch, responses, "upsert"))
    assert bag(streamed.read("rejects")) == bag(reject_responses(responses))
