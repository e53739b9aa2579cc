"""Loads checked against the brute-force reading of the same landed responses."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from brisa.plans import loads
from brisa.sources.tables import table_path

import brute


def bag(rows, cols):
    def norm(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_bag(df):
    return bag([r.asDict() for r in df.collect()], df.columns)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def responses(root):
    return pd.read_parquet(table_path(root, "responses"))


def test_replace_measurements_matches_brute_force(spark, root, responses):
    got = loads.replace_measurements(spark, root)
    best = brute.latest_per_key(brute.latest_rows(responses))
    want = [{"location_id": k[0], "date": k[1], **{m: r[m] for m in brute.MEASURES}} for k, r in best.items()]
    assert spark_bag(got) == bag(want, got.columns)


def test_load_measurements_upserts_by_station_and_day(spark, root, responses):
    got = loads.load_measurements(spark, root)
    best = brute.latest_per_key(brute.latest_rows(responses))
    stored = pd.read_parquet(table_path(root, "aq_measurements"))
    kept = [r for r in stored.to_dict("records")
            if (r["location_id"], r["date"]) not in best or pd.isna(r["location_id"]) or r["date"] is None]
    loaded = [{"location_id": k[0], "date": k[1], **{m: r[m] for m in brute.MEASURES}} for k, r in best.items()]
    assert spark_bag(got) == bag(kept + loaded, got.columns)


def test_hourly_load_keeps_latest_poll_per_hour(spark, root, responses):
    got = loads.load_measurements_hourly(spark, root)
    best = brute.latest_per_key(brute.latest_rows(responses), grain="hour")
    want = [{"location_id": k[0], "date": k[1], **{m: r[m] for m in brute.MEASURES}} for k, r in best.items()]
    assert spark_bag(got) == bag(want, got.columns)


def test_reject_reasons_match_brute_force(spark, root, responses):
    from brisa.plans import extracts

    got = {r.request_id: r.reason for r in extracts.reject_responses(spark, root).collect()}
    assert got == brute.rejects(responses)


def test_replace_locations_keeps_latest_snapshot_per_payload_id(spark, root, responses):
    got = loads.replace_locations(spark, root)
    best = {}
    for r in brute.unique_requests(responses[responses.endpoint == "locations"]).itertuples():
        if brute.locations_reason(r.status, r.body) is None:
            flat = brute.flatten(r.body)
            cand = (r.fetched_at.to_pydatetime(), r.body)
            if flat["location_id"] not in best or cand > best[flat["location_id"]][0]:
                best[flat["location_id"]] = (cand, flat)
    assert spark_bag(got) == bag([v[1] for v in best.values()], got.columns)


def test_upsert_rerun_changes_nothing(spark, tmp_path):
    from brisa.sinks.warehouse import Warehouse
    from brisa.schemas import AQ_MEASUREMENTS
    import datetime as dt

    d1, d2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)

    def rows(*triples):
        return spark.createDataFrame(
            [(loc, day) + (None,) * 12 + (pm25,) for loc, day, pm25 in triples], AQ_MEASUREMENTS
        )

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.adopt("aq_measurements", rows((1, d1, 10.0), (2, d1, 20.0), (1, d2, 30.0), (None, d1, 5.0), (4, None, 6.0)))
    batch = rows((1, d1, None), (3, d1, 40.0))
    first = spark_bag(wh.load(batch, "aq_measurements", "upsert").select("location_id", "date", "pm25"))
    second = spark_bag(wh.load(batch, "aq_measurements", "upsert").select("location_id", "date", "pm25"))
    want = Counter([(1, d1, None), (2, d1, 20.0), (3, d1, 40.0), (1, d2, 30.0), (None, d1, 5.0), (4, None, 6.0)])
    assert first == want
    assert second == want
    assert spark_bag(wh.load(rows(), "aq_measurements", "upsert").select("location_id", "date", "pm25")) == want


def _station_rows(responses, require_id=True):
    out = []
    for r in brute.unique_requests(responses[responses.endpoint == "locations"]).itertuples():
        if brute.locations_reason(r.status, r.body, require_id=require_id) is None:
            out.append({"fetched_at": r.fetched_at.to_pydatetime(), "body": r.body, **brute.flatten(r.body)})
    return out


def test_append_loads_keep_every_stored_row(spark, root, responses):
    cols = ["location_id", "name", "country", "city", "sensor_type", "longitude", "latitude", "last_updated"]
    stored = pq.read_table(table_path(root, "locations")).to_pylist()
    got = loads.append_locations(spark, root)
    assert spark_bag(got) == bag(stored + _station_rows(responses, require_id=False), cols)

    facts = pq.read_table(table_path(root, "aq_measurements")).to_pylist()
    polls = [{"location_id": r["location_id"], "date": r["fetched_at"].date(), **{m: r[m] for m in brute.MEASURES}}
             for r in brute.latest_rows(responses)]
    got = loads.append_measurements(spark, root)
    assert spark_bag(got) == bag(facts + polls, got.columns)


def test_load_locations_upserts_by_payload_id(spark, root, responses):
    best = {}
    for r in _station_rows(responses):
        cand = (r["fetched_at"], r["body"])
        if r["location_id"] not in best or cand > best[r["location_id"]][0]:
            best[r["location_id"]] = (cand, r)
    stored = pq.read_table(table_path(root, "locations")).to_pylist()
    kept = [r for r in stored if r["location_id"] is None or r["location_id"] not in best]
    got = loads.load_locations(spark, root)
    assert spark_bag(got) == bag(kept + [v[1] for v in best.values()], got.columns)
