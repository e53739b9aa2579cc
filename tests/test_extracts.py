"""Extract and monitoring jobs checked against brute-force readings of the landed rows."""

from __future__ import annotations

import os
import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brisa.plans import extracts, monitoring
from brisa.sources.tables import table_path

import brute


def norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float):
        return float(f"{v:.10g}")
    return v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def got(df):
    return bag([r.asDict() for r in df.collect()], df.columns), df.columns


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def responses(root):
    return pd.read_parquet(table_path(root, "responses"))


def test_explode_readings(spark, root, responses):
    g, cols = got(extracts.explode_readings(spark, root))
    assert g == bag(brute.explode(responses), cols)


def test_pivot_readings(spark, root, responses):
    g, cols = got(extracts.pivot_readings(spark, root))
    assert g == bag(brute.latest_rows(responses), cols)


def test_preview_extract(spark, root, responses):
    rows = sorted(brute.latest_rows(responses), key=lambda r: (r["location_id"], r["fetched_at"], r["request_id"]))[:5]
    df = extracts.preview_extract(spark, root)
    assert [tuple(norm(v) for v in r) for r in df.collect()] == [tuple(norm(r[c]) for c in df.columns) for r in rows]


def test_latest_poll_per_key(spark, root, responses):
    groups = defaultdict(list)
    for r in brute.latest_rows(responses):
        groups[(r["location_id"], r["fetched_at"].date())].append(r)
    want = []
    for (loc, day), rs in groups.items():
        best = max(rs, key=lambda r: (r["fetched_at"], r["body"], -r["request_id"]))
        want.append({"location_id": loc, "date": day, "request_id": best["request_id"],
                     "fetched_at": best["fetched_at"], "polls": len({r["request_id"] for r in rs})})
    g, cols = got(extracts.latest_poll_per_key(spark, root))
    assert g == bag(want, cols)


def test_flatten_and_parse_last_updated(spark, root, responses):
    snaps = brute.snapshots(responses)
    g, cols = got(extracts.flatten_locations(spark, root))
    assert g == bag(snaps, cols)
    g, cols = got(extracts.parse_last_updated(spark, root))
    assert g == bag([{**s, "last_updated": brute.parse_utc(s["last_updated_text"])} for s in snaps], cols)


def test_payload_id_mismatch_and_coordinates(spark, root, responses):
    snaps = brute.snapshots(responses)
    g, cols = got(extracts.payload_id_mismatch(spark, root))
    assert g == bag([{**s, "payload_id": s["location_id"]} for s in snaps if s["location_id"] != s["requested_id"]], cols)
    want = []
    for s in snaps:
        lon, lat = s["longitude"], s["latitude"]
        if lon is None or lat is None:
            want.append({**s, "problem": "missing"})
        elif abs(lat) > 90 or abs(lon) > 180:
            want.append({**s, "problem": "out_of_range"})
    g, cols = got(extracts.coordinate_audit(spark, root))
    assert g == bag(want, cols)


def test_station_attribute_changes(spark, root, responses):
    names = ["name", "country", "city", "sensor_type", "longitude", "latitude"]
    by_station = defaultdict(list)
    for s in brute.snapshots(responses):
        by_station[s["requested_id"]].append(s)
    want = []
    for rows in by_station.values():
        rows.sort(key=lambda s: (s["fetched_at"], s["request_id"]))
        for prev, cur in zip(rows, rows[1:]):
            changed = [c for c in names if prev[c] != cur[c]]
            if changed:
                want.append({**cur, "changed": ",".join(changed)})
    g, cols = got(monitoring.station_attribute_changes(spark, root))
    assert g == bag(want, cols)


def test_stale_readings(spark, root, responses):
    entries = defaultdict(list)
    for e in brute.explode(responses):
        entries[e["request_id"]].append(e)
    want = []
    for r in brute.latest_rows(responses):
        times = [brute.parse_utc(e["lastUpdated"]) for e in entries[r["request_id"]]]
        times = [t for t in times if t is not None]
        if times:
            newest = max(times)
            age = (r["fetched_at"] - newest).total_seconds() / 3600
            if age > 24:
                want.append({**r, "newest_reading": newest, "age_hours": age})
    g, cols = got(monitoring.stale_readings(spark, root))
    assert g == bag(want, cols)


def test_latest_values_and_completeness(spark, root, responses):
    rows = brute.latest_rows(responses)
    best, polls, reported = {}, Counter(), Counter()
    for r in rows:
        polls[r["location_id"]] += 1
        for m in brute.MEASURES:
            if r[m] is not None:
                reported[(r["location_id"], m)] += 1
                cand = (r["fetched_at"], r["body"])
                key = (r["location_id"], m)
                if key not in best or cand > best[key][0]:
                    best[key] = (cand, {"location_id": key[0], "parameter": m, "value": r[m], "fetched_at": r["fetched_at"]})
    g, cols = got(monitoring.latest_values(spark, root))
    assert g == bag([v[1] for v in best.values()], cols)
    want = [{"location_id": loc, "parameter": m, "polls": n, "reported": reported[(loc, m)],
             "ratio": reported[(loc, m)] / n} for loc, n in polls.items() for m in brute.MEASURES]
    g, cols = got(monitoring.measure_completeness(spark, root))
    assert g == bag(want, cols)


def test_reading_gaps(spark, root, responses):
    hours = defaultdict(set)
    for r in brute.latest_rows(responses):
        hours[r["location_id"]].add(r["fetched_at"].replace(minute=0, second=0, microsecond=0))
    want = []
    for loc, hs in hours.items():
        hs = sorted(hs)
        for a, b in zip(hs, hs[1:]):
            n = int((b - a).total_seconds() // 3600) - 1
            if n > 0:
                want.append({"location_id": loc, "gap_start": a + dt.timedelta(hours=1),
                             "gap_end": b - dt.timedelta(hours=1), "hours": n})
    g, cols = got(monitoring.reading_gaps(spark, root))
    assert g == bag(want, cols)


def test_registry_and_parameter_reports(spark, root, responses):
    stations = pd.read_parquet(table_path(root, "stations"))
    accepted_ids = {r["location_id"] for r in brute.latest_rows(responses)}
    g, cols = got(extracts.stations_without_readings(spark, root))
    assert g == bag([r for r in stations.to_dict("records") if r["location_id"] not in accepted_ids], cols)
    entries = [e for e in brute.explode(responses) if e["parameter"] is not None]
    unknown = defaultdict(lambda: [0, set()])
    negative = defaultdict(lambda: [0, None])
    for e in entries:
        p = e["parameter"].strip().lower()
        if p not in brute.MEASURES:
            unknown[p][0] += 1
            unknown[p][1].add(e["location_id"])
        if e["value"] is not None and e["value"] < 0:
            k = (e["location_id"], p)
            negative[k][0] += 1
            negative[k][1] = e["value"] if negative[k][1] is None else min(negative[k][1], e["value"])
    g, cols = got(extracts.unknown_parameters(spark, root))
    assert g == bag([{"parameter": p, "entries": v[0], "stations": len(v[1])} for p, v in unknown.items()], cols)
    g, cols = got(extracts.sentinel_readings(spark, root))
    assert g == bag([{"location_id": k[0], "parameter": k[1], "entries": v[0], "min_value": v[1]}
                     for k, v in negative.items()], cols)


def test_reject_summary(spark, root, responses):
    reasons = brute.rejects(responses)
    firsts = brute.unique_requests(responses).set_index("request_id")
    want = Counter()
    for rid, reason in reasons.items():
        row = firsts.loc[rid]
        want[(row.fetched_at.date(), row.endpoint, reason)] += 1
    g, cols = got(extracts.reject_summary(spark, root))
    assert g == bag([{"date": k[0], "endpoint": k[1], "reason": k[2], "rejected": v} for k, v in want.items()], cols)


def test_reconcile_measurements(spark, root, responses):
    landed = {k: r for k, r in brute.latest_per_key(brute.latest_rows(responses)).items()
              if dt.date(2024, 3, 1) <= k[1] <= dt.date(2024, 3, 10)}
    stored = defaultdict(set)
    for r in pd.read_parquet(table_path(root, "aq_measurements")).to_dict("records"):
        if pd.isna(r["location_id"]) or r["date"] is None or not (dt.date(2024, 3, 1) <= r["date"] <= dt.date(2024, 3, 10)):
            continue
        stored[(r["location_id"], r["date"])].add(tuple(norm(r[m]) for m in brute.MEASURES))
    want = []
    for key in set(landed) | set(stored):
        if key not in landed:
            status = "only_stored"
        elif key not in stored:
            status = "only_landed"
        else:
            row = tuple(norm(landed[key][m]) for m in brute.MEASURES)
            status = "same" if stored[key] == {row} else "differ"
        want.append({"location_id": key[0], "date": key[1], "status": status})
    g, cols = got(monitoring.reconcile_measurements(spark, root))
    assert g == bag(want, cols)


def _current_station_rows(root):
    import pyarrow.parquet as pq

    best = {}
    for r in pq.read_table(table_path(root, "locations")).to_pylist():
        if r["location_id"] is None:
            continue
        rank = tuple((v is not None, v) for v in (r["last_updated"], r["name"], r["country"], r["city"],
                                                  r["sensor_type"], r["longitude"], r["latitude"]))
        if r["location_id"] not in best or rank > best[r["location_id"]][0]:
            best[r["location_id"]] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_station_status(spark, root, responses):
    stations = pd.read_parquet(table_path(root, "stations"))
    last = {}
    for r in responses.itertuples():
        key = (r.location_id, r.endpoint)
        rank = (r.fetched_at.to_pydatetime(), r.request_id)
        if key not in last or rank > last[key][0]:
            status = None if pd.isna(r.status) else int(r.status)
            last[key] = (rank, status)
    accepted = defaultdict(lambda: None)
    for r in brute.latest_rows(responses):
        if accepted[r["location_id"]] is None or r["fetched_at"] > accepted[r["location_id"]]:
            accepted[r["location_id"]] = r["fetched_at"]
    want = []
    for s in stations.itertuples():
        lat, loc = last.get((s.location_id, "latest")), last.get((s.location_id, "locations"))
        want.append({"label": s.label, "location_id": s.location_id,
                     "last_latest_fetch": lat[0][0] if lat else None, "last_latest_status": lat[1] if lat else None,
                     "last_locations_fetch": loc[0][0] if loc else None,
                     "last_locations_status": loc[1] if loc else None,
                     "last_accepted_reading": accepted[s.location_id]})
    g, cols = got(monitoring.station_status(spark, root))
    assert g == bag(want, cols)


def test_pivot_readings_dynamic(spark, root, responses):
    rows = brute.latest_rows(responses)
    names = set()
    for r in rows:
        for it in brute._results(brute.json.loads(r["body"]))[0]["measurements"]:
            names.add(it["parameter"].strip().lower())
    df = extracts.pivot_readings_dynamic(spark, root)
    assert df.columns == ["request_id", "location_id", "fetched_at", *sorted(names)]
    want = []
    for r in rows:
        vals = {n: None for n in names}
        for it in brute._results(brute.json.loads(r["body"]))[0]["measurements"]:
            vals[it["parameter"].strip().lower()] = brute._value(it.get("value"))[0]
        want.append({**r, **vals})
    g, cols = got(df)
    assert g == bag(want, cols)


def test_reject_examples(spark, root, responses):
    reasons = brute.rejects(responses)
    firsts = brute.unique_requests(responses).set_index("request_id")
    groups = defaultdict(list)
    for rid, reason in reasons.items():
        row = firsts.loc[rid]
        groups[(row.fetched_at.date(), row.endpoint, reason)].append(rid)
    want = []
    for (day, endpoint, reason), ids in groups.items():
        ex = firsts.loc[min(ids)]
        want.append({"date": day, "endpoint": endpoint, "reason": reason, "rejected": len(ids),
                     "example_request_id": min(ids),
                     "example_status": None if pd.isna(ex.status) else int(ex.status),
                     "example_error": ex.error, "example_body": ex.body})
    g, cols = got(extracts.reject_examples(spark, root))
    assert g == bag(want, cols)
