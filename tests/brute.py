"""Brute-force, row-by-row Python versions of the ingestion rules, for tests.

They follow the rules literally with the standard ``json`` module, one response
at a time, so the Spark jobs can be checked against an independent reading.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MEASURES = (
    "temperature", "pressure", "humidity", "voc", "um025", "um003", "um005",
    "um050", "um100", "pm1", "pm10", "um010", "pm25",
)
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}:?\d{2})?$")


def _load(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def _results(doc):
    r = doc.get("results") if isinstance(doc, dict) else None
    return r if isinstance(r, list) else []


def _value(v):
    if v is None or isinstance(v, bool):
        return None, v is None
    if isinstance(v, (int, float)):
        return float(v), True
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v), True
    return None, False


def latest_reason(status, body):
    """Reject reason of a ``latest`` response, or None when accepted."""
    if status is None or (isinstance(status, float) and math.isnan(status)) or int(status) != 200:
        return "http_error"
    doc, ok = _load(body)
    if not ok:
        return "bad_json"
    res = _results(doc)
    if not res:
        return "no_results"
    first = res[0] if isinstance(res[0], dict) else {}
    m = first.get("measurements")
    if not isinstance(m, list) or not m:
        return "no_measurements"
    for it in m:
        if not isinstance(it, dict) or it.get("parameter") is None:
            return "bad_reading"
        if not _value(it.get("value"))[1]:
            return "bad_reading"
    return None


def pivot(body):
    """The 13 measures of an accepted ``latest`` body, last entry wins."""
    doc = json.loads(body)
    out = {m: None for m in MEASURES}
    for it in _results(doc)[0]["measurements"]:
        p = it["parameter"].strip().lower()
        if p in out:
            out[p] = _value(it.get("value"))[0]
    return out


def parse_utc(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(m.group(1) + " " + m.group(2))
    except ValueError:
        return None
    zone = m.group(3)
    if zone and zone != "Z":
        digits = zone.replace(":", "")
        minutes = int(digits[1:3]) * 60 + int(digits[3:5])
        local -= dt.timedelta(minutes=minutes if digits[0] == "+" else -minutes)
    return local


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def locations_reason(status, body, require_id=True, check_width=True):
    if status is None or (isinstance(status, float) and math.isnan(status)) or int(status) != 200:
        return "http_error"
    doc, ok = _load(body)
    if not ok:
        return "bad_json"
    res = _results(doc)
    if not res:
        return "no_results"
    first = res[0] if isinstance(res[0], dict) else {}
    if require_id and not (isinstance(first.get("id"), int) and not isinstance(first.get("id"), bool)):
        return "no_id"
    if check_width:
        for f in ("name", "country", "city", "sensorType"):
            v = first.get(f)
            if isinstance(v, str) and len(v.encode("utf-8")) > 100:
                return "too_long"
    return None


def flatten(body):
    first = _results(json.loads(body))[0]
    first = first if isinstance(first, dict) else {}
    coords = first.get("coordinates") if isinstance(first.get("coordinates"), dict) else {}
    pid = first.get("id")
    return {
        "location_id": pid if isinstance(pid, int) and not isinstance(pid, bool) else None,
        "name": first.get("name"),
        "country": first.get("country"),
        "city": first.get("city"),
        "sensor_type": first.get("sensorType"),
        "longitude": _num(coords.get("longitude")),
        "latitude": _num(coords.get("latitude")),
        "last_updated": parse_utc(first.get("lastUpdated")),
    }


def unique_requests(pdf):
    return pdf.drop_duplicates("request_id")


def latest_rows(pdf):
    """Accepted ``latest`` responses pivoted: list of dicts with request columns."""
    out = []
    for r in unique_requests(pdf[pdf.endpoint == "latest"]).itertuples():
        if latest_reason(r.status, r.body) is None:
            out.append({"request_id": r.request_id, "location_id": r.location_id,
                        "fetched_at": r.fetched_at.to_pydatetime(), "body": r.body, **pivot(r.body)})
    return out


def latest_per_key(rows, grain="day"):
    best = {}
    for r in rows:
        ts = r["fetched_at"]
        key = (r["location_id"], ts.date() if grain == "day" else ts.replace(minute=0, second=0, microsecond=0))
        cand = (ts, r["body"])
        if key not in best or cand > best[key][0]:
            best[key] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def rejects(pdf):
    out = {}
    for r in unique_requests(pdf).itertuples():
        if r.endpoint == "latest":
            reason = latest_reason(r.status, r.body)
        elif r.endpoint == "locations":
            reason = locations_reason(r.status, r.body)
        else:
            reason = None
        if reason:
            out[r.request_id] = reason
    return out


def explode(pdf):
    """One dict per measurement entry of every decodable ``latest`` poll with a first result."""
    out = []
    for r in unique_requests(pdf[(pdf.endpoint == "latest")]).itertuples():
        if latest_reason(r.status, r.body) in ("http_error", "bad_json", "no_results"):
            continue
        first = _results(json.loads(r.body))[0]
        m = first.get("measurements") if isinstance(first, dict) else None
        if not isinstance(m, list):
            continue
        for pos, it in enumerate(m):
            it = it if isinstance(it, dict) else {}
            p = it.get("parameter")
            out.append({"request_id": r.request_id, "location_id": r.location_id,
                        "fetched_at": r.fetched_at.to_pydatetime(), "pos": pos,
                        "parameter": p if p is None else str(p), "value": _value(it.get("value"))[0],
                        "lastUpdated": it.get("lastUpdated")})
    return out


def snapshots(pdf):
    """Flattened accepted station payloads (no id or width checks), one per request."""
    out = []
    for r in unique_requests(pdf[pdf.endpoint == "locations"]).itertuples():
        if locations_reason(r.status, r.body, require_id=False, check_width=False) is None:
            first = _results(json.loads(r.body))[0]
            text = first.get("lastUpdated") if isinstance(first, dict) else None
            out.append({"request_id": r.request_id, "requested_id": r.location_id,
                        "fetched_at": r.fetched_at.to_pydatetime(), "last_updated_text": text,
                        "body": r.body, **flatten(r.body)})
    return out
