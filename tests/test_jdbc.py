"""JDBC loads against an embedded, in-process Derby database (no server, no port)."""

from __future__ import annotations

import datetime as dt

from brisa.schemas import AQ_MEASUREMENTS
from brisa.sinks.jdbc import write_jdbc
from brisa.sources.tables import read_jdbc


def test_append_then_replace(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/warehouse;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    d1 = dt.date(2024, 1, 15)
    rows = lambda *t: spark.createDataFrame([(l, d1) + (None,) * 12 + (v,) for l, v in t], AQ_MEASUREMENTS)
    write_jdbc(rows((1, 10.0), (2, 20.0)), url, "aq_measurements", AQ_MEASUREMENTS, "append", props)
    write_jdbc(rows((3, 30.0)), url, "aq_measurements", AQ_MEASUREMENTS, "append", props)
    got = read_jdbc(spark, url, "aq_measurements", props)
    assert sorted((r.location_id, r.pm25) for r in got.collect()) == [(1, 10.0), (2, 20.0), (3, 30.0)]
    write_jdbc(rows((4, 40.0)), url, "aq_measurements", AQ_MEASUREMENTS, "replace", props)
    got = read_jdbc(spark, url, "aq_measurements", props, partition_column="location_id", lower=0, upper=10, partitions=2)
    assert [(r.location_id, r.pm25) for r in got.collect()] == [(4, 40.0)]
