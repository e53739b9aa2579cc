"""Registry helpers and request URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from brisa.sources.registry import registry_from_pairs, request_url, request_urls, station_registry


def test_urls_have_one_slash_between_parts(spark):
    # Made-up registry: two labels for one station.
    registry = registry_from_pairs(spark, {"centro": 1042, "centro_b": 1042, "norte": 7})
    rows = {(r.label, r.endpoint): r.url for r in request_urls(registry, "https://api.test/v2/").collect()}
    assert rows[("centro", "latest")] == "https://api.test/v2/latest/1042"
    assert rows[("centro_b", "latest")] == rows[("centro", "latest")]
    assert rows[("norte", "locations")] == "https://api.test/v2/locations/7"
    assert len(rows) == 6
    one = registry.select(request_url("https://api.test/v2", F.lit("/latest/"), "location_id").alias("u"))
    assert sorted(r.u for r in one.collect()) == ["https://api.test/v2/latest/1042"] * 2 + ["https://api.test/v2/latest/7"]


def test_registry_from_any_table(spark):
    table = spark.createDataFrame([("a", "12"), ("b", "7")], "name string, station string")
    got = station_registry(table, label="name", location_id="station")
    assert got.schema.simpleString() == "struct<label:string,location_id:bigint>"
    assert sorted(tuple(r) for r in got.collect()) == [("a", 12), ("b", 7)]
