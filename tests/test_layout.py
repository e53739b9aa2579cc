"""Storage layout helpers: bucketed tables join without a shuffle."""

from __future__ import annotations

import pyarrow.parquet as pq

from brisa.operators.conform import conform
from brisa.sinks.warehouse import Warehouse
from brisa.operators.layout import bucketed_write, cluster
from brisa.sources.tables import read_table


def test_bucketed_tables_join_without_exchange(spark, sf001, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS layout_check LOCATION '{tmp_path}/db'")
    try:
        bucketed_write(read_table(spark, sf001, "aq_measurements"), "layout_check.facts", 4, "location_id", ["date"])
        bucketed_write(read_table(spark, sf001, "locations"), "layout_check.stations", 4, "location_id")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = spark.table("layout_check.facts").join(spark.table("layout_check.stations"), "location_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == read_table(spark, sf001, "aq_measurements").join(
            read_table(spark, sf001, "locations"), "location_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE IF EXISTS layout_check CASCADE")


def test_cluster_orders_rows_within_each_partition(spark, sf001):
    df = cluster(read_table(spark, sf001, "aq_measurements"), "date", ["location_id"])
    for part in df.rdd.glom().collect():
        keys = [(r.date is not None, r.date, r.location_id is not None, r.location_id) for r in part]
        assert keys == sorted(keys)


def test_empty_tables_keep_their_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.reset_tables()
    for name in wh.table_names():
        assert wh.read(name).schema == wh.spec(name).schema and wh.read(name).count() == 0
    one = spark.sql("SELECT 7L AS location_id, DATE'2024-03-01' AS date, 1.5D AS pm25")
    wh.load(conform(one, wh.spec("aq_measurements").schema), "aq_measurements", "append")
    folder = wh.folders("aq_measurements")[0]
    plain = spark.read.parquet(f"{wh.path('aq_measurements')}/{folder}")  # any Parquet reader can read a listed folder
    assert [tuple(r) for r in plain.select("location_id", "pm25").collect()] == [(7, 1.5)]


def test_files_of_a_large_day_hold_separate_stations(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id * 7919 % 5000 AS location_id", "DATE'2024-03-01' AS date", "1D * id AS pm25")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the day stands for one too large for a file
    try:
        wh.write(rows, "aq_measurements", ranges=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for file in (tmp_path / "wh" / "aq_measurements").rglob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = next(c for c in range(meta.num_columns) if meta.schema.column(c).name == "location_id")
        found = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
        ranges.append((min(f.min for f in found), max(f.max for f in found)))
    ranges.sort()
    assert len(ranges) > 3 and all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))
    assert wh.read("aq_measurements").count() == 20_000
