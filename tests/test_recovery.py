"""A job that fails while it publishes leaves the old table or the new one, and reading never writes."""

from __future__ import annotations

import pytest

from brisa.plans.loads import ingest_locations, ingest_measurements
from brisa.session import new_run_dir
from brisa.sinks.warehouse import LOCATIONS_TABLE, MEASUREMENTS_TABLE, STATION_BUCKETS, Warehouse
from brisa.sources.tables import read_table

STATION = "location_id long, name string"


def seeded(spark, root):
    wh = Warehouse(spark, new_run_dir(spark, "recovery"))
    for name in (LOCATIONS_TABLE, MEASUREMENTS_TABLE):
        wh.adopt(name, read_table(spark, root, name))
    return wh


def content(wh, name):
    return sorted(map(repr, Warehouse(wh.spark, wh.root).read(name).collect()))


JOBS = {
    "upsert stations": (LOCATIONS_TABLE, lambda wh, landed: ingest_locations(wh, landed, "upsert")),
    "upsert readings": (MEASUREMENTS_TABLE, lambda wh, landed: ingest_measurements(wh, landed, "upsert")),
    "dedupe stations": (LOCATIONS_TABLE, lambda wh, _: wh.rewrite(wh.read(LOCATIONS_TABLE).distinct(), LOCATIONS_TABLE)),
    "dedupe readings": (MEASUREMENTS_TABLE, lambda wh, _: wh.rewrite(wh.read(MEASUREMENTS_TABLE).distinct(), MEASUREMENTS_TABLE)),
}


@pytest.fixture
def disk_full(monkeypatch):
    """Makes the next publish of a table fail after its files are written; the error is made up for the test."""

    def arm(table):
        publish = Warehouse._publish

        def fail_once(self, name, folders, after):
            if name == table:
                monkeypatch.setattr(Warehouse, "_publish", publish)
                raise OSError("disk full")
            publish(self, name, folders, after)

        monkeypatch.setattr(Warehouse, "_publish", fail_once)

    return arm


@pytest.mark.parametrize("job", JOBS)
def test_failed_publish_leaves_the_old_table(spark, sf001, disk_full, job):
    name, run = JOBS[job]
    landed = read_table(spark, sf001, "responses")
    calm = sorted(map(repr, run(seeded(spark, sf001), landed).collect()))
    wh = seeded(spark, sf001)
    before = content(wh, name)
    disk_full(name)
    with pytest.raises(OSError):
        run(wh, landed)
    assert content(wh, name) == before
    assert sorted(map(repr, run(Warehouse(spark, wh.root), landed).collect())) == calm


def test_old_rows_never_come_back(spark, tmp_path, disk_full):
    """After a failed upsert, a full refresh or a reset decides what the table holds."""

    def stations(*ids):
        return spark.createDataFrame([(i, f"station {i}") for i in ids], STATION)

    for number, (job, want) in enumerate([
        (lambda wh: wh.load(stations(7, 8), LOCATIONS_TABLE, "replace"), [7, 8]),
        (lambda wh: wh.reset_tables(), []),
        (lambda wh: wh.read(LOCATIONS_TABLE).count(), [1, 2]),
    ]):
        wh = Warehouse(spark, str(tmp_path / str(number)))
        wh.load(stations(1, 2), LOCATIONS_TABLE, "replace")
        disk_full(LOCATIONS_TABLE)
        with pytest.raises(OSError):
            wh.load(stations(2, 3), LOCATIONS_TABLE, "upsert")
        job(wh)
        assert sorted(r.location_id for r in wh.read(LOCATIONS_TABLE).collect()) == want


def test_reading_writes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load(spark.createDataFrame([(1, "a")], STATION), LOCATIONS_TABLE, "replace")
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    assert wh.read(LOCATIONS_TABLE).count() == 1 and wh.exists(LOCATIONS_TABLE)
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")} == before


def test_second_of_two_writers_fails(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_empty(LOCATIONS_TABLE)
    with pytest.raises(RuntimeError, match="another job"):
        wh._publish(LOCATIONS_TABLE, [], 0)


def test_small_load_rewrites_only_its_buckets(spark, tmp_path):
    """Readers of the old snapshot go on, and what is no longer used is listed for clean-up."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load(spark.createDataFrame([(i, f"station {i}") for i in range(500)], STATION), LOCATIONS_TABLE, "replace")
    before, reader = set(wh.folders(LOCATIONS_TABLE)), wh.read(LOCATIONS_TABLE)
    assert len(before) == STATION_BUCKETS and not wh.unused_folders(LOCATIONS_TABLE)
    wh.load(spark.createDataFrame([(3, "new name")], STATION), LOCATIONS_TABLE, "upsert")
    assert len(before - set(wh.folders(LOCATIONS_TABLE))) == 1
    names = {r.location_id: r.name for r in wh.read(LOCATIONS_TABLE).collect()}
    assert len(names) == 500 and names[3] == "new name"
    assert {r.location_id: r.name for r in reader.collect()}[3] == "station 3"
    wh.load(spark.createDataFrame([(3, "only")], STATION), LOCATIONS_TABLE, "replace")
    assert len(wh.unused_folders(LOCATIONS_TABLE)) == 2


def test_many_appends_are_gathered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("brisa.sinks.warehouse.MAX_PIECES", 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(5):
        wh.load(spark.createDataFrame([(3, "a")], STATION), LOCATIONS_TABLE, "append")
    assert wh.read(LOCATIONS_TABLE).count() == 5 and len(wh.folders(LOCATIONS_TABLE)) <= 3
