"""The warehouse: Parquet tables under one root folder, published as snapshots.

Tables:

* ``locations`` — station dimension, partitioned by a hash of the station id, so a
  load rewrites only the buckets it touches.
* ``aq_measurements`` — fact table partitioned by day, so a load rewrites only
  the days it touches and the report's day filter reads only one. At hour
  grain the table keeps ``date`` as the hour and adds a ``day`` partition column.
* ``<table>_stg`` — the staged batch of the latest load.

Plain Parquet has no transactions, so no file in use is ever changed. A write goes
to a folder of its own, ``<table>/version=<id>/<partition>``. Once it is complete, a
small file under ``<table>/_snapshots`` lists the folders that now make up the table.
A job that fails at any step leaves the table as it was, readers keep the snapshot
they began with, and reading never writes. If two jobs publish to one table at the
same time, the second fails. The library deletes no data that others may read:
``unused_folders`` lists what no longer belongs to a table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.functions.timefmt import stamp
from brisa.operators.conform import conform, station_text_limits
from brisa.operators.layout import cluster, cluster_ranges
from brisa.operators.upsert import merge_rows
from brisa.schemas import DAILY_SUMMARIES, LOCATIONS, REJECTS, REPORT, RUNS, SILENCES, STATION_VERSIONS, measurements_schema

LOCATIONS_TABLE = "locations"
MEASUREMENTS_TABLE = "aq_measurements"
REJECTS_TABLE = "rejects"
# The single-table streams may run side by side, so each has a quarantine of its own.
READINGS_REJECTS_TABLE = "rejects_readings"
LOCATIONS_REJECTS_TABLE = "rejects_locations"
REJECT_TABLES = (REJECTS_TABLE, READINGS_REJECTS_TABLE, LOCATIONS_REJECTS_TABLE)
# Side tables of the incremental loads: the winning poll of every loaded key,
# with the fetch time and body that later polls are compared against.
MEASUREMENT_POLLS_TABLE = "aq_measurements_polls"
LOCATION_POLLS_TABLE = "locations_polls"
# What the scheduled runs did: one row per run, and the report of each.
RUNS_TABLE = "runs"
REPORTS_TABLE = "reports"
# Every version of the stations' details with its period of validity.
STATION_VERSIONS_TABLE = "station_versions"
# Sketches of each day's readings per country and measure.
SUMMARIES_TABLE = "daily_summaries"
# Each station's last sign of life, and the times without any; an alarm is a silence without an end.
HEARD_TABLE = "last_heard"
SILENCES_TABLE = "silences"
STAGING_SUFFIX = "_stg"
BUCKET = "bucket"
STATION_BUCKETS = 16
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: A partition in more folders than this, left by appends, is written anew.
MAX_PIECES = 32


@dataclass(frozen=True)
class TableSpec:
    """Declared columns, logical key and partition column of one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: str
    day_of: str | None = None  # column the day partition is derived from, if derived

    def stored_schema(self) -> T.StructType:
        if self.partition_by in self.schema.fieldNames():
            return self.schema
        kind = T.IntegerType() if self.partition_by == BUCKET else T.DateType()
        return T.StructType(self.schema.fields + [T.StructField(self.partition_by, kind)])

    def partition(self) -> Column:
        """The partition that a row belongs to."""
        if self.partition_by == BUCKET:
            return F.pmod(F.hash(*self.key), F.lit(STATION_BUCKETS))
        return stamp(F.col(self.day_of), "day") if self.day_of else F.col(self.partition_by)


def _with_poll(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType())]
    )


def table_specs(grain: str = "day") -> dict[str, TableSpec]:
    """The tables of a warehouse at a storage grain."""
    facts_schema = measurements_schema(grain)
    if grain == "day":
        layout = ("date", None)
    elif grain == "hour":
        layout = ("day", "date")
    else:
        raise ValueError(f"unknown grain {grain!r}; use 'day' or 'hour'")
    key = ("location_id", "date")
    reports = T.StructType([T.StructField("run_date", T.DateType()), *REPORT.fields])
    return {
        LOCATIONS_TABLE: TableSpec(LOCATIONS_TABLE, LOCATIONS, ("location_id",), BUCKET),
        MEASUREMENTS_TABLE: TableSpec(MEASUREMENTS_TABLE, facts_schema, key, *layout),
        **{name: TableSpec(name, REJECTS, ("request_id",), "day", "fetched_at") for name in REJECT_TABLES},
        MEASUREMENT_POLLS_TABLE: TableSpec(MEASUREMENT_POLLS_TABLE, _with_poll(facts_schema), key, *layout),
        LOCATION_POLLS_TABLE: TableSpec(LOCATION_POLLS_TABLE, _with_poll(LOCATIONS), ("location_id",), BUCKET),
        RUNS_TABLE: TableSpec(RUNS_TABLE, RUNS, ("run_date",), "run_date"),
        REPORTS_TABLE: TableSpec(REPORTS_TABLE, reports, ("run_date",), "run_date"),
        STATION_VERSIONS_TABLE: TableSpec(STATION_VERSIONS_TABLE, STATION_VERSIONS, ("location_id", "valid_from"), BUCKET),
        HEARD_TABLE: TableSpec(HEARD_TABLE, T.StructType(SILENCES.fields[:2]), ("location_id",), BUCKET),
        SILENCES_TABLE: TableSpec(SILENCES_TABLE, SILENCES, ("location_id", "last_heard"), BUCKET),
        SUMMARIES_TABLE: TableSpec(SUMMARIES_TABLE, DAILY_SUMMARIES, ("date", "country", "parameter"), "date"),
    }


class Warehouse:
    """Path-based Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain
        self.specs = table_specs(grain)
        self._scratch: list[str] = []

    # -- naming and lookup ---------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def spec(self, name: str) -> TableSpec:
        return replace(self.specs[name.removesuffix(STAGING_SUFFIX)], name=name)

    def exists(self, name: str) -> bool:
        return self.folders(name) is not None

    def _hadoop(self, name: str):
        """The file system and Hadoop path of ``name`` under the root."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _list(self, name: str) -> list[str]:
        """Names of the visible entries of a folder; none if it is missing."""
        fs, path = self._hadoop(name)
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in names if not n.startswith((".", "_")))

    # -- snapshots -----------------------------------------------------------
    def _snapshot_number(self, name: str) -> int:
        """Number of the table's latest snapshot, 0 without one.

        The number noted beside the snapshots may lag behind, so later ones are looked for.
        """
        noted = self._text(f"{name}/_snapshots/_latest")
        number = int(noted) if noted else max((int(n.removesuffix(".json")) for n in self._list(f"{name}/_snapshots")), default=0)
        while True:
            fs, following = self._hadoop(f"{name}/_snapshots/{number + 1:012d}.json")
            if not fs.exists(following):
                return number
            number += 1

    def _text(self, name: str) -> str | None:
        fs, path = self._hadoop(name)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put_text(self, name: str, text: str) -> None:
        fs, path = self._hadoop(name)
        stream = fs.create(path, True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def folders(self, name: str) -> list[str] | None:
        """The folders, under the table's own, that make up its latest snapshot; ``None`` if there is no such table."""
        number = self._snapshot_number(name)
        if number:
            return json.loads(self._text(f"{name}/_snapshots/{number:012d}.json"))
        if any(not entry.startswith("version=") for entry in self._list(name)):
            raise RuntimeError(f"{self.path(name)} holds files but no snapshot; read them and adopt() them into a new warehouse")
        return None

    def _publish(self, name: str, folders: Sequence[str], after: int) -> None:
        """Make ``folders`` the table's content, provided that snapshot ``after`` is still the latest."""
        draft, number = f"{name}/_snapshots/_draft-{uuid.uuid4().hex}", after + 1
        self._put_text(draft, json.dumps(sorted(folders)))
        fs, source = self._hadoop(draft)
        _, target = self._hadoop(f"{name}/_snapshots/{number:012d}.json")
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"another job published {self.path(name)} at the same time; run this one again")
        self._put_text(f"{name}/_snapshots/_latest", str(number))

    def unused_folders(self, name: str) -> list[str]:
        """Paths of versions that the latest snapshot does not use, for the storage's own clean-up.

        Jobs still reading an older snapshot, or writing a new one, may need them.
        """
        used = {folder.split("/")[0] for folder in self.folders(name) or []}
        return [f"{self.path(name)}/{v}" for v in self._list(name) if v not in used]

    def _value(self, folder: str):
        """The partition value that a folder's name gives."""
        raw = folder.rsplit("=", 1)[1]
        if raw == NO_VALUE:
            return None
        return int(raw) if f"/{BUCKET}=" in folder else dt.date.fromisoformat(raw)

    def partition_values(self, name: str) -> list:
        """The partitions table ``name`` holds, read from its snapshot (no Spark job).

        ``None`` stands for the partition of rows without a day.
        """
        return sorted({self._value(f) for f in self.folders(name) or []}, key=lambda v: (v is not None, v))

    # -- reading and writing -------------------------------------------------
    def read(self, name: str, parts: Sequence | None = None) -> DataFrame:
        """The table's rows with its declared columns (a derived partition column is dropped).

        ``parts`` limits the table to those partitions: days, or buckets of stations.
        ``None`` in the list selects the rows without a day. Other folders are not even listed.
        """
        spec, folders = self.spec(name), self.folders(name)
        if folders is None:
            raise ValueError(f"there is no table {name} in {self.root}")
        chosen = [f for f in folders if parts is None or self._value(f) in parts]
        if not chosen:
            return self.spark.createDataFrame([], spec.schema)
        schema = T.StructType([*spec.stored_schema().fields, T.StructField("version", T.StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*(f"{self.path(name)}/{f}" for f in chosen)).select(*spec.schema.fieldNames())

    def _prepared(self, df: DataFrame, spec: TableSpec, ranges: bool) -> DataFrame:
        limits = station_text_limits() if spec.schema == LOCATIONS else None
        df = conform(df, spec.schema, extra="error", max_text_bytes=limits)
        df = df.withColumn(spec.partition_by, spec.partition())
        order = [c for c in ("location_id",) if c in df.columns]
        return (cluster_ranges if ranges else cluster)(df, spec.partition_by, order)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", dynamic: bool = False, ranges: bool = False) -> None:
        """Write ``df`` with the table's declared columns and layout, then publish it.

        ``mode`` is ``overwrite`` or ``append``. ``dynamic`` replaces only the
        partitions present in ``df`` instead of the whole table. ``df`` may read the
        table itself. ``ranges`` gives the files of a large partition separate ranges of
        stations, at the price of reading ``df`` twice.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode!r}; use overwrite or append")
        spec, before = self.spec(name), self._snapshot_number(name)
        old = (self.folders(name) or []) if mode == "append" or dynamic else []
        version = f"version={uuid.uuid4().hex}"
        self._prepared(df, spec, ranges).write.partitionBy(spec.partition_by).parquet(f"{self.path(name)}/{version}")
        new = [f"{version}/{part}" for part in self._list(f"{name}/{version}")]
        if mode == "overwrite":
            replaced = {self._value(f) for f in new}
            old = [f for f in old if self._value(f) not in replaced]
        self._publish(name, old + new, before)
        pieces = Counter(map(self._value, old + new))
        crowded = [value for value, count in pieces.items() if count > MAX_PIECES]
        if crowded:
            self.write(self.read(name, crowded), name, "overwrite", dynamic=True)

    def scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result of this run under ``_work/`` and read it back.

        Materializing in the shared warehouse cuts the lineage: every consumer
        reads the files, and a lost executor does not recompute the upstream.
        ``tidy`` removes it at the end of the job.
        """
        folder = f"_work/{name}-{uuid.uuid4().hex}"
        self._scratch.append(folder)
        df.write.parquet(self.path(folder))
        return self.spark.read.schema(df.schema).parquet(self.path(folder))

    def tidy(self) -> None:
        """Remove the intermediate results that this object wrote."""
        while self._scratch:
            fs, path = self._hadoop(self._scratch.pop())
            fs.delete(path, True)

    def create_empty(self, name: str) -> None:
        """Make ``name`` an empty table."""
        self._publish(name, [], self._snapshot_number(name))

    def touched(self, rows: DataFrame, name: str) -> list:
        """The partitions of table ``name`` that ``rows`` belong to; the calendar or the buckets keep them few."""
        return [r[0] for r in rows.select(self.spec(name).partition()).distinct().collect()]

    def adopt(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the current content of table ``name`` (e.g. migrating an existing table)."""
        self.write(rows, name, "overwrite")

    # -- table management ----------------------------------------------------
    def table_names(self) -> list[str]:
        names = []
        for base in (LOCATIONS_TABLE, MEASUREMENTS_TABLE):
            names += [base, base + STAGING_SUFFIX]
        return names

    def row_counts(self) -> DataFrame:
        """One row per managed table: ``table_name``, ``row_count``."""
        frames = [
            self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in self.table_names()
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def ensure_tables(self) -> DataFrame:
        """Create missing targets and staging twins empty; existing tables keep their rows."""
        for name in self.table_names():
            if not self.exists(name):
                self.create_empty(name)
        return self.row_counts()

    def reset_tables(self) -> DataFrame:
        """Recreate both targets and their staging twins empty, and forget the polls that filled them."""
        for name in self.table_names():
            self.create_empty(name)
        for name in (LOCATION_POLLS_TABLE, MEASUREMENT_POLLS_TABLE):
            if self.exists(name):
                self.create_empty(name)
        return self.row_counts()

    # -- loads ---------------------------------------------------------------
    def load(self, batch: DataFrame, name: str, mode: str = "upsert", key: Sequence[str] | None = None) -> DataFrame:
        """Load ``batch`` into table ``name`` and return the published table.

        ``replace`` discards stored rows; ``append`` adds the batch without
        comparing keys; ``upsert`` replaces every stored row whose key is in the
        batch (whole rows, nulls included) and inserts the batch.
        """
        if mode == "replace":
            self.write(batch, name, "overwrite")
        elif mode == "append":
            self.write(batch, name, "append")
        elif mode == "upsert":
            self.upsert(batch, name, key)
        else:
            raise ValueError(f"unknown load mode {mode!r}; use replace, append or upsert")
        return self.read(name)

    def rewrite(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with rows that may be computed from it."""
        self.write(rows, name, "overwrite")
        return self.read(name)

    def quarantine(self, rejects: DataFrame, staged: bool = False, table: str = REJECTS_TABLE) -> None:
        """Append rejected requests that the rejects table ``table`` does not hold yet.

        The table is partitioned by fetch day, so the check for requests already
        quarantined reads only the days of this batch; a rerun adds nothing.
        ``staged`` says the rows already come from a written table. Writers that
        run at the same time need a table each; ``rejected`` reads them together.
        """
        if not staged:
            rejects = self.stage(rejects, table)
        if self.exists(table):
            days = self.touched(rejects, table)
            if not days:
                return
            known = self.read(table, days).select("request_id")
            rejects = rejects.join(known.hint("merge"), "request_id", "left_anti")
        self.write(rejects, table, "append")

    def rejected(self) -> DataFrame:
        """Every quarantined request once, whichever load or stream set it aside."""
        rows = self.spark.createDataFrame([], REJECTS)
        for table in REJECT_TABLES:
            if self.exists(table):
                rows = rows.unionByName(self.read(table))
        return rows.dropDuplicates(["request_id"])

    def stage(self, batch: DataFrame, name: str) -> DataFrame:
        """Fill ``<name>_stg`` with the batch in place of the last one; returns the staged rows."""
        staging = name + STAGING_SUFFIX
        self.write(batch, staging, "overwrite")
        return self.read(staging)

    def upsert(self, batch: DataFrame, name: str, key: Sequence[str] | None = None, staged: bool = False) -> None:
        """Whole-row upsert on ``key`` that rewrites only the touched partitions.

        ``staged`` says the batch is already materialized (read from a written
        table that the upsert does not touch), so it is not staged again.
        """
        spec = self.spec(name)
        key = list(spec.key if key is None else key)
        if not key:
            raise ValueError("an upsert needs at least one key column")
        rows = batch if staged else self.stage(batch, name)
        if not self.exists(name):
            # Nothing stored yet: the staged batch is the whole table.
            self.write(rows, name, "overwrite")
            return
        parts = self.touched(rows, name) if staged else self.partition_values(name + STAGING_SUFFIX)
        if parts:
            self.write(merge_rows(self.read(name, parts), rows, key), name, "overwrite", dynamic=True)
