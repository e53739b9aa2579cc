"""Structured Streaming loads: landed responses folded into the warehouse as they arrive.

Each micro-batch (``foreachBatch``) is folded by ``plans.folds``, so the final
tables equal one batch load over everything landed, however the rows fall into
micro-batches. Progress lives in the stream's checkpoint, so a stopped stream
resumes where it left off. The winning polls are kept in side tables of the
warehouse instead of a state store, and scheduled runs can use them as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brisa.plans.folds import fold_all, fold_locations, fold_readings, fold_rejects
from brisa.plans.loads import seeded_warehouse
from brisa.schemas import RESPONSES
from brisa.session import new_run_dir
from brisa.sinks.warehouse import LOCATIONS_TABLE, MEASUREMENTS_TABLE, REJECTS_TABLE, Warehouse
from brisa.sources.tables import spread, table_path


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed ``responses`` rows from a folder, or from one Parquet file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


FOLDS = {"readings": fold_readings, "locations": fold_locations, "rejects": fold_rejects, "all": fold_all}


def start_ingest(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, kind: str = "readings",
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that folds ``landing`` into the warehouse.

    ``kind`` is ``readings``, ``locations``, ``rejects``, or ``all`` (both
    tables and the quarantine from one decode of each body). With
    ``available_now`` the stream processes what has landed and stops; otherwise
    it triggers every ``processing_time``.
    """
    fold = FOLDS[kind]
    endpoint = {"readings": "latest", "locations": "locations"}.get(kind)
    source = landing_stream(spark, landing, max_files_per_trigger)
    if endpoint:
        source = source.filter(F.col("endpoint") == endpoint)
    writer = source.writeStream.foreachBatch(lambda df, _batch_id: fold(wh, spread(df))).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _run(wh: Warehouse, spark: SparkSession, root: str, kind: str) -> None:
    query = start_ingest(spark, table_path(root, "responses"), wh, wh.root + "/_checkpoints/" + kind, kind)
    query.awaitTermination()


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed readings into the stored fact table; returns the table once caught up."""
    wh = seeded_warehouse(spark, root, tables=(MEASUREMENTS_TABLE,))
    _run(wh, spark, root, "readings")
    return wh.read(MEASUREMENTS_TABLE)


def incremental_ingest_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed readings into a new hour-grain table; returns it once caught up."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), grain="hour")
    wh.create_empty(MEASUREMENTS_TABLE)
    _run(wh, spark, root, "readings")
    return wh.read(MEASUREMENTS_TABLE)


def incremental_locations(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed station details into the stored dimension; returns it once caught up."""
    wh = seeded_warehouse(spark, root, tables=(LOCATIONS_TABLE,))
    _run(wh, spark, root, "locations")
    return wh.read(LOCATIONS_TABLE)


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unloadable responses continuously; returns the rejects table once caught up."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _run(wh, spark, root, "rejects")
    return wh.read(REJECTS_TABLE)
