"""Alarms for stations that have delivered nothing new for a day, raised while responses land.

A sign of life is an accepted poll with a fresh reading; one that only repeats an old
reading is none. The latest landing seen is the clock, so an alarm needs no later word
from the station itself. Responses are expected in the order of their landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brisa.functions.payload import keep_rows
from brisa.functions.timefmt import stamp
from brisa.plans.monitoring import STALE_AFTER_HOURS, polls_with_age
from brisa.session import new_run_dir
from brisa.sinks.warehouse import HEARD_TABLE, SILENCES_TABLE, Warehouse
from brisa.sources.tables import spread, table_path
from brisa.streaming.ingest import landing_stream

#: A station that is silent for longer raises an alarm.
SILENCE = "INTERVAL 1 DAY"


def signs_of_life(responses: DataFrame) -> DataFrame:
    """First and last sign of life per station and hour of landing: ``location_id``, ``first``, ``last``.

    A silence is longer than an hour, so what lies between the two does not matter.
    """
    polls = polls_with_age(responses, "landed_at")
    fresh = keep_rows(polls, F.coalesce(F.col("age_hours") <= STALE_AFTER_HOURS, F.lit(True)))
    hours = fresh.groupBy("location_id", stamp(F.col("landed_at"), "hour").alias("_hour"))
    return hours.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).drop("_hour")


def watch_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Raise the alarms due by the batch's latest landing, and end those of stations heard again.

    Silences are stored before the stations' last signs of life. If the job stops
    between the two, repeating the batch finds the same silences.
    """
    clock = batch.agg(F.max("landed_at")).first()[0]
    if clock is None:
        return
    for name in (HEARD_TABLE, SILENCES_TABLE):
        if not wh.exists(name):
            wh.create_empty(name)
    heard = wh.read(HEARD_TABLE)
    # What is not later than a station's last sign of life, such as a copy landed again, tells nothing new.
    signs = signs_of_life(batch).join(heard, "location_id", "left").filter("last_heard is null or last > last_heard")
    signs = wh.scratch(signs.select("location_id", F.greatest("first", "last_heard").alias("first"), "last"), "signs_of_life")

    station = Window.partitionBy("location_id").orderBy("first", "last")
    line = heard.selectExpr("location_id", "last_heard as first", "last_heard as last").union(signs).withColumn("resumed_at", F.lead("first").over(station))
    until = F.coalesce("resumed_at", F.lit(clock))
    silences = line.filter(until > F.col("last") + F.expr(SILENCE)).select("location_id", F.col("last").alias("last_heard"), "resumed_at")
    # Alarms already raised are only touched when they end.
    raised = wh.read(SILENCES_TABLE).select("location_id", "last_heard", F.lit(True).alias("_raised"))
    news = silences.join(raised, ["location_id", "last_heard"], "left").filter("_raised is null or resumed_at is not null")
    wh.upsert(news.drop("_raised"), SILENCES_TABLE)
    wh.upsert(signs.groupBy("location_id").agg(F.max("last").alias("last_heard")), HEARD_TABLE)
    wh.tidy()


def watch_stations(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the table of silences; an alarm is a row without ``resumed_at``.

    With ``available_now`` it processes what has landed and stops; otherwise it
    triggers every ``processing_time``. A stopped stream goes on from its checkpoint.
    """
    source = landing_stream(spark, landing, max_files_per_trigger)
    writer = source.writeStream.foreachBatch(lambda df, _batch_id: watch_batch(wh, spread(df)))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Watch the landed responses as a stream; returns every silence once caught up."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    watch_stations(spark, table_path(root, "responses"), wh, wh.root + "/_checkpoints/silences").awaitTermination()
    return wh.read(SILENCES_TABLE)
