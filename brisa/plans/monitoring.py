"""Monitoring jobs over the landing table and the stored tables.

They watch the fetches (failures, retries, late landings, outages), the
readings (gaps, stale or negative values, completeness) and the stored tables
(conflicting keys, drift from the landed data). Aggregations run with map-side
partial aggregation; ordered scans per station use the bucketed scans of
``brisa.operators.scan``, so a busy station never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.payload import keep_rows
from brisa.functions.timefmt import epoch_micros, micros_between, parse_utc, stamp
from brisa.operators import readings as rd
from brisa.operators import responses as rs
from brisa.operators.scan import max_before, previous_row
from brisa.operators.stations import flatten_locations as flatten_snapshots
from brisa.schemas import MEASURES
from brisa.session import new_run_dir
from brisa.sinks.warehouse import Warehouse
from brisa.sources.tables import read_table

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
# Landing later than this after the fetch counts as late.
LATE_AFTER_SECONDS = 3_600
# Blocks of 1, 2, 4, ... seconds that divide an hour.
HOUR_LEVELS = 12
# Longer blocks, in hours: an hour, a day, 32 days, 1,024 days.
BLOCK_HOURS = (1, 24, 24 * 32, 24 * 1024)
# Fetches younger than their newest reading by more than this are stale.
STALE_AFTER_HOURS = 24
# Days the stored table and the landing both cover, compared by reconcile.
RECONCILE_FROM = dt.date(2024, 3, 1)
RECONCILE_TO = dt.date(2024, 3, 10)


def _requests(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Landed responses, one row per request, with only the columns asked for."""
    return rs.dedupe_responses(read_table(spark, root, "responses").select("request_id", *cols))


def _micros_between(later: str, earlier: str):
    return micros_between(F.col(later), F.col(earlier))


def _epoch_micros(col: str):
    return epoch_micros(F.col(col))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per station and endpoint: requests, successes, HTTP and network errors, attempts."""
    req = _requests(spark, root, "location_id", "endpoint", "status", "attempts", "fetched_at")
    return req.groupBy("location_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("network_errors"),
        F.sum(F.col("attempts").cast("bigint")).alias("attempts"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Fetches landed more than once, with their number of copies."""
    landed = read_table(spark, root, "responses").select("request_id")
    return landed.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def landing_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of fetch and endpoint: responses, late landings and the longest delay in seconds."""
    req = _requests(spark, root, "endpoint", "fetched_at", "landed_at")
    delay = (_micros_between("landed_at", "fetched_at") / MICROS_PER_SECOND).cast("double")
    return req.withColumn("_delay", delay).groupBy(F.to_date("fetched_at").alias("date"), "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def _block(width: int, number: Column, level: int = HOUR_LEVELS, part: Column | None = None) -> Column:
    """A span of ``width`` hours, or one of the parts of 2 ** ``level`` seconds within an hour."""
    part = F.lit(0) if part is None else part
    return F.struct(F.lit(width).alias("width"), number.alias("number"), F.lit(level).alias("level"), part.alias("part"))


def _blocks_between(width: int, own: Column, end: Column) -> Column:
    """All blocks of ``width`` hours behind number ``own`` up to ``end``; none if that is not later."""
    numbers = F.filter(F.sequence(own, F.greatest(own, end)), lambda number: number > own)
    return F.transform(numbers, lambda number: _block(width, number))


def blocks_within(hour: Column, second: Column) -> tuple[Column, Column]:
    """Blocks of an hour that hold a ``second`` of it, the whole hour included, and those that cover the seconds after it."""
    parts = [F.shiftright(second, level) for level in range(HOUR_LEVELS)]
    # Of two seconds, the later one has the first bit that differs set: it stands in an odd
    # part, and the earlier one in the even part before it.
    held = [F.when(part % 2 == 1, _block(1, hour, level, part)) for level, part in enumerate(parts)]
    after = [F.when(part % 2 == 0, _block(1, hour, level, part + 1)) for level, part in enumerate(parts)]
    return F.array_compact(F.array(_block(1, hour), *held)), F.array_compact(F.array(*after))


def hours_after(hour: Column, last: Column) -> dict[int, Column]:
    """Blocks by their width that hold every hour after ``hour`` up to ``last`` just once, and none before."""
    blocks = {}
    for width, wider in zip(BLOCK_HOURS, [*BLOCK_HOURS[1:], None]):
        own, end = F.floor(hour / width), F.floor(last / width)
        if wider:
            end = F.least(end, (F.floor(hour / wider) + 1) * (wider // width) - 1)
        blocks[width] = _blocks_between(width, own, end)
    return blocks


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Responses that landed after a newer fetch of the same station and endpoint.

    ``overtaken`` counts the responses with a later fetch that landed earlier.
    A bucketed scan in landing order first finds each response's latest fetch
    time among earlier landings; only responses overtaken that way are late.
    The time after a late fetch is then covered by blocks: in its own hour at most one
    block of each power of two seconds, then the hours left of its day, the days left
    of its 32 days, and so on. Every poll stands in the blocks that hold it, and running
    counts tell how many polls of a block landed before the late response. A late
    response takes a few dozen rows at most, however late it is, so the work grows in
    line with the polls after an outage too. The counts run within an hour of
    landings; only the hours' totals are summed along a block.
    """
    req = _requests(spark, root, "location_id", "endpoint", "fetched_at", "landed_at").dropna()
    group = ["location_id", "endpoint"]
    scanned = max_before(
        req.withColumn("_landed_us", _epoch_micros("landed_at")),
        group,
        "_landed_us",
        F.col("fetched_at"),
        stamp(F.col("landed_at"), "hour"),
        "_newest_before",
        unique_order=False,
    )
    late = keep_rows(scanned, F.col("_newest_before") > F.col("fetched_at")).drop("_landed_us")
    late = Warehouse(spark, new_run_dir(spark, "late")).scratch(late, "late")  # few rows, read several times below

    hour, newest_hour = [F.floor(_epoch_micros(c) / MICROS_PER_HOUR) for c in ("fetched_at", "_newest_before")]
    second = F.minute("fetched_at") * 60 + F.second("fetched_at")
    columns = ["request_id", *group, "fetched_at", "landed_at"]
    req_hours = req.withColumn("_hour", hour).withColumn("_second", second)
    late_hours = late.withColumn("_hour", hour).withColumn("_second", second).withColumn("_last", newest_hour)
    held, after = blocks_within(F.col("_hour"), F.col("_second"))
    first, *wider = hours_after(F.col("_hour"), F.col("_last")).values()

    def line(asked: Column, blocks: Column) -> DataFrame:
        late_rows = late_hours.select(*columns, F.explode(asked).alias("_block")).withColumn("_poll", F.lit(0))
        return late_rows.unionByName(req_hours.select(*columns, F.explode(blocks).alias("_block")).withColumn("_poll", F.lit(1)))

    # At one landing time the late responses come first, so only earlier landings count.
    def earlier(*by: str) -> Column:
        return F.sum("_poll").over(Window.partitionBy(*group, "_block", *by).orderBy("landed_at", "_poll").rowsBetween(Window.unboundedPreceding, 0))

    short = line(F.concat(after, first), held).withColumn("_count", earlier()).filter(F.col("_poll") == 0)

    # Longer blocks can hold very many polls of a station, so these are counted by the hour they landed in.
    long = line(F.concat(*wider), F.array(*[_block(width, F.floor(F.col("_hour") / width)) for width in BLOCK_HOURS[1:]]))
    long = long.withColumn("_landed", stamp(F.col("landed_at"), "hour"))
    along = Window.partitionBy(*group, "_block").orderBy("_landed").rowsBetween(Window.unboundedPreceding, -1)
    totals = long.groupBy(*group, "_block", "_landed").agg(F.sum("_poll").alias("_n"))
    totals = totals.select(*group, "_block", "_landed", F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"))
    inside = long.withColumn("_inside", earlier("_landed")).filter(F.col("_poll") == 0)
    long = inside.join(totals, [*group, "_block", "_landed"]).withColumn("_count", F.col("_inside") + F.col("_before"))
    counted = short.select(*columns, "_count").unionByName(long.select(*columns, "_count"))

    same_second = req.select(
        *group, F.date_trunc("second", "fetched_at").alias("_second"), F.col("fetched_at").alias("_f"), F.col("landed_at").alias("_l")
    )
    within = late.withColumn("_second", F.date_trunc("second", "fetched_at")).join(same_second, [*group, "_second"])
    within = within.filter((F.col("_f") > F.col("fetched_at")) & (F.col("_l") < F.col("landed_at")))
    both = counted.select(*columns, "_count").unionByName(within.select(*columns, F.lit(1).cast("bigint").alias("_count")))
    return both.groupBy(*columns).agg(F.sum("_count").cast("bigint").alias("overtaken"))


def outage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive failed fetches per station and endpoint.

    Each failure is tagged with the last success before it (a bucketed scan in
    fetch order); failures sharing that tag form one run, so runs come out of a
    plain aggregation.
    """
    req = _requests(spark, root, "location_id", "endpoint", "fetched_at", "status")
    group = ["location_id", "endpoint"]
    ok = F.col("status") == 200
    keyed = req.withColumn("_key", F.struct("fetched_at", "request_id"))
    tagged = max_before(keyed, group, "_key", F.when(F.coalesce(ok, F.lit(False)), F.col("_key")), stamp(F.col("fetched_at"), "hour"), "_last_ok")
    failures = tagged.filter(~F.coalesce(ok, F.lit(False)))
    return failures.groupBy(*group, "_last_ok").agg(
        F.min_by("request_id", "_key").alias("first_request_id"),
        F.min("fetched_at").alias("first_failure"),
        F.max("fetched_at").alias("last_failure"),
        F.count(F.lit(1)).alias("failures"),
    ).drop("_last_ok")


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours without an accepted readings poll between a station's first and last accepted poll.

    The scan runs over distinct (station, hour) pairs, so a station's group is
    bounded by the hours of the period, not by how often it was polled.
    """
    hours = rd.pivot_readings(read_table(spark, root, "responses")).select(
        "location_id", stamp(F.col("fetched_at"), "hour").alias("hour")
    ).distinct()
    w = Window.partitionBy("location_id").orderBy("hour")
    nxt = hours.withColumn("_next", F.lead("hour").over(w))
    span = (_micros_between("_next", "hour") / MICROS_PER_HOUR).cast("bigint")
    gaps = nxt.withColumn("_span", span).filter(F.col("_span") > 1)
    return gaps.select(
        "location_id",
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("_next")).alias("gap_end"),
        (F.col("_span") - 1).alias("hours"),
    )


def polls_with_age(responses: DataFrame, *keep: str) -> DataFrame:
    """Accepted polls, copies included, with their newest reading's time and its ``age_hours`` when fetched.

    Both are null for a poll that tells no time of its readings.
    """
    parsed = rs.parse_latest(responses.filter(F.col("status") == 200))
    accepted = keep_rows(parsed, F.col("reason").isNull())
    newest = F.array_max(F.transform(F.col("first.measurements"), lambda x: parse_utc(x["lastUpdated"])))
    rows = accepted.select("request_id", "location_id", "fetched_at", *keep, newest.alias("newest_reading"))
    return rows.withColumn("age_hours", (_micros_between("fetched_at", "newest_reading") / MICROS_PER_HOUR).cast("double"))


def stale_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted polls whose newest reading is more than a day older than the fetch."""
    polls = polls_with_age(read_table(spark, root, "responses")).dropDuplicates(["request_id"])
    return polls.filter(F.col("age_hours") > STALE_AFTER_HOURS)


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions: per station and measure, the newest non-null value and its fetch time.

    One aggregation per station picks all measures at once; its few rows are unpivoted after it.
    """
    rows = rd.pivot_readings(read_table(spark, root, "responses"), keep=("body",))
    newest = [
        F.max_by(F.struct(F.col(m).alias("value"), "fetched_at"), F.when(F.col(m).isNotNull(), F.struct("fetched_at", "body"))).alias(m)
        for m in MEASURES
    ]
    long = rows.groupBy("location_id").agg(*newest).unpivot(["location_id"], list(MEASURES), "parameter", "_b")
    return long.filter(F.col("_b").isNotNull()).select("location_id", "parameter", "_b.value", "_b.fetched_at")


def measure_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station and stored measure: accepted polls, polls reporting it, and their ratio."""
    rows = rd.accepted_readings(read_table(spark, root, "responses"))
    per_station = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("polls"), *[F.count(m).alias(m) for m in MEASURES]
    )
    long = per_station.unpivot(["location_id", "polls"], list(MEASURES), "parameter", "reported")
    return long.select(
        "location_id", "parameter", "polls", "reported", (F.col("reported") / F.col("polls")).alias("ratio")
    )


def approx_stations_reporting(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations with an accepted readings poll per UTC day (HyperLogLog++)."""
    rows = rd.pivot_readings(read_table(spark, root, "responses")).select("location_id", F.to_date("fetched_at").alias("date"))
    # Station ids are close integers; mixing them through xxhash64 first keeps
    # the sketch's small-count estimate from running low on correlated hashes.
    sketch = F.approx_count_distinct(F.xxhash64("location_id"), rsd)
    return rows.groupBy("date").agg(sketch.cast("double").alias("stations_est"))


def station_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Station snapshots whose details differ from the previous snapshot of the same requested station."""
    cols = ["name", "country", "city", "sensor_type", "longitude", "latitude"]
    flat = flatten_snapshots(read_table(spark, root, "responses")).select(
        "request_id", "requested_id", "fetched_at", *cols
    )
    with_prev = previous_row(flat, ["requested_id"], ["fetched_at", "request_id"], cols, stamp(F.col("fetched_at"), "hour"))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)), F.lit(c)) for c in cols]
    changed = F.concat_ws(",", *diffs)
    return (
        with_prev.filter(F.col("prev__found"))
        .select("request_id", "requested_id", "fetched_at", changed.alias("changed"))
        .filter(F.col("changed") != "")
    )


def measurement_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Station-day keys of the stored table holding several rows, and how many distinct ones."""
    m = read_table(spark, root, "aq_measurements")
    return (
        m.groupBy("location_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*MEASURES)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )


def reconcile_measurements(spark: SparkSession, root: str, start: dt.date = RECONCILE_FROM,
                           end: dt.date = RECONCILE_TO) -> DataFrame:
    """Stored day rows against what the landed responses give, per key, for the overlapping days."""
    # The days are cut on the fetch time, before any body is decoded.
    fetched = (F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("fetched_at") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    )
    responses = read_table(spark, root, "responses").filter(fetched & (F.col("status") == 200))
    accepted = keep_rows(rs.parse_latest(responses), F.col("reason").isNull())
    pivoted = accepted.select(
        "location_id", "fetched_at", "body", rd.normalized_readings(F.col("first.measurements")).alias("_r")
    ).select("location_id", "fetched_at", "body", *rd.measure_columns(F.col("_r")))
    in_days = F.col("date").between(F.lit(start), F.lit(end))
    landed = rd.latest_per_key(pivoted, "day").filter(in_days).select(
        "location_id", "date", F.struct(*MEASURES).alias("_landed")
    )
    stored = (
        read_table(spark, root, "aq_measurements")
        .filter(in_days & F.col("location_id").isNotNull())
        .groupBy("location_id", "date")
        .agg(F.countDistinct(F.struct(*MEASURES)).alias("_n"), F.min(F.struct(*MEASURES)).alias("_stored"))
    )
    joined = stored.join(landed, ["location_id", "date"], "full_outer")
    status = (
        F.when(F.col("_landed").isNull(), F.lit("only_stored"))
        .when(F.col("_n").isNull(), F.lit("only_landed"))
        .when((F.col("_n") == 1) & F.col("_stored").eqNullSafe(F.col("_landed")), F.lit("same"))
        .otherwise(F.lit("differ"))
    )
    return joined.select("location_id", "date", status.alias("status"))


def station_status(spark: SparkSession, root: str) -> DataFrame:
    """Per registry entry: the last fetch of each endpoint with its status, and the last accepted reading.

    A last fetch is the one with the latest ``fetched_at`` (ties to the greater
    request id); stations never fetched or never accepted show nulls.
    """
    landed = read_table(spark, root, "responses").select("request_id", "location_id", "endpoint", "fetched_at", "status")

    def last_of(endpoint: str):
        order = F.when(F.col("endpoint") == endpoint, F.struct("fetched_at", "request_id"))
        return F.max_by(F.struct("fetched_at", "status"), order)

    fetches = landed.groupBy("location_id").agg(last_of("latest").alias("_l"), last_of("locations").alias("_s"))
    readings = rd.pivot_readings(read_table(spark, root, "responses")).groupBy("location_id").agg(
        F.max("fetched_at").alias("last_accepted_reading")
    )
    stations = read_table(spark, root, "stations")
    return (
        stations.join(fetches, "location_id", "left")
        .join(readings, "location_id", "left")
        .select(
            "label",
            "location_id",
            F.col("_l.fetched_at").alias("last_latest_fetch"),
            F.col("_l.status").alias("last_latest_status"),
            F.col("_s.fetched_at").alias("last_locations_fetch"),
            F.col("_s.status").alias("last_locations_status"),
            "last_accepted_reading",
        )
    )
