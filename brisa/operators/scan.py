"""Ordered scans per group that stay parallel when one group is huge.

A window partitioned by station alone sends all of a busy station's rows to
one task. These operators cut every group into time buckets (an hour by
default): the ordered window runs per (group, bucket), bucket summaries carry
what came before, and a join stitches the two. Work per task is bounded by
the rows of one group in one bucket, and only the summaries (one row per group
and bucket) are scanned per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column,
    bucket: Column,
    out: str,
    unique_order: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the same group.

    Earlier means a smaller ``order``. ``order`` must be unique within a group
    when ``unique_order`` (any orderable type); otherwise it must be numeric and
    rows that tie are not earlier than each other. ``bucket`` must never
    decrease as ``order`` grows. Null values are ignored; ``out`` is null when
    no earlier row has a value.
    """
    group = list(group)
    tagged = df.withColumn("_v", value).withColumn("_b", bucket)
    if unique_order:
        frame = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    else:
        frame = Window.partitionBy(*group, "_b").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max("_v").over(frame))

    per_bucket = tagged.groupBy(*group, "_b").agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_before", F.max("_bmax").over(earlier)).drop("_bmax")

    joined = local.join(carried, [*group, "_b"], "left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before"))).drop("_v", "_b", "_local", "_before")


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the values of the previous row in the group.

    Rows are ordered by ``order_cols``, which must be unique within a group.
    The first row of a group gets nulls, and ``prev__found`` tells the two apart.
    """
    group = list(group)
    key = F.struct(*[F.col(c) for c in order_cols])
    keyed = df.withColumn("_key", key)
    with_prev = max_before(keyed, group, "_key", F.col("_key"), bucket, "_prev_key")
    lookup = keyed.select(
        *[F.col(g).alias(f"_g_{g}") for g in group],
        F.col("_key").alias("_prev_key_l"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = [with_prev[g].eqNullSafe(lookup[f"_g_{g}"]) for g in group] + [with_prev["_prev_key"] == lookup["_prev_key_l"]]
    joined = with_prev.join(lookup, cond, "left")
    return joined.withColumn(prefix + "_found", F.col("_prev_key").isNotNull()).drop(
        "_key", "_prev_key", "_prev_key_l", *[f"_g_{g}" for g in group]
    )
