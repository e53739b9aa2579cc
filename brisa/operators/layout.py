"""Storage layout and inspection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster(df: DataFrame, by: str, sort_by: Sequence[str]) -> DataFrame:
    """Rows grouped for a write partitioned by ``by`` and ordered by ``sort_by`` in each file.

    Adaptive execution rebalances on ``by``: a large value spreads over several
    writer tasks, small ones share a task. Pair it with ``write.partitionBy(by)``.
    """
    return df.hint("rebalance", by).sortWithinPartitions(by, *sort_by)


def cluster_ranges(df: DataFrame, by: str, sort_by: Sequence[str]) -> DataFrame:
    """Like ``cluster``, but the files of a large ``by`` value hold separate ranges of ``sort_by``.

    A search for one station then opens a single file of each day. Finding the
    ranges reads ``df`` twice, so it suits rewrites of stored tables, not loads.
    """
    return df.repartitionByRange(by, *sort_by).sortWithinPartitions(by, *sort_by)


def bucketed_write(df: DataFrame, table: str, buckets: int, key: str, sort_by: Sequence[str] = ()):
    """Save ``df`` as a catalog table bucketed on ``key``, so joins on ``key`` need no shuffle."""
    writer = df.write.mode("overwrite").bucketBy(buckets, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order, for a person to inspect."""
    return df.orderBy(*order_by).limit(n)
