"""Writing a batch to a relational warehouse over JDBC.

JDBC targets get the two load modes that need no key comparison on the
Spark side: ``replace`` (truncate and insert, keeping the target's declared
columns) and ``append``. Rows are inserted in parallel by the batch's
partitions, ``batch_size`` rows per round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from brisa.operators.conform import conform


def write_jdbc(df: DataFrame, url: str, table: str, schema: StructType, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Load ``df`` into ``table`` at ``url``: ``append`` or ``replace``.

    The batch is first fitted to the table's declared columns. ``replace``
    truncates the table rather than dropping it, so its declared types stay.
    ``partitions`` bounds the number of concurrent connections.
    """
    if mode not in ("append", "replace"):
        raise ValueError("JDBC targets support 'append' and 'replace'")
    rows = conform(df, schema)
    if partitions:
        rows = rows.coalesce(partitions)
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if mode == "replace":
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
