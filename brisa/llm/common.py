"""Helpers shared by the corpus operators: words, stored tables, running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.session import new_run_dir

#: ASCII white space; every other character belongs to a word.
SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"

#: Spark's setting that removes a query's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (null: 0), by keeping the first character of each word."""
    first_letters = F.regexp_replace(text, f"[{SPACE}]*([^{SPACE}]?)[^{SPACE}]*", "$1")
    return F.coalesce(F.length(first_letters), F.lit(0)).cast("long")


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One corpus table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    It cuts the lineage, survives lost executors, and lets the planner see the
    real size of a small table before it chooses a broadcast join. The shuffle
    files behind it are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'corpus')}/{name}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as an even number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(2**53)


def running_total(df: DataFrame, by: Sequence[str], order: str, value: str, out: str, rows: int) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before this one within ``by``.

    The order is that of the evenly spread hash column ``order``, cut into about
    the square root of ``rows`` buckets. Only bucket totals are summed along a
    whole group, so no task sorts a group, however large it is.
    """
    buckets = max(1, round(rows**0.5))
    keys = [*by, "_bucket"]
    spread = df.withColumn("_bucket", F.pmod(F.col(order), F.lit(buckets)))
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    along = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    totals = spread.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    totals = totals.select(*keys, (F.sum("_sum").over(along) - F.col("_sum")).alias("_earlier"))
    joined = spread.withColumn("_inside", F.sum(value).over(inside) - F.col(value)).join(totals, keys)
    return joined.select(*df.columns, (F.col("_earlier") + F.col("_inside")).alias(out))
