"""The station registry and the request URLs it drives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.schemas import STATIONS

ENDPOINTS = ("locations", "latest")


def station_registry(df: DataFrame, label: str = "label", location_id: str = "location_id") -> DataFrame:
    """``(label, location_id)`` rows from any table holding the two columns."""
    return df.select(F.col(label).cast("string").alias("label"), F.col(location_id).cast("bigint").alias("location_id"))


def registry_from_pairs(spark: SparkSession, pairs: dict[str, int]) -> DataFrame:
    """A registry from a literal mapping of label to id."""
    return spark.createDataFrame(list(pairs.items()), STATIONS)


def request_url(base: str, endpoint, location_id) -> F.Column:
    """``base/endpoint/id`` with exactly one slash between parts; the id in decimal."""
    endpoint_col = endpoint if isinstance(endpoint, F.Column) else F.lit(endpoint)
    id_col = location_id if isinstance(location_id, F.Column) else F.col(location_id)
    return F.concat_ws(
        "/",
        F.lit(base.rstrip("/")),
        F.regexp_replace(endpoint_col, "^/+|/+$", ""),
        id_col.cast("bigint").cast("string"),
    )


def request_urls(registry: DataFrame, base: str, endpoints=ENDPOINTS) -> DataFrame:
    """One row per registry row and endpoint: ``label, location_id, endpoint, url``."""
    eps = F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint")
    return registry.select("label", "location_id", eps).withColumn(
        "url", request_url(base, F.col("endpoint"), F.col("location_id"))
    )
