"""Station dimension maintenance: one current row per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.schemas import LOCATIONS

# Tie-break order after last_updated when two rows of a station compete.
TIE_BREAK = ("name", "country", "city", "sensor_type", "longitude", "latitude")


def current_locations(locations: DataFrame) -> DataFrame:
    """Per non-null ``location_id``, the row with the latest ``last_updated``.

    A null ``last_updated`` is oldest; remaining ties go to the greatest row on
    name, country, city, sensor_type, longitude, latitude, nulls lowest. The
    aggregation keeps one candidate per station and task before the shuffle.
    """
    cols = LOCATIONS.fieldNames()
    rank = F.struct("last_updated", *TIE_BREAK)
    best = F.max_by(F.struct(*cols[1:]), rank).alias("_best")
    return (
        locations.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(best)
        .select("location_id", *[F.col(f"_best.{c}").alias(c) for c in cols[1:]])
    )
