"""Reading the landed and stored tables.

Each table is one Parquet dataset named after the table under a root folder.
Reads use the declared schema, so a job never infers types and the scan reads
only the columns and row groups a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa import schemas

DECLARED = {
    "stations": schemas.STATIONS,
    "countries": schemas.COUNTRIES,
    "responses": schemas.RESPONSES,
    "locations": schemas.LOCATIONS,
    "aq_measurements": schemas.AQ_MEASUREMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with its declared columns.

    The landing table (``responses``) is spread over the cluster's cores when
    its files give fewer scan tasks than cores, since decoding bodies is the
    CPU-heavy step of most jobs.
    """
    schema = DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    return spread(df) if name == "responses" else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the default parallelism.

    A large landing table already has thousands of scan splits and is returned
    as is; a small one (one file, one row group) would otherwise be decoded by
    a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A warehouse table over JDBC, split into parallel range reads on ``partition_column``."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
