"""Table and payload schemas of the air-quality warehouse.

Every table the library reads or writes has an explicit schema here, so no
job depends on schema inference and every write produces the declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The stored measures of the fact table, in their declared column order.
MEASURES = (
    "temperature",
    "pressure",
    "humidity",
    "voc",
    "um025",
    "um003",
    "um005",
    "um050",
    "um100",
    "pm1",
    "pm10",
    "um010",
    "pm25",
)

# Station text columns are declared VARCHAR(100) and measured in UTF-8 bytes.
MAX_TEXT_BYTES = 100

# Display names of the country codes the daily report knows, code to name.
DEFAULT_COUNTRIES = (
    ("AR", "Argentina"),
    ("CL", "Chile"),
    ("BR", "Brasil"),
    ("BO", "Bolivia"),
    ("PE", "Perú"),
    ("EC", "Ecuador"),
    ("CO", "Colombia"),
)

STATIONS = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("location_id", T.LongType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("country_name", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

LOCATION_TEXT_COLUMNS = ("name", "country", "city", "sensor_type")


def measurements_schema(grain: str = "day") -> T.StructType:
    """Fact table schema; ``date`` is a DATE at day grain, a TIMESTAMP_NTZ at hour grain."""
    date_type = T.DateType() if grain == "day" else T.TimestampNTZType()
    return T.StructType(
        [T.StructField("location_id", T.LongType()), T.StructField("date", date_type)]
        + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    )


AQ_MEASUREMENTS = measurements_schema("day")
AQ_MEASUREMENTS_HOURLY = measurements_schema("hour")

REJECTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("Humidity", T.DoubleType()),
        T.StructField("PM10", T.DoubleType()),
        T.StructField("PM25", T.DoubleType()),
        T.StructField("PM1", T.DoubleType()),
    ]
)

# One row per scheduled run: the landing date it loaded and how many responses that were.
RUNS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("responses", T.LongType()),
    ]
)

# Station details that held from ``valid_from`` until just before ``valid_to`` (null: they still hold).
STATION_VERSIONS = T.StructType(
    [f for f in LOCATIONS if f.name != "last_updated"]
    + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]
)

# One row per UTC day, country and measure: the number of its values and a sketch of their distribution.
DAILY_SUMMARIES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)

# Times in which a station delivered nothing new; ``resumed_at`` is null while it is silent.
SILENCES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("last_heard", T.TimestampNTZType()),
        T.StructField("resumed_at", T.TimestampNTZType()),
    ]
)

# The minimal JSON schemas the payload parser asks for. Every leaf is read as
# text so that a quoted number, a bare number and junk can be told apart later;
# unused payload fields are skipped by the JSON reader.
READING_ITEM = "struct<parameter:string,value:string,lastUpdated:string>"
PAYLOAD_ELEMENT = (
    "struct<id:string,name:string,country:string,city:string,sensorType:string,"
    "coordinates:struct<latitude:string,longitude:string>,lastUpdated:string,"
    f"measurements:array<{READING_ITEM}>>"
)
PAYLOAD = f"struct<results:array<{PAYLOAD_ELEMENT}>,_corrupt:string>"
