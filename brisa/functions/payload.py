"""Column functions that decode landed JSON bodies.

Bodies are decoded JVM-side with ``from_json`` against a minimal schema, so
the reader skips every field a job does not use. A body the reader flags as
corrupt is either not JSON at all or JSON whose shape differs from the schema
(``results`` given as a string, say). Only those rare rows are parsed a second
time, as a VARIANT, to tell the two apart and to still read their first result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.schemas import READING_ITEM

# JSON reader options: strict JSON, no single-quoted strings.
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

# Field that follows a body while it is read.
END = "_end_of_body"

# Element schemas of the first result, per endpoint. Fields are read as text.
LATEST_ELEMENT = f"struct<measurements:array<{READING_ITEM}>>"
LOCATIONS_ELEMENT = (
    "struct<id:variant,name:string,country:string,city:string,sensorType:string,"
    "coordinates:struct<latitude:string,longitude:string>,lastUpdated:string>"
)


def with_first_result(df: DataFrame, element_ddl: str, body: str = "body", prefix: str = "") -> DataFrame:
    """Decode ``body`` and add ``json_ok``, ``n_results`` and ``first`` (names after ``prefix``).

    ``json_ok`` is true when the body is a JSON text; ``n_results`` is the length
    of ``results`` when it is a list, else 0; ``first`` is its first element
    typed by ``element_ddl`` (null when there is none).
    """
    # The reader stops after the first value and says nothing of what follows. So the body is read as one
    # field of an object whose last field is only reached if the body is a single, complete value.
    payload_ddl = f"struct<body:struct<results:array<{element_ddl}>>,{END}:boolean,_corrupt:string>"
    decoded = f"_{prefix}payload"
    whole = F.concat(F.lit('{"body":'), F.col(body), F.lit(f',"{END}":true}}'))
    parsed = df.withColumn(decoded, F.from_json(whole, payload_ddl, JSON_OPTIONS))
    corrupt = F.col(f"{decoded}._corrupt").isNotNull()
    variant = F.try_parse_json(whole)
    results_variant = F.try_variant_get(variant, "$.body.results", "array<variant>")
    ended = F.when(corrupt, F.try_variant_get(variant, f"$.{END}", "boolean")).otherwise(F.col(f"{decoded}.{END}"))
    json_ok = F.coalesce(ended, F.lit(False))
    results = F.col(f"{decoded}.body.results")

    def length(arr: Column) -> Column:
        return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))

    n_results = F.when(corrupt, length(results_variant)).otherwise(length(results))
    first = F.when(corrupt, F.try_variant_get(variant, "$.body.results[0]", element_ddl)).otherwise(
        F.get(results, 0)
    )
    return (
        parsed.withColumn(prefix + "json_ok", json_ok)
        .withColumn(prefix + "n_results", n_results)
        .withColumn(prefix + "first", first)
        .drop(decoded)
    )


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)`` for conditions over decoded payload columns.

    A plain filter is pushed below the projection that decodes the body, and
    the optimizer then copies the decoding into the predicate, parsing every
    body several times. Keeping rows through a generator (an array of zero or
    one row, exploded) is not crossed by predicate pushdown, so each body is
    decoded once.
    """
    row = F.when(condition, F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.select(F.explode(F.array_compact(F.array(row))).alias("_kept")).select("_kept.*")


def json_integer(value: Column) -> Column:
    """A JSON value kept as VARIANT, as BIGINT when it is a JSON integer; else null.

    A quoted number, a fraction, null or an absent key all give null.
    """
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


# A number written as text: optional sign, digits with an optional fraction,
# an optional exponent, and blanks around it.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def numeric_value(text: Column) -> Column:
    """A reading's value as DOUBLE: a JSON number or numeric text; else null."""
    return F.when(text.rlike(NUMERIC_TEXT), text.cast("double"))


def is_bad_value(text: Column) -> Column:
    """True for a present value that is neither a JSON number nor numeric text."""
    return text.isNotNull() & ~text.rlike(NUMERIC_TEXT)


def json_double(text: Column) -> Column:
    """A coordinate read as text, as DOUBLE when it is a JSON number, else null."""
    return numeric_value(text)
