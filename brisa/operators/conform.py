"""Fitting a batch to a table's declared columns before it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.schemas import MAX_TEXT_BYTES


def conform(
    df: DataFrame,
    schema: T.StructType,
    extra: str = "error",
    max_text_bytes: dict[str, int] | None = None,
) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in its order and types.

    Columns are matched by name; a declared column the batch lacks is filled
    with nulls; values are cast to the declared type. A batch column the table
    does not declare fails the call (``extra="error"``) or is dropped
    (``extra="drop"``). Text columns listed in ``max_text_bytes`` fail the job
    when a value is wider than its limit in UTF-8 bytes.
    """
    if extra not in ("error", "drop"):
        raise ValueError("extra must be 'error' or 'drop'")
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown and extra == "error":
        raise ValueError(f"columns {unknown} are not declared by the table")
    cols = []
    for f in schema.fields:
        value = F.col(f"`{f.name}`").cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        limit = (max_text_bytes or {}).get(f.name)
        if limit is not None:
            value = F.when(
                F.coalesce(F.octet_length(value) > limit, F.lit(False)),
                F.raise_error(F.concat(F.lit(f"{f.name} wider than {limit} bytes: "), value)),
            ).otherwise(value).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def station_text_limits() -> dict[str, int]:
    """The declared byte widths of the dimension's text columns."""
    return {c: MAX_TEXT_BYTES for c in ("name", "country", "city", "sensor_type")}
