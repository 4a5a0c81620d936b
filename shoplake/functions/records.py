"""Rows as JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_records(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object per row, with every column as a key in table order.

    NULLs are kept as ``null``; decimals, dates and times are written as strings
    (decimals with all their scale digits, e.g. "12.50"); integers and booleans
    as JSON numbers and booleans; non-ASCII text as itself.
    """
    names = columns or df.columns
    fields = []
    for f in df.schema.fields:
        if f.name not in names:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
