"""Describing tables: columns, types, row counts and a few sample rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_inspect(spark: SparkSession, tables: dict[str, DataFrame], show_rows: int = 20) -> DataFrame:
    """One row per column of each table: table_name, column_name, ordinal, data_type, row_count.

    The column list comes from each table's schema (metadata, not data).  All row
    counts are computed by a single Spark job, one global aggregate per table
    unioned together.  When ``show_rows`` is positive up to that many arbitrary rows
    of each table are printed.
    """
    columns = spark.createDataFrame(
        [
            (name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        "table_name string, column_name string, ordinal int, data_type string",
    )
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name, df in tables.items()],
    )
    if show_rows > 0:
        for name, df in tables.items():
            print(f"-- {name}")
            df.show(show_rows, truncate=40)
    return columns.join(counts, "table_name", "left").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count"
    )
