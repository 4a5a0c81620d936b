"""Reading the shop's source snapshots.

A folder holds one Parquet table per source table, named ``<table>.parquet``.
Tables are read with their declared schema, so types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import ALL_TABLES


def source_path(source_dir: str, table: str) -> str:
    """Path of a source table in a snapshot folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table with its declared schema; raises at once naming a missing table."""
    spec = ALL_TABLES[table]
    try:
        return spark.read.schema(spec.schema).parquet(source_path(source_dir, table))
    except Exception as exc:  # the analysis error names the path; say which table it is
        raise FileNotFoundError(f"source table {table!r} cannot be read from {source_dir}") from exc


class SourceTables:
    """Lazy accessor for the source tables of one snapshot folder: ``src["shop_orders"]``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.source_dir, table)
        return self._cache[table]
