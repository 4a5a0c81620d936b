"""The layered Parquet lake: paths, writes and typed reads.

Paths are ``<root>/<layer>/<namespace>/<table>``, where the root is any Hadoop URI.
Writes replace a table as a whole (or, when asked, only the partitions present in
the data); reads always pass an explicit schema, so partition columns come back
with their own types instead of inferred ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYER_NAMESPACES = {
    "raw": "oltp_db",
    "processed": "oltp_db",
    "serving": "dimensional_model",
    "warehouse": "warehouse",
    "rejects": "oltp_db",
    "restored": "oltp_db",
    "dropped": "oltp_db",
}


def lake_path(root: str, layer: str, table: str) -> str:
    """Folder of one table of one layer under the lake root."""
    return f"{root.rstrip('/')}/{layer}/{LAYER_NAMESPACES.get(layer, layer)}/{table}"


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def parquet_partitioned_overwrite(df: DataFrame, path: str, column: str, dynamic: bool = False, gathered: bool = False) -> None:
    """Replace a table written with one folder per value of ``column``.

    Rows are rebalanced on the partition column first: each value's rows go to few
    tasks, so the table gets few files per folder, and AQE splits a hot value over
    several tasks instead of leaving one task with all of it.  With ``dynamic`` only
    the folders present in ``df`` are replaced; otherwise the whole table is.  Rows that
    are ``gathered`` already, each value in few tasks, are written as they come.
    """
    writer = (df if gathered else df.hint("rebalance", column)).write.mode("overwrite").partitionBy(column)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Replace the folders of ``values`` by the rows of ``df``, which has no others; a value without rows gets an empty folder."""
    df = df.persist()
    try:
        found = {str(row[0]) for row in df.select(column).distinct().collect()}  # at most ``values``
        if found:
            parquet_partitioned_overwrite(df, path, column, dynamic=True)
        nothing = df.sparkSession.createDataFrame([], T.StructType([f for f in df.schema if f.name != column]))
        for value in sorted(set(values) - found):
            nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    finally:
        df.unpersist()


def write_table(df: DataFrame, path: str, partition_column: str | None = None, gathered: bool = False) -> None:
    """Replace a lake table, partitioned by ``partition_column`` when given."""
    if partition_column:
        parquet_partitioned_overwrite(df, path, partition_column, gathered=gathered)
    else:
        parquet_overwrite(df, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a lake table with an explicit schema (partition columns included)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table, or None if nothing is stored there yet; any other fault is raised."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def layer_scan(spark: SparkSession, root: str, layer: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Open several tables of one layer; a missing table raises at once and is named."""
    tables = {}
    for name, schema in schemas.items():
        path = lake_path(root, layer, name)
        try:
            tables[name] = read_table(spark, path, schema)
        except Exception as exc:
            raise FileNotFoundError(f"{layer} table {name!r} is missing at {path}") from exc
    return tables
