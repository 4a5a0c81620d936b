"""Database tables through JDBC: partitioned reads and batched, connection-capped writes.

The driver class and credentials come from the caller (``properties``); nothing is
hard-coded.  Reads split on a numeric or time column when one is given, so a large
table is fetched by several tasks in parallel instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10000,
    **options: str,
) -> DataFrame:
    """Read a whole table (or a query given as ``(SELECT ...) t``).

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    range queries; filters on the result are pushed into each query's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in {**(properties or {}), **options}.items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batchsize: int = 10000,
    max_connections: int | None = None,
    create_table_options: str | None = None,
    create_table_column_types: str | None = None,
) -> None:
    """Write rows to a database table by column name.

    ``max_connections`` caps concurrent connections (``numPartitions``: Spark
    coalesces to it before writing).  ``create_table_options`` is appended to the
    CREATE TABLE statement Spark issues when the table does not exist yet (for
    example a storage engine clause); ``mode="overwrite"`` replaces the rows.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    if create_table_column_types:
        writer = writer.option("createTableColumnTypes", create_table_column_types)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
