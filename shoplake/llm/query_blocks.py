"""Helpers for searches that hold a set of queries against all rows of a table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window, functions as F


def blocks(queries: DataFrame, size: Column, most_bytes: int) -> Iterator[list[Row]]:
    """The queries in lists of about ``most_bytes`` each by their ``size``; only one is on the driver at a time.

    Equal rows count once.
    """
    queries = queries.distinct()
    count = -(-(queries.agg(F.sum(size)).first()[0] or 0) // most_bytes)
    for k in range(count):
        if block := queries.where(F.pmod(F.xxhash64(*queries.columns), F.lit(count)) == k).collect():
            yield block


def first_rows(found: DataFrame, keys: list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group, numbered from 1 in ``rank``.

    Spark cuts every group down before it shuffles, so a group that all tasks add to stays small.
    """
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= most)
