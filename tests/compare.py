"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SNAPSHOT_TABLES = (
    "categories",
    "customers",
    "loyalty_program",
    "products",
    "shop_vendors",
    "shop_orders",
    "order_details",
    "shipments",
    "product_review",
    "customer_support",
    "coupon_seed",
    "customer_coupons",
    "change_events",
)


def duckdb_rows(sql: str, snapshot_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in SNAPSHOT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{snapshot_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, context: str = "") -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
        )
