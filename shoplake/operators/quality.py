"""Constraint checks: the rules the source database enforced, found as DataFrames.

Each check returns the violations and leaves the data alone.  All of them scan a
table once; the key checks shuffle only key columns (plus the rows of keys already
known to repeat), and counts are aggregated map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import strict_date, strict_int
from shoplake.schemas import TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """One row per required column of each table: table_name, column_name, null_rows.

    Each table is counted by one global aggregate (``count_if`` per column, no
    shuffle) and unpivoted; zero counts are kept.
    """
    frames = []
    for name, df in tables.items():
        required = specs[name].required
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in required])
        frames.append(
            counts.unpivot([], required, "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", "null_rows"
            )
        )
    return _union(frames)


def check_primary_key(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values found on two or more rows: table_name, key_value, rows, distinct_rows.

    Keys are counted first (only key columns are shuffled, combined map-side); the
    full rows of repeated keys alone are then compared, copies collapsed map-side.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    suspects = df.join(repeated.select(*key), key, "left_semi")
    variants = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    return per_key.select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"), "rows", "distinct_rows")


def check_foreign_key(
    child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child values that name no parent row: relation, missing_value, child_rows.

    A NULL reference passes; values match exactly.  Child values are counted before
    the anti-join, so the join sees one row per distinct value.
    """
    counted = (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_v"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_v"))
    return counted.join(parents, "_v", "left_anti").select(
        F.lit(f"{child_table}.{child_column}").alias("relation"),
        F.col("_v").cast("string").alias("missing_value"),
        "child_rows",
    )


def column_violations(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """``df`` with one row per check that a row fails: column_name, value (as text) and reason added.

    ``checks`` lists (column, reason, condition of a violation).  All are tested in one scan.
    """
    failed = [
        F.when(condition, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), F.lit(reason).alias("reason")))
        for column, reason, condition in checks
    ]
    return df.select("*", F.inline(F.array_compact(F.array(*failed))))


def length_checks(max_length: dict[str, int]) -> list[tuple[str, str, Column]]:
    """Text longer than its column allows."""
    return [(c, "too_long", F.char_length(c) > n) for c, n in max_length.items()]


def parse_checks(integers: tuple[str, ...], dates: tuple[str, ...]) -> list[tuple[str, str, Column]]:
    """Text that is no integer or no date; NULL is no violation."""
    checks = [(c, "not_integer", strict_int(c)) for c in integers] + [(c, "not_date", strict_date(c)) for c in dates]
    return [(c, reason, F.col(c).isNotNull() & parsed.isNull()) for c, reason, parsed in checks]


def check_types(df: DataFrame, spec: TableSpec, integers: tuple[str, ...] = (), dates: tuple[str, ...] = ()) -> DataFrame:
    """Text that is too long or does not parse: table_name, row_key, column_name, value, reason.

    ``row_key`` is the table's first column.
    """
    checks = length_checks(spec.max_length) + parse_checks(integers, dates)
    key = F.col(spec.columns[0]).cast("string")
    return column_violations(df, checks).select(F.lit(spec.name).alias("table_name"), key.alias("row_key"), "column_name", "value", "reason")


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill columns the input omits with their default; a NULL that was given stays NULL."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


# Defaults the source database declares for omitted columns.
SOURCE_DEFAULTS: dict[str, dict[str, object]] = {
    "shop_vendors": {"expense": 0, "revenue": 0},
    "customers": {"is_member": False},
    "loyalty_program": {"points": 0},
    "coupon": {"is_active": True},
    "customer_coupons": {"used": False},
}
