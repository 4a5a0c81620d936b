"""Seeding source tables from files: validate a whole batch, then write it in one step.

The shop database checked every row on insert and rolled a file back on the first
error.  Here a batch is checked as a whole by Spark first (one job computes every
violation), and the table is written by a single write only when nothing is wrong,
so invalid data never reaches the target.  Plain Parquet gives no isolation between
concurrent writers; one writer per table is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.quality import column_violations, length_checks, parse_checks
from shoplake.plans.raw import coupon_from_seed
from shoplake.schemas import COUPON, COUPON_SEED, PRODUCTS, TableSpec
from shoplake.session import run_folder
from shoplake.sources.lake import read_if_stored
from shoplake.sources.tables import SourceTables


def coupon_seed_violations(seed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every distinct reason a coupon seed batch cannot load: coupon_id, column_name,
    reason (not_integer, not_date, too_long, missing, duplicate_key) and value.

    A coupon_id that ``existing`` coupons have is a duplicate key too."""
    s = COUPON_SEED.conform(seed)

    checks = [(c, "missing", F.col(c).isNull()) for c in ("coupon_id", "type", "discount_percentage", "expired_time")]
    checks += length_checks(COUPON.max_length) + parse_checks(("discount_percentage",), ("expired_time",))
    found = column_violations(s, checks).select("coupon_id", "column_name", "reason", "value")
    keys = s.select("coupon_id")
    if existing is not None:
        keys = keys.unionByName(existing.join(keys, "coupon_id", "left_semi").select("coupon_id"))
    repeated = (
        keys.filter(F.col("coupon_id").isNotNull())
        .groupBy("coupon_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("coupon_id", F.lit("coupon_id").alias("column_name"), F.lit("duplicate_key").alias("reason"),
                F.col("coupon_id").alias("value"))
    )
    return found.unionByName(repeated).distinct()


def load_coupon_seed(seed: DataFrame, target: str) -> DataFrame:
    """Load the coupon seed into the coupon table at ``target`` only if it has no violation.

    Returns the violations (empty when the load happened); the target is untouched
    otherwise.  The violations are computed once by one Spark job and held on the
    executors for the caller.
    """
    stored = read_if_stored(seed.sparkSession, target, COUPON.schema)
    violations = coupon_seed_violations(seed, stored).persist()
    if violations.isEmpty():
        coupon_from_seed(seed).write.mode("append").parquet(target)
    return violations


def seed_coupon_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the coupon seed all-or-nothing into a fresh coupon table; returns the violations."""
    target = f"{run_folder(spark, 'seed_coupon_load')}/coupon"
    return load_coupon_seed(SourceTables(spark, source_dir)["coupon_seed"], target)


def batch_problems(
    batch: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """The batch with ``invalid``: true for a row with at least one problem.

    Problems: a required value missing; text over its length limit; a key repeated
    within the batch (every row of it); a key already in ``existing``; a foreign key
    (column -> parent DataFrame of one key column) naming no parent.  Keys are counted
    first and joined back, so the join sees one row per key; a hot key is split by
    AQE's skew handling.
    """
    b = spec.conform(batch)
    key = list(spec.key)
    counts = b.groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
    x = b.join(counts, key, "left")
    bad = [F.col(c).isNull() for c in spec.required]
    bad += [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in spec.max_length.items()]
    bad.append(F.col("_key_rows") > 1)
    for column, parent in (parents or {}).items():
        flag = f"_has_{column}"
        known = parent.select(F.col(parent.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
        x = x.join(known, column, "left")
        bad.append(F.col(column).isNotNull() & F.col(flag).isNull())
    if existing is not None:
        there = existing.select(*key).distinct().withColumn("_exists", F.lit(True))
        x = x.join(there, key, "left")
        bad.append(F.col("_exists").isNotNull())
    invalid = reduce(lambda a, b2: a | b2, [F.coalesce(c, F.lit(False)) for c in bad])
    return x.withColumn("invalid", invalid)


def load_all_or_nothing(
    spark: SparkSession,
    batch: DataFrame,
    spec: TableSpec,
    target: str,
    parents: dict[str, DataFrame] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Validate a whole batch, then write it in one step only if every row is valid.

    Returns one row: batch_rows, invalid_rows and loaded.
    """
    checked = batch_problems(batch, spec, parents, existing)
    summary = checked.agg(
        F.count(F.lit(1)).cast("bigint").alias("batch_rows"),
        F.count_if("invalid").cast("bigint").alias("invalid_rows"),
    ).first()
    loaded = summary["invalid_rows"] == 0
    if loaded:
        spec.conform(batch).write.mode("append").parquet(target)
    return spark.createDataFrame(
        [(summary["batch_rows"], summary["invalid_rows"], loaded)], "batch_rows bigint, invalid_rows bigint, loaded boolean"
    )


def load_all_or_nothing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product catalogue into an empty products table, all rows or none."""
    src = SourceTables(spark, source_dir)
    target = f"{run_folder(spark, 'load_all_or_nothing')}/products"
    return load_all_or_nothing(spark, src["products"], PRODUCTS, target, parents={"category_id": src["categories"].select("category_id")})
