"""Cleaning: mark incomplete and wrong rows, and keep one version of each key.

The source database enforced its keys and not-null rules on insert; snapshots in
the lake do not, so cleaning happens here.  Every function returns DataFrames and
does no I/O.

Keeping the latest version per key is a grouped ``max`` over a struct whose first
fields decide the order (e.g. ``updated_time``) and whose other fields break ties
left to right.  Spark orders structs field by field with NULL lowest and text by
code point.  Unlike a window over the key, the aggregate is combined map-side, so a
key, or a group of exact copies, that holds a large share of the rows is reduced on
every map task before anything is shuffled.

Most keys of a table occur once.  Counting keys finds the others, so that only rows that
may share their key with another row need to be shuffled and compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import date_folder
from shoplake.functions.records import json_records
from shoplake.operators.key_filter import key_filter, may_contain
from shoplake.schemas import TableSpec

REJECT_COLUMNS = ["table_name", "row_key", "reasons", "record", "copies"]


def _string_array(items: list[Column]) -> Column:
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))


def missing_columns(required: list[str]) -> Column:
    """Names of the required columns that are NULL, in table order (empty when none)."""
    return _string_array([F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def too_long(spec: TableSpec) -> Column:
    """True when any text column holds more characters than the table allows."""
    checks = [F.char_length(F.col(c)) > n for c, n in spec.max_length.items()]
    if not checks:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks]), F.lit(False))


def invalid_reasons(spec: TableSpec) -> Column:
    """Names of the value rules a row breaks, in rule order, then ``too_long``.

    A NULL value breaks no rule here; missing values are reported separately.
    """
    items = [F.when(cond, F.lit(reason)) for reason, cond in spec.rule_columns()]
    items.append(F.when(too_long(spec), F.lit("too_long")))
    return _string_array(items)


def clean_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row plus ``missing``: its required columns that are NULL."""
    return df.withColumn("missing", missing_columns(spec.required))


def clean_invalid(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row plus ``reasons``: the rules it breaks, empty for a valid row."""
    return df.withColumn("reasons", invalid_reasons(spec))


def _version_order(cols: list[str], key: list[str], latest_by: tuple[str, ...] | list[str]) -> list[str]:
    """The columns that decide which row of a key is the latest, most important first."""
    return list(latest_by) + [c for c in cols if c not in key and c not in latest_by]


def latest_per_key(
    df: DataFrame,
    key: tuple[str, ...] | list[str],
    latest_by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """One row per key: the greatest by ``latest_by``, ties to the greatest other columns.

    Other columns are compared left to right in table order, NULL lowest, text by
    code point, so exact copies collapse to one row.
    """
    cols = df.columns
    key = list(key)
    order = _version_order(cols, key, latest_by)
    if not order:
        return df.select(*key).distinct()
    winners = df.groupBy(*key).agg(F.max(F.struct(*order)).alias("_latest"))
    return winners.select(*[F.col(k) for k in key], *[F.col(f"_latest.{c}").alias(c) for c in order]).select(*cols)


def repeated_keys(marked: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """A ``key_filter`` of the keys that more than one valid row has; this shuffles keys alone."""
    again = marked.filter(F.size("reasons") == 0).groupBy(*key).count().filter("count > 1")
    return key_filter(again, list(key))


def set_aside_rows(
    marked: DataFrame,
    key: tuple[str, ...] | list[str],
    latest_by: tuple[str, ...] | list[str] = (),
    repeated: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``latest_per_key`` over the valid rows of ``marked`` does not keep: each
    distinct row once, with ``copies``, how many of its copies are set aside, and ``reasons``.

    Rows that come with ``reasons`` are invalid and keep them.  Valid rows are labelled
    ``duplicate`` (a copy of the kept row) or ``superseded`` (another version).  Only rows
    whose key may be ``repeated`` are compared, few in a mostly clean table.  Copies are
    counted map-side before they are shuffled, so a group of copies holding a large share
    of the table becomes one row with a count; only the different versions of a key then
    meet.  Invalid rows, whose keys may all be NULL, are spread by their content instead.
    """
    cols = [c for c in marked.columns if c != "reasons"]
    version = F.struct(*(_version_order(cols, list(key), latest_by) or key))
    valid = F.size("reasons") == 0
    versions = Window.partitionBy(*key, F.when(~valid, F.xxhash64(*cols)))
    repeated = repeated_keys(marked, key) if repeated is None else repeated
    compared = may_contain(marked, repeated, list(key), "_again").filter(~valid | F.col("_again")).drop("_again")
    counted = count_copies(compared).withColumn("_latest", F.max(version).over(versions))
    is_kept = valid & version.eqNullSafe(F.col("_latest"))
    label = F.when(is_kept, F.lit("duplicate")).otherwise(F.lit("superseded"))
    aside = counted.select(
        *cols,
        F.when(valid, F.array(label)).otherwise(F.col("reasons")).alias("reasons"),
        (F.col("copies") - is_kept.cast("bigint")).alias("copies"),
    )
    return aside.filter(F.col("copies") > 0)


def superseded_rows(df: DataFrame, key: tuple[str, ...] | list[str], latest_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``set_aside_rows`` where every row is valid."""
    return set_aside_rows(df.withColumn("reasons", _string_array([])), key, latest_by)


def count_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (reasons included) once, with ``copies``, the rows it stands for."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def reject_records(df: DataFrame, spec: TableSpec, reasons: str = "reasons") -> DataFrame:
    """Rows set aside, in the common rejects layout: table, key text, reasons, the row as
    JSON and ``copies``, the number of identical rows the record stands for.

    ``df`` carries ``copies`` when its rows are already counted (see ``count_copies``);
    otherwise every row stands for itself.
    """
    data_cols = [c for c in df.columns if c not in (reasons, "copies")]
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key])
    copies = F.col("copies") if "copies" in df.columns else F.lit(1).cast("bigint")
    return df.select(
        F.lit(spec.name).alias("table_name"),
        key_text.alias("row_key"),
        F.col(reasons).alias("reasons"),
        json_records(df, data_cols).alias("record"),
        copies.alias("copies"),
    )


@dataclass
class Cleaned:
    """Result of cleaning one table: the rows kept and the rows set aside with reasons.

    ``repeated`` is the small table that tells rows apart; persist it to compute it once.
    """

    kept: DataFrame
    rejects: DataFrame
    repeated: DataFrame


def clean_table(
    df: DataFrame, spec: TableSpec, with_date_folder: bool = False, in_place: bool = False, gather_by: str | None = None
) -> Cleaned:
    """Clean one source table in three steps.

    1. reject rows lacking a required value;
    2. reject rows breaking a value rule or a length limit;
    3. keep per key the latest version (``spec.latest_by``), ties to the greatest
       other columns; older versions and copies are set aside.

    With ``with_date_folder`` the kept rows get ``date_folder``, the day of their
    ``created_time`` as ``yyyy-MM-dd``.  With ``in_place`` kept rows whose key occurs once
    stay in the partitions they are read in, which shuffles little but reads ``df`` more
    often; ``gather_by`` then brings the other rows together by a column.
    """
    df = spec.conform(df)
    marked = df.withColumn(
        "reasons",
        F.concat(
            F.transform(missing_columns(spec.required), lambda c: F.concat(F.lit("missing_"), c)),
            invalid_reasons(spec),
        ),
    )
    repeated = repeated_keys(marked, spec.key)
    valid = marked.filter(F.size("reasons") == 0).drop("reasons")
    parts = [valid]
    if in_place:
        valid = may_contain(valid, repeated, list(spec.key), "_again")
        parts = [valid.filter("_again").drop("_again"), valid.filter(~F.col("_again")).drop("_again")]
    parts[0] = latest_per_key(parts[0], spec.key, spec.latest_by)
    if with_date_folder:
        parts = [rows.withColumn("date_folder", date_folder("created_time")) for rows in parts]
    if gather_by:
        parts[0] = parts[0].hint("rebalance", gather_by)
    rejects = reject_records(set_aside_rows(marked, spec.key, spec.latest_by, repeated), spec)
    return Cleaned(kept=reduce(DataFrame.unionByName, parts), rejects=rejects, repeated=repeated)
