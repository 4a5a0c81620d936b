"""Date and time functions of the lake and the calendar dimension.

Times are ``timestamp_ntz`` throughout, so day keys never depend on the session
time zone.  Epoch numbers are read as UTC by adding them to the NTZ epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_folder(ts: Column | str) -> Column:
    """Day of a time as ``yyyy-MM-dd``: the folder a row lands in."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def date_key(d: Column | str) -> Column:
    """Eight-digit day key ``yyyyMMdd`` of a date or time."""
    return F.date_format(_col(d), "yyyyMMdd")


def time_key(day_text: Column | str) -> Column:
    """Day key of a ``yyyy-MM-dd`` text, matching ``date_key``."""
    return F.date_format(F.to_date(_col(day_text), "yyyy-MM-dd"), "yyyyMMdd")


def time_key_to_date(key: Column | str) -> Column:
    """The date an eight-digit day key names."""
    return F.to_date(_col(key), "yyyyMMdd")


def weekday_name(d: Column | str) -> Column:
    """Full English name of the day of the week."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0, as tinyint."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def quarter_label(d: Column | str) -> Column:
    """``yyyy-Qn`` of a date."""
    c = _col(d)
    return F.concat(F.date_format(c, "yyyy"), F.lit("-Q"), F.quarter(c).cast("string"))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds read as UTC, as ``timestamp_ntz``."""
    return F.expr(f"timestampadd(SECOND, {_sql(c)}, {_EPOCH})")


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds read as UTC, as ``timestamp_ntz``."""
    return F.expr(f"timestampadd(MILLISECOND, {_sql(c)}, {_EPOCH})")


def epoch_micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds read as UTC, as ``timestamp_ntz``."""
    return F.expr(f"timestampadd(MICROSECOND, {_sql(c)}, {_EPOCH})")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("epoch conversions take a column name")


DEFAULT_CALENDAR_START = dt.date(2024, 5, 1)
DEFAULT_CALENDAR_END = dt.date(2025, 2, 28)


def calendar(
    spark: SparkSession,
    start: dt.date | str = DEFAULT_CALENDAR_START,
    end: dt.date | str = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """The date dimension: one row per day from ``start`` to ``end``, both included.

    Columns: date_key, full_date, day, month, quarter, year, day_of_week, is_weekend.
    Reversed bounds raise, as ``sequence`` does.
    """
    start_s, end_s = str(start), str(end)
    if start_s > end_s:
        raise ValueError(f"calendar start {start_s} is after its end {end_s}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start_s)), F.to_date(F.lit(end_s)))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        F.month(d).cast("tinyint").alias("month"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def calendar_from_days(days: DataFrame, day_column: str = "day") -> DataFrame:
    """Calendar bounded by the first and last day found in a column of dates.

    The bounds are found by one aggregate and kept as a one-row DataFrame, so the
    calendar is generated on the executors without collecting anything.
    """
    bounds = days.agg(F.min(day_column).alias("lo"), F.max(day_column).alias("hi"))
    d = F.col("full_date")
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date")).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        F.month(d).cast("tinyint").alias("month"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )
