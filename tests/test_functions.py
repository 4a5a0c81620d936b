"""Column functions against values worked out by hand or with the Python standard library."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
import zlib
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import (
    blank_to_null,
    calendar,
    date_folder,
    date_key,
    epoch_micros_to_timestamp,
    epoch_seconds_to_timestamp,
    json_records,
    location_key,
    parse_true,
    split_location,
    strict_date,
    strict_int,
    time_key,
)

LOCATIONS = [
    ("Vietnam_Hanoi_Ba Dinh", "309230753", ("Vietnam", "Hanoi", "Ba Dinh")),
    ("Việt Nam_Hà Nội_Ba Đình", "671561696", ("Việt Nam", "Hà Nội", "Ba Đình")),
    ("Vietnam_Hue", "325341667", ("Vietnam", "Hue", None)),
    ("A_B_C_D", "232519879", ("A", "B", "C")),
    ("plumless", "1306201125", ("plumless", None, None)),
    ("buckeroo", "1306201125", ("buckeroo", None, None)),
]


def test_location_key_and_parts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LOCATIONS] + [(None,), ("",)], "location string")
    country, city, district = split_location("location")
    rows = df.select("location", location_key("location").alias("k"), country, city, district).collect()
    got = {r[0]: (r[1], (r[2], r[3], r[4])) for r in rows}
    for text, key, parts in LOCATIONS:
        assert got[text] == (key, parts)
        assert key == str(zlib.crc32(text.encode("utf-8")))
    assert got[None][0] is None
    assert got[""][0] == "0"


def test_location_key_keeps_unicode_form(spark):
    composed = "Việt Nam_Hà Nội_Ba Đình"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = spark.createDataFrame([(composed,), (decomposed,)], "location string").select(location_key("location")).collect()
    assert rows[0][0] != rows[1][0]
    assert rows[1][0] == str(zlib.crc32(decomposed.encode("utf-8")))


def test_seed_parsers(spark):
    texts = ["15", " 15", "101", "-5", "x", "", "12.5", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int("t")).collect()]
    assert got == [15, 15, 101, -5, None, None, None, None, None]
    dates = ["2024-06-21", "21/06/2024", "2024-02-30", "2024-6-1", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in dates], "t string").select(strict_date("t")).collect()]
    assert got == [dt.date(2024, 6, 21), None, None, None, None]
    flags = ["true", "TRUE", "True", "t", "1", "yes", "", None, " true"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in flags], "t string").select(parse_true("t")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False]
    blanks = ["   ", "", "7", " 8 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in blanks], "t string").select(blank_to_null("t")).collect()]
    assert got == [None, None, 7, 8]


def test_day_keys_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 59, 59),)], "ts timestamp_ntz")
        row = df.select(date_folder("ts"), date_key("ts"), time_key(F.lit("2024-05-02"))).first()
        assert tuple(row) == ("2024-05-01", "20240501", "20240502")
        e = spark.createDataFrame([(1714521795, 1714521795454928)], "s bigint, us bigint")
        row = e.select(epoch_seconds_to_timestamp("s"), epoch_micros_to_timestamp("us")).first()
        assert row[0] == dt.datetime(2024, 5, 1, 0, 3, 15)
        assert row[1] == dt.datetime(2024, 5, 1, 0, 3, 15, 454928)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_default_bounds(spark):
    cal = calendar(spark).collect()
    assert len(cal) == 304
    assert sum(r.is_weekend for r in cal) == 86
    assert cal[0].full_date == dt.date(2024, 5, 1) and cal[0].day_of_week == "Wednesday"
    assert cal[-1].full_date == dt.date(2025, 2, 28) and cal[-1].day_of_week == "Friday"
    assert cal[0].date_key == "20240501" and cal[0].quarter == 2 and cal[0].year == 2024


def test_calendar_rejects_reversed_bounds(spark):
    import pytest

    with pytest.raises(ValueError):
        calendar(spark, "2025-01-02", "2025-01-01")


def test_json_records_round_trip(spark):
    # A made-up product row with Vietnamese text, an emoji and a NULL brand.
    df = spark.createDataFrame(
        [("P1", "Nồi cơm 😊", None, Decimal("12.50"), 3, True, dt.date(2024, 5, 1))],
        "product_key string, product_name string, brand string, cost decimal(10,2), stock bigint, "
        "active boolean, day date",
    )
    text = df.select(json_records(df).alias("j")).first()["j"]
    assert "Nồi cơm 😊" in text
    assert list(json.loads(text)) == df.columns
    assert json.loads(text) == {
        "product_key": "P1",
        "product_name": "Nồi cơm 😊",
        "brand": None,
        "cost": "12.50",
        "stock": 3,
        "active": True,
        "day": "2024-05-01",
    }


def test_calendar_from_the_days_in_the_data(spark):
    from shoplake.functions.dates import calendar_from_days

    days = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 2),), (dt.date(2024, 12, 31),)], "day date")
    cal = calendar_from_days(days, "day").collect()
    assert [r.date_key for r in cal] == ["20241230", "20241231", "20250101", "20250102"]
    assert [r.quarter for r in cal] == [4, 4, 1, 1] and [r.year for r in cal] == [2024, 2024, 2025, 2025]
