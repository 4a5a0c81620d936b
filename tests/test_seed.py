"""Seed loads: a batch is written whole or not at all; CSV fields keep their meaning."""

from __future__ import annotations

import os

from shoplake.functions.text import blank_to_null, parse_int, parse_true
from shoplake.plans import seed
from shoplake.schemas import CATEGORIES, COUPON, COUPON_SEED, PRODUCTS
from shoplake.sources.csv import csv_load_by_name, csv_load_columns, csv_load_positional


def _seed(spark, rows):
    return spark.createDataFrame(rows, COUPON_SEED.schema)


def test_coupon_seed_with_violations_is_not_written(spark, tmp_path):
    # Made-up coupon seed rows with one fault each.
    bad = _seed(spark, [
        ("K1", "10", "seasonal", "2024-06-01", "true"),
        ("K2", "12.5", "seasonal", "2024-06-01", None),
        ("K3", "15", "loyalty", "01/06/2024", "TRUE"),
        ("K1", "10", "seasonal", "2024-06-01", "true"),
        ("K" * 51, " 7", "x" * 51, "2024-06-01", "t"),
    ])
    target = str(tmp_path / "coupon")
    v = {(r.coupon_id[:3], r.column_name, r.reason) for r in seed.load_coupon_seed(bad, target).collect()}
    assert v == {
        ("K2", "discount_percentage", "not_integer"),
        ("K3", "expired_time", "not_date"),
        ("K1", "coupon_id", "duplicate_key"),
        ("KKK", "coupon_id", "too_long"),
        ("KKK", "type", "too_long"),
    }
    assert not os.path.exists(target)


def test_clean_coupon_seed_is_written(spark, tmp_path):
    good = _seed(spark, [("K1", " 15", "seasonal", "2024-06-01", None), ("K2", "5", "loyalty", "2025-01-31", "t")])
    target = str(tmp_path / "coupon")
    assert seed.load_coupon_seed(good, target).count() == 0
    rows = {r.coupon_id: r for r in spark.read.schema(COUPON.schema).parquet(target).collect()}
    assert rows["K1"].discount_percentage == 15 and rows["K1"].is_active is True
    assert rows["K2"].is_active is False
    # loading a stored coupon again changes nothing
    again = _seed(spark, [("K2", "5", "loyalty", "2025-01-31", "t"), ("K3", "5", "loyalty", "2025-01-31", "t")])
    assert [(r.coupon_id, r.reason) for r in seed.load_coupon_seed(again, target).collect()] == [("K2", "duplicate_key")]
    assert spark.read.schema(COUPON.schema).parquet(target).count() == 2


def test_product_batch_with_one_bad_row_leaves_target_empty(spark, data_dir, tmp_path):
    from shoplake.sources.tables import SourceTables

    src = SourceTables(spark, f"{data_dir}/sf0.001")
    cats = src["categories"].select("category_id")
    valid = src["products"].dropDuplicates(["product_id"]).filter("category_id < 9999 AND length(product_id) <= 50")
    valid = valid.join(cats.distinct(), "category_id", "left_semi").select(*PRODUCTS.columns).filter(
        "product_name IS NOT NULL AND price IS NOT NULL AND stock_quantity IS NOT NULL"
    )
    target = str(tmp_path / "products")
    out = seed.load_all_or_nothing(spark, valid, PRODUCTS, target, parents={"category_id": cats}).first()
    assert out.loaded and out.invalid_rows == 0
    assert spark.read.parquet(target).count() == out.batch_rows
    target2 = str(tmp_path / "products2")
    batch = valid.unionByName(valid.limit(1))
    out = seed.load_all_or_nothing(spark, batch, PRODUCTS, target2, parents={"category_id": cats}).first()
    assert not out.loaded and out.invalid_rows == 2
    assert not os.path.exists(target2)


def test_csv_quoting_and_header(spark, tmp_path):
    # A made-up category seed file.
    path = tmp_path / "categories.csv"
    path.write_text(
        'category_id,category_name,parent_category_id,created_time,updated_time\n'
        '1,"Home, ""Kitchen""",,2024-05-01 00:00:00,2024-05-01 00:00:00\n'
        '2,Garden,   ,2024-05-01 00:00:00,2024-05-02 00:00:00\n'
    )
    by_name = csv_load_by_name(spark, str(path), CATEGORIES, {"category_id": parse_int, "parent_category_id": blank_to_null}).collect()
    assert [r.category_name for r in by_name] == ['Home, "Kitchen"', "Garden"]
    assert [r.parent_category_id for r in by_name] == [None, None]
    plain = tmp_path / "plain.csv"
    plain.write_text(
        "category_id,category_name,parent_category_id,created_time,updated_time\n"
        '1,"a ""b"", c",,2024-05-01 00:00:00,2024-05-01 00:00:00\n'
        '2,"",,2024-05-01 00:00:00,2024-05-01 00:00:00\n'
        '3,,,2024-05-01 00:00:00,2024-05-01 00:00:00\n'
    )
    positional = csv_load_positional(spark, str(plain), CATEGORIES).collect()
    assert [r.category_id for r in positional] == [1, 2, 3]
    assert [r.category_name for r in positional[1:]] == ["", None]
    assert positional[0].category_name == 'a "b", c' and positional[0].parent_category_id is None
    coupons = tmp_path / "coupon.csv"
    coupons.write_text("coupon_id,discount_percentage,type,expired_time\nK1,10,seasonal,2024-06-01\n")
    rows = csv_load_columns(spark, str(coupons), COUPON, ["coupon_id", "discount_percentage", "type", "expired_time"]).collect()
    assert rows[0].discount_percentage == 10 and rows[0].is_active is True
    flags = spark.createDataFrame([("TRUE",), ("t",), ("1",), ("",)], "f string").select(parse_true("f")).collect()
    assert [r[0] for r in flags] == [True, False, False, False]


def test_defaults_fill_omitted_columns_only(spark):
    from shoplake.operators.quality import SOURCE_DEFAULTS, apply_defaults

    omitted = spark.createDataFrame([("K1",)], "coupon_id string")
    given_null = spark.createDataFrame([("K2", None)], "coupon_id string, is_active boolean")
    assert apply_defaults(omitted, SOURCE_DEFAULTS["coupon"]).first().is_active is True
    assert apply_defaults(given_null, SOURCE_DEFAULTS["coupon"]).first().is_active is None


def test_append_mode_keeps_earlier_rows(spark, tmp_path):
    from shoplake.plans.warehouse import read_warehouse, write_warehouse

    rows = spark.createDataFrame([("1", "Home", None)], "category_key string, category_name string, parent_category_id string")
    root = str(tmp_path)
    write_warehouse(rows, root, "dim_category")
    write_warehouse(rows, root, "dim_category", mode="append")
    assert read_warehouse(spark, root, "dim_category").count() == 2
    write_warehouse(rows, root, "dim_category")
    assert read_warehouse(spark, root, "dim_category").count() == 1
