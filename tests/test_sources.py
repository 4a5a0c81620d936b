"""Reading sources and lake layers: types come from the specs, a missing table is named at once."""

from __future__ import annotations

import pytest

from shoplake.plans.raw import read_raw, write_raw_snapshot
from shoplake.sources.lake import layer_scan
from shoplake.sources.tables import SourceTables, read_source


def test_missing_source_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        read_source(spark, str(tmp_path), "shop_orders")


def test_missing_lake_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_products"):
        layer_scan(spark, str(tmp_path), "serving", {"dim_products": "product_key string"})


def test_partition_columns_keep_their_types(spark, sf0001, lake):
    src = SourceTables(spark, sf0001)
    for table, column, expected in (
        ("customers", "is_member", "boolean"),
        ("products", "category_id", "bigint"),
        ("shop_orders", "date_folder", "string"),
        ("product_review", "rating", "string"),
    ):
        write_raw_snapshot(src[table], lake, table)
        assert dict(read_raw(spark, lake, table).dtypes)[column] == expected


def test_empty_required_partition_text_is_restored(spark, lake):
    from shoplake.schemas import PRODUCT_REVIEW

    # Made-up reviews: one with an empty rating, which its folder cannot tell from NULL.
    rows = [("R1", "C1", "P1", "", None, 1), ("R2", "C1", "P1", "5", "ok", 2)]
    write_raw_snapshot(spark.createDataFrame(rows, PRODUCT_REVIEW.schema), lake, "product_review")
    plain = {r.review_id: r.rating for r in read_raw(spark, lake, "product_review").collect()}
    restored = {r.review_id: r.rating for r in read_raw(spark, lake, "product_review", restore_empty=True).collect()}
    assert plain == {"R1": None, "R2": "5"}
    assert restored == {"R1": "", "R2": "5"}
