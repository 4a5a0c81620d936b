"""Specifications of the shop's source tables and of the warehouse star.

One ``TableSpec`` per table replaces a hand-written script per table: it gives the
column types in table order, the key, the columns that may not be NULL, the
longest text each column may hold, the column a raw snapshot is partitioned by,
the columns that decide which version of a row is the latest, and the value
rules a clean row must satisfy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """What is known about one source table."""

    name: str
    ddl: str
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    raw_partition: str | None = None
    latest_by: tuple[str, ...] = ()
    rules: tuple[tuple[str, str], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def rule_columns(self) -> list[tuple[str, Column]]:
        """(reason, condition) pairs; a row breaks a rule where the condition is true."""
        return [(reason, F.expr(condition)) for reason, condition in self.rules]

    def conform(self, df: DataFrame) -> DataFrame:
        """Give rows this table's column order and types, matching columns by name."""
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])


TS = "timestamp_ntz"

# Longest text allowed per column, in characters, as the source database declares them.
CATEGORIES = TableSpec(
    name="categories",
    ddl=f"category_id bigint, category_name string, parent_category_id bigint, created_time {TS}, updated_time {TS}",
    key=("category_id",),
    nullable=("parent_category_id",),
    max_length={"category_name": 255},
    latest_by=("updated_time",),
    rules=(("updated_before_created", "updated_time < created_time"),),
)

CUSTOMERS = TableSpec(
    name="customers",
    ddl=(
        "customer_id string, customer_name string, customer_email string, is_member boolean, "
        f"customer_phone string, created_time {TS}, address string, customer_status string, location string"
    ),
    key=("customer_id",),
    nullable=("is_member",),
    max_length={
        "customer_id": 50,
        "customer_name": 255,
        "customer_email": 255,
        "customer_phone": 50,
        "customer_status": 50,
        "location": 100,
    },
    raw_partition="is_member",
)

LOYALTY_PROGRAM = TableSpec(
    name="loyalty_program",
    ddl=f"customer_id string, points int, last_updated {TS}",
    key=("customer_id",),
    max_length={"customer_id": 50},
    latest_by=("last_updated",),
    rules=(("negative_points", "points < 0"),),
)

PRODUCTS = TableSpec(
    name="products",
    ddl=(
        "product_id string, product_name string, category_id bigint, description string, brand string, "
        f"cost_price decimal(10,2), price decimal(10,2), stock_quantity int, created_time {TS}, updated_time {TS}"
    ),
    key=("product_id",),
    nullable=("description", "brand", "cost_price"),
    max_length={"product_id": 50, "product_name": 255, "brand": 255},
    raw_partition="category_id",
    latest_by=("updated_time",),
    rules=(
        ("negative_price", "price < 0"),
        ("negative_cost", "cost_price < 0"),
        ("negative_stock", "stock_quantity < 0"),
        ("updated_before_created", "updated_time < created_time"),
    ),
)

SHOP_VENDORS = TableSpec(
    name="shop_vendors",
    ddl=(
        "vendor_id string, name string, email string, representative_phone string, address string, "
        f"created_at {TS}, type string, expense decimal(15,2), revenue decimal(15,2)"
    ),
    key=("vendor_id",),
    nullable=("expense", "revenue"),
    max_length={"vendor_id": 50, "name": 255, "email": 255, "representative_phone": 20, "type": 50},
    raw_partition="type",
    latest_by=("created_at",),
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    ddl=(
        f"order_id string, customer_id string, created_time {TS}, updated_time {TS}, "
        "total_price decimal(15,2), quantity int, payment_status string, order_status string"
    ),
    key=("order_id",),
    max_length={"order_id": 50, "customer_id": 50, "payment_status": 50, "order_status": 50},
    raw_partition="date_folder",
    latest_by=("updated_time",),
    rules=(
        ("negative_total", "total_price < 0"),
        ("negative_quantity", "quantity < 0"),
        ("updated_before_created", "updated_time < created_time"),
    ),
)

ORDER_DETAILS = TableSpec(
    name="order_details",
    ddl=(
        "order_detail_id bigint, order_id string, product_id string, quantity int, price decimal(10,2), "
        f"created_time {TS}, updated_time {TS}"
    ),
    key=("order_detail_id",),
    max_length={"order_id": 50, "product_id": 50},
    raw_partition="date_folder",
    latest_by=("updated_time",),
    rules=(
        ("quantity_below_1", "quantity < 1"),
        ("negative_price", "price < 0"),
        ("updated_before_created", "updated_time < created_time"),
    ),
)

SHIPMENTS = TableSpec(
    name="shipments",
    ddl="shipment_id bigint, order_id string, carrier string, status string, estimated_delivery date",
    key=("shipment_id",),
    nullable=("estimated_delivery",),
    max_length={"order_id": 50, "carrier": 255, "status": 50},
    raw_partition="status",
)

PRODUCT_REVIEW = TableSpec(
    name="product_review",
    ddl="review_id string, customer_id string, product_id string, rating string, review_text string, created_time bigint",
    key=("review_id",),
    nullable=("review_text",),
    max_length={"review_id": 50, "customer_id": 50, "product_id": 50, "rating": 50},
    raw_partition="rating",
    latest_by=("created_time",),
)

CUSTOMER_SUPPORT = TableSpec(
    name="customer_support",
    ddl="ticket_id string, customer_id string, order_id string, issue_type string, description string, created_time bigint",
    key=("ticket_id",),
    nullable=("order_id",),
    max_length={"ticket_id": 20, "customer_id": 50, "order_id": 50, "issue_type": 50},
    raw_partition="issue_type",
    latest_by=("created_time",),
)

COUPON_SEED = TableSpec(
    name="coupon_seed",
    ddl="coupon_id string, discount_percentage string, type string, expired_time string, is_active string",
    key=("coupon_id",),
    nullable=("is_active",),
    max_length={"coupon_id": 50, "type": 50},
)

COUPON = TableSpec(
    name="coupon",
    ddl="coupon_id string, discount_percentage int, type string, expired_time date, is_active boolean",
    key=("coupon_id",),
    nullable=("is_active",),
    max_length={"coupon_id": 50, "type": 50},
    raw_partition="type",
)

CUSTOMER_COUPONS = TableSpec(
    name="customer_coupons",
    ddl="customer_id string, coupon_id string, used boolean",
    key=("customer_id", "coupon_id"),
    nullable=("used",),
    max_length={"customer_id": 50, "coupon_id": 50},
    raw_partition="used",
)

CHANGE_EVENTS = TableSpec(
    name="change_events",
    ddl=f"topic string, partition int, offset bigint, key string, value string, kafka_ts {TS}",
    key=("topic", "partition", "offset"),
    nullable=("value",),
)

# The ten tables the shop database holds and the lake cleans, in load order.
SOURCE_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        CATEGORIES,
        CUSTOMERS,
        LOYALTY_PROGRAM,
        PRODUCTS,
        SHOP_VENDORS,
        SHOP_ORDERS,
        ORDER_DETAILS,
        SHIPMENTS,
        PRODUCT_REVIEW,
        CUSTOMER_SUPPORT,
    )
}

ALL_TABLES: dict[str, TableSpec] = {
    **SOURCE_TABLES,
    COUPON_SEED.name: COUPON_SEED,
    COUPON.name: COUPON,
    CUSTOMER_COUPONS.name: CUSTOMER_COUPONS,
    CHANGE_EVENTS.name: CHANGE_EVENTS,
}

# Foreign keys of the source schema, plus the line-to-order link the database does not
# declare: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("loyalty_program", "customer_id", "customers", "customer_id"),
    ("product_review", "customer_id", "customers", "customer_id"),
    ("customer_support", "customer_id", "customers", "customer_id"),
    ("order_details", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("customer_support", "order_id", "shop_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("product_review", "product_id", "products", "product_id"),
)


# What the warehouse's columns hold; a name means the same in every table that has it.
STAR_COMMENTS: dict[str, str] = {
    "customer_key": "Customer id; only customers with a loyalty account are listed.",
    "customer_phone": "Phone number as the customer gave it.",
    "customer_email": "E-mail address of the customer.",
    "customer_name": "Full name of the customer.",
    "is_member": "1 for members of the loyalty programme, 0 for others.",
    "customer_status": "Account status as written in the shop, in mixed case.",
    "loyalty_points": "Current balance of loyalty points.",
    "category_key": "Category id.",
    "category_name": "Name of the category as written in the shop.",
    "parent_category_id": "The category above this one; empty for a root.",
    "date_key": "Day as yyyyMMdd.",
    "full_date": "The day as a date.",
    "day": "Day of the month.",
    "month": "Month, 1 to 12.",
    "quarter": "Quarter, 1 to 4.",
    "year": "Calendar year.",
    "day_of_week": "English name of the weekday.",
    "is_weekend": "1 on Saturday and Sunday, else 0.",
    "location_key": "Checksum of the location text that customers carry.",
    "country": "First part of the location text.",
    "city": "Second part of the location text.",
    "district": "Third part of the location text.",
    "product_key": "Product id.",
    "product_name": "Name of the product.",
    "brand": "Brand of the product, if known.",
    "cost": "What one unit costs the shop; empty if unknown.",
    "current_price": "Catalogue price of one unit today.",
    "stock_quantity": "Units in stock.",
    "shipment_key": "Shipment id.",
    "carrier": "Company that carries the shipment, in mixed case.",
    "status": "Where the shipment stands.",
    "vendor_key": "Vendor id.",
    "name": "Name of the vendor.",
    "email": "E-mail address of the vendor.",
    "representative_phone": "Phone number of the vendor's contact.",
    "type": "Kind of vendor, in mixed case.",
    "expense": "Total that the vendor has cost the shop.",
    "revenue": "Total that the vendor has earned the shop.",
    "order_id": "Order that the line belongs to.",
    "order_detail_id": "Order line; it has one row for each shipment of its order.",
    "time_id": "Day on which the line was created, as yyyyMMdd.",
    "customer_id": "Customer who placed the order.",
    "location_id": "Where the customer lives.",
    "product_id": "Product that was sold.",
    "category_id": "Category of the product.",
    "shipment_id": "Shipment that carries the order.",
    "quantity": "Units sold on the line.",
    "price": "Catalogue price of one unit, not the price paid.",
    "cost_price": "What one unit costs the shop; empty if unknown.",
    "order_status": "Where the order stands.",
    "payment_status": "Always paid: the warehouse holds paid orders only.",
}


# Warehouse star: column types in the warehouse's own column order, and its sort key.
@dataclass(frozen=True)
class StarTable:
    name: str
    ddl: str
    sort_key: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


WAREHOUSE_TABLES: dict[str, StarTable] = {
    t.name: t
    for t in (
        StarTable(
            "dim_customer",
            "customer_key string, customer_phone string, customer_email string, customer_name string, "
            "is_member tinyint, customer_status string, loyalty_points bigint",
            ("customer_key",),
        ),
        StarTable("dim_category", "category_key string, category_name string, parent_category_id string", ("category_key",)),
        StarTable(
            "dim_date",
            "date_key string, full_date date, day tinyint, month tinyint, quarter tinyint, year smallint, "
            "day_of_week string, is_weekend tinyint",
            ("date_key",),
        ),
        StarTable("dim_location", "location_key string, country string, city string, district string", ("location_key",)),
        StarTable(
            "dim_products",
            "product_key string, product_name string, brand string, cost decimal(10,2), current_price decimal(10,2), "
            "stock_quantity bigint",
            ("product_key",),
        ),
        StarTable("dim_shipments", "shipment_key string, carrier string, status string", ("shipment_key",)),
        StarTable(
            "dim_vendors",
            "vendor_key string, name string, email string, representative_phone string, type string, "
            "expense decimal(15,2), revenue decimal(15,2)",
            ("vendor_key",),
        ),
        StarTable(
            "fact_orders",
            "order_id string, order_detail_id string, time_id string, customer_id string, location_id string, "
            "product_id string, category_id string, shipment_id string, quantity bigint, price decimal(10,2), "
            "cost_price decimal(10,2), order_status string, payment_status string",
            ("order_id", "order_detail_id"),
        ),
    )
}

# Join edges of the star: fact column -> (dimension, dimension key).
STAR_EDGES: dict[str, tuple[str, str]] = {
    "customer_id": ("dim_customer", "customer_key"),
    "location_id": ("dim_location", "location_key"),
    "product_id": ("dim_products", "product_key"),
    "category_id": ("dim_category", "category_key"),
    "shipment_id": ("dim_shipments", "shipment_key"),
    "time_id": ("dim_date", "date_key"),
}


# Names the lake layers store source tables under, where they differ from the source.
LAKE_NAMES = {"shop_orders": "orders", "shop_vendors": "vendors"}


def lake_name(table: str) -> str:
    """The name the lake layers store a source table under."""
    return LAKE_NAMES.get(table, table)
