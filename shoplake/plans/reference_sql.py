"""Reference SQL for DuckDB: an independent statement of what the jobs return.

Each constant is one DuckDB query over the snapshot tables, registered as views
under their own names (``categories``, ``shop_orders``, ``order_details``, ...).
Tests run these next to the Spark jobs and compare the results.  The cleaning
rules are spelled out here again in SQL, with window functions where the jobs use
grouped aggregates, so a mistake in one is unlikely to be repeated in the other.
Money ratios are rounded half up with exact integer arithmetic on cents, because
DuckDB divides decimals in floating point.
"""

from __future__ import annotations

# Cleaned source tables, one CTE each (no leading WITH, joined by commas).
_P_CATEGORIES = """p_categories AS (
  SELECT category_id, category_name, parent_category_id, created_time, updated_time FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY updated_time DESC,
      category_name DESC NULLS LAST, parent_category_id DESC NULLS LAST, created_time DESC NULLS LAST) AS rn
    FROM categories
    WHERE category_id IS NOT NULL AND category_name IS NOT NULL AND created_time IS NOT NULL AND updated_time IS NOT NULL
      AND length(category_name) <= 255 AND updated_time >= created_time) WHERE rn = 1)"""

_P_CUSTOMERS = """p_customers AS (
  SELECT customer_id, customer_name, customer_email, is_member, customer_phone, created_time, address, customer_status, location FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name DESC NULLS LAST,
      customer_email DESC NULLS LAST, is_member DESC NULLS LAST, customer_phone DESC NULLS LAST,
      created_time DESC NULLS LAST, address DESC NULLS LAST, customer_status DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM customers
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL
      AND customer_phone IS NOT NULL AND created_time IS NOT NULL AND address IS NOT NULL
      AND customer_status IS NOT NULL AND location IS NOT NULL
      AND length(customer_id) <= 50 AND length(customer_phone) <= 50 AND length(customer_status) <= 50
      AND length(customer_name) <= 255 AND length(customer_email) <= 255 AND length(location) <= 100) WHERE rn = 1)"""

_P_LOYALTY = """p_loyalty AS (
  SELECT customer_id, points, last_updated FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC, points DESC) AS rn
    FROM loyalty_program
    WHERE customer_id IS NOT NULL AND points IS NOT NULL AND last_updated IS NOT NULL
      AND points >= 0 AND length(customer_id) <= 50) WHERE rn = 1)"""

_P_PRODUCTS = """p_products AS (
  SELECT product_id, product_name, category_id, description, brand, cost_price, price, stock_quantity, created_time, updated_time FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_time DESC,
      product_name DESC NULLS LAST, category_id DESC NULLS LAST, description DESC NULLS LAST, brand DESC NULLS LAST,
      cost_price DESC NULLS LAST, price DESC NULLS LAST, stock_quantity DESC NULLS LAST, created_time DESC NULLS LAST) AS rn
    FROM products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
      AND stock_quantity IS NOT NULL AND created_time IS NOT NULL AND updated_time IS NOT NULL
      AND price >= 0 AND coalesce(cost_price >= 0, true) AND stock_quantity >= 0 AND updated_time >= created_time
      AND length(product_id) <= 50 AND length(product_name) <= 255 AND coalesce(length(brand) <= 255, true)) WHERE rn = 1)"""

_P_VENDORS = """p_vendors AS (
  SELECT vendor_id, name, email, representative_phone, address, created_at, type, expense, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY created_at DESC, name DESC NULLS LAST,
      email DESC NULLS LAST, representative_phone DESC NULLS LAST, address DESC NULLS LAST, type DESC NULLS LAST,
      expense DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
    FROM shop_vendors
    WHERE vendor_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL AND representative_phone IS NOT NULL
      AND address IS NOT NULL AND created_at IS NOT NULL AND type IS NOT NULL
      AND length(vendor_id) <= 50 AND length(type) <= 50 AND length(representative_phone) <= 20
      AND length(name) <= 255 AND length(email) <= 255) WHERE rn = 1)"""

_P_ORDERS = """p_orders AS (
  SELECT order_id, customer_id, created_time, updated_time, total_price, quantity, payment_status, order_status,
         strftime(created_time, '%Y-%m-%d') AS date_folder FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC, customer_id DESC NULLS LAST,
      created_time DESC NULLS LAST, total_price DESC NULLS LAST, quantity DESC NULLS LAST,
      payment_status DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_time IS NOT NULL AND updated_time IS NOT NULL
      AND total_price IS NOT NULL AND quantity IS NOT NULL AND payment_status IS NOT NULL AND order_status IS NOT NULL
      AND total_price >= 0 AND quantity >= 0 AND updated_time >= created_time
      AND length(order_id) <= 50 AND length(customer_id) <= 50 AND length(payment_status) <= 50
      AND length(order_status) <= 50) WHERE rn = 1)"""

_P_LINES = """p_lines AS (
  SELECT order_detail_id, order_id, product_id, quantity, price, created_time, updated_time,
         strftime(created_time, '%Y-%m-%d') AS date_folder FROM (
    SELECT *, row_number() OVER (PARTITION BY order_detail_id ORDER BY updated_time DESC, order_id DESC NULLS LAST,
      product_id DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST, created_time DESC NULLS LAST) AS rn
    FROM order_details
    WHERE order_detail_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND price IS NOT NULL AND created_time IS NOT NULL AND updated_time IS NOT NULL
      AND quantity >= 1 AND price >= 0 AND updated_time >= created_time
      AND length(order_id) <= 50 AND length(product_id) <= 50) WHERE rn = 1)"""

_P_SHIPMENTS = """p_shipments AS (
  SELECT shipment_id, order_id, carrier, status, estimated_delivery FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY order_id DESC NULLS LAST, carrier DESC NULLS LAST,
      status DESC NULLS LAST, estimated_delivery DESC NULLS LAST) AS rn
    FROM shipments
    WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL AND carrier IS NOT NULL AND status IS NOT NULL
      AND length(order_id) <= 50 AND length(status) <= 50 AND length(carrier) <= 255) WHERE rn = 1)"""

_P_REVIEWS = """p_reviews AS (
  SELECT review_id, customer_id, product_id, rating, review_text, created_time FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY created_time DESC, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, rating DESC NULLS LAST, review_text DESC NULLS LAST) AS rn
    FROM product_review
    WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
      AND created_time IS NOT NULL
      AND length(review_id) <= 50 AND length(customer_id) <= 50 AND length(product_id) <= 50
      AND length(rating) <= 50) WHERE rn = 1)"""

_P_TICKETS = """p_tickets AS (
  SELECT ticket_id, customer_id, order_id, issue_type, description, created_time FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY created_time DESC, customer_id DESC NULLS LAST,
      order_id DESC NULLS LAST, issue_type DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM customer_support
    WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL AND issue_type IS NOT NULL AND description IS NOT NULL
      AND created_time IS NOT NULL
      AND length(ticket_id) <= 20 AND length(customer_id) <= 50 AND coalesce(length(order_id) <= 50, true)
      AND length(issue_type) <= 50) WHERE rn = 1)"""

# The star: categories with copies once, location keys (CRC-32 of UTF-8 bytes), the fact.
_STAR = """d_categories AS (SELECT DISTINCT category_id, category_name, parent_category_id FROM categories),
loc_bytes AS (
  SELECT location, flatten(list_transform(
    list_transform(range(1, length(location) + 1), lambda i: unicode(substr(location, i, 1))),
    lambda cp: CASE WHEN cp < 128 THEN [cp] WHEN cp < 2048 THEN [192 + (cp >> 6), 128 + (cp & 63)]
      WHEN cp < 65536 THEN [224 + (cp >> 12), 128 + ((cp >> 6) & 63), 128 + (cp & 63)]
      ELSE [240 + (cp >> 18), 128 + ((cp >> 12) & 63), 128 + ((cp >> 6) & 63), 128 + (cp & 63)] END)) AS bytes
  FROM (SELECT DISTINCT location FROM p_customers)),
loc_keys AS (
  SELECT location, CAST(xor(list_reduce(bytes, lambda c, x: list_reduce(range(8),
      lambda acc, k: CASE WHEN (acc & 1) = 1 THEN xor(acc >> 1, 3988292384) ELSE acc >> 1 END,
      xor(c, CAST(x AS BIGINT))), CAST(4294967295 AS BIGINT)), 4294967295) AS VARCHAR) AS location_key
  FROM loc_bytes),
lines_full AS (
  SELECT o.order_id, l.order_detail_id, strftime(l.created_time, '%Y%m%d') AS time_id, k.location_key AS location_id,
         o.customer_id, l.product_id, p.category_id, l.quantity, p.price, p.cost_price, o.order_status,
         o.payment_status, c.location
  FROM p_lines l
  JOIN p_orders o ON o.order_id = l.order_id
  JOIN p_customers c ON c.customer_id = o.customer_id
  JOIN loc_keys k ON k.location = c.location
  JOIN p_products p ON p.product_id = l.product_id
  WHERE p.category_id IN (SELECT category_id FROM categories)),
fact AS (
  SELECT f.order_id, f.order_detail_id, f.time_id, f.location_id, f.customer_id, f.product_id, f.category_id,
         s.shipment_id, f.quantity, f.price, f.cost_price, f.order_status, f.payment_status
  FROM lines_full f JOIN p_shipments s ON s.order_id = f.order_id),
paid AS (
  SELECT f.*, CAST(strptime(f.time_id, '%Y%m%d') AS DATE) AS day FROM lines_full f
  WHERE f.payment_status = 'paid' AND f.order_id IN (SELECT order_id FROM p_shipments))"""

_CLEANED = ",\n".join(
    [_P_CATEGORIES, _P_CUSTOMERS, _P_LOYALTY, _P_PRODUCTS, _P_VENDORS, _P_ORDERS, _P_LINES, _P_SHIPMENTS, _P_REVIEWS, _P_TICKETS]
)
_WITH_SHOP = "WITH " + _CLEANED + ",\n" + _STAR + "\n"


def _half_up(numerator: str, denominator: str, places: int) -> str:
    """round(numerator / denominator, places), half up, exactly, for integers with denominator > 0."""
    scale = 10**places
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    q = f"((2 * abs({n}) * {scale} + {d}) // (2 * {d}))"
    unit = "0." + "0" * (places - 1) + "1"
    return f"(CAST(sign({n}) * {q} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL(18,{places})))"


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


# Processed tables.
PROCESSED_CATEGORIES = _WITH_SHOP + "SELECT * FROM p_categories"
PROCESSED_CUSTOMERS = _WITH_SHOP + "SELECT * FROM p_customers"
PROCESSED_LOYALTY = _WITH_SHOP + "SELECT * FROM p_loyalty"
PROCESSED_PRODUCTS = _WITH_SHOP + "SELECT * FROM p_products"
PROCESSED_VENDORS = _WITH_SHOP + "SELECT * FROM p_vendors"
PROCESSED_ORDERS = _WITH_SHOP + "SELECT * FROM p_orders"
PROCESSED_ORDER_LINES = _WITH_SHOP + "SELECT * FROM p_lines"
PROCESSED_SHIPMENTS = _WITH_SHOP + "SELECT * FROM p_shipments"
PROCESSED_REVIEWS = _WITH_SHOP + "SELECT * FROM p_reviews"
PROCESSED_TICKETS = _WITH_SHOP + "SELECT * FROM p_tickets"

PROCESSED_LAYER_COUNTS = _WITH_SHOP + """
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS input_rows, (SELECT count(*) FROM p_categories) AS kept_rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM p_customers)
UNION ALL SELECT 'loyalty_program', (SELECT count(*) FROM loyalty_program), (SELECT count(*) FROM p_loyalty)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p_products)
UNION ALL SELECT 'shop_vendors', (SELECT count(*) FROM shop_vendors), (SELECT count(*) FROM p_vendors)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM p_orders)
UNION ALL SELECT 'order_details', (SELECT count(*) FROM order_details), (SELECT count(*) FROM p_lines)
UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM p_shipments)
UNION ALL SELECT 'product_review', (SELECT count(*) FROM product_review), (SELECT count(*) FROM p_reviews)
UNION ALL SELECT 'customer_support', (SELECT count(*) FROM customer_support), (SELECT count(*) FROM p_tickets)
"""
PROCESSED_LAYER_COUNTS = (
    "SELECT table_name, input_rows, kept_rows, input_rows - kept_rows AS set_aside_rows FROM ("
    + PROCESSED_LAYER_COUNTS
    + ")"
)

# Cleaning steps alone.
CUSTOMERS_WITH_MISSING = """
SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN customer_name IS NULL THEN 'customer_name' END,
    CASE WHEN customer_email IS NULL THEN 'customer_email' END, CASE WHEN customer_phone IS NULL THEN 'customer_phone' END,
    CASE WHEN created_time IS NULL THEN 'created_time' END, CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN customer_status IS NULL THEN 'customer_status' END, CASE WHEN location IS NULL THEN 'location' END],
    lambda x: x IS NOT NULL) AS missing
FROM customers
"""

ORDER_LINES_WITH_REASONS = """
SELECT *, list_filter([
    CASE WHEN quantity < 1 THEN 'quantity_below_1' END, CASE WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN updated_time < created_time THEN 'updated_before_created' END,
    CASE WHEN length(order_id) > 50 OR length(product_id) > 50 THEN 'too_long' END],
    lambda x: x IS NOT NULL) AS reasons
FROM order_details
"""

LATEST_ORDER_VERSIONS = """
SELECT order_id, customer_id, created_time, updated_time, total_price, quantity, payment_status, order_status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, customer_id DESC NULLS LAST,
    created_time DESC NULLS LAST, total_price DESC NULLS LAST, quantity DESC NULLS LAST,
    payment_status DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM shop_orders) WHERE rn = 1
"""

# Checks.
REPEATED_KEYS = """
WITH k AS (
  SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS rows,
         count(DISTINCT (category_id, category_name, parent_category_id, created_time, updated_time)) AS distinct_rows
  FROM categories GROUP BY category_id
  UNION ALL SELECT 'customers', customer_id, count(*), count(DISTINCT (customer_id, customer_name, customer_email, is_member,
         customer_phone, created_time, address, customer_status, location)) FROM customers GROUP BY customer_id
  UNION ALL SELECT 'loyalty_program', customer_id, count(*), count(DISTINCT (customer_id, points, last_updated))
         FROM loyalty_program GROUP BY customer_id
  UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT (product_id, product_name, category_id, description, brand,
         cost_price, price, stock_quantity, created_time, updated_time)) FROM products GROUP BY product_id
  UNION ALL SELECT 'shop_vendors', vendor_id, count(*), count(DISTINCT (vendor_id, name, email, representative_phone, address,
         created_at, type, expense, revenue)) FROM shop_vendors GROUP BY vendor_id
  UNION ALL SELECT 'shop_orders', order_id, count(*), count(DISTINCT (order_id, customer_id, created_time, updated_time,
         total_price, quantity, payment_status, order_status)) FROM shop_orders GROUP BY order_id
  UNION ALL SELECT 'order_details', CAST(order_detail_id AS VARCHAR), count(*), count(DISTINCT (order_detail_id, order_id,
         product_id, quantity, price, created_time, updated_time)) FROM order_details GROUP BY order_detail_id
  UNION ALL SELECT 'shipments', CAST(shipment_id AS VARCHAR), count(*), count(DISTINCT (shipment_id, order_id, carrier, status,
         estimated_delivery)) FROM shipments GROUP BY shipment_id
  UNION ALL SELECT 'product_review', review_id, count(*), count(DISTINCT (review_id, customer_id, product_id, rating,
         review_text, created_time)) FROM product_review GROUP BY review_id
  UNION ALL SELECT 'customer_support', ticket_id, count(*), count(DISTINCT (ticket_id, customer_id, order_id, issue_type,
         description, created_time)) FROM customer_support GROUP BY ticket_id)
SELECT table_name, key_value, rows, distinct_rows FROM k WHERE rows > 1
"""

MISSING_REFERENCES = """
WITH refs AS (
  SELECT 'categories.parent_category_id' AS relation, CAST(parent_category_id AS VARCHAR) AS v,
         parent_category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) AS missing
  FROM categories WHERE parent_category_id IS NOT NULL
  UNION ALL SELECT 'products.category_id', CAST(category_id AS VARCHAR),
         category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) FROM products WHERE category_id IS NOT NULL
  UNION ALL SELECT 'shop_orders.customer_id', customer_id,
         customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM shop_orders WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'loyalty_program.customer_id', customer_id,
         customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM loyalty_program WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'product_review.customer_id', customer_id,
         customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM product_review WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'customer_support.customer_id', customer_id,
         customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM customer_support WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'order_details.order_id', order_id,
         order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_details WHERE order_id IS NOT NULL
  UNION ALL SELECT 'shipments.order_id', order_id,
         order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM shipments WHERE order_id IS NOT NULL
  UNION ALL SELECT 'customer_support.order_id', order_id,
         order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM customer_support WHERE order_id IS NOT NULL
  UNION ALL SELECT 'order_details.product_id', product_id,
         product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM order_details WHERE product_id IS NOT NULL
  UNION ALL SELECT 'product_review.product_id', product_id,
         product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM product_review WHERE product_id IS NOT NULL)
SELECT relation, v AS missing_value, count(*) AS child_rows FROM refs WHERE missing GROUP BY relation, v
"""

# Star tables.
DIM_CATEGORY = _WITH_SHOP + "SELECT category_id AS category_key, category_name, parent_category_id FROM d_categories"
DIM_PRODUCTS = _WITH_SHOP + """SELECT product_id AS product_key, product_name, brand, price AS current_price,
  cost_price AS cost, stock_quantity FROM p_products"""
DIM_SHIPMENTS = _WITH_SHOP + "SELECT shipment_id AS shipment_key, carrier, status FROM p_shipments"
DIM_VENDORS = """SELECT DISTINCT vendor_id AS vendor_key, name, email, representative_phone, type, expense, revenue FROM shop_vendors"""
DIM_LOCATION = _WITH_SHOP + """SELECT location_key, string_split(location, '_')[1] AS country,
  string_split(location, '_')[2] AS city, string_split(location, '_')[3] AS district FROM loc_keys"""
DIM_CUSTOMER = _WITH_SHOP + """SELECT c.customer_id AS customer_key, customer_name, customer_email, customer_phone, is_member,
  customer_status, l.points AS loyalty_points FROM p_customers c JOIN p_loyalty l ON l.customer_id = c.customer_id"""
FACT_ORDERS = _WITH_SHOP + "SELECT * FROM fact"

LOAD_DIM_CATEGORY = _WITH_SHOP + """SELECT CAST(category_id AS VARCHAR) AS category_key, category_name,
  CAST(parent_category_id AS VARCHAR) AS parent_category_id FROM d_categories"""
LOAD_DIM_CUSTOMER = _WITH_SHOP + """SELECT c.customer_id AS customer_key, customer_phone, customer_email, customer_name,
  CAST(CASE WHEN is_member THEN 1 WHEN NOT is_member THEN 0 END AS TINYINT) AS is_member, customer_status,
  CAST(l.points AS BIGINT) AS loyalty_points FROM p_customers c JOIN p_loyalty l ON l.customer_id = c.customer_id"""
LOAD_DIM_PRODUCTS = _WITH_SHOP + """SELECT product_id AS product_key, product_name, brand, cost_price AS cost,
  price AS current_price, CAST(stock_quantity AS BIGINT) AS stock_quantity FROM p_products"""
LOAD_DIM_SHIPMENTS = _WITH_SHOP + "SELECT CAST(shipment_id AS VARCHAR) AS shipment_key, carrier, status FROM p_shipments"
LOAD_FACT_ORDERS = _WITH_SHOP + """SELECT order_id, CAST(order_detail_id AS VARCHAR) AS order_detail_id, time_id, customer_id,
  location_id, product_id, CAST(category_id AS VARCHAR) AS category_id, CAST(shipment_id AS VARCHAR) AS shipment_id,
  CAST(quantity AS BIGINT) AS quantity, price, cost_price, order_status, payment_status
  FROM fact WHERE payment_status = 'paid'"""

# Orders as the change stream leaves them: the highest log position decides, then the higher offset.
_CHANGED_ORDERS = _P_ORDERS.replace("p_orders AS", "snapshot_orders AS") + """,
envelopes AS (SELECT "offset", CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
                                    ELSE CAST(value AS JSON) END AS e FROM change_events WHERE json_valid(value)),
deciding AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, "offset" DESC) AS rn FROM (
    SELECT "offset", e->>'$.op' AS op, CAST(e->>'$.source.lsn' AS BIGINT) AS lsn, e->'$.after' AS a,
           CASE WHEN e->>'$.op' = 'd' THEN e->>'$.before.order_id' ELSE e->>'$.after.order_id' END AS order_id
    FROM envelopes WHERE e->>'$.source.table' = 'orders' AND e->>'$.op' IN ('r', 'c', 'u', 'd')
      AND json_type(e, '$.source.lsn') IN ('BIGINT', 'UBIGINT')) WHERE order_id IS NOT NULL) WHERE rn = 1),
p_orders AS (
  SELECT order_id, customer_id, payment_status, order_status FROM snapshot_orders WHERE order_id NOT IN (SELECT order_id FROM deciding)
  UNION ALL
  SELECT order_id, a->>'$.customer_id', a->>'$.payment_status', a->>'$.order_status' FROM deciding WHERE op <> 'd')"""
PAID_FACT_AFTER_CHANGES = LOAD_FACT_ORDERS.replace(_P_ORDERS, _CHANGED_ORDERS)

# Cleaned rows that an enforced reference does not drop, directly or through a dropped parent.
RESTORED_ROWS = _WITH_SHOP.replace("WITH ", "WITH RECURSIVE ", 1) + """,
lost(category_id) AS (
  SELECT category_id FROM p_categories WHERE parent_category_id NOT IN (SELECT category_id FROM p_categories)
  UNION SELECT c.category_id FROM p_categories c JOIN lost l ON c.parent_category_id = l.category_id),
r_categories AS (SELECT * FROM p_categories WHERE category_id NOT IN (SELECT category_id FROM lost)),
r_products AS (SELECT * FROM p_products WHERE category_id IN (SELECT category_id FROM r_categories)),
r_orders AS (SELECT * FROM p_orders WHERE customer_id IN (SELECT customer_id FROM p_customers)),
counts AS (
  SELECT 'categories' AS table_name, (SELECT count(*) FROM p_categories) AS cleaned_rows, (SELECT count(*) FROM r_categories) AS restored_rows
  UNION ALL SELECT 'customers', (SELECT count(*) FROM p_customers), (SELECT count(*) FROM p_customers)
  UNION ALL SELECT 'shop_vendors', (SELECT count(*) FROM p_vendors), (SELECT count(*) FROM p_vendors)
  UNION ALL SELECT 'products', (SELECT count(*) FROM p_products), (SELECT count(*) FROM r_products)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM p_orders), (SELECT count(*) FROM r_orders)
  UNION ALL SELECT 'loyalty_program', count(*), count(*) FILTER (customer_id IN (SELECT customer_id FROM p_customers)) FROM p_loyalty
  UNION ALL SELECT 'order_details', count(*), count(*) FILTER (product_id IN (SELECT product_id FROM r_products)) FROM p_lines
  UNION ALL SELECT 'shipments', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM r_orders)) FROM p_shipments
  UNION ALL SELECT 'product_review', count(*), count(*) FILTER (customer_id IN (SELECT customer_id FROM p_customers)
                                                        AND product_id IN (SELECT product_id FROM r_products)) FROM p_reviews
  UNION ALL SELECT 'customer_support', count(*), count(*) FILTER (customer_id IN (SELECT customer_id FROM p_customers)
                                                        AND (order_id IS NULL OR order_id IN (SELECT order_id FROM r_orders))) FROM p_tickets)
SELECT *, cleaned_rows - restored_rows AS dropped_rows FROM counts"""

STAR_ROWS = _WITH_SHOP + """,
cal AS (SELECT CAST(d AS DATE) AS full_date,
               CAST(CASE WHEN dayofweek(CAST(d AS DATE)) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
        FROM range(DATE '2024-05-01', DATE '2025-03-01', INTERVAL 1 DAY) t(d))
SELECT f.order_detail_id, f.shipment_id, f.quantity, f.price, f.payment_status, l.points AS loyalty_points,
       c.customer_status, k.country, k.city, k.district, p.brand, g.category_name, g.parent_category_id, s.carrier,
       cal.full_date, cal.is_weekend
FROM fact f
LEFT JOIN (p_customers c JOIN p_loyalty l ON l.customer_id = c.customer_id) ON c.customer_id = f.customer_id
LEFT JOIN (SELECT location_key, string_split(location, '_')[1] AS country, string_split(location, '_')[2] AS city,
           string_split(location, '_')[3] AS district FROM loc_keys) k ON k.location_key = f.location_id
LEFT JOIN p_products p ON p.product_id = f.product_id
LEFT JOIN d_categories g ON g.category_id = f.category_id
LEFT JOIN p_shipments s ON s.shipment_id = f.shipment_id
LEFT JOIN cal ON strftime(cal.full_date, '%Y%m%d') = f.time_id
"""

# Reports.
PAID_SALES_BY_PLACE = _WITH_SHOP + """,
placed AS (SELECT string_split(location, '_')[1] AS country, string_split(location, '_')[2] AS city,
                  string_split(location, '_')[3] AS district, order_id, quantity, quantity * price AS revenue FROM paid)
SELECT CAST(grouping(country) + grouping(city) + grouping(district) AS INTEGER) AS grouping_level, country, city, district,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM placed GROUP BY ROLLUP (country, city, district)
"""

PAID_FINANCE_BY_MONTH_AND_PARENT = _WITH_SHOP + f""",
lines AS (
  SELECT CAST(substr(time_id, 1, 4) AS INTEGER) AS year, CAST(substr(time_id, 5, 2) AS INTEGER) AS month,
         coalesce(g.parent_category_id, g.category_id) AS parent_category_id, quantity, price, cost_price
  FROM paid JOIN d_categories g ON g.category_id = paid.category_id),
agg AS (
  SELECT year, month, parent_category_id, sum(quantity * price) AS revenue,
         sum(CASE WHEN cost_price IS NOT NULL THEN quantity * price END) AS known_revenue,
         sum(quantity * cost_price) AS cost, sum(quantity * (price - cost_price)) AS profit
  FROM lines GROUP BY year, month, parent_category_id)
SELECT year, month, a.parent_category_id, n.category_name AS parent_category_name,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN known_revenue > 0 THEN cost END AS DECIMAL(38,2)) AS cost,
       CAST(CASE WHEN known_revenue > 0 THEN profit END AS DECIMAL(38,2)) AS profit,
       CAST(CASE WHEN known_revenue > 0 THEN {_half_up(_cents('profit'), _cents('known_revenue'), 6)} END AS DECIMAL(38,6)) AS margin
FROM agg a LEFT JOIN d_categories n ON n.category_id = a.parent_category_id
"""

TOP_PRODUCTS_BY_REVENUE = _WITH_SHOP + """,
per AS (
  SELECT product_id, max(category_id) AS category_id, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(quantity * (price - cost_price)) AS DECIMAL(38,2)) AS profit
  FROM paid GROUP BY product_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.product_name, p.brand, r.category_id, units, revenue, profit
FROM ranked r LEFT JOIN p_products p ON p.product_id = r.product_id WHERE rank <= 10
"""

PAID_SALES_BY_MEMBERSHIP = _WITH_SHOP + f""",
g AS (
  SELECT d.is_member, d.customer_status, count(DISTINCT paid.customer_id) AS buyers, count(DISTINCT order_id) AS orders,
         sum(quantity * price) AS revenue
  FROM paid LEFT JOIN (SELECT c.customer_id, is_member, customer_status FROM p_customers c
                       JOIN p_loyalty l ON l.customer_id = c.customer_id) d ON d.customer_id = paid.customer_id
  GROUP BY d.is_member, d.customer_status)
SELECT is_member, customer_status, buyers, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST({_half_up(_cents('revenue'), '100 * orders', 2)} AS DECIMAL(38,2)) AS mean_order_value
FROM g
"""

PAID_SALES_BY_PERIOD = _WITH_SHOP + """,
periods AS (
  SELECT 'day' AS grain, strftime(day, '%Y-%m-%d') AS period, order_id, quantity, quantity * price AS revenue FROM paid
  UNION ALL SELECT 'month', strftime(day, '%Y-%m'), order_id, quantity, quantity * price FROM paid
  UNION ALL SELECT 'quarter', strftime(day, '%Y') || '-Q' || CAST(quarter(day) AS VARCHAR), order_id, quantity, quantity * price FROM paid
  UNION ALL SELECT 'year', strftime(day, '%Y'), order_id, quantity, quantity * price FROM paid
  UNION ALL SELECT 'weekday', dayname(day), order_id, quantity, quantity * price FROM paid
  UNION ALL SELECT 'weekend', CASE WHEN dayofweek(day) IN (0, 6) THEN '1' ELSE '0' END, order_id, quantity, quantity * price FROM paid)
SELECT grain, period, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM periods GROUP BY grain, period
"""

DAILY_REVENUE_WITH_RUNNING = _WITH_SHOP + f""",
daily AS (SELECT day, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue FROM paid GROUP BY day),
w AS (
  SELECT d.day, d.revenue,
         (SELECT sum(revenue) FROM daily e WHERE e.day <= d.day) AS running,
         (SELECT sum(revenue) FROM daily e WHERE e.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS week
  FROM daily d)
SELECT day, revenue, CAST(running AS DECIMAL(38,2)) AS running_revenue,
       CAST({_half_up(_cents('week'), '700', 2)} AS DECIMAL(38,2)) AS avg_7d
FROM w
"""

CUSTOMER_PURCHASES = _WITH_SHOP + """
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue, min(day) AS first_day, max(day) AS last_day
FROM paid GROUP BY customer_id
"""

MONTHLY_COHORT_RETENTION = _WITH_SHOP + """,
active AS (SELECT DISTINCT customer_id, CAST(substr(time_id, 1, 4) AS INTEGER) * 12 + CAST(substr(time_id, 5, 2) AS INTEGER) - 1 AS m
           FROM paid),
cohorts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
counts AS (SELECT c.cohort, a.m - c.cohort AS month_offset, count(*) AS active_customers
           FROM active a JOIN cohorts c ON c.customer_id = a.customer_id GROUP BY c.cohort, a.m - c.cohort)
SELECT printf('%04d-%02d', counts.cohort // 12, counts.cohort % 12 + 1) AS cohort_month,
       CAST(month_offset AS INTEGER) AS month_offset, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM counts JOIN sizes ON sizes.cohort = counts.cohort
"""

LINES_ON_A_LATER_DAY = _WITH_SHOP + """
SELECT l.order_detail_id, l.order_id, CAST(l.created_time AS DATE) AS line_day, CAST(o.created_time AS DATE) AS order_day,
       CAST(date_diff('day', CAST(o.created_time AS DATE), CAST(l.created_time AS DATE)) AS INTEGER) AS days_late
FROM p_lines l JOIN p_orders o ON o.order_id = l.order_id
WHERE CAST(l.created_time AS DATE) <> CAST(o.created_time AS DATE)
"""

ORDER_TOTAL_MISMATCHES = _WITH_SHOP + """,
sums AS (SELECT order_id, sum(quantity * price) AS line_amount, sum(quantity) AS line_units, count(*) AS line_count
         FROM p_lines GROUP BY order_id)
SELECT o.order_id, o.total_price, CAST(coalesce(line_amount, 0) AS DECIMAL(38,2)) AS line_amount, o.quantity,
       CAST(coalesce(line_units, 0) AS BIGINT) AS line_units, CAST(coalesce(line_count, 0) AS BIGINT) AS line_count
FROM p_orders o LEFT JOIN sums s ON s.order_id = o.order_id
WHERE o.total_price <> coalesce(line_amount, 0) OR o.quantity <> coalesce(line_units, 0)
"""

REVIEW_RATINGS_PER_PRODUCT = """
WITH r AS (SELECT DISTINCT * FROM product_review),
per AS (
  SELECT product_id, review_id,
         max(CASE WHEN regexp_matches(rating, '^\\s*[1-5]\\s*$') THEN CAST(trim(rating) AS INTEGER) END) AS stars,
         max(CASE WHEN regexp_matches(coalesce(review_text, ''), '\\S') THEN 1 ELSE 0 END) AS has_text
  FROM r GROUP BY product_id, review_id)
SELECT product_id, count(*) AS reviews, count(stars) AS rated, avg(stars) AS avg_rating,
       count(*) - count(stars) AS unreadable, CAST(sum(has_text) AS BIGINT) AS with_text
FROM per GROUP BY product_id
"""

SUPPORT_LOAD_PER_ISSUE_AND_MONTH = """
WITH t AS (
  SELECT DISTINCT lower(trim(issue_type)) AS issue_type, strftime(make_timestamp(created_time * 1000000), '%Y-%m') AS month,
         ticket_id, customer_id, order_id FROM customer_support),
k AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT issue_type, month, count(DISTINCT ticket_id) AS tickets, count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN t.order_id IS NOT NULL THEN ticket_id END) AS with_order,
       count(DISTINCT CASE WHEN t.order_id IS NOT NULL AND k.order_id IS NULL THEN ticket_id END) AS unknown_order
FROM t LEFT JOIN k ON k.order_id = t.order_id
GROUP BY issue_type, month
"""

CARRIER_PERFORMANCE = _WITH_SHOP + """
SELECT lower(trim(carrier)) AS carrier, count(*) AS shipments, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status IN ('returned', 'lost')) AS returned_or_lost,
       count(*) FILTER (WHERE estimated_delivery IS NULL) AS no_estimate,
       (count(*) FILTER (WHERE status = 'delivered')) / count(*) AS delivered_share
FROM p_shipments GROUP BY lower(trim(carrier))
"""

VENDOR_FINANCE_BY_TYPE = """
WITH v AS (SELECT DISTINCT vendor_id, name, email, representative_phone, type, expense, revenue FROM shop_vendors)
SELECT lower(trim(type)) AS type, count(*) AS vendors, CAST(sum(expense) AS DECIMAL(38,2)) AS expense,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CASE WHEN expense IS NOT NULL AND revenue IS NOT NULL THEN revenue - expense END) AS DECIMAL(38,2)) AS net,
       count(*) FILTER (WHERE expense IS NULL OR revenue IS NULL) AS incomplete
FROM v GROUP BY lower(trim(type))
"""

SHARED_LOCATION_KEYS = _WITH_SHOP.replace(
    "FROM (SELECT DISTINCT location FROM p_customers)", "FROM (SELECT DISTINCT location FROM customers WHERE location IS NOT NULL)"
) + """
SELECT location_key, list_sort(list(location)) AS locations FROM loc_keys GROUP BY location_key HAVING count(*) > 1
"""

CATEGORY_SUBTREE_REVENUE = _WITH_SHOP + """,
chains AS (
  SELECT * FROM (
    WITH RECURSIVE walk(category_id, node, seen) AS (
      SELECT category_id, category_id, [category_id] FROM d_categories
      UNION ALL
      SELECT w.category_id, p.parent_category_id, list_append(w.seen, p.parent_category_id)
      FROM walk w JOIN d_categories p ON p.category_id = w.node
      JOIN d_categories q ON q.category_id = p.parent_category_id
      WHERE NOT list_contains(w.seen, p.parent_category_id))
    SELECT DISTINCT category_id, node AS ancestor_id FROM walk)),
own AS (SELECT category_id, sum(quantity * price) AS own FROM paid GROUP BY category_id),
sub AS (SELECT c.ancestor_id AS category_id, sum(o.own) AS subtree FROM chains c JOIN own o ON o.category_id = c.category_id
        GROUP BY c.ancestor_id)
SELECT d.category_id, CAST(coalesce(own.own, 0) AS DECIMAL(38,2)) AS own_revenue,
       CAST(coalesce(sub.subtree, 0) AS DECIMAL(38,2)) AS subtree_revenue
FROM d_categories d LEFT JOIN own ON own.category_id = d.category_id LEFT JOIN sub ON sub.category_id = d.category_id
"""

COUPON_TABLE_FROM_SEED = """
SELECT coupon_id,
       CASE WHEN regexp_matches(trim(discount_percentage), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(discount_percentage) AS INTEGER) END
         AS discount_percentage,
       type,
       CASE WHEN regexp_matches(expired_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(expired_time AS DATE) END AS expired_time,
       CASE WHEN is_active IS NULL THEN true ELSE lower(is_active) = 'true' END AS is_active
FROM coupon_seed
"""

COUPON_SEED_VIOLATIONS = """
SELECT DISTINCT * FROM (
  SELECT coupon_id, 'coupon_id' AS column_name, 'missing' AS reason, CAST(NULL AS VARCHAR) AS value FROM coupon_seed WHERE coupon_id IS NULL
  UNION ALL SELECT coupon_id, 'type', 'missing', NULL FROM coupon_seed WHERE type IS NULL
  UNION ALL SELECT coupon_id, 'discount_percentage', 'missing', NULL FROM coupon_seed WHERE discount_percentage IS NULL
  UNION ALL SELECT coupon_id, 'expired_time', 'missing', NULL FROM coupon_seed WHERE expired_time IS NULL
  UNION ALL SELECT coupon_id, 'coupon_id', 'too_long', coupon_id FROM coupon_seed WHERE length(coupon_id) > 50
  UNION ALL SELECT coupon_id, 'type', 'too_long', type FROM coupon_seed WHERE length(type) > 50
  UNION ALL SELECT coupon_id, 'discount_percentage', 'not_integer', discount_percentage FROM coupon_seed
    WHERE discount_percentage IS NOT NULL AND NOT (regexp_matches(trim(discount_percentage), '^[+-]?[0-9]+$')
      AND TRY_CAST(trim(discount_percentage) AS INTEGER) IS NOT NULL)
  UNION ALL SELECT coupon_id, 'expired_time', 'not_date', expired_time FROM coupon_seed
    WHERE expired_time IS NOT NULL AND NOT (regexp_matches(expired_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND TRY_CAST(expired_time AS DATE) IS NOT NULL)
  UNION ALL SELECT coupon_id, 'coupon_id', 'duplicate_key', coupon_id FROM coupon_seed
    WHERE coupon_id IS NOT NULL GROUP BY coupon_id HAVING count(*) > 1)
"""

PRODUCT_BATCH_OUTCOME = """
WITH k AS (SELECT product_id, count(*) AS n FROM products GROUP BY product_id),
b AS (
  SELECT p.*, (p.product_id IS NULL OR product_name IS NULL OR category_id IS NULL OR price IS NULL
      OR stock_quantity IS NULL OR created_time IS NULL OR updated_time IS NULL
      OR coalesce(length(p.product_id) > 50, false) OR coalesce(length(product_name) > 255, false)
      OR coalesce(length(brand) > 255, false) OR coalesce(k.n > 1, false)
      OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)))
    AS invalid
  FROM products p LEFT JOIN k ON k.product_id = p.product_id)
SELECT count(*) AS batch_rows, count(*) FILTER (WHERE invalid) AS invalid_rows, count(*) FILTER (WHERE invalid) = 0 AS loaded FROM b
"""


def _raw(table: str, extra: str = "") -> str:
    return f"SELECT *{extra} FROM {table}"


RAW_CATEGORIES = _raw("categories")
RAW_CUSTOMERS = _raw("customers")
RAW_LOYALTY = _raw("loyalty_program")
RAW_PRODUCTS = _raw("products")
RAW_VENDORS = _raw("shop_vendors")
RAW_ORDERS = _raw("shop_orders", ", strftime(created_time, '%Y-%m-%d') AS date_folder")
RAW_ORDER_LINES = _raw("order_details", ", strftime(created_time, '%Y-%m-%d') AS date_folder")
RAW_SHIPMENTS = _raw("shipments")
RAW_REVIEWS = "SELECT review_id, customer_id, product_id, nullif(rating, '') AS rating, review_text, created_time FROM product_review"
RAW_TICKETS = _raw("customer_support")

# Columns the source schema declares NOT NULL, per table.
_REQUIRED = {
    "categories": ["category_id", "category_name", "created_time", "updated_time"],
    "customers": ["customer_id", "customer_name", "customer_email", "customer_phone", "created_time", "address",
                  "customer_status", "location"],
    "loyalty_program": ["customer_id", "points", "last_updated"],
    "products": ["product_id", "product_name", "category_id", "price", "stock_quantity", "created_time", "updated_time"],
    "shop_vendors": ["vendor_id", "name", "email", "representative_phone", "address", "created_at", "type"],
    "shop_orders": ["order_id", "customer_id", "created_time", "updated_time", "total_price", "quantity",
                    "payment_status", "order_status"],
    "order_details": ["order_detail_id", "order_id", "product_id", "quantity", "price", "created_time", "updated_time"],
    "shipments": ["shipment_id", "order_id", "carrier", "status"],
    "product_review": ["review_id", "customer_id", "product_id", "rating", "created_time"],
    "customer_support": ["ticket_id", "customer_id", "issue_type", "description", "created_time"],
}

NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _REQUIRED.items()
    for c in cols
)

# Longest text per column, in characters, with the table's first column as the row key.
_LIMITS = {
    ("categories", "category_id"): {"category_name": 255},
    ("customers", "customer_id"): {"customer_id": 50, "customer_name": 255, "customer_email": 255, "customer_phone": 50,
                                   "customer_status": 50, "location": 100},
    ("products", "product_id"): {"product_id": 50, "product_name": 255, "brand": 255},
    ("shop_vendors", "vendor_id"): {"vendor_id": 50, "name": 255, "email": 255, "representative_phone": 20, "type": 50},
    ("shop_orders", "order_id"): {"order_id": 50, "customer_id": 50, "payment_status": 50, "order_status": 50},
    ("order_details", "order_detail_id"): {"order_id": 50, "product_id": 50},
    ("shipments", "shipment_id"): {"order_id": 50, "carrier": 255, "status": 50},
    ("product_review", "review_id"): {"review_id": 50, "customer_id": 50, "product_id": 50, "rating": 50},
    ("loyalty_program", "customer_id"): {"customer_id": 50},
    ("customer_support", "ticket_id"): {"ticket_id": 20, "customer_id": 50, "order_id": 50, "issue_type": 50},
    ("coupon_seed", "coupon_id"): {"coupon_id": 50, "type": 50},
}

TYPE_VIOLATIONS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, '{c}' AS column_name, {c} AS value, "
        f"'too_long' AS reason FROM {t} WHERE length({c}) > {n}"
        for (t, k), cols in _LIMITS.items()
        for c, n in cols.items()
    ]
    + [
        "SELECT 'coupon_seed', coupon_id, 'discount_percentage', discount_percentage, 'not_integer' FROM coupon_seed "
        "WHERE discount_percentage IS NOT NULL AND NOT (regexp_matches(trim(discount_percentage), '^[+-]?[0-9]+$') "
        "AND TRY_CAST(trim(discount_percentage) AS INTEGER) IS NOT NULL)",
        "SELECT 'coupon_seed', coupon_id, 'expired_time', expired_time, 'not_date' FROM coupon_seed "
        "WHERE expired_time IS NOT NULL AND NOT (regexp_matches(expired_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "AND TRY_CAST(expired_time AS DATE) IS NOT NULL)",
    ]
) + ")"

CATEGORY_PATHS = """
WITH RECURSIVE d AS (SELECT DISTINCT category_id, category_name, parent_category_id FROM categories),
walk(category_id, node, next_id, steps, seen, names) AS (
  SELECT category_id, category_id, parent_category_id, 0, [category_id], [category_name] FROM d
  UNION ALL
  SELECT w.category_id, p.category_id, p.parent_category_id, w.steps + 1, list_append(w.seen, p.category_id),
         list_prepend(p.category_name, w.names)
  FROM walk w JOIN d p ON p.category_id = w.next_id
  WHERE NOT list_contains(w.seen, p.category_id)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY steps DESC) = 1)
SELECT category_id,
       CASE WHEN next_id IS NULL THEN node END AS root_id,
       CAST(CASE WHEN next_id IS NULL THEN steps END AS INTEGER) AS depth,
       array_to_string(names, ' > ') AS path,
       next_id IS NOT NULL AS broken
FROM last
"""

COUPON_USAGE_BY_TYPE = """
WITH types AS (SELECT DISTINCT coupon_id, lower(trim(type)) AS type FROM coupon_seed),
held AS (
  SELECT t.type, c.customer_id, max(coalesce(c.used, false)::int) AS used
  FROM customer_coupons c LEFT JOIN types t ON c.coupon_id = t.coupon_id
  GROUP BY t.type, c.customer_id
),
counts AS (SELECT type, count(customer_id) AS holders, sum(used)::bigint AS users FROM held GROUP BY type)
SELECT type, holders, users FROM counts
UNION ALL
SELECT DISTINCT type, 0::bigint, 0::bigint FROM types
WHERE type IS NOT NULL AND type NOT IN (SELECT type FROM counts WHERE type IS NOT NULL)
"""

CUSTOMERS_IN_THE_ROUND = _WITH_SHOP + """
SELECT c.customer_id, (SELECT max(points) FROM p_loyalty l WHERE l.customer_id = c.customer_id) AS points,
  (SELECT count(*) FROM p_orders o WHERE o.customer_id = c.customer_id) AS orders,
  (SELECT count(*) FROM p_orders o WHERE o.customer_id = c.customer_id AND payment_status = 'paid') AS paid_orders,
  coalesce((SELECT sum(total_price) FROM p_orders o WHERE o.customer_id = c.customer_id AND payment_status = 'paid'), 0) AS paid_total,
  (SELECT max(created_time) FROM p_orders o WHERE o.customer_id = c.customer_id) AS last_order,
  (SELECT count(DISTINCT coupon_id) FROM customer_coupons h WHERE h.customer_id = c.customer_id) AS coupons,
  (SELECT count(DISTINCT coupon_id) FROM customer_coupons h WHERE h.customer_id = c.customer_id AND used) AS coupons_used,
  (SELECT count(*) FROM p_reviews r WHERE r.customer_id = c.customer_id) AS reviews,
  (SELECT count(*) FROM p_tickets t WHERE t.customer_id = c.customer_id) AS tickets
FROM p_customers c"""

LINES_LOST_BY_STEP = _WITH_SHOP + """,
ids AS (SELECT DISTINCT order_detail_id AS id FROM order_details WHERE order_detail_id IS NOT NULL),
judged AS (
  SELECT id, l.quantity * l.price AS amount, CASE
    WHEN l.order_detail_id IS NULL THEN 'rejected'
    WHEN o.order_id IS NULL THEN 'no_order'
    WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM p_customers) THEN 'no_customer'
    WHEN p.product_id IS NULL THEN 'no_product'
    WHEN p.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) THEN 'no_category'
    WHEN o.order_id NOT IN (SELECT order_id FROM p_shipments) THEN 'no_shipment'
    WHEN o.payment_status IS DISTINCT FROM 'paid' THEN 'not_paid'
    ELSE 'loaded' END AS outcome
  FROM ids LEFT JOIN p_lines l ON l.order_detail_id = id LEFT JOIN p_orders o ON o.order_id = l.order_id
  LEFT JOIN p_products p ON p.product_id = l.product_id)
SELECT outcome, count(id) AS lines, CASE WHEN outcome <> 'rejected' THEN coalesce(sum(amount), 0) END AS amount
FROM (SELECT unnest(['rejected', 'no_order', 'no_customer', 'no_product', 'no_category', 'no_shipment', 'not_paid', 'loaded']) AS outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

PRODUCT_COMPANIONS = _WITH_SHOP + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM paid),
shared AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS rank,
  companion_id, shared_orders,
  shared_orders / (SELECT count(*) FROM baskets x WHERE x.product_id = shared.product_id) AS share
FROM shared QUALIFY rank <= 5"""

PRODUCT_VERSIONS = "WITH " + _P_PRODUCTS.replace("PARTITION BY product_id ORDER BY", "PARTITION BY product_id, updated_time ORDER BY") + """
SELECT product_id AS product_key, updated_time AS valid_from,
  lead(updated_time) OVER (PARTITION BY product_id ORDER BY updated_time) AS valid_to,
  updated_time = max(updated_time) OVER (PARTITION BY product_id) AS is_current,
  product_name, brand, price, cost_price AS cost, stock_quantity
FROM p_products"""
