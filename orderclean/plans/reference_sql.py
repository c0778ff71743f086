"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes, over the raw tables registered as views under their own names, what the job
of the same purpose returns.  The SQL is written the direct way - full joins, no pre-aggregation -
so it serves as an independent check of the distributed plans.
"""

from __future__ import annotations

from orderclean.functions.draws import uniform_sql
from orderclean.schema import SPECS

PERIOD = "TIMESTAMP '2024-09-01 00:00:00' AND TIMESTAMP '2025-08-31 00:00:00'"


def _dup(keys: list[str], table: str, db_text: tuple[str, ...] = ()) -> str:
    group = ", ".join(f"lower(strip_accents({k}))" if k in db_text else k for k in keys)
    shown = ", ".join(f"min({k}) AS {k}" if k in db_text else k for k in keys)
    return f"SELECT {shown}, count(*)::BIGINT AS num_of_duplicates FROM {table} GROUP BY {group} HAVING count(*) > 1"


CUSTOMER_ID_DUPLICATES = _dup(["customer_id"], "customers")
CUSTOMER_EMAIL_DUPLICATES = _dup(["email"], "customers", ("email",))
CUSTOMER_PHONE_DUPLICATES = _dup(["phone_number"], "customers", ("phone_number",))
REVIEW_ID_DUPLICATES = _dup(["review_id"], "reviews")
REVIEW_CONTENT_DUPLICATES = _dup(["customer_id", "product_id", "review_date"], "reviews")
PRODUCT_ID_DUPLICATES = _dup(["product_id"], "products")
PRODUCT_IDENTITY_DUPLICATES = _dup(["product_name", "category_id", "brand"], "products", ("product_name", "brand"))
CATEGORY_ID_DUPLICATES = _dup(["category_id"], "categories")
CATEGORY_NAME_DUPLICATES = _dup(["category_name"], "categories", ("category_name",))
ORDER_ID_DUPLICATES = _dup(["order_id"], "shop_orders")
ORDER_CUSTOMER_DATE_DUPLICATES = _dup(["customer_id", "order_date"], "shop_orders")
ORDER_ITEM_ID_DUPLICATES = _dup(["order_item_id"], "order_items")
ORDER_ITEM_PRODUCT_DUPLICATES = _dup(["order_id", "product_id"], "order_items")
PAYMENT_ID_DUPLICATES = _dup(["payment_id"], "payments")
PAYMENT_ORDER_DUPLICATES = _dup(["order_id"], "payments")
SHIPPING_ID_DUPLICATES = _dup(["shipping_id"], "shipping")
SHIPPING_ORDER_DUPLICATES = _dup(["order_id"], "shipping")

SHARED_TRACKING_NUMBERS = """
SELECT tracking_number, count(DISTINCT shipping_id)::BIGINT AS shipments
FROM shipping WHERE tracking_number IS NOT NULL
GROUP BY tracking_number HAVING count(DISTINCT shipping_id) > 1
"""

_AUDIT_KEYS = [
    ("dup_customer_id", CUSTOMER_ID_DUPLICATES, ["customer_id"]),
    ("dup_customer_email", CUSTOMER_EMAIL_DUPLICATES, ["email"]),
    ("dup_customer_phone", CUSTOMER_PHONE_DUPLICATES, ["phone_number"]),
    ("dup_review_id", REVIEW_ID_DUPLICATES, ["review_id"]),
    ("dup_review_content", REVIEW_CONTENT_DUPLICATES, ["customer_id", "product_id", "review_date"]),
    ("dup_product_id", PRODUCT_ID_DUPLICATES, ["product_id"]),
    ("dup_product_identity", PRODUCT_IDENTITY_DUPLICATES, ["product_name", "category_id", "brand"]),
    ("dup_category_id", CATEGORY_ID_DUPLICATES, ["category_id"]),
    ("dup_category_name", CATEGORY_NAME_DUPLICATES, ["category_name"]),
    ("dup_order_id", ORDER_ID_DUPLICATES, ["order_id"]),
    ("dup_order_customer_date", ORDER_CUSTOMER_DATE_DUPLICATES, ["customer_id", "order_date"]),
    ("dup_order_item_id", ORDER_ITEM_ID_DUPLICATES, ["order_item_id"]),
    ("dup_order_item_product", ORDER_ITEM_PRODUCT_DUPLICATES, ["order_id", "product_id"]),
    ("dup_payment_id", PAYMENT_ID_DUPLICATES, ["payment_id"]),
    ("dup_payment_order", PAYMENT_ORDER_DUPLICATES, ["order_id"]),
    ("dup_shipping_id", SHIPPING_ID_DUPLICATES, ["shipping_id"]),
    ("dup_shipping_order", SHIPPING_ORDER_DUPLICATES, ["order_id"]),
]


def _key_text(col: str) -> str:
    if col.endswith("_date"):
        return f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S'), '\\N')"
    return f"coalesce(CAST({col} AS VARCHAR), '\\N')"


DUPLICATE_AUDIT_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS audit, concat_ws('|', {', '.join(_key_text(k) for k in keys)}) AS group_key, num_of_duplicates "
    f"FROM ({sql})"
    for name, sql, keys in _AUDIT_KEYS
)


def _violation(table: str, rule: str, column: str, where: str) -> str:
    key = SPECS[table].key
    return (
        f"SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule, {column} AS column_name, "
        f"CAST({key} AS VARCHAR) AS row_key FROM {table} WHERE {where}"
    )


PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, '{s.key}' AS column_name, CAST({s.key} AS VARCHAR) AS row_key "
    f"FROM {s.name} GROUP BY {s.key} HAVING count(*) > 1 OR {s.key} IS NULL"
    for s in SPECS.values()
)

UNIQUE_EMAIL_VIOLATIONS = """
WITH p AS (SELECT DISTINCT customer_id, lower(strip_accents(email)) AS k FROM customers WHERE email IS NOT NULL),
     shared AS (SELECT k FROM p GROUP BY k HAVING count(*) > 1)
SELECT DISTINCT 'customers' AS table_name, 'unique' AS rule, 'email' AS column_name,
       CAST(customer_id AS VARCHAR) AS row_key
FROM p WHERE k IN (SELECT k FROM shared)
"""

NOT_NULL_VIOLATIONS = "\nUNION\n".join(
    _violation(s.name, "not_null", f"'{c}'", f"{c} IS NULL") for s in SPECS.values() for c in s.required
)

FOREIGN_KEY_VIOLATIONS = "\nUNION\n".join(
    _violation(
        s.name,
        "foreign_key",
        f"'{fk.column}'",
        f"{fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} "
        f"WHERE {fk.parent_column} IS NOT NULL)",
    )
    for s in SPECS.values()
    for fk in s.foreign_keys
)

ENUM_VIOLATIONS = """
SELECT DISTINCT 'shop_orders' AS table_name, 'enum' AS rule, 'status' AS column_name, CAST(order_id AS VARCHAR) AS row_key
FROM shop_orders WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Returned')
UNION
SELECT DISTINCT 'shipping', 'enum', 'status', CAST(shipping_id AS VARCHAR)
FROM shipping WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Returned', 'Cancelled')
"""

RANGE_VIOLATIONS = """
SELECT DISTINCT 'reviews' AS table_name, 'range' AS rule, 'rating' AS column_name, CAST(review_id AS VARCHAR) AS row_key
FROM reviews WHERE rating < 1 OR rating > 5
"""

TYPE_LIMIT_VIOLATIONS = "\nUNION\n".join(
    [_violation(s.name, "type_limit", f"'{c}'", f"length({c}) > {n}") for s in SPECS.values() for c, n in s.max_lengths.items()]
    + [_violation(s.name, "type_limit", f"'{c}'", f"abs({c}) >= 100000000") for s in SPECS.values() for c in s.money]
)

ALL_CONSTRAINT_VIOLATIONS = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        PRIMARY_KEY_VIOLATIONS,
        UNIQUE_EMAIL_VIOLATIONS,
        NOT_NULL_VIOLATIONS,
        FOREIGN_KEY_VIOLATIONS,
        ENUM_VIOLATIONS,
        RANGE_VIOLATIONS,
        TYPE_LIMIT_VIOLATIONS,
    )
)

CATEGORIES_WITHOUT_2 = """
SELECT category_id, category_name,
       CASE WHEN parent_category_id = 2 THEN NULL ELSE parent_category_id END AS parent_category_id
FROM categories WHERE category_id IS DISTINCT FROM 2
"""

BLOCKED_OUT_OF_STOCK_PRODUCTS = """
SELECT DISTINCT p.product_id,
       EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id) AS in_order_items,
       EXISTS (SELECT 1 FROM reviews r WHERE r.product_id = p.product_id) AS in_reviews
FROM products p
WHERE p.stock_quantity = -1
  AND (EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
       OR EXISTS (SELECT 1 FROM reviews r WHERE r.product_id = p.product_id))
"""

ORDER_TOTALS = """
SELECT order_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS order_total, count(*)::BIGINT AS line_count
FROM order_items GROUP BY order_id
"""

_KNOWN_TOTALS = """
WITH totals AS (
    SELECT order_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS order_total
    FROM order_items GROUP BY order_id HAVING sum(unit_price * quantity) IS NOT NULL
)
"""

OVERPAYMENTS = _KNOWN_TOTALS + """
SELECT DISTINCT p.order_id, p.amount AS payment_amount, t.order_total,
       CAST(p.amount - t.order_total AS DECIMAL(18,2)) AS difference
FROM payments p JOIN totals t ON p.order_id = t.order_id
WHERE p.order_id IN (SELECT order_id FROM shop_orders) AND p.amount - t.order_total > 0
ORDER BY p.order_id
"""

PAYMENT_MISMATCHES = _KNOWN_TOTALS + """
SELECT DISTINCT p.order_id, p.amount AS payment_amount, t.order_total,
       CAST(p.amount - t.order_total AS DECIMAL(18,2)) AS difference
FROM payments p JOIN totals t ON p.order_id = t.order_id
WHERE p.order_id IN (SELECT order_id FROM shop_orders) AND p.amount <> t.order_total
ORDER BY p.order_id
"""

FIXED_PAYMENTS = _KNOWN_TOTALS + """
SELECT p.payment_id, p.order_id, p.payment_date, p.payment_method,
       CASE WHEN t.order_total IS NOT NULL AND p.order_id IN (SELECT order_id FROM shop_orders)
                 AND p.amount <> t.order_total
            THEN CAST(t.order_total AS DECIMAL(10,2)) ELSE p.amount END AS amount,
       p.currency
FROM payments p LEFT JOIN totals t ON p.order_id = t.order_id
"""

DEDUPLICATED_ORDER_ITEMS = """
SELECT DISTINCT i.* FROM order_items i
JOIN (SELECT order_id, product_id, min(order_item_id) AS keep FROM order_items GROUP BY order_id, product_id) k
  ON i.order_id = k.order_id AND i.product_id = k.product_id AND i.order_item_id = k.keep
"""

CHANGED_PAYMENTS_AFTER_CLEANING = """
WITH kept AS (""" + DEDUPLICATED_ORDER_ITEMS + """),
     totals AS (SELECT order_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS order_total
                FROM kept GROUP BY order_id HAVING sum(unit_price * quantity) IS NOT NULL)
SELECT DISTINCT p.payment_id, p.order_id, p.amount AS old_amount, CAST(t.order_total AS DECIMAL(10,2)) AS new_amount
FROM payments p JOIN totals t ON p.order_id = t.order_id
WHERE p.order_id IN (SELECT order_id FROM shop_orders) AND p.amount <> t.order_total
"""

INCOMPLETE_ORDERS = """
SELECT DISTINCT o.order_id,
       o.order_id IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL) AS has_payment,
       o.order_id IN (SELECT order_id FROM shipping WHERE order_id IS NOT NULL) AS has_shipment
FROM shop_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL)
   OR o.order_id NOT IN (SELECT order_id FROM shipping WHERE order_id IS NOT NULL)
"""

REVIEWS_WITHOUT_PURCHASE = """
SELECT DISTINCT r.review_id, r.customer_id, r.product_id FROM reviews r
WHERE NOT EXISTS (
    SELECT 1 FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
    WHERE o.customer_id = r.customer_id AND i.product_id = r.product_id)
"""

def _u(tag: str, key: str, n: int) -> str:
    return uniform_sql(42, tag, [key], n)


FIXED_ORDER_DATES = f"""
SELECT order_id, customer_id,
       CASE WHEN order_date NOT BETWEEN {PERIOD}
            THEN TIMESTAMP '2024-09-01 00:00:00' + to_days(CAST({_u('shop_orders.order_date.day', 'order_id', 364)} AS INTEGER))
                 + to_seconds({_u('shop_orders.order_date.second', 'order_id', 86400)})
            ELSE order_date END AS order_date,
       status, updated_at
FROM shop_orders
"""

FIXED_ORDER_UPDATES = f"""
SELECT order_id, customer_id, order_date, status,
       order_date + to_seconds({_u('shop_orders.updated_at.second', 'order_id', 86400)}) AS updated_at
FROM shop_orders
"""

FIXED_SIGNUP_DATES = f"""
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM shop_orders GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone_number,
       CASE WHEN c.signup_date >= f.first_order
            THEN f.first_order - to_days(CAST(1 + {_u('customers.signup_date.day', 'c.customer_id', 20)} AS INTEGER))
            ELSE c.signup_date END AS signup_date,
       c.country, c.city, c.loyalty_points, c.updated_at
FROM customers c LEFT JOIN f ON c.customer_id = f.customer_id
"""

FIXED_PRODUCT_CREATION = f"""
WITH f AS (SELECT i.product_id, min(o.order_date) AS first_order
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY i.product_id)
SELECT p.product_id, p.product_name, p.category_id, p.brand, p.price, p.stock_quantity,
       CASE WHEN f.first_order IS NOT NULL
            THEN f.first_order - to_days(CAST(1 + {_u('products.created_at.day', 'p.product_id', 49)} AS INTEGER))
                 - to_seconds({_u('products.created_at.second', 'p.product_id', 86400)})
            ELSE p.created_at END AS created_at,
       p.updated_at
FROM products p LEFT JOIN f ON p.product_id = f.product_id
"""

FIXED_PRODUCT_UPDATES = f"""
SELECT product_id, product_name, category_id, brand, price, stock_quantity, created_at,
       CASE WHEN updated_at NOT BETWEEN created_at AND created_at + INTERVAL 15 DAY
            THEN created_at + to_days(CAST({_u('products.updated_at.day', 'product_id', 14)} AS INTEGER))
                 + to_seconds({_u('products.updated_at.second', 'product_id', 86400)})
            ELSE updated_at END AS updated_at
FROM products
"""

FIXED_PAYMENT_DATES = f"""
WITH f AS (SELECT order_id, min(order_date) AS od FROM shop_orders GROUP BY order_id)
SELECT p.payment_id, p.order_id,
       CASE WHEN p.payment_date NOT BETWEEN f.od AND f.od + INTERVAL 2 DAY
            THEN f.od + to_seconds({_u('payments.payment_date.second', 'p.payment_id', 86400)})
            ELSE p.payment_date END AS payment_date,
       p.payment_method, p.amount, p.currency
FROM payments p LEFT JOIN f ON p.order_id = f.order_id
"""

SHIP_DATES_FROM_PAYMENTS = """
WITH q AS (SELECT o.order_id, min(p.payment_date) AS pay
           FROM shop_orders o JOIN payments p ON o.order_id = p.order_id
           WHERE p.payment_date >= o.updated_at GROUP BY o.order_id)
SELECT s.shipping_id, s.order_id, s.shipping_address, s.carrier, s.tracking_number,
       CASE WHEN q.pay IS NOT NULL THEN q.pay + INTERVAL 1 DAY ELSE s.ship_date END AS ship_date,
       s.delivery_date, s.status
FROM shipping s LEFT JOIN q ON s.order_id = q.order_id
"""

SHIP_DATES_FROM_ORDERS = """
WITH q AS (SELECT o.order_id, max(o.updated_at) AS upd
           FROM shop_orders o JOIN payments p ON o.order_id = p.order_id
           WHERE o.updated_at > p.payment_date GROUP BY o.order_id)
SELECT s.shipping_id, s.order_id, s.shipping_address, s.carrier, s.tracking_number,
       CASE WHEN q.upd IS NOT NULL THEN q.upd + INTERVAL 1 DAY ELSE s.ship_date END AS ship_date,
       s.delivery_date, s.status
FROM shipping s LEFT JOIN q ON s.order_id = q.order_id
"""

FIXED_DELIVERY_DATES = f"""
SELECT shipping_id, order_id, shipping_address, carrier, tracking_number, ship_date,
       CASE WHEN delivery_date NOT BETWEEN ship_date AND ship_date + INTERVAL 6 DAY
            THEN ship_date + to_days(CAST({_u('shipping.delivery_date.day', 'shipping_id', 3)} AS INTEGER))
                 + to_seconds({_u('shipping.delivery_date.second', 'shipping_id', 86400)})
            ELSE delivery_date END AS delivery_date,
       status
FROM shipping
"""

FIXED_REVIEW_DATES = f"""
WITH f AS (SELECT order_id, min(order_date) AS od FROM shop_orders GROUP BY order_id)
SELECT r.review_id, r.customer_id, r.product_id, r.order_id, r.rating, r.review_text,
       CASE WHEN r.review_date NOT BETWEEN f.od AND f.od + INTERVAL 50 DAY
            THEN f.od + to_days(CAST({_u('reviews.review_date.day', 'r.review_id', 50)} AS INTEGER))
            ELSE r.review_date END AS review_date
FROM reviews r LEFT JOIN f ON r.order_id = f.order_id
"""

BRAND_SPELLING_VARIANTS = """
SELECT min(brand) AS brand_key, list_sort(list(DISTINCT brand)) AS spellings,
       count(DISTINCT product_id)::BIGINT AS products
FROM products WHERE brand IS NOT NULL
GROUP BY lower(strip_accents(brand)) HAVING count(DISTINCT brand) > 1
"""

CATEGORY_ANCESTRY = """
WITH RECURSIVE nodes AS (
    SELECT category_id, min(parent_category_id) AS parent FROM categories
    WHERE category_id IS NOT NULL GROUP BY category_id),
walk(start_id, cur, parent, depth, path) AS (
    SELECT category_id, category_id, parent, 0, [category_id] FROM nodes
    UNION ALL
    SELECT w.start_id, n.category_id, n.parent, w.depth + 1, list_append(w.path, n.category_id)
    FROM walk w JOIN nodes n ON n.category_id = w.parent
    WHERE NOT list_contains(w.path, n.category_id)),
last AS (SELECT * FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY start_id))
SELECT start_id AS category_id,
       CASE WHEN parent IS NULL THEN cur END AS root_category_id,
       CASE WHEN parent IS NULL THEN depth END::INTEGER AS depth,
       CASE WHEN parent IS NULL THEN 'ok'
            WHEN list_contains(path, parent) THEN 'cycle'
            ELSE 'missing_parent' END AS status
FROM last
"""

ORDERS_WITH_REPEATED_PRODUCTS = ORDER_ITEM_PRODUCT_DUPLICATES

PAYMENT_RECONCILIATION = """
WITH lines AS (SELECT order_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS order_total
               FROM order_items GROUP BY order_id),
     paid AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(18,2)) AS paid_total FROM payments GROUP BY order_id),
     both_ AS (SELECT coalesce(l.order_id, p.order_id) AS order_id, l.order_total, p.paid_total
               FROM lines l FULL OUTER JOIN paid p ON l.order_id = p.order_id)
SELECT order_id, order_total, paid_total, CAST(paid_total - order_total AS DECIMAL(18,2)) AS difference
FROM both_
WHERE order_total <> paid_total OR (order_total IS NULL) <> (paid_total IS NULL)
"""
