"""Declared layout of the eight retail tables.

A ``TableSpec`` holds what the shop's database declares for one table: column types in their order,
the id column, required columns, foreign keys, allowed values, text lengths and defaults.  Spark's
Parquet tables cannot enforce these rules, so the audit jobs in ``operators.constraints`` read them
from here instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
INSTANT = T.TimestampNTZType()
ID = T.LongType()

# Allowed values of the two status columns, as the schema declares them.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Returned")
SHIPPING_STATUSES = ("Pending", "Shipped", "Delivered", "Returned", "Cancelled")

# Marker for a default filled with the time the batch is loaded.
NOW = "CURRENT_TIMESTAMP"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    dump_name: str | None = None

    @property
    def key(self) -> str:
        """The id column: the first column, an auto-increment primary key."""
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ("customer_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone_number", T.StringType()),
        ("signup_date", INSTANT),
        ("country", T.StringType()),
        ("city", T.StringType()),
        ("loyalty_points", T.IntegerType()),
        ("updated_at", INSTANT),
    ),
    required=("first_name", "last_name", "email"),
    max_lengths={"first_name": 50, "last_name": 50, "email": 100, "phone_number": 30, "country": 70, "city": 50},
    defaults={"signup_date": NOW, "loyalty_points": 0, "updated_at": NOW},
    dump_name="Customers",
)

CATEGORIES = TableSpec(
    name="categories",
    columns=(("category_id", ID), ("category_name", T.StringType()), ("parent_category_id", ID)),
    required=("category_name",),
    foreign_keys=(ForeignKey("parent_category_id", "categories", "category_id"),),
    max_lengths={"category_name": 50},
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("category_id", ID),
        ("brand", T.StringType()),
        ("price", MONEY),
        ("stock_quantity", T.IntegerType()),
        ("created_at", INSTANT),
        ("updated_at", INSTANT),
    ),
    required=("product_name", "category_id", "price"),
    foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
    max_lengths={"product_name": 100, "brand": 50},
    money=("price",),
    defaults={"stock_quantity": 0, "created_at": NOW, "updated_at": NOW},
    dump_name="Products",
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    columns=(
        ("order_id", ID),
        ("customer_id", ID),
        ("order_date", INSTANT),
        ("status", T.StringType()),
        ("updated_at", INSTANT),
    ),
    required=("customer_id", "status"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    enums={"status": ORDER_STATUSES},
    defaults={"order_date": NOW, "status": "Pending", "updated_at": NOW},
    dump_name="Orders",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=(
        ("order_item_id", ID),
        ("order_id", ID),
        ("product_id", ID),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount", MONEY),
    ),
    required=("order_id", "product_id", "quantity", "unit_price"),
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    money=("unit_price", "discount"),
    defaults={"discount": 0},
    dump_name="Order_Items",
)

PAYMENTS = TableSpec(
    name="payments",
    columns=(
        ("payment_id", ID),
        ("order_id", ID),
        ("payment_date", INSTANT),
        ("payment_method", T.StringType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
    ),
    required=("order_id", "amount"),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),),
    max_lengths={"payment_method": 50, "currency": 10},
    money=("amount",),
    defaults={"payment_date": NOW, "currency": "USD"},
    dump_name="Payments",
)

SHIPPING = TableSpec(
    name="shipping",
    columns=(
        ("shipping_id", ID),
        ("order_id", ID),
        ("shipping_address", T.StringType()),
        ("carrier", T.StringType()),
        ("tracking_number", T.StringType()),
        ("ship_date", INSTANT),
        ("delivery_date", INSTANT),
        ("status", T.StringType()),
    ),
    required=("order_id",),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),),
    enums={"status": SHIPPING_STATUSES},
    max_lengths={"shipping_address": 200, "carrier": 50, "tracking_number": 100},
    dump_name="Shipping",
)

REVIEWS = TableSpec(
    name="reviews",
    columns=(
        ("review_id", ID),
        ("customer_id", ID),
        ("product_id", ID),
        ("order_id", ID),
        ("rating", T.IntegerType()),
        ("review_text", T.StringType()),
        ("review_date", INSTANT),
    ),
    required=("customer_id", "product_id"),
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("product_id", "products", "product_id"),
        ForeignKey("order_id", "shop_orders", "order_id"),
    ),
    ranges={"rating": (1, 5)},
    defaults={"review_date": NOW},
    dump_name="Reviews",
)

# Parents before children, the order in which the schema creates them.
SPECS: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, CATEGORIES, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS, PAYMENTS, SHIPPING, REVIEWS)
}

# Dump table names and the tables they load into.
DUMP_TABLES: dict[str, str] = {s.dump_name: s.name for s in SPECS.values() if s.dump_name}

DUMP_STATEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("statement_id", ID, True),
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_no", ID, True),
        T.StructField("statement", T.StringType(), True),
    ]
)
