"""Declared schemas, keys, references and limits of the shop tables.

Every table is read against the schema declared here; nothing is inferred
from data.  All fields are declared nullable because Parquet columns load as
nullable; the columns a table requires are listed separately and enforced by
:func:`tillroll.operators.integrity.check_not_null`.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(18, 0)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The twelve landed shop tables, in the column order they are delivered.
TABLES: dict[str, T.StructType] = {
    "categories": _struct(("category_id", ID), ("name", STR), ("parent_id", ID)),
    "features": _struct(("feature_id", ID), ("name", STR)),
    "category_features": _struct(("category_id", ID), ("feature_id", ID)),
    "order_statuses": _struct(("status_id", ID), ("name", STR)),
    "shoppers": _struct(
        ("shopper_id", ID), ("first_name", STR), ("last_name", STR), ("is_active", BOOL),
        ("username", STR), ("password_hash", STR), ("registered_at", TS)),
    "addresses": _struct(
        ("address_id", ID), ("shopper_id", ID), ("street_name", STR), ("street_number", INT),
        ("is_primary", BOOL), ("added_at", TS)),
    "address_removals": _struct(("address_id", ID), ("removed_at", TS)),
    "products": _struct(
        ("product_id", ID), ("category_id", ID), ("name", STR), ("brand", STR),
        ("description", STR), ("delivery_price", MONEY), ("selling_price", MONEY),
        ("listed_at", TS)),
    "price_updates": _struct(
        ("seq", ID), ("product_id", ID), ("changed_at", TS), ("delivery_price", MONEY),
        ("selling_price", MONEY)),
    "shop_orders": _struct(
        ("order_id", ID), ("order_uuid", STR), ("shopper_id", ID), ("ordered_at", TS),
        ("status_id", ID), ("updated_at", TS), ("ingested_at", TS)),
    "order_lines": _struct(
        ("item_id", ID), ("order_id", ID), ("product_id", ID), ("quantity", INT),
        ("ingested_at", TS)),
    "line_values": _struct(
        ("value_id", ID), ("order_id", ID), ("product_id", ID), ("item_id", ID),
        ("category_id", ID), ("feature_id", ID), ("value", STR)),
}

# Feeds from outside the shop system: cards filled in at shop counters, and what
# visitors did with their baskets.  They are landed apart from the tables above.
SIDE_FEEDS: dict[str, T.StructType] = {
    "counter_signups": _struct(
        ("shopper_id", ID), ("first_name", STR), ("last_name", STR), ("street_name", STR),
        ("street_number", INT), ("signed_at", TS)),
    "basket_events": _struct(
        ("event_id", ID), ("basket_id", ID), ("shopper_id", ID), ("action", STR),
        ("product_id", ID), ("order_id", ID), ("happened_at", TS)),
}

# Reference tables have a fixed size that does not grow with the order volume,
# so they are the only ones joined by broadcast hint.
REFERENCE_TABLES = ("categories", "features", "category_features", "order_statuses")

# Columns a valid row must fill (the NOT NULL columns of the shop's tables).
REQUIRED: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "name"),
    "order_statuses": ("status_id", "name"),
    "shoppers": ("shopper_id", "first_name", "last_name", "is_active"),
    "addresses": ("address_id", "street_name", "street_number", "shopper_id"),
    "products": ("product_id", "category_id", "name", "brand", "description",
                 "delivery_price", "selling_price"),
    "shop_orders": ("order_id", "shopper_id", "ordered_at", "status_id"),
    "order_lines": ("item_id", "order_id", "product_id", "quantity"),
    "line_values": ("value_id", "order_id", "product_id", "item_id", "category_id",
                    "feature_id", "value"),
}

# Declared keys.  shop_orders is a change feed, keyed by (order_id, updated_at).
KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "features": ("feature_id",),
    "category_features": ("category_id", "feature_id"),
    "order_statuses": ("status_id",),
    "shoppers": ("shopper_id",),
    "addresses": ("address_id",),
    "products": ("product_id",),
    "price_updates": ("seq",),
    "shop_orders": ("order_id", "updated_at"),
    "order_lines": ("item_id",),
    "line_values": ("value_id",),
}

# Foreign keys as (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("categories", "parent_id", "categories", "category_id"),
    ("category_features", "category_id", "categories", "category_id"),
    ("category_features", "feature_id", "features", "feature_id"),
    ("addresses", "shopper_id", "shoppers", "shopper_id"),
    ("shop_orders", "shopper_id", "shoppers", "shopper_id"),
    ("shop_orders", "status_id", "order_statuses", "status_id"),
    ("products", "category_id", "categories", "category_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("line_values", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("line_values", "product_id", "products", "product_id"),
    ("line_values", "item_id", "order_lines", "item_id"),
    ("line_values", "feature_id", "features", "feature_id"),
    ("line_values", "category_id", "categories", "category_id"),
)

# Length limits of the text columns, in characters.
TEXT_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "categories": (("name", 20),),
    "shoppers": (("first_name", 100), ("last_name", 100), ("username", 50),
                 ("password_hash", 100)),
    "addresses": (("street_name", 150),),
    "products": (("name", 100), ("brand", 50)),
    "line_values": (("value", 100),),
}

# Statuses that mean the order has been paid for; 2 is "awaiting payment".
PAID_STATUSES = (1, 3, 4, 5)
UNPAID_STATUS = 2
READY_TO_SHIP = 4
SHIPPED = 1

# Prefix of generated order numbers; the order id follows as 12 hex digits.
ORDER_UUID_PREFIX = "00000000-0000-0000-0000-"
