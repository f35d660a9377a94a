"""Declared schemas of the six raw shop tables.

Each table lists the columns the jobs read, with their types. A source may
carry more columns; they pass through untouched. A missing declared column is
an error raised at load time, never an empty result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

USERS = "shop_users"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
PRODUCTS = "shop_products"
REVIEWS = "shop_reviews"
EVENTS = "shop_events"

SOURCE_TABLES = (USERS, ORDERS, ORDER_ITEMS, PRODUCTS, REVIEWS, EVENTS)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    USERS: _schema(
        ("user_id", StringType()), ("full_name", StringType()), ("email", StringType()),
        ("city", StringType()), ("age", IntegerType()), ("signup_date", TimestampNTZType())),
    ORDERS: _schema(
        ("order_id", StringType()), ("user_id", StringType()),
        ("order_date", TimestampNTZType()), ("order_status", StringType()),
        ("total_amount", DoubleType()), ("payment_method", StringType())),
    ORDER_ITEMS: _schema(
        ("order_id", StringType()), ("product_id", StringType()), ("user_id", StringType()),
        ("quantity", LongType()), ("item_total", DoubleType())),
    PRODUCTS: _schema(
        ("product_id", StringType()), ("product_name", StringType()),
        ("category", StringType()), ("brand", StringType()), ("price", DoubleType()),
        ("rating", DoubleType()), ("launched_at", TimestampNTZType())),
    REVIEWS: _schema(
        ("review_id", StringType()), ("user_id", StringType()), ("product_id", StringType()),
        ("rating", IntegerType()), ("review_text", StringType()),
        ("review_date", TimestampNTZType())),
    EVENTS: _schema(
        ("event_id", LongType()), ("user_id", StringType()), ("product_id", StringType()),
        ("event_type", StringType()), ("event_timestamp", TimestampNTZType()),
        ("session_id", StringType()), ("device", StringType())),
}

# Columns a job needs; the rest of a declared schema is optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    USERS: ("user_id",),
    ORDERS: ("order_id", "user_id", "order_date", "order_status", "total_amount"),
    ORDER_ITEMS: ("order_id", "product_id", "user_id", "quantity", "item_total"),
    PRODUCTS: ("product_id", "product_name", "category", "brand", "price", "rating",
               "launched_at"),
    REVIEWS: ("review_id", "user_id", "product_id", "rating", "review_text", "review_date"),
    EVENTS: ("event_id", "user_id", "product_id", "event_type", "event_timestamp"),
}
