"""Small invented shop tables for unit tests, typed like the real sources."""

from __future__ import annotations

import datetime as dt

from basketlens.sources.schemas import (
    EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS, SCHEMAS, USERS,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def orders(spark, rows):
    """rows: dicts with order_id, user_id, order_date, order_status, total_amount."""
    return _frame(spark, ORDERS, rows)


def items(spark, rows):
    return _frame(spark, ORDER_ITEMS, rows)


def products(spark, rows):
    return _frame(spark, PRODUCTS, rows)


def reviews(spark, rows):
    return _frame(spark, REVIEWS, rows)


def events(spark, rows):
    return _frame(spark, EVENTS, rows)


def users(spark, rows):
    return _frame(spark, USERS, rows)


def order(oid, user, when, status="completed", amount=10.0):
    return {"order_id": oid, "user_id": user, "order_date": ts(when), "order_status": status,
            "total_amount": amount}


def product(pid, category="Toys", rating=4.0, name=None, price=10.0):
    return {"product_id": pid, "product_name": name or f"Product {pid}", "category": category,
            "brand": "Acme", "price": price, "rating": rating,
            "launched_at": ts("2022-01-01T00:00:00")}
