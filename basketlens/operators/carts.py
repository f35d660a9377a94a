"""Products that customers put in the cart and did not buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def abandoned_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer and product whose latest cart event no purchase followed.

    A purchase at the very time of the cart event counts as following it.
    ``cart_adds`` counts the cart events since the pair's last purchase, each
    event id once. The latest times come first from a plain aggregate, so
    repeated deliveries and busy pairs shrink before the shuffle; only cart
    events of pairs that are still open are counted afterwards.
    """
    known = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    at, kind = F.col("event_timestamp"), F.col("event_type")
    open_pairs = (known.filter(kind.isin("cart", "purchase")).groupBy("user_id", "product_id")
                  .agg(F.max(F.when(kind == "cart", at)).alias("last_cart_at"),
                       F.max(F.when(kind == "purchase", at)).alias("bought_at"))
                  .filter("last_cart_at is not null and (bought_at is null or bought_at < last_cart_at)"))
    adds = (known.filter(kind == "cart").select("user_id", "product_id", "event_id", "event_timestamp")
            .join(open_pairs, ["user_id", "product_id"])
            .filter("bought_at is null or event_timestamp > bought_at")
            .groupBy("user_id", "product_id", "last_cart_at")
            .agg(F.count_distinct("event_id").alias("cart_adds")))
    return (adds.join(products.select("product_id", "product_name", "category", "price"), "product_id", "left")
            .select("user_id", "product_id", "last_cart_at", "cart_adds", "product_name", "category", "price"))


ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, event_timestamp AS seen_at FROM shop_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')),
carts AS (
  SELECT *, MAX(seen_at) OVER (PARTITION BY user_id, product_id) AS last_cart_at FROM e WHERE event_type = 'cart'),
bought AS (SELECT user_id, product_id, MAX(seen_at) AS bought_at FROM e WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT c.user_id, c.product_id, c.last_cart_at, COUNT(*) AS cart_adds, p.product_name, p.category, p.price
FROM carts c LEFT JOIN bought b USING (user_id, product_id) LEFT JOIN shop_products p ON p.product_id = c.product_id
WHERE b.bought_at IS NULL OR (b.bought_at < c.last_cart_at AND c.seen_at > b.bought_at)
GROUP BY ALL
"""
