"""Visits of customers and their way from viewing a product to buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import safe_pct

VISIT_GAP_MINUTES = 30
JOURNEY_DAYS = 30


def _micros(timestamp: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(timestamp))


def customer_visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of signed-in users; one ends when ``gap_minutes`` pass without an event.

    Events are first joined to visits within each user and day, so a very active
    user is dealt over many tasks. What is left, one row per visit and day, is then
    joined over midnight. Events delivered again count once.
    """
    gap = gap_minutes * 60 * 1_000_000
    daily = Window.partitionBy("user_id", "day").orderBy("at", "event_id")
    kind = F.col("event_type")
    parts = (events.filter(F.col("user_id").isNotNull())
             .select("user_id", "event_id", "event_timestamp", "event_type", "product_id",
                     F.to_date("event_timestamp").alias("day"), _micros("event_timestamp").alias("at"))
             .withColumn("again", F.coalesce(F.lag("event_id").over(daily) == F.col("event_id"), F.lit(False)))
             .withColumn("starts", F.coalesce(F.col("at") - F.lag("at").over(daily) >= gap, F.lit(True)))
             .withColumn("visit", F.count_if("starts").over(daily)).filter(~F.col("again"))
             .groupBy("user_id", "day", "visit")
             .agg(F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"),
                  F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.collect_set("product_id").alias("products"), F.count_if(kind == "cart").alias("carts"),
                  F.count_if(kind == "purchase").alias("purchases")))
    in_turn = Window.partitionBy("user_id").orderBy("first")
    return (parts.withColumn("starts", F.coalesce(F.col("first") - F.lag("last").over(in_turn) >= gap, F.lit(True)))
            .withColumn("visit", F.count_if("starts").over(in_turn))
            .groupBy("user_id", "visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("long").alias("products"),
                 F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"))
            .drop("visit"))


CUSTOMER_VISITS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events WHERE user_id IS NOT NULL),
s AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w >= INTERVAL {VISIT_GAP_MINUTES} MINUTE, true) AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)),
v AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS visit FROM s)
SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""


def purchase_journeys(events: DataFrame, products: DataFrame, days: int = JOURNEY_DAYS) -> DataFrame:
    """Per category, how many viewed products users went on to cart and to buy, in
    this order and within ``days`` of a view.

    It is enough to test each cart event with the last view before it, whose time
    limit is the latest, and each purchase with the latest such view of the cart
    events before it. Both are running maxima, so long journeys take linear time.
    """
    limit = days * 24 * 3600 * 1_000_000
    kind = F.col("event_type")
    steps = (events.filter(F.col("user_id").isNotNull() & kind.isin("view", "cart", "purchase"))
             .select("user_id", "product_id", "event_type", _micros("event_timestamp").alias("at")).distinct())
    earlier = Window.partitionBy("user_id", "product_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    view = F.max(F.when(kind == "view", F.col("at"))).over(earlier)
    carted_view = F.max(F.when(kind == "cart", F.col("view"))).over(earlier)
    carted = (kind == "cart") & (F.col("at") - F.col("view") <= limit)
    bought = (kind == "purchase") & (F.col("at") - F.col("carted_view") <= limit)
    per_journey = (steps.withColumn("view", view).withColumn("carted_view", carted_view).groupBy("user_id", "product_id")
                   .agg(F.max(kind == "view").alias("viewed"), F.coalesce(F.max(carted), F.lit(False)).alias("carted"),
                        F.coalesce(F.max(bought), F.lit(False)).alias("bought"))
                   .filter("viewed").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought")))
    return (per_journey.join(products.select("product_id", "category"), "product_id").groupBy("category")
            .agg(*[F.sum(step).alias(step) for step in ("viewed", "carted", "bought")])
            .withColumns({"carted_pct": safe_pct("carted", "viewed"), "bought_pct": safe_pct("bought", "viewed")}))


PURCHASE_JOURNEYS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, product_id, event_type AS kind, event_timestamp AS at FROM shop_events
           WHERE user_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products)),
v AS (SELECT * FROM e WHERE kind = 'view'),
c AS (SELECT DISTINCT v.user_id, v.product_id, v.at AS seen, c.at FROM v JOIN e c USING (user_id, product_id)
      WHERE c.kind = 'cart' AND c.at > v.at AND c.at <= v.at + INTERVAL {24 * JOURNEY_DAYS} HOUR),
b AS (SELECT DISTINCT user_id, product_id FROM c JOIN e p USING (user_id, product_id)
      WHERE p.kind = 'purchase' AND p.at > c.at AND p.at <= c.seen + INTERVAL {24 * JOURNEY_DAYS} HOUR),
j AS (SELECT DISTINCT user_id, product_id FROM v),
n AS (SELECT category, count(*) AS viewed, count(k.user_id) AS carted, count(b.user_id) AS bought
      FROM j JOIN shop_products USING (product_id)
      LEFT JOIN (SELECT DISTINCT user_id, product_id FROM c) k USING (user_id, product_id)
      LEFT JOIN b USING (user_id, product_id) GROUP BY category)
SELECT *, 100.0 * carted / viewed AS carted_pct, 100.0 * bought / viewed AS bought_pct FROM n
"""
