"""Site behaviour: event totals, the conversion funnel and event trends.

Event types are compared as exact text; ``View`` or ``add_to_cart`` are
types of their own and fall outside the funnel. Events delivered twice count
twice, as the tracker reported them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import ranked_top_k

FUNNEL_STAGES = ("view", "cart", "wishlist", "purchase")


def event_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).cast("long").alias("events"))


EVENT_COUNTS_SQL = """
SELECT event_type, CAST(COUNT(*) AS BIGINT) AS events FROM shop_events GROUP BY 1
"""


def _stage_counts(events: DataFrame) -> DataFrame:
    return events.agg(*[F.count_if(F.col("event_type") == s).cast("long").alias(f"{s}s")
                        for s in FUNNEL_STAGES])


def _pct_or_zero(num: str, den: str):
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
                      * F.lit(100.0), F.lit(0.0))


def conversion_rates(events: DataFrame) -> DataFrame:
    """Funnel totals with view-to-cart, cart-to-purchase and abandonment
    percentages; a zero denominator gives 0 (so abandonment 100)."""
    return (_stage_counts(events)
            .withColumn("view_to_cart_pct", _pct_or_zero("carts", "views"))
            .withColumn("cart_to_purchase_pct", _pct_or_zero("purchases", "carts"))
            .withColumn("abandonment_pct", F.lit(100.0) - F.col("cart_to_purchase_pct")))


_STAGES_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE event_type = 'wishlist') AS BIGINT) AS wishlists,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
FROM shop_events
"""

CONVERSION_RATES_SQL = f"""
SELECT *, 100.0 - cart_to_purchase_pct AS abandonment_pct FROM (
  SELECT *, COALESCE(carts::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) AS view_to_cart_pct,
         COALESCE(purchases::DOUBLE / NULLIF(carts, 0) * 100.0, 0.0) AS cart_to_purchase_pct
  FROM ({_STAGES_SQL}))
"""


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Four stages in fixed order with counts and share of views."""
    counts = _stage_counts(events)
    views = F.col("views").cast("double")
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("stage"),
                 F.col(f"{s}s").alias("events"),
                 F.coalesce(F.try_divide(F.col(f"{s}s").cast("double"), views) * F.lit(100.0),
                            F.lit(0.0)).alias("pct_of_views"))
        for i, s in enumerate(FUNNEL_STAGES)])
    return counts.select(F.inline(stages))


CONVERSION_FUNNEL_SQL = f"""
WITH c AS ({_STAGES_SQL})
SELECT * FROM (
  SELECT 1 AS position, 'view' AS stage, views AS events,
         COALESCE(views::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) AS pct_of_views FROM c
  UNION ALL SELECT 2, 'cart', carts, COALESCE(carts::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) FROM c
  UNION ALL SELECT 3, 'wishlist', wishlists,
         COALESCE(wishlists::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) FROM c
  UNION ALL SELECT 4, 'purchase', purchases,
         COALESCE(purchases::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) FROM c)
"""


def monthly_event_trend(events: DataFrame) -> DataFrame:
    """Rows per ``yyyy-MM`` month and exact event type; no gap filling."""
    return (events.groupBy(F.date_format("event_timestamp", "yyyy-MM").alias("month"),
                           "event_type")
            .agg(F.count(F.lit(1)).cast("long").alias("events"))
            .orderBy("month", "event_type"))


MONTHLY_EVENT_TREND_SQL = """
SELECT strftime(event_timestamp, '%Y-%m') AS month, event_type, CAST(COUNT(*) AS BIGINT) AS events
FROM shop_events GROUP BY 1, 2
"""


def events_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events of catalog products per exact category and event type.

    Events are first counted per product and type (a map-side combine even
    for a very hot product), then joined to the catalog at product grain.
    """
    per_product = (events.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id", "event_type").agg(F.count(F.lit(1)).alias("n")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "event_type")
            .agg(F.sum("n").cast("long").alias("events")))


EVENTS_BY_CATEGORY_SQL = """
SELECT p.category, e.event_type, CAST(COUNT(*) AS BIGINT) AS events
FROM shop_events e JOIN shop_products p ON e.product_id = p.product_id GROUP BY 1, 2
"""


def top_carted_products(events: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The k catalog products with most cart events, by product id."""
    carts = (events.filter(F.col("event_type") == "cart")
             .groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("carts")))
    joined = carts.join(products.select("product_id", "product_name", "category"), "product_id")
    ranked = ranked_top_k(joined, k, [F.col("carts").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "product_name", "category", "carts")


TOP_CARTED_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, e.product_id) AS INTEGER) AS rank,
       e.product_id, ANY_VALUE(p.product_name) AS product_name, ANY_VALUE(p.category) AS category,
       CAST(COUNT(*) AS BIGINT) AS carts
FROM shop_events e JOIN shop_products p ON e.product_id = p.product_id
WHERE e.event_type = 'cart' GROUP BY e.product_id ORDER BY carts DESC, e.product_id LIMIT 15
"""


def daily_event_trend(events: DataFrame) -> DataFrame:
    """Rows per calendar day (``yyyy-MM-dd``) and exact event type."""
    return (events.groupBy(F.date_format("event_timestamp", "yyyy-MM-dd").alias("day"),
                           "event_type")
            .agg(F.count(F.lit(1)).cast("long").alias("events"))
            .orderBy("day", "event_type"))


DAILY_EVENT_TREND_SQL = """
SELECT strftime(event_timestamp, '%Y-%m-%d') AS day, event_type, CAST(COUNT(*) AS BIGINT) AS events
FROM shop_events GROUP BY 1, 2
"""


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each funnel stage, and their share of sessions with a view.

    Each session is first reduced to which stages it reached (one grouping
    with map-side combine, so a very long session costs no more than its
    rows), then the stage flags are summed.
    """
    t = F.col("event_type")
    per_session = (events.filter(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(*[F.max((t == s).cast("int")).alias(s) for s in FUNNEL_STAGES]))
    totals = per_session.agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                             *[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s)
                               for s in FUNNEL_STAGES])
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("stage"),
                 F.col(s).alias("sessions"),
                 F.coalesce(F.try_divide(F.col(s).cast("double"), F.col("view").cast("double"))
                            * F.lit(100.0), F.lit(0.0)).alias("pct_of_viewing_sessions"))
        for i, s in enumerate(FUNNEL_STAGES)])
    return totals.select(F.inline(stages))


SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT session_id,
         MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN event_type = 'wishlist' THEN 1 ELSE 0 END) AS w,
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id),
t AS (SELECT COALESCE(SUM(v), 0) AS v, COALESCE(SUM(c), 0) AS c, COALESCE(SUM(w), 0) AS w,
             COALESCE(SUM(p), 0) AS p FROM s)
SELECT 1 AS position, 'view' AS stage, CAST(v AS BIGINT) AS sessions,
       COALESCE(v::DOUBLE / NULLIF(v, 0) * 100.0, 0.0) AS pct_of_viewing_sessions FROM t
UNION ALL SELECT 2, 'cart', CAST(c AS BIGINT), COALESCE(c::DOUBLE / NULLIF(v, 0) * 100.0, 0.0) FROM t
UNION ALL SELECT 3, 'wishlist', CAST(w AS BIGINT), COALESCE(w::DOUBLE / NULLIF(v, 0) * 100.0, 0.0) FROM t
UNION ALL SELECT 4, 'purchase', CAST(p AS BIGINT), COALESCE(p::DOUBLE / NULLIF(v, 0) * 100.0, 0.0) FROM t
"""


def device_conversion(events: DataFrame) -> DataFrame:
    """Funnel totals and conversion percentages per device (null device included)."""
    t = F.col("event_type")
    counts = events.groupBy("device").agg(
        *[F.count_if(t == s).cast("long").alias(f"{s}s") for s in FUNNEL_STAGES])
    return (counts.withColumn("view_to_cart_pct", _pct_or_zero("carts", "views"))
            .withColumn("cart_to_purchase_pct", _pct_or_zero("purchases", "carts")))


DEVICE_CONVERSION_SQL = """
SELECT device, views, carts, wishlists, purchases,
       COALESCE(carts::DOUBLE / NULLIF(views, 0) * 100.0, 0.0) AS view_to_cart_pct,
       COALESCE(purchases::DOUBLE / NULLIF(carts, 0) * 100.0, 0.0) AS cart_to_purchase_pct
FROM (SELECT device,
             CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
             CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
             CAST(COUNT(*) FILTER (WHERE event_type = 'wishlist') AS BIGINT) AS wishlists,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
      FROM shop_events GROUP BY device)
"""
