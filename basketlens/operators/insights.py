"""Business findings: single figures for the insight feed and the standing
list of recommended actions.

Every finding is a one-row aggregate; "top" findings that can have no row
are folded into one row of nulls, so the feed always lists all seven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import money, round_half_up, safe_pct
from basketlens.functions.stats import ranked_top_k
from basketlens.operators.rfm import RFM_SEGMENTS_SQL
from basketlens.operators.sales import category_revenue


def most_negative_category(scored: DataFrame, products: DataFrame) -> DataFrame:
    """The category with the highest predicted-negative share (1 dp), ties to
    the smallest category, null last. Reviews are counted per product first."""
    per_product = (scored.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("predicted_sentiment") == 0).alias("neg")))
    per_category = (per_product.join(products.select("product_id", "category"), "product_id")
                    .groupBy("category")
                    .agg(round_half_up(safe_pct(F.sum("neg"), F.sum("n")), 1).alias("neg_pct")))
    top = ranked_top_k(per_category, 1, [F.col("neg_pct").desc_nulls_last(),
                                         F.col("category").asc_nulls_last()])
    return top.select("category", "neg_pct")


def top_revenue_category(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """The category with most completed line revenue, ties to the smallest."""
    top = ranked_top_k(category_revenue(items, products, orders), 1,
                       [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()])
    return top.select("category", "revenue")


TOP_REVENUE_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(CAST(i.item_total AS DECIMAL(20,4))) AS DOUBLE) AS revenue
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_products p ON i.product_id = p.product_id
WHERE o.order_status = 'completed'
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category NULLS LAST LIMIT 1
"""


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Carts, purchases and ``100 - purchases / carts * 100`` (null with no carts)."""
    t = F.col("event_type")
    counts = events.agg(F.count_if(t == "cart").cast("long").alias("carts"),
                        F.count_if(t == "purchase").cast("long").alias("purchases"))
    return counts.withColumn(
        "abandonment_pct",
        F.lit(100.0) - F.try_divide(F.col("purchases").cast("double"),
                                    F.col("carts").cast("double")) * F.lit(100.0))


CART_ABANDONMENT_SQL = """
SELECT carts, purchases, 100.0 - purchases::DOUBLE / NULLIF(carts, 0) * 100.0 AS abandonment_pct
FROM (SELECT CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
      FROM shop_events)
"""


def top_revenue_segment(rfm: DataFrame) -> DataFrame:
    """The RFM segment with most completed revenue, rounded to a whole number.

    A buyer's completed revenue is their ``monetary`` value, so segments sum
    it directly instead of joining orders back to buyers.
    """
    per_segment = (rfm.groupBy("segment")
                   .agg(round_half_up(F.sum(money("monetary")).cast("double"), 0).alias("revenue")))
    top = ranked_top_k(per_segment, 1, [F.col("revenue").desc_nulls_last(), F.col("segment")])
    return top.select("segment", "revenue")


def _one_row(df: DataFrame, subject: str | None, value: str) -> DataFrame:
    """Fold a zero-or-one-row finding into exactly one row."""
    subj = F.first(subject, ignorenulls=True) if subject else F.lit(None).cast("string")
    return df.agg(subj.cast("string").alias("subject"),
                  F.first(value, ignorenulls=True).cast("double").alias("value"))


FEED = (
    (1, "High Churn Alert", "critical"),
    (2, "Top Revenue Category", "positive"),
    (3, "Highest Complaint Category", "warning"),
    (4, "Cart Abandonment", "warning"),
    (5, "Critical Products", "critical"),
    (6, "Top Revenue Segment", "positive"),
    (7, "Cancellation Rate", "warning"),
)


def insight_feed(churn_alerts: DataFrame, top_category: DataFrame, negative_category: DataFrame,
                 abandonment: DataFrame, critical: DataFrame, top_segment: DataFrame,
                 cancellation: DataFrame) -> DataFrame:
    """Seven findings ``(position, insight, severity, subject, value)``."""
    sources = (
        _one_row(churn_alerts, None, "alert_users"),
        _one_row(top_category, "category", "revenue"),
        _one_row(negative_category, "category", "neg_pct"),
        _one_row(abandonment, None, "abandonment_pct"),
        _one_row(critical, None, "critical_products"),
        _one_row(top_segment, "segment", "revenue"),
        _one_row(cancellation, None, "cancellation_rate_pct"),
    )
    out = None
    for (position, insight, severity), frame in zip(FEED, sources):
        row = frame.select(F.lit(position).alias("position"), F.lit(insight).alias("insight"),
                           F.lit(severity).alias("severity"), "subject", "value")
        out = row if out is None else out.unionByName(row)
    return out


ACTIONS = (
    (1, "Retention Campaign", "High",
     "Send win-back offers to customers in the High churn band before they lapse."),
    (2, "Product Quality Fix", "High",
     "Review suppliers and listings in the %s category, which has the largest share of "
     "negative reviews."),
    (3, "Checkout Optimization", "Medium",
     "Simplify the cart and checkout steps to cut cart abandonment."),
    (4, "VIP Loyalty Program", "Medium",
     "Reward VIP customers with early access and loyalty perks."),
    (5, "Health Score Monitor", "Low",
     "Track the %s products whose health score is below 30 and review them weekly."),
    (6, "Cancellation Survey", "Low",
     "Ask customers who cancel why, to find and remove the main causes."),
)


def recommended_actions(negative_category: DataFrame, critical: DataFrame) -> DataFrame:
    """Six standing actions; two name the worst category and the critical count."""
    facts = (negative_category.select(F.col("category").alias("worst_category"),
                                      F.lit(None).cast("long").alias("critical_products"))
             .unionByName(critical.select(F.lit(None).cast("string").alias("worst_category"),
                                          "critical_products"))
             .agg(F.first("worst_category", ignorenulls=True).alias("worst_category"),
                  F.first("critical_products", ignorenulls=True).alias("critical_products")))
    subjects = {2: F.col("worst_category"),
                5: F.col("critical_products").cast("string")}
    rows = []
    for position, action, priority, text in ACTIONS:
        subject = subjects.get(position, F.lit(None).cast("string"))
        if position in subjects:
            description = F.format_string(text, F.coalesce(subject, F.lit("unknown")))
        else:
            description = F.lit(text)
        rows.append(F.struct(F.lit(position).alias("position"), F.lit(action).alias("action"),
                             F.lit(priority).alias("priority"), subject.alias("subject"),
                             description.alias("description")))
    return facts.select(F.inline(F.array(*rows)))


TOP_REVENUE_SEGMENT_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT segment, ROUND(CAST(SUM(CAST(monetary AS DECIMAL(20,4))) AS DOUBLE), 0) AS revenue
FROM seg GROUP BY segment ORDER BY revenue DESC NULLS LAST, segment LIMIT 1
"""

# SQL over warehouse tables, where shop_reviews carries predicted_sentiment.
MOST_NEGATIVE_CATEGORY_SQL = """
SELECT p.category,
       ROUND(100.0 * COUNT(*) FILTER (WHERE r.predicted_sentiment = 0) / COUNT(*), 1) AS neg_pct
FROM shop_reviews r JOIN shop_products p ON p.product_id = r.product_id
GROUP BY p.category ORDER BY neg_pct DESC NULLS LAST, p.category NULLS LAST LIMIT 1
"""
