"""Product health: sales, review and sentiment figures per catalog product,
four score components and a weighted score.

The weights (0.35 sales, 0.25 rating, 0.25 sentiment, -0.15 complaints) sum
to 0.85 on the positive side, so a score tops out at 85; a product with no
sales and no reviews scores 12.5 and counts as critical (below 30).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import clip, money, round_half_even, round_half_up
from basketlens.functions.stats import minmax_score, ranked_top_k
from basketlens.operators.sales import completed_order_copies

CRITICAL_BELOW = 30.0
EPS = 1e-9


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product on completed orders: units, revenue and distinct orders.

    Lines join to the completed-row count of their order, so an order
    exported twice counts its lines twice.
    """
    return (items.join(completed_order_copies(orders), "order_id")
            .groupBy("product_id")
            .agg(F.coalesce(F.sum(F.col("quantity") * F.col("copies")), F.lit(0))
                 .cast("long").alias("units_sold"),
                 F.coalesce(F.sum(money("item_total") * F.col("copies")).cast("double"),
                            F.lit(0.0)).alias("revenue"),
                 F.count_distinct("order_id").cast("long").alias("order_count")))


PRODUCT_SALES_SQL = """
SELECT i.product_id,
       CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units_sold,
       COALESCE(CAST(SUM(CAST(i.item_total AS DECIMAL(20,4))) AS DOUBLE), 0.0) AS revenue,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS order_count
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'completed' GROUP BY i.product_id
"""


def product_review_stats(scored: DataFrame) -> DataFrame:
    """Per product: mean rating, review rows, predicted negatives and positives."""
    pred = F.col("predicted_sentiment")
    return (scored.groupBy("product_id")
            .agg(F.avg("rating").cast("double").alias("avg_rating"),
                 F.count(F.lit(1)).cast("long").alias("review_count"),
                 F.count_if(pred == 0).cast("long").alias("neg_reviews"),
                 F.count_if(pred == 1).cast("long").alias("pos_reviews")))


def health_components(products: DataFrame, sales: DataFrame, stats: DataFrame) -> DataFrame:
    """Every catalog product with sales, review figures and score components.

    Null numbers (catalog price and rating included) become 0; text stays
    null. ``sales_score`` is min-max scaled revenue over the catalog.
    """
    joined = (products.join(sales, "product_id", "left")
              .join(stats, "product_id", "left"))
    numeric = ["price", "rating", "units_sold", "revenue", "order_count", "avg_rating",
               "review_count", "neg_reviews", "pos_reviews"]
    filled = joined.fillna(0, subset=numeric)
    n = F.col("review_count")
    has_reviews = n > 0
    return (filled
            .withColumn("sales_score", minmax_score(filled, "revenue", EPS))
            .withColumn("rating_score", clip(F.col("avg_rating") / 5.0 * 100.0, 0.0, 100.0))
            .withColumn("sentiment_score",
                        F.when(has_reviews, F.col("pos_reviews") / (n + F.lit(EPS)) * 100.0)
                        .otherwise(F.lit(50.0)))
            .withColumn("complaint_rate",
                        F.when(has_reviews, F.col("neg_reviews") / (n + F.lit(EPS)) * 100.0)
                        .otherwise(F.lit(0.0)))
            .select(*products.columns, "units_sold", "revenue", "order_count", "avg_rating",
                    "review_count", "neg_reviews", "pos_reviews", "sales_score", "rating_score",
                    "sentiment_score", "complaint_rate"))


def health_score():
    raw = (F.lit(0.35) * F.col("sales_score") + F.lit(0.25) * F.col("rating_score")
           + F.lit(0.25) * F.col("sentiment_score") - F.lit(0.15) * F.col("complaint_rate"))
    return round_half_even(clip(raw, 0.0, 100.0), 1)


def product_health(products: DataFrame, items: DataFrame, orders: DataFrame,
                   scored: DataFrame) -> DataFrame:
    """Health components with the 0-85 score, one decimal rounded half to even."""
    components = health_components(products, product_sales(items, orders),
                                   product_review_stats(scored))
    return components.withColumn("health_score", health_score())


def _in_category(health: DataFrame, category: str | None) -> DataFrame:
    return health if category is None else health.filter(F.col("category") == category)


def health_categories(products: DataFrame) -> DataFrame:
    """Distinct non-null categories as exact text, ascending."""
    return (products.filter(F.col("category").isNotNull()).select("category").distinct()
            .orderBy("category"))


HEALTH_CATEGORIES_SQL = """
SELECT DISTINCT category FROM shop_products WHERE category IS NOT NULL ORDER BY category
"""

def _best_first():
    return [F.col("health_score").desc(), F.col("product_id").asc()]


def health_table(health: DataFrame, category: str | None = None) -> DataFrame:
    """Products in scope by score, best first, numbered from 1."""
    ranked = ranked_top_k(_in_category(health, category), None, _best_first())
    return ranked.select("rank", "product_id", "product_name", "category", "brand",
                         "health_score", "avg_rating", "revenue", "units_sold", "complaint_rate")


def health_summary(health: DataFrame, category: str | None = None) -> DataFrame:
    """Mean score, best and worst product, critical and product counts."""
    scope = _in_category(health, category)
    product = F.struct("product_id", "product_name")
    # Best-first order is score descending, then id; the best row is the
    # smallest (-score, id) key and the worst row the largest.
    order_key = F.struct(-F.col("health_score"), F.col("product_id"))
    agg = scope.agg(
        F.avg("health_score").alias("avg_health"),
        F.min_by(product, order_key).alias("best"),
        F.max_by(product, order_key).alias("worst"),
        F.count_if(F.col("health_score") < CRITICAL_BELOW).cast("long").alias("critical"),
        F.count(F.lit(1)).cast("long").alias("products"))
    return agg.select("avg_health",
                      F.col("best.product_id").alias("best_product_id"),
                      F.col("best.product_name").alias("best_product_name"),
                      F.col("worst.product_id").alias("worst_product_id"),
                      F.col("worst.product_name").alias("worst_product_name"),
                      "critical", "products")


def healthiest_products(health: DataFrame, k: int = 15, category: str | None = None) -> DataFrame:
    """The k best scores, ties by product id."""
    ranked = ranked_top_k(_in_category(health, category), k, _best_first())
    return ranked.select("rank", "product_id", "product_name", "health_score")


def weakest_products(health: DataFrame, k: int = 15, category: str | None = None) -> DataFrame:
    """The k lowest scores, weakest first (the reverse of the best-first order)."""
    ranked = ranked_top_k(_in_category(health, category), k,
                          [F.col("health_score").asc(), F.col("product_id").desc()])
    return ranked.select("rank", "product_id", "product_name", "health_score")


def health_by_category(health: DataFrame) -> DataFrame:
    """Per exact category: mean score (1 dp), products and critical count."""
    return (health.groupBy("category")
            .agg(round_half_up(F.avg("health_score"), 1).alias("avg_health"),
                 F.count(F.lit(1)).cast("long").alias("products"),
                 F.count_if(F.col("health_score") < CRITICAL_BELOW).cast("long").alias("critical"))
            .orderBy(F.col("avg_health").desc(), F.col("category").asc_nulls_last()))


def critical_product_count(health: DataFrame, below: float = CRITICAL_BELOW) -> DataFrame:
    """Products scoring strictly below ``below``."""
    return health.agg(F.count_if(F.col("health_score") < below).cast("long")
                      .alias("critical_products"))


# SQL over warehouse tables, where shop_reviews carries predicted_sentiment.
PRODUCT_REVIEW_STATS_SQL = """
SELECT product_id, CAST(AVG(rating) AS DOUBLE) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 0) AS BIGINT) AS neg_reviews,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 1) AS BIGINT) AS pos_reviews
FROM shop_reviews GROUP BY product_id
"""

HEALTH_COMPONENTS_SQL = f"""
WITH sales AS ({PRODUCT_SALES_SQL}), stats AS ({PRODUCT_REVIEW_STATS_SQL}),
j AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, COALESCE(p.price, 0.0) AS price,
         COALESCE(p.rating, 0.0) AS rating, p.launched_at,
         COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.revenue, 0.0) AS revenue,
         COALESCE(s.order_count, 0) AS order_count, COALESCE(r.avg_rating, 0.0) AS avg_rating,
         COALESCE(r.review_count, 0) AS review_count, COALESCE(r.neg_reviews, 0) AS neg_reviews,
         COALESCE(r.pos_reviews, 0) AS pos_reviews
  FROM shop_products p LEFT JOIN sales s ON s.product_id = p.product_id
  LEFT JOIN stats r ON r.product_id = p.product_id),
b AS (SELECT MIN(revenue) AS lo, MAX(revenue) AS hi FROM j)
SELECT j.*,
       LEAST(GREATEST((revenue - lo) / (hi - lo + 1e-9) * 100.0, 0.0), 100.0) AS sales_score,
       LEAST(GREATEST(avg_rating / 5.0 * 100.0, 0.0), 100.0) AS rating_score,
       CASE WHEN review_count > 0 THEN pos_reviews / (review_count + 1e-9) * 100.0 ELSE 50.0 END
         AS sentiment_score,
       CASE WHEN review_count > 0 THEN neg_reviews / (review_count + 1e-9) * 100.0 ELSE 0.0 END
         AS complaint_rate
FROM j, b
"""

PRODUCT_HEALTH_SQL = f"""
SELECT *, round_even(LEAST(GREATEST(0.35 * sales_score + 0.25 * rating_score
                                    + 0.25 * sentiment_score - 0.15 * complaint_rate, 0.0), 100.0)
                     * 10.0, 0) / 10.0 AS health_score
FROM ({HEALTH_COMPONENTS_SQL})
"""

HEALTH_BY_CATEGORY_SQL = f"""
SELECT category, ROUND(AVG(health_score), 1) AS avg_health, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(COUNT(*) FILTER (WHERE health_score < 30) AS BIGINT) AS critical
FROM ({PRODUCT_HEALTH_SQL}) GROUP BY category
"""

HEALTH_TABLE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY health_score DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, brand, health_score, avg_rating, revenue, units_sold,
       complaint_rate
FROM ({PRODUCT_HEALTH_SQL})
"""

HEALTHIEST_PRODUCTS_SQL = f"""
SELECT rank, product_id, product_name, health_score FROM ({HEALTH_TABLE_SQL}) WHERE rank <= 15
"""

WEAKEST_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY health_score, product_id DESC) AS INTEGER) AS rank,
       product_id, product_name, health_score
FROM ({PRODUCT_HEALTH_SQL}) ORDER BY health_score, product_id DESC LIMIT 15
"""

HEALTH_SUMMARY_SQL = f"""
WITH h AS ({HEALTH_TABLE_SQL})
SELECT (SELECT AVG(health_score) FROM h) AS avg_health,
       (SELECT product_id FROM h WHERE rank = 1) AS best_product_id,
       (SELECT product_name FROM h WHERE rank = 1) AS best_product_name,
       (SELECT product_id FROM h ORDER BY rank DESC LIMIT 1) AS worst_product_id,
       (SELECT product_name FROM h ORDER BY rank DESC LIMIT 1) AS worst_product_name,
       (SELECT CAST(COUNT(*) FILTER (WHERE health_score < 30) AS BIGINT) FROM h) AS critical,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM h) AS products
"""

CRITICAL_PRODUCT_COUNT_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE health_score < 30) AS BIGINT) AS critical_products
FROM ({PRODUCT_HEALTH_SQL})
"""
