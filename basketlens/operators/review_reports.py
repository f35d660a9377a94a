"""Review summaries over scored reviews: totals and sentiment by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import round_half_up, safe_pct


def review_overview(scored: DataFrame) -> DataFrame:
    """All reviews, predicted positives and negatives, mean star rating (2 dp)."""
    pred = F.col("predicted_sentiment")
    return scored.agg(F.count(F.lit(1)).cast("long").alias("total_reviews"),
                      F.count_if(pred == 1).cast("long").alias("positive"),
                      F.count_if(pred == 0).cast("long").alias("negative"),
                      round_half_up(F.avg("rating"), 2).alias("avg_rating"))


def sentiment_by_category(scored: DataFrame, products: DataFrame) -> DataFrame:
    """Percent predicted positive (1 dp) and reviews per exact category.

    Reviews are counted per product first, then joined to the catalog at
    product grain.
    """
    per_product = (scored.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("predicted_sentiment") == 1).alias("pos")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(round_half_up(safe_pct(F.sum("pos"), F.sum("n")), 1).alias("positive_pct"),
                 F.sum("n").cast("long").alias("reviews"))
            .orderBy(F.col("positive_pct").desc(), F.col("category").asc_nulls_last()))


# SQL over warehouse tables, where shop_reviews carries predicted_sentiment.
REVIEW_OVERVIEW_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_reviews,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 1) AS BIGINT) AS positive,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 0) AS BIGINT) AS negative,
       ROUND(AVG(rating), 2) AS avg_rating
FROM shop_reviews
"""

SENTIMENT_BY_CATEGORY_SQL = """
SELECT p.category,
       ROUND(100.0 * COUNT(*) FILTER (WHERE r.predicted_sentiment = 1) / COUNT(*), 1) AS positive_pct,
       CAST(COUNT(*) AS BIGINT) AS reviews
FROM shop_reviews r JOIN shop_products p ON p.product_id = r.product_id
GROUP BY p.category
"""
