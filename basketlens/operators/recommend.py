"""Recommendations: co-purchased product pairs and category-based picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import is_completed
from basketlens.functions.stats import number_rows, ranked_top_k


def copurchase_pairs(items: DataFrame, min_count: int = 3, limit: int | None = 500) -> DataFrame:
    """Product pairs ``p1 < p2`` bought in one order, counted over line pairs.

    Lines are first reduced to ``(order, product, lines)``; a pair then adds
    the product of the two line counts, which equals counting every pair of
    lines (an order holding A, A and B adds 2 to (A, B)). The self-join is an
    equi-join on the order with a ``<`` residual; a hot order is split by
    adaptive skew-join handling. Lines of every status count, and lines
    without an order row too.
    """
    lines = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = lines.alias("a"), lines.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.product_id") < F.col("b.product_id")))
             .select(F.col("a.product_id").alias("p1"), F.col("b.product_id").alias("p2"),
                     (F.col("a.n") * F.col("b.n")).alias("w")))
    counted = (pairs.groupBy("p1", "p2").agg(F.sum("w").cast("long").alias("co_count"))
               .filter(F.col("co_count") >= min_count))
    ranked = ranked_top_k(counted, limit, [F.col("co_count").desc(), F.col("p1"), F.col("p2")])
    return ranked.select("rank", "p1", "p2", "co_count")


COPURCHASE_PAIRS_SQL = """
WITH lines AS (SELECT order_id, product_id, COUNT(*) AS n FROM shop_order_items GROUP BY 1, 2),
pairs AS (
  SELECT a.product_id AS p1, b.product_id AS p2, CAST(SUM(a.n * b.n) AS BIGINT) AS co_count
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING SUM(a.n * b.n) >= 3)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY co_count DESC, p1, p2) AS INTEGER) AS rank, p1, p2, co_count
FROM pairs ORDER BY co_count DESC, p1, p2 LIMIT 500
"""


def bought_together(pairs: DataFrame, products: DataFrame, k: int = 8) -> DataFrame:
    """Each product's k strongest partners among ``pairs``, from either side."""
    both = (pairs.select(F.col("p1").alias("product_id"), F.col("p2").alias("partner_id"),
                         "co_count")
            .unionByName(pairs.select(F.col("p2").alias("product_id"),
                                      F.col("p1").alias("partner_id"), "co_count")))
    ranked = ranked_top_k(both, k, [F.col("co_count").desc(), F.col("partner_id").asc()],
                          partition_by=["product_id"])
    catalog = products.select(F.col("product_id").alias("partner_id"),
                              F.col("product_name").alias("partner_name"),
                              F.col("category").alias("partner_category"))
    return (ranked.join(catalog, "partner_id", "left")
            .select("product_id", "rank", "partner_id", "partner_name", "partner_category",
                    "co_count"))


BOUGHT_TOGETHER_SQL = f"""
WITH pairs AS ({COPURCHASE_PAIRS_SQL}),
both_sides AS (SELECT p1 AS product_id, p2 AS partner_id, co_count FROM pairs
               UNION ALL SELECT p2, p1, co_count FROM pairs),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id
                                             ORDER BY co_count DESC, partner_id) AS INTEGER) AS rank
           FROM both_sides)
SELECT r.product_id, r.rank, r.partner_id, p.product_name AS partner_name,
       p.category AS partner_category, r.co_count
FROM ranked r LEFT JOIN shop_products p ON p.product_id = r.partner_id WHERE r.rank <= 8
"""


def top_product_pairs(pairs: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The k strongest pairs with both product names."""
    names = products.select("product_id", "product_name")
    top = pairs.filter(F.col("rank") <= k)
    return (top.join(names.select(F.col("product_id").alias("p1"),
                                  F.col("product_name").alias("name1")), "p1", "left")
            .join(names.select(F.col("product_id").alias("p2"),
                               F.col("product_name").alias("name2")), "p2", "left")
            .select("rank", "p1", "name1", "p2", "name2", "co_count")
            .orderBy("rank"))


TOP_PRODUCT_PAIRS_SQL = f"""
SELECT t.rank, t.p1, a.product_name AS name1, t.p2, b.product_name AS name2, t.co_count
FROM ({COPURCHASE_PAIRS_SQL}) t
LEFT JOIN shop_products a ON a.product_id = t.p1
LEFT JOIN shop_products b ON b.product_id = t.p2
WHERE t.rank <= 15
"""


def user_purchases(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct catalog products each line's buyer bought on completed orders.

    Completed orders enter as a semi-join, so an order exported twice does
    not multiply lines before the distinct.
    """
    completed_ids = orders.filter(is_completed()).select("order_id")
    bought = (items.filter(F.col("user_id").isNotNull())
              .join(completed_ids, "order_id", "left_semi")
              .select("user_id", "product_id").distinct())
    return (bought.join(products.select("product_id", "product_name", "category", "brand",
                                        "price"), "product_id")
            .select("user_id", "product_id", "product_name", "category", "brand", "price"))


USER_PURCHASES_SQL = """
SELECT DISTINCT i.user_id, i.product_id, p.product_name, p.category, p.brand, p.price
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
WHERE i.user_id IS NOT NULL
  AND i.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'completed')
"""


def rank_within(df: DataFrame, group: str, order, rank_col: str) -> DataFrame:
    """Number rows 1.. within each ``group`` value in ``order``, without
    sorting a whole group in one task: rows are numbered over one global
    (group, order) sort, and each group's first number (one row per group)
    is subtracted."""
    numbered = number_rows(df, [F.col(group).asc(), *order], "_global")
    firsts = numbered.groupBy(group).agg(F.min("_global").alias("_first"))
    return (numbered.join(firsts, group)
            .withColumn(rank_col, (F.col("_global") - F.col("_first") + 1).cast("int"))
            .drop("_global", "_first"))


def category_recommendations(purchases: DataFrame, products: DataFrame, k: int = 8) -> DataFrame:
    """Each buyer's k best-rated unbought products from the categories they bought in.

    The catalog is ranked once per category (rating descending, nulls last,
    then id). A buyer who bought b products of a category can only be shown
    that category's first k + b, so only those ranks are generated and
    equi-joined; the result equals the full user-by-category join, with
    candidates bounded by k per category plus the buyer's own purchases.
    """
    order = [F.col("rating").desc_nulls_last(), F.col("product_id").asc()]
    catalog = rank_within(products.filter(F.col("category").isNotNull()), "category", order,
                          "cat_rank").select("category", "cat_rank", "product_id",
                                             "product_name", "price", "rating")
    bought = purchases.select("user_id", "product_id", "category")
    slots = (bought.filter(F.col("category").isNotNull())
             .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("b"))
             .select("user_id", "category",
                     F.explode(F.sequence(F.lit(1), F.col("b") + F.lit(k))).alias("cat_rank")))
    candidates = (slots.join(catalog, ["category", "cat_rank"])
                  .join(bought.select("user_id", "product_id"), ["user_id", "product_id"],
                        "left_anti"))
    ranked = ranked_top_k(candidates, k, order, partition_by=["user_id"])
    return ranked.select("user_id", "rank", "product_id", "product_name", "category", "price",
                         "rating")


CATEGORY_RECOMMENDATIONS_SQL = f"""
WITH up AS ({USER_PURCHASES_SQL}),
cats AS (SELECT DISTINCT user_id, category FROM up WHERE category IS NOT NULL),
cand AS (
  SELECT c.user_id, p.product_id, p.product_name, p.category, p.price, p.rating
  FROM cats c JOIN shop_products p ON p.category = c.category
  WHERE NOT EXISTS (SELECT 1 FROM up WHERE up.user_id = c.user_id AND up.product_id = p.product_id)),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id
                                    ORDER BY rating DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM cand)
SELECT user_id, rank, product_id, product_name, category, price, rating FROM ranked WHERE rank <= 8
"""
