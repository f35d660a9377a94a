"""Recommendations from customers with similar purchases, across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import number_rows, ranked_top_k
from basketlens.operators.recommend import USER_PURCHASES_SQL

SCALE = 1_000_000_000
PURCHASES_PER_PARTITION = 100_000


def numbered_products(purchases: DataFrame) -> DataFrame:
    """``(product_id, product, buyers)``: bought products numbered in the order of
    their ids, which take far less room than the ids, with their buyers."""
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return number_rows(buyers, [F.col("product_id")], "product")


def product_neighbours(bought: DataFrame, n: int = 50) -> DataFrame:
    """``(product, neighbours)`` from ``(user_id, product, buyers)``: each product's
    ``n`` most similar ones as ``(product, similarity)`` in billionths.

    Similarity is the number of buyers of both over the geometric mean of the
    two products' buyers. Each pair is counted once, from the smaller number, and
    mirrored afterwards; ties go to the smaller neighbour.
    """
    left, right = bought.toDF("user_id", "p1", "n1"), bought.toDF("user_id", "p2", "n2")
    pairs = left.join(right, "user_id").filter("p1 < p2").groupBy("p1", "p2", "n1", "n2").agg(F.count(F.lit(1)).alias("both"))
    similarity = F.round(F.col("both") / F.sqrt(F.col("n1").cast("double") * F.col("n2")), 9)
    scored = pairs.select("p1", "p2", F.round(similarity * SCALE).cast("int").alias("similarity")).filter("similarity > 0")
    both_ways = scored.select(F.inline(F.array(F.struct(F.col("p1").alias("product"), F.col("p2").alias("neighbour")),
                                               F.struct(F.col("p2").alias("product"), F.col("p1").alias("neighbour")))), "similarity")
    ranked = ranked_top_k(both_ways, n, [F.col("similarity").desc(), F.col("neighbour").asc()], partition_by=["product"])
    return ranked.groupBy("product").agg(
        F.collect_list(F.struct(F.col("neighbour").alias("product"), "similarity")).alias("neighbours"))


def collaborative_recommendations(purchases: DataFrame, products: DataFrame, k: int = 8, n: int = 50) -> DataFrame:
    """Each buyer's ``k`` best products among the neighbours of what they bought.

    A product scores the sum of its similarities to the buyer's purchases that
    have it as a neighbour; products already bought are left out. Sums run in
    whole billionths, so scores and ties don't depend on the order of rows.

    Neighbours travel to the buyer as two short arrays for each purchase and are
    spread over rows only there, where they are also summed and ranked.
    """
    purchases = purchases.select("user_id", "product_id")
    numbers = numbered_products(purchases)
    bought = purchases.join(numbers, "product_id").select("user_id", "product", "buyers")
    total = numbers.agg(F.sum("buyers")).first()[0] or 0
    near = (bought.join(product_neighbours(bought, n), "product")
            .select("user_id", "product", F.col("neighbours.product").alias("others"), F.col("neighbours.similarity").alias("similarities"))
            .repartition(-(-total // PURCHASES_PER_PARTITION) or 1, "user_id"))
    # A purchase is listed without similarity, to tell it from candidates.
    listed = F.arrays_zip(F.concat(F.array("product"), "others").alias("product"),
                          F.concat(F.array(F.lit(None).cast("int")), "similarities").alias("similarity"))
    candidates = (near.select("user_id", F.inline(listed)).groupBy("user_id", "product")
                  .agg(F.sum("similarity").alias("total"), F.count_if(F.col("similarity").isNull()).alias("own"))
                  .filter("own = 0").select("user_id", "product", (F.col("total") / F.lit(float(SCALE))).alias("score")))
    ranked = ranked_top_k(candidates, k, [F.col("score").desc(), F.col("product").asc()], partition_by=["user_id"])
    return (ranked.join(numbers.select("product", "product_id"), "product")
            .join(products.select("product_id", "product_name", "category"), "product_id", "left")
            .select("user_id", "rank", "product_id", "product_name", "category", "score"))


COLLABORATIVE_RECOMMENDATIONS_SQL = f"""
WITH up AS (SELECT DISTINCT user_id, product_id FROM ({USER_PURCHASES_SQL})),
buyers AS (SELECT product_id, COUNT(*) AS n FROM up GROUP BY 1),
pairs AS (
  SELECT a.product_id AS p, b.product_id AS q, COUNT(*) AS n
  FROM up a JOIN up b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (
  SELECT p, q, ROUND(pairs.n / sqrt(x.n::DOUBLE * y.n), 9) AS similarity
  FROM pairs JOIN buyers x ON x.product_id = p JOIN buyers y ON y.product_id = q),
neighbours AS (
  SELECT * FROM scored WHERE similarity > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p ORDER BY similarity DESC, q) <= 50),
candidates AS (
  SELECT up.user_id, q AS product_id, SUM(similarity::DECIMAL(18, 9))::DOUBLE AS score
  FROM up JOIN neighbours ON p = up.product_id GROUP BY 1, 2),
ranked AS (
  SELECT c.*, CAST(ROW_NUMBER() OVER (PARTITION BY c.user_id ORDER BY score DESC, c.product_id) AS INTEGER) AS rank
  FROM candidates c ANTI JOIN up ON up.user_id = c.user_id AND up.product_id = c.product_id)
SELECT r.user_id, r.rank, r.product_id, p.product_name, p.category, r.score
FROM ranked r LEFT JOIN shop_products p ON p.product_id = r.product_id WHERE r.rank <= 8
"""
