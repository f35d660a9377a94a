"""Rule-based review tags: aspects with lexicon polarity, and complaints.

Both match lexicon terms as substrings of the lowercased raw text, so
``chocolate`` mentions Delivery through ``late``; polarity counts distinct
whole words. They run as built-in expressions on each distinct review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import lexicons as L
from basketlens.functions.columns import round_half_up, safe_pct
from basketlens.functions.text import complaint_labels, lexicon_polarity, mentioned_aspects
from basketlens.operators.text_features import WHITE_SPACE_CLASS, distinct_reviews


def _tagged(reviews: DataFrame, **tags: Column) -> DataFrame:
    """``review_id`` and the given tags of each distinct review. Texts are tagged
    where they are read; only ids and tags are shuffled to drop repeats."""
    texts = reviews.filter(F.col("review_text").isNotNull())
    return distinct_reviews(texts.select("review_id", *[tag.alias(name) for name, tag in tags.items()]))


def aspect_sentiment(reviews: DataFrame, aspects=L.ASPECT_TERMS) -> DataFrame:
    """``(review_id, aspect, polarity)`` per distinct review and mentioned aspect."""
    tagged = _tagged(reviews, aspects=mentioned_aspects("review_text", aspects),
                     polarity=lexicon_polarity("review_text"))
    return tagged.select("review_id", F.explode("aspects").alias("aspect"), "polarity")


def complaint_detection(reviews: DataFrame, complaints=L.COMPLAINT_PHRASES) -> DataFrame:
    """``(review_id, complaint)`` per distinct review and applying label."""
    tagged = _tagged(reviews, complaints=complaint_labels("review_text", complaints))
    return tagged.select("review_id", F.explode("complaints").alias("complaint"))


def complaint_report(reviews: DataFrame, products: DataFrame, complaints=L.COMPLAINT_PHRASES) -> DataFrame:
    """Per category and complaint: reviews raising it, their share of the
    category's reviews with text, and the product that draws most of them.

    Tagged reviews are counted per product before the catalog join. Every
    review also counts under a null label, which gives the category's total.
    Products without a category form one group; on a tie the smallest product
    id is named.
    """
    tagged = _tagged(reviews, product_id=F.col("product_id"), complaints=complaint_labels("review_text", complaints))
    labels = F.concat("complaints", F.array(F.lit(None).cast("string")))
    per_product = (tagged.select("product_id", F.explode(labels).alias("complaint"))
                   .groupBy("product_id", "complaint").agg(F.count(F.lit(1)).alias("n")))
    most = F.min(F.struct(-F.col("n"), "product_id"))
    counted = (per_product.join(products.select("product_id", "category"), "product_id")
               .groupBy("category", "complaint").agg(F.sum("n").alias("reviews"), most.alias("top"), F.max("n").alias("top_product_reviews")))
    total = F.max(F.when(F.col("complaint").isNull(), F.col("reviews"))).over(Window.partitionBy("category"))
    return (counted.withColumn("total", total).filter(F.col("complaint").isNotNull())
            .select("category", "complaint", "reviews", round_half_up(safe_pct("reviews", "total"), 1).alias("share_pct"),
                    F.col("top.product_id").alias("top_product_id"), "top_product_reviews"))


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _contains_any_sql(phrases) -> str:
    return " OR ".join("contains(lower(review_text), '" + p.replace("'", "''") + "')"
                       for p in phrases)


_WORDS_SQL = (f"list_distinct(regexp_split_to_array(regexp_replace(lower(review_text), "
              f"'[^a-z{WHITE_SPACE_CLASS}]', '', 'g'), '[{WHITE_SPACE_CLASS}]+'))")

_POLARITY_SQL = f"""
CASE WHEN len(list_filter(words, lambda w: list_contains({_sql_list(L.NEGATIVE_WORDS)}, w)))
          > len(list_filter(words, lambda w: list_contains({_sql_list(L.POSITIVE_WORDS)}, w)))
     THEN 'Negative'
     WHEN len(list_filter(words, lambda w: list_contains({_sql_list(L.POSITIVE_WORDS)}, w))) > 0
     THEN 'Positive' ELSE 'Neutral' END"""

_DISTINCT_TEXTS_SQL = """
SELECT DISTINCT ON (review_id) review_id, review_text FROM shop_reviews WHERE review_text IS NOT NULL
"""

ASPECT_SENTIMENT_SQL = "SELECT review_id, aspect, polarity FROM (" + " UNION ALL ".join(
    f"SELECT review_id, '{label}' AS aspect, {_POLARITY_SQL} AS polarity "
    f"FROM (SELECT *, {_WORDS_SQL} AS words FROM ({_DISTINCT_TEXTS_SQL})) "
    f"WHERE {_contains_any_sql(terms)}"
    for label, terms in L.ASPECT_TERMS) + ")"

COMPLAINT_DETECTION_SQL = " UNION ALL ".join(
    f"SELECT review_id, '{label}' AS complaint FROM ({_DISTINCT_TEXTS_SQL}) "
    f"WHERE {_contains_any_sql(phrases)}"
    for label, phrases in L.COMPLAINT_PHRASES)

COMPLAINT_REPORT_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, p.product_id, p.category
  FROM shop_reviews JOIN shop_products p USING (product_id) WHERE review_text IS NOT NULL),
totals AS (SELECT category, COUNT(*) AS total FROM r GROUP BY 1),
per_product AS (
  SELECT category, complaint, product_id, COUNT(*) AS n FROM r JOIN ({COMPLAINT_DETECTION_SQL}) USING (review_id) GROUP BY 1, 2, 3),
best AS (
  SELECT *, SUM(n) OVER (PARTITION BY category, complaint) AS reviews FROM per_product
  QUALIFY ROW_NUMBER() OVER (PARTITION BY category, complaint ORDER BY n DESC, product_id) = 1)
SELECT b.category, complaint, CAST(reviews AS BIGINT) AS reviews, ROUND(100.0 * reviews / total, 1)::DOUBLE AS share_pct,
       product_id AS top_product_id, n AS top_product_reviews
FROM best b JOIN totals t ON t.category IS NOT DISTINCT FROM b.category
"""
