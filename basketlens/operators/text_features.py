"""Review text features: cleaning, training labels, the TF-IDF vocabulary,
per-review TF-IDF weights and the stable hold-out split.

The vocabulary follows the usual smoothed TF-IDF recipe: unigrams and
bigrams share one budget of the most frequent terms, ``idf = ln((1 + n) /
(1 + df)) + 1``, and each review's vector is L2-normalised.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import lexicons as L
from basketlens.functions.columns import holdout_flag, split_hash
from basketlens.functions.stats import ranked_top_k, scalar
from basketlens.functions.text import clean_text, model_unigrams, with_bigrams

# Unicode white space, spelled out for engines whose \s is ASCII only.
WHITE_SPACE_CLASS = (r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                     r"\x{202F}\x{205F}\x{3000}")

LABELLED_RATINGS = (1, 2, 4, 5)


def sentiment_label(rating: str = "rating"):
    """0 for ratings 1-2, 1 for 4-5, null otherwise."""
    r = F.col(rating)
    return (F.when(r.isin(1, 2), F.lit(0)).when(r.isin(4, 5), F.lit(1))
            .otherwise(F.lit(None)).cast("int"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """``(review_id, clean_text)`` for every review row, repeats included."""
    return reviews.select("review_id", clean_text("review_text").alias("clean_text"))


def _stop_list_sql() -> str:
    return "[" + ", ".join(f"'{w}'" for w in L.STOP_WORDS) + "]"


CLEAN_TEXT_SQL_EXPR = (
    "array_to_string(list_filter(regexp_split_to_array(regexp_replace(lower(COALESCE(review_text, "
    f"'')), '[^a-z{WHITE_SPACE_CLASS}]', '', 'g'), '[{WHITE_SPACE_CLASS}]+'), "
    f"lambda w: w <> '' AND NOT list_contains({_stop_list_sql()}, w)), ' ')")

CLEAN_REVIEWS_SQL = f"SELECT review_id, {CLEAN_TEXT_SQL_EXPR} AS clean_text FROM shop_reviews"


def sentiment_labels(reviews: DataFrame) -> DataFrame:
    """Rows rated 1, 2, 4 or 5 with their 0/1 training label."""
    return (reviews.filter(F.col("rating").isin(*LABELLED_RATINGS))
            .select("review_id", "rating", sentiment_label().alias("sentiment_label")))


SENTIMENT_LABELS_SQL = """
SELECT review_id, rating, CAST(CASE WHEN rating IN (1, 2) THEN 0 ELSE 1 END AS INTEGER) AS sentiment_label
FROM shop_reviews WHERE rating IN (1, 2, 4, 5)
"""


def with_terms(reviews: DataFrame) -> DataFrame:
    """Adds ``clean_text`` and the model ``terms`` (unigrams then bigrams).

    The unigram list is its own projection, so the bigram step reuses it
    instead of splitting the text again.
    """
    return (reviews.withColumn("clean_text", clean_text("review_text"))
            .withColumn("_unigrams", model_unigrams("clean_text"))
            .withColumn("terms", with_bigrams("_unigrams"))
            .drop("_unigrams"))


def tfidf_vocabulary(reviews: DataFrame, size: int | None = 3000) -> DataFrame:
    """The ``size`` most frequent terms of labelled reviews with their IDF."""
    return vocabulary_from_terms(
        with_terms(reviews.filter(F.col("rating").isin(*LABELLED_RATINGS))), size)


def vocabulary_from_terms(docs: DataFrame, size: int | None = 3000) -> DataFrame:
    """Vocabulary of documents that carry a ``terms`` column.

    One pass: each document emits (term, 1, 0) per occurrence and (term, 0,
    1) per distinct term, and a single grouping with map-side combine sums
    both, however hot a term is. Ranked by count, then term; the top ``size``
    come from a per-partition top-k, not a global sort.
    """
    n_docs = scalar(docs.agg(F.count(F.lit(1)).cast("double")))
    marks = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("tc"),
                                                F.lit(0).alias("df"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("tc"),
                                       F.lit(1).alias("df"))))
    stats = (docs.select(F.inline(marks))
             .groupBy("term")
             .agg(F.sum("tc").cast("long").alias("term_count"),
                  F.sum("df").cast("long").alias("doc_freq")))
    ranked = ranked_top_k(stats, size, [F.col("term_count").desc(), F.col("term").asc()])
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return ranked.select("rank", "term", "term_count", "doc_freq", idf.alias("idf"))


_TERMS_SQL = """
WITH docs AS (
  SELECT list_filter(string_split(clean_text, ' '), lambda t: length(t) >= 2) AS toks FROM (
    SELECT {clean} AS clean_text FROM shop_reviews WHERE {where})),
terms AS (
  SELECT toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS terms
  FROM docs)
"""

TFIDF_VOCABULARY_SQL = _TERMS_SQL.format(clean=CLEAN_TEXT_SQL_EXPR, where="rating IN (1, 2, 4, 5)") + """
, n AS (SELECT COUNT(*)::DOUBLE AS n FROM terms),
tc AS (SELECT t AS term, COUNT(*) AS term_count FROM (SELECT unnest(terms) AS t FROM terms) GROUP BY 1),
dfq AS (SELECT t AS term, COUNT(*) AS doc_freq
        FROM (SELECT unnest(list_distinct(terms)) AS t FROM terms) GROUP BY 1),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY term_count DESC, tc.term) AS INTEGER) AS rank, tc.term,
         CAST(term_count AS BIGINT) AS term_count, CAST(doc_freq AS BIGINT) AS doc_freq,
         ln((1 + (SELECT n FROM n)) / (1 + doc_freq)) + 1 AS idf
  FROM tc JOIN dfq ON tc.term = dfq.term)
SELECT * FROM ranked WHERE rank <= 3000
"""


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (repeated exports are identical copies)."""
    return reviews.dropDuplicates(["review_id"])


def feature_stages(terms: list[str], idf: list[float]) -> list:
    """Vectoriser stages: term counts over the vocabulary, IDF, L2 norm."""
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="tf")
    scaled = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="tf", outputCol="tfidf")
    return [counts, scaled, Normalizer(inputCol="tfidf", outputCol="features", p=2.0)]


def term_weights(keyed: DataFrame, keys: list[str], vocabulary: DataFrame) -> DataFrame:
    """Long-form L2-normalised TF-IDF: ``(*keys, term, weight)``.

    ``keyed`` holds one row per key with ``terms``; ``vocabulary`` holds
    ``(term, idf)`` and is bounded by the vocabulary size, so it is collected.
    Weights are computed within the row, so a task never holds the terms of
    many reviews at once.
    """
    found = vocabulary.select("term", "idf").collect()
    if not found:
        return keyed.select(*keys, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    terms = [r["term"] for r in found]
    weighted = PipelineModel(stages=feature_stages(terms, [float(r["idf"]) for r in found])).transform(keyed)
    vector = F.unwrap_udt(F.col("features"))
    present = F.zip_with(vector["indices"], vector["values"], lambda index, weight: F.struct(
        F.get(F.lit(terms), index).alias("term"), weight.alias("weight")))
    return weighted.select(*keys, F.inline(present))


def tfidf_weights(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(review_id, term, weight)`` for each distinct review and present term."""
    keyed = with_terms(distinct_reviews(reviews.select("review_id", "review_text")))
    return term_weights(keyed, ["review_id"], vocabulary)


TFIDF_WEIGHTS_SQL = f"""
WITH vocab AS ({TFIDF_VOCABULARY_SQL}),
docs AS (
  SELECT review_id, list_filter(string_split(clean_text, ' '), lambda t: length(t) >= 2) AS toks FROM (
    SELECT review_id, {CLEAN_TEXT_SQL_EXPR} AS clean_text
    FROM (SELECT DISTINCT ON (review_id) * FROM shop_reviews))),
terms AS (
  SELECT review_id,
         toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS terms
  FROM docs),
raw AS (
  SELECT review_id, v.term, COUNT(*) * ANY_VALUE(v.idf) AS raw
  FROM (SELECT review_id, unnest(terms) AS term FROM terms) x JOIN vocab v ON v.term = x.term
  GROUP BY review_id, v.term)
SELECT review_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
"""


def holdout_split(reviews: DataFrame, seed: int = 42) -> DataFrame:
    """``(review_id, is_test)`` for each distinct review id, about 20% test."""
    return (reviews.select("review_id").distinct()
            .select("review_id", holdout_flag("review_id", seed).alias("is_test")))


HOLDOUT_SPLIT_SQL = """
SELECT review_id, substr(md5('42:' || review_id), 1, 8) < '33333333' AS is_test
FROM (SELECT DISTINCT review_id FROM shop_reviews)
"""

__all__ = [
    "clean_reviews", "sentiment_labels", "tfidf_vocabulary", "tfidf_weights", "holdout_split",
    "with_terms", "term_weights", "distinct_reviews", "sentiment_label", "split_hash",
]
