"""Review sentiment: the TF-IDF logistic-regression classifier, scoring,
linear term attributions and the per-review analysis.

The fitted model is an MLlib ``PipelineModel`` (vocabulary counts, IDF
scaling, L2 normaliser, logistic regression) plus a term table holding each
vocabulary term's IDF, coefficient and explainer-background mean. Only
model-sized objects (at most ``size`` terms, 300 background rows) ever reach
the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from basketlens.functions.columns import holdout_flag, split_hash
from basketlens.functions.stats import VECTORS_PER_FIT_PARTITION, fit_partitions, holdout_accuracy, ranked_top_k
from basketlens.functions.text import aspect_map, complaint_labels, is_blank
from basketlens.operators.text_features import (
    LABELLED_RATINGS, distinct_reviews, feature_stages, sentiment_label, vocabulary_from_terms, with_terms,
)

BACKGROUND_ROWS = 300

TERM_TABLE_SCHEMA = StructType([
    StructField("term", StringType(), False),
    StructField("idf", DoubleType(), False),
    StructField("coef", DoubleType(), False),
    StructField("background_mean", DoubleType(), False),
])


@dataclass
class SentimentModel:
    """A fitted review classifier and what explains it."""

    pipeline: PipelineModel
    terms: list[str]
    idf: list[float]
    coefficients: list[float]
    intercept: float
    background_mean: list[float]
    metrics: dict

    def term_table(self, spark: SparkSession) -> DataFrame:
        """``(term, idf, coef, background_mean)``, one row per vocabulary term."""
        rows = list(zip(self.terms, self.idf, self.coefficients, self.background_mean))
        return spark.createDataFrame(rows, TERM_TABLE_SCHEMA)


def _labelled(reviews: DataFrame, seed: int) -> DataFrame:
    """Terms, label and hold-out side of the rated reviews, dealt evenly over
    partitions whose number follows from theirs: terms take far more room than the
    files they come from."""
    rated = reviews.filter(F.col("rating").isin(*LABELLED_RATINGS)).select("review_id", "rating", "review_text")
    return (with_terms(rated.repartition(fit_partitions(rated.count())))
            .select("review_id", "terms", sentiment_label().cast("double").alias("label"),
                    holdout_flag("review_id", seed).alias("is_test"), split_hash("review_id", seed).alias("split_hash")))


def _accuracy(scored: DataFrame) -> dict:
    row = holdout_accuracy(scored).first()
    return {"test_rows": int(row["test_rows"]), "accuracy": row["accuracy"],
            "majority_share": row["majority_share"]}


def train_sentiment_model(reviews: DataFrame, size: int = 3000, seed: int = 42,
                          max_iter: int = 500, c: float = 1.0) -> SentimentModel:
    """Fit the classifier on the training side of rating-labelled reviews.

    The vocabulary is fitted on all labelled reviews. The objective is the
    summed log-loss plus half the squared weights times ``1 / c``, which in
    MLlib's mean-loss form is ``regParam = 1 / (c * n_train)`` without
    feature standardisation. The training vectors lie by review id in
    partitions whose number follows from that of the reviews. Terms take far more
    room than vectors, so they are let go before the fit.
    """
    labelled = _labelled(reviews, seed).persist()
    vocab = vocabulary_from_terms(labelled, size).orderBy("rank").select("term", "idf").collect()
    terms = [r["term"] for r in vocab]
    idf = [float(r["idf"]) for r in vocab]
    features = PipelineModel(stages=feature_stages(terms, idf))
    n_train = labelled.filter(~F.col("is_test")).count()
    if n_train == 0:
        raise ValueError("no labelled training reviews")
    vectors = (features.transform(labelled).select("review_id", "features", "label", "is_test", "split_hash")
               .repartition(fit_partitions(n_train, most_rows=VECTORS_PER_FIT_PARTITION), "review_id")
               .sortWithinPartitions("review_id", F.hash("features")).persist())
    vectors.count()
    labelled.unpersist()
    train = vectors.filter(~F.col("is_test"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=1.0 / (c * n_train), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, family="binomial")
    lr_model = lr.fit(train.select("features", "label"))
    pipeline = PipelineModel(stages=feature_stages(terms, idf) + [lr_model])
    metrics = {"train_rows": int(n_train)}
    metrics.update(_accuracy(lr_model.transform(vectors.filter("is_test"))))
    background = train.orderBy("split_hash", "review_id").limit(BACKGROUND_ROWS).select("features").collect()
    vectors.unpersist()
    mean = np.zeros(len(terms))
    for row in background:
        mean += row["features"].toArray()
    if background:
        mean /= len(background)
    coefs = lr_model.coefficients.toArray().tolist() if terms else []
    return SentimentModel(pipeline, terms, idf, coefs, float(lr_model.intercept),
                          mean.tolist(), metrics)


def model_metrics(spark: SparkSession, model: SentimentModel) -> DataFrame:
    m = model.metrics
    return spark.createDataFrame(
        [(m["train_rows"], m["test_rows"], m["accuracy"], m["majority_share"])],
        "train_rows bigint, test_rows bigint, accuracy double, majority_share double")


def _predict(model: SentimentModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_sentiment``, ``sentiment_confidence`` and ``features``."""
    scored = model.pipeline.transform(df)
    probs = vector_to_array("probability")
    return (scored.withColumn("predicted_sentiment", F.col("prediction").cast("int"))
            .withColumn("sentiment_confidence", F.array_max(probs))
            .drop("tf", "tfidf", "rawPrediction", "probability", "prediction"))


def score_reviews(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """Every review row with its label, cleaned text, class and confidence.

    Scoring is row-wise and needs no shuffle; null, blank, 3-star and
    unrated reviews are scored too (a text with no known term gets the
    intercept's class).
    """
    base = [c for c in reviews.columns]
    df = with_terms(reviews).withColumn("sentiment_label", sentiment_label())
    return _predict(model, df).select(*base, "sentiment_label", "clean_text",
                                      "predicted_sentiment", "sentiment_confidence")


def term_attributions(weights: DataFrame, term_table: DataFrame) -> DataFrame:
    """Linear SHAP value of each present term: ``coef * (weight - background mean)``."""
    terms = F.broadcast(term_table.select("term", "coef", "background_mean"))
    return (weights.join(terms, "term")
            .select("review_id", "term",
                    (F.col("coef") * (F.col("weight") - F.col("background_mean"))).alias("value")))


def top_attributions(attributions: DataFrame, k: int = 8, keys: list[str] | None = None) -> DataFrame:
    """The k terms with the largest absolute value per review, sign kept."""
    keys = keys or ["review_id"]
    return ranked_top_k(attributions, k, [F.abs("value").desc(), F.col("term").asc()],
                        partition_by=keys)


def review_term_attributions(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """``(review_id, term, value)`` for each distinct review and present term.

    Values come from the row's own feature vector, so repeats are dropped on
    the terms' values and no text is shuffled.
    """
    featured = _predict(model, with_terms(reviews.select("review_id", "review_text")))
    return (distinct_reviews(featured.select("review_id", _term_values(model).alias("values")))
            .select("review_id", F.inline("values")))


def _term_values(model: SentimentModel) -> Column:
    """``(term, value)`` of every present term, the value being ``coef *
    (weight - background mean)``, from the row's own feature vector."""
    terms, coefs, means = (F.lit(values) if values else F.array() for values in (
        model.terms, model.coefficients, model.background_mean))
    vector = F.unwrap_udt(F.col("features"))

    def valued(index: Column, weight: Column) -> Column:
        value = F.get(coefs, index) * (weight - F.get(means, index))
        return F.struct(F.get(terms, index).alias("term"), value.alias("value"))

    return F.zip_with(vector["indices"], vector["values"], valued)


def _top_terms(model: SentimentModel, k: int) -> Column:
    """The ``k`` present terms with the largest absolute value, sign kept."""
    ordered = F.transform(_term_values(model), lambda entry: F.struct(
        (-F.abs(entry["value"])).alias("order"), entry["term"].alias("term"), entry["value"].alias("value")))
    ranked = F.slice(F.array_sort(ordered), 1, k)
    return F.transform(ranked, lambda entry: F.struct(entry["term"].alias("term"), entry["value"].alias("value")))


def analyze_reviews(model: SentimentModel, reviews: DataFrame, k: int = 8) -> DataFrame:
    """For each review row with non-blank text: class, confidence in percent,
    aspects with polarity, complaint labels and the k strongest terms.

    All of it is computed within the row, so nothing is shuffled and equal
    texts get equal results.
    """
    scored = _predict(model, with_terms(reviews.filter(~is_blank("review_text"))))
    return scored.select(
        "review_id",
        F.when(F.col("predicted_sentiment") == 1, F.lit("Positive")).otherwise(F.lit("Negative")).alias("sentiment"),
        (F.col("sentiment_confidence") * F.lit(100.0)).alias("confidence_pct"),
        aspect_map("review_text").alias("aspects"), complaint_labels("review_text").alias("complaints"),
        _top_terms(model, k).alias("top_terms"))
