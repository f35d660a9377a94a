"""Churn: labels, per-user behaviour features, the random forest and its
risk bands.

A buyer has churned when their last order of any status is more than 90
whole days before the latest order of the whole table. That number of days
is also the first feature, so the forest can read the label off it; accuracy
near 1 is expected and says nothing about foresight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import elapsed_days, holdout_flag, money, money_sum
from basketlens.functions.stats import (
    VECTORS_PER_FIT_PARTITION, equal_width_histogram, fit_partitions, holdout_accuracy, ranked_top_k, scalar,
)

FEATURES = (
    "days_since", "order_count", "avg_order_value", "total_spent", "cancelled_count",
    "returned_count", "avg_rating", "review_count", "neg_review_count", "total_events",
    "cart_events", "view_events", "purchase_events",
)

CHURN_DAYS = 90


def _order_aggregates() -> list:
    status = F.col("order_status")
    return [
        F.max("order_date").alias("order_date"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.avg(money("total_amount")).cast("double").alias("avg_order_value"),
        F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("total_spent"),
        F.count_if(status == "cancelled").cast("long").alias("cancelled_count"),
        F.count_if(status == "returned").cast("long").alias("returned_count"),
    ]


def _labelled_orders(orders: DataFrame, days: int, as_of: Column | None = None) -> DataFrame:
    """Labels and order features per buyer from one grouping of orders."""
    snapshot = scalar(orders.agg(F.max("order_date"))) if as_of is None else as_of
    per_user = (orders.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(*_order_aggregates()))
    since = elapsed_days("order_date", snapshot).cast("long")
    return (per_user.withColumn("days_since", since)
            .withColumn("churned", (F.col("days_since") > days).cast("int")))


def churn_labels(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per buyer: last order date, days since it, and whether they churned."""
    return _labelled_orders(orders, days).select("user_id", "order_date", "days_since", "churned")


CHURN_LABELS_SQL = """
SELECT user_id, MAX(order_date) AS order_date,
       CAST(date_sub('day', MAX(order_date), (SELECT MAX(order_date) FROM shop_orders)) AS BIGINT)
         AS days_since,
       CAST(date_sub('day', MAX(order_date), (SELECT MAX(order_date) FROM shop_orders)) > 90 AS INTEGER)
         AS churned
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_order_features(orders: DataFrame) -> DataFrame:
    """Per buyer over every status: count, mean value, spend, cancellations, returns."""
    return (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(*_order_aggregates()).drop("order_date"))


USER_ORDER_FEATURES_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(AVG(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) AS avg_order_value,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE), 0.0) AS total_spent,
       CAST(COUNT(*) FILTER (WHERE order_status = 'cancelled') AS BIGINT) AS cancelled_count,
       CAST(COUNT(*) FILTER (WHERE order_status = 'returned') AS BIGINT) AS returned_count
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_review_features(scored: DataFrame) -> DataFrame:
    """Per reviewer: mean rating, review rows and predicted-negative rows."""
    return (scored.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.avg("rating").cast("double").alias("avg_rating"),
                 F.count(F.lit(1)).cast("long").alias("review_count"),
                 F.count_if(F.col("predicted_sentiment") == 0).cast("long")
                 .alias("neg_review_count")))


def user_event_features(events: DataFrame) -> DataFrame:
    """Per user: all events, and cart, view and purchase events."""
    t = F.col("event_type")
    return (events.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("long").alias("total_events"),
                 F.count_if(t == "cart").cast("long").alias("cart_events"),
                 F.count_if(t == "view").cast("long").alias("view_events"),
                 F.count_if(t == "purchase").cast("long").alias("purchase_events")))


USER_EVENT_FEATURES_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS total_events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_events
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

FEATURE_COLUMNS = ("user_id", "order_date", "churned") + FEATURES


def churn_features(orders: DataFrame, scored_reviews: DataFrame, events: DataFrame,
                   days: int = CHURN_DAYS, as_of: Column | None = None) -> DataFrame:
    """One row per buyer: label and the 13 features, gaps filled with 0. Days count
    to ``as_of``, by default the latest order.

    Each input is reduced to one row per user before the left joins, so the
    joins are one-to-one and co-partitioned on ``user_id``.
    """
    joined = (_labelled_orders(orders, days, as_of)
              .join(user_review_features(scored_reviews), "user_id", "left")
              .join(user_event_features(events), "user_id", "left"))
    filled = joined.fillna(0, subset=list(FEATURES))
    return filled.select(*FEATURE_COLUMNS)


def holdout_users(features: DataFrame, seed: int = 42) -> DataFrame:
    return features.withColumn("is_test", holdout_flag("user_id", seed))


@dataclass
class ChurnModel:
    pipeline: PipelineModel
    metrics: dict


def _label(df: DataFrame) -> DataFrame:
    # Declares two classes, so a training set holding one class still yields
    # a two-class forest whose class-1 probability exists.
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return df.withColumn("label", F.col("churned").cast("double").alias("label", metadata=meta))


def train_churn_model(features: DataFrame, cols=FEATURES, seed: int = 42, num_trees: int = 100,
                      max_depth: int = 12, max_bins: int = 128,
                      max_memory_mb: int = 1024, hold_out: bool = True) -> ChurnModel:
    """Random forest on the training users; hold-out accuracy in ``metrics``.

    Sampling depends on where a row lies, so users are first put in order in
    partitions whose number follows from that of the users; the same users then
    always give the same forest. Without ``hold_out`` all users are for training.
    """
    users = holdout_users(features, seed) if hold_out else features.withColumn("is_test", F.lit(False))
    users = _label(users).persist()
    parts = fit_partitions(users.count(), most_rows=VECTORS_PER_FIT_PARTITION)
    data = users.repartition(parts, "user_id").sortWithinPartitions("user_id").persist()
    data.count()
    users.unpersist()
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                    featureSubsetStrategy="sqrt", maxMemoryInMB=max_memory_mb)
    train = data.filter(~F.col("is_test"))
    model = Pipeline(stages=[assembler, forest]).fit(train)
    test = model.transform(data.filter(F.col("is_test")))
    row = holdout_accuracy(test).first()
    train_rows = train.count()
    data.unpersist()
    metrics = {"train_rows": int(train_rows), "test_rows": int(row["test_rows"]),
               "accuracy": row["accuracy"], "majority_share": row["majority_share"]}
    return ChurnModel(model, metrics)


def churn_model_metrics(spark: SparkSession, model: ChurnModel) -> DataFrame:
    m = model.metrics
    return spark.createDataFrame(
        [(m["train_rows"], m["test_rows"], m["accuracy"], m["majority_share"])],
        "train_rows bigint, test_rows bigint, accuracy double, majority_share double")


def risk_band(prob: str = "churn_probability", include_zero: bool = False):
    """(0, 0.33] Low, (0.33, 0.66] Medium, (0.66, 1] High; exactly 0 has no band,
    or is Low with ``include_zero``."""
    p = F.col(prob)
    return (F.when(((p >= 0) if include_zero else (p > 0)) & (p <= 0.33), F.lit("Low"))
            .when((p > 0.33) & (p <= 0.66), F.lit("Medium"))
            .when((p > 0.66) & (p <= 1), F.lit("High")))


def churn_predictions(model: ChurnModel, features: DataFrame, include_zero: bool = False) -> DataFrame:
    """Every buyer, training users included, with churn probability and band."""
    scored = model.pipeline.transform(features)
    prob = F.element_at(vector_to_array("probability"), 2)
    return (scored.withColumn("churn_probability", prob)
            .select(*FEATURE_COLUMNS, "churn_probability")
            .withColumn("churn_risk", risk_band(include_zero=include_zero)))


def churn_summary(predictions: DataFrame) -> DataFrame:
    """Users per band, and users already churned."""
    band = F.col("churn_risk")
    return predictions.agg(
        F.count_if(band == "High").cast("long").alias("high_risk"),
        F.count_if(band == "Medium").cast("long").alias("medium_risk"),
        F.count_if(band == "Low").cast("long").alias("low_risk"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("churned"))


def churn_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of churn probability, all bins listed."""
    return equal_width_histogram(predictions, "churn_probability", bins, "users")


def high_risk_customers(predictions: DataFrame, k: int = 20) -> DataFrame:
    """The k ``High`` users most likely to churn, ties by user id."""
    ranked = ranked_top_k(predictions.filter(F.col("churn_risk") == "High"), k,
                          [F.col("churn_probability").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "churn_probability", "days_since", "order_count",
                         "total_spent", "avg_rating")


def churn_alert_count(predictions: DataFrame, above: float = 0.7) -> DataFrame:
    """Users whose churn probability is strictly above ``above``."""
    return predictions.agg(
        F.count_if(F.col("churn_probability") > above).cast("long").alias("alert_users"))


# SQL over warehouse tables, where shop_reviews carries predicted_sentiment.
USER_REVIEW_FEATURES_SQL = """
SELECT user_id, CAST(AVG(rating) AS DOUBLE) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 0) AS BIGINT) AS neg_review_count
FROM shop_reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

CHURN_FEATURES_SQL = f"""
WITH l AS ({CHURN_LABELS_SQL}), o AS ({USER_ORDER_FEATURES_SQL}),
r AS ({USER_REVIEW_FEATURES_SQL}), e AS ({USER_EVENT_FEATURES_SQL})
SELECT l.user_id, l.order_date, l.churned, l.days_since, o.order_count,
       COALESCE(o.avg_order_value, 0.0) AS avg_order_value, o.total_spent, o.cancelled_count,
       o.returned_count, COALESCE(r.avg_rating, 0.0) AS avg_rating,
       COALESCE(r.review_count, 0) AS review_count,
       COALESCE(r.neg_review_count, 0) AS neg_review_count, COALESCE(e.total_events, 0) AS total_events,
       COALESCE(e.cart_events, 0) AS cart_events, COALESCE(e.view_events, 0) AS view_events,
       COALESCE(e.purchase_events, 0) AS purchase_events
FROM l JOIN o ON o.user_id = l.user_id
LEFT JOIN r ON r.user_id = l.user_id LEFT JOIN e ON e.user_id = l.user_id
"""

# SQL over a relation churn_predictions(user_id, churned, days_since, order_count,
# total_spent, avg_rating, churn_probability).
CHURN_RISK_SQL = """
SELECT user_id, CASE WHEN churn_probability > 0 AND churn_probability <= 0.33 THEN 'Low'
                     WHEN churn_probability > 0.33 AND churn_probability <= 0.66 THEN 'Medium'
                     WHEN churn_probability > 0.66 AND churn_probability <= 1 THEN 'High' END AS churn_risk
FROM churn_predictions
"""

CHURN_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE churn_risk = 'High') AS BIGINT) AS high_risk,
       CAST(COUNT(*) FILTER (WHERE churn_risk = 'Medium') AS BIGINT) AS medium_risk,
       CAST(COUNT(*) FILTER (WHERE churn_risk = 'Low') AS BIGINT) AS low_risk,
       CAST(COALESCE(SUM(churned), 0) AS BIGINT) AS churned
FROM churn_predictions JOIN ({CHURN_RISK_SQL}) b USING (user_id)
"""

HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY churn_probability DESC, user_id) AS INTEGER) AS rank,
       user_id, churn_probability, days_since, order_count, total_spent, avg_rating
FROM churn_predictions JOIN ({CHURN_RISK_SQL}) b USING (user_id)
WHERE churn_risk = 'High' ORDER BY churn_probability DESC, user_id LIMIT 20
"""

CHURN_ALERT_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE churn_probability > 0.7) AS BIGINT) AS alert_users
FROM churn_predictions
"""
