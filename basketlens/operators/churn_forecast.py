"""Forecasts which active customers will place no order in the next 90 days.

The forest learns from the past: features as of a date half a year ago and what
customers did in the 90 days after it. No feature sees a record later than its date,
so, unlike in the churn report, the answer can't be read off the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import churn

HORIZON_DAYS = 90


def latest_order(orders: DataFrame) -> dt.datetime | None:
    return orders.agg(F.max("order_date")).first()[0]


def features_as_of(orders: DataFrame, scored_reviews: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The churn features of customers active at ``as_of``, from records up to
    then. ``churned`` tells whether they ordered nothing in the following
    ``HORIZON_DAYS``; it is null if these days aren't over in ``orders``."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    until = moment + F.make_dt_interval(F.lit(HORIZON_DAYS))
    known = churn.churn_features(
        orders.filter(F.col("order_date") <= moment), scored_reviews.filter(F.col("review_date") <= moment),
        events.filter(F.col("event_timestamp") <= moment), as_of=moment)
    later = orders.filter((F.col("order_date") > moment) & (F.col("order_date") <= until) & F.col("user_id").isNotNull())
    returned = later.select("user_id", F.lit(0).alias("_returned")).distinct()
    over = F.lit(as_of + dt.timedelta(days=HORIZON_DAYS) <= latest_order(orders))
    return (known.filter(F.col("days_since") <= HORIZON_DAYS).join(returned, "user_id", "left")
            .withColumn("churned", F.when(over, F.coalesce("_returned", F.lit(1))).cast("int")).drop("_returned"))


def train_forecast(orders: DataFrame, scored_reviews: DataFrame, events: DataFrame) -> churn.ChurnModel | None:
    """A forest of what happened after the date two horizons before the latest
    order; None if nobody was active then."""
    latest = latest_order(orders)
    if latest is None:
        return None
    past = features_as_of(orders, scored_reviews, events, latest - dt.timedelta(days=2 * HORIZON_DAYS))
    return churn.train_churn_model(past, hold_out=False) if past.limit(1).count() else None


def churn_forecast(model: churn.ChurnModel | None, orders: DataFrame, scored_reviews: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer active at the latest order and one horizon before it:
    user_id, as_of, days_since, order_count, total_spent, churn_probability (null
    without a model) and churned_next, which is null for the latest date."""
    latest, found = latest_order(orders), None
    if latest is None:
        return orders.sparkSession.createDataFrame(
            [], "user_id string, as_of timestamp_ntz, days_since bigint, order_count bigint, total_spent double, "
                "churn_probability double, churned_next int")
    for as_of in (latest - dt.timedelta(days=HORIZON_DAYS), latest):
        known = features_as_of(orders, scored_reviews, events, as_of)
        scored = churn.churn_predictions(model, known) if model else known.withColumn("churn_probability", F.lit(None).cast("double"))
        rows = scored.select("user_id", F.lit(as_of).cast("timestamp_ntz").alias("as_of"), "days_since", "order_count",
                             "total_spent", "churn_probability", F.col("churned").alias("churned_next"))
        found = rows if found is None else found.union(rows)
    return found
