"""Per-customer totals of completed orders that can be added up.

Totals of any two sets of orders combine to those of both together, whatever the
order in which they come. Segments and lifetime value follow from the totals alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import elapsed_days, is_completed, money
from basketlens.functions.stats import scalar
from basketlens.operators import clv, rfm

TOTALS_SCHEMA = ("user_id string, first_order timestamp_ntz, last_order timestamp_ntz, order_count bigint, "
                 "amounts bigint, spent decimal(38,6)")


def customer_totals(orders: DataFrame) -> DataFrame:
    """One row per user with a completed order, and one without user for guests,
    whose orders count for the date that recency is measured to."""
    return (orders.filter(is_completed()).groupBy("user_id")
            .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                 F.count(F.lit(1)).alias("order_count"), F.count("total_amount").alias("amounts"),
                 F.sum(money("total_amount")).cast("decimal(38,6)").alias("spent")))


def add_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The totals of both sets of orders together."""
    return (totals.unionByName(more).groupBy("user_id")
            .agg(F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
                 F.sum("order_count").alias("order_count"), F.sum("amounts").alias("amounts"),
                 F.sum("spent").cast("decimal(38,6)").alias("spent")))


def segments_from_totals(totals: DataFrame) -> DataFrame:
    """What ``rfm.rfm_segments`` gives for the orders behind the totals."""
    latest = scalar(totals.agg(F.max("last_order")))
    metrics = totals.filter(F.col("user_id").isNotNull()).select(
        "user_id", elapsed_days("last_order", latest).cast("long").alias("recency"), F.col("order_count").alias("frequency"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("monetary"))
    return rfm.segments_of_metrics(metrics)


def clv_from_totals(totals: DataFrame) -> DataFrame:
    """What ``clv.customer_clv`` gives for the orders behind the totals."""
    history = totals.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("total_spent"), "order_count",
        F.try_divide(F.col("spent"), F.col("amounts")).cast("double").alias("avg_order_value"),
        F.greatest(elapsed_days("first_order", "last_order"), F.lit(1)).cast("long").alias("days_active"))
    return clv.clv_of_history(history)


CUSTOMER_VALUES_SQL = f"""
SELECT user_id, recency, frequency, monetary, rfm_score, segment, days_active, clv_12m
FROM ({rfm.RFM_SEGMENTS_SQL}) JOIN ({clv.CUSTOMER_CLV_SQL}) USING (user_id)
"""
