"""Credits every order to the customer's last site event before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EVENT = ("event_timestamp", "event_id", "event_type", "product_id", "device")


def order_touchpoints(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per order_id: the order with the latest event of its user at or
    before order_date, the largest event_id of several at that time.

    Orders and events are merged in time order instead of joined on a range. They
    are grouped by user and day, so a very active user is dealt over many tasks;
    only a user's last event of each day is carried on to later days.
    """
    event = F.struct(*[F.col(name) for name in _EVENT])
    seen = (events.filter(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("event_timestamp").alias("day"), event.alias("event")))
    placed = orders.dropDuplicates(["order_id"]).select("order_id", "user_id", "order_date", F.to_date("order_date").alias("day"))
    named = placed.filter(F.col("user_id").isNotNull())

    # On the same moment events come before orders, so an order sees them.
    timeline = (seen.withColumn("at", F.col("event.event_timestamp"))
                .unionByName(named.withColumn("at", F.col("order_date")), allowMissingColumns=True))
    until = (Window.partitionBy("user_id", "day").orderBy("at", F.col("order_id").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = timeline.withColumn("event", F.max("event").over(until)).filter(F.col("order_id").isNotNull())

    days = (seen.groupBy("user_id", "day").agg(F.max("event").alias("last"))
            .unionByName(named.select("user_id", "day").distinct(), allowMissingColumns=True)
            .groupBy("user_id", "day").agg(F.max("last").alias("last")))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("earlier", F.max("last").over(before)).select("user_id", "day", "earlier")

    found = (same_day.join(carried, ["user_id", "day"], "left")
             .select("order_id", "user_id", "order_date", F.coalesce("event", "earlier").alias("event")))
    guests = placed.filter(F.col("user_id").isNull()).select("order_id", "user_id", "order_date")
    return (found.unionByName(guests, allowMissingColumns=True)
            .select("order_id", "user_id", "order_date", "event.event_id", "event.event_timestamp",
                    "event.event_type", "event.product_id", "event.device"))


ORDER_TOUCHPOINTS_SQL = """
SELECT o.order_id, o.user_id, o.order_date, e.event_id, e.event_timestamp, e.event_type, e.product_id, e.device
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o
LEFT JOIN shop_events e ON e.user_id = o.user_id AND e.event_timestamp <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_timestamp DESC NULLS LAST, e.event_id DESC) = 1
"""
