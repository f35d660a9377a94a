"""Active customers of any period from small stored daily summaries.

A day's summary is a sketch of the users seen that day. Sketches of several days
can be combined without counting a user twice, so no event is read again. With
``LOG_SIZE`` 14 a sketch takes at most 16 KB and errs by about 0.8 %; small numbers
are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SIZE = 14
PERIODS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per day with events: day and users, a sketch of the users active on
    it (null if no event of the day has a user)."""
    return (events.groupBy(F.to_date("event_timestamp").alias("day"))
            .agg(F.hll_sketch_agg(F.col("user_id"), F.lit(LOG_SIZE)).alias("users")))


def store_daily_summaries(events: DataFrame, path: str) -> None:
    """Write the summaries of all days of ``events`` to ``path``, replacing what is there."""
    daily_summaries(events).write.mode("overwrite").parquet(path)


def active_customers(summaries: DataFrame) -> DataFrame:
    """One row per day from the first to the last: the users active in the 1, 7 and
    30 days that end with it."""
    longest = max(PERIODS.values())
    last = summaries.agg(F.max("day")).first()[0]
    days = summaries.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))
    spread = (summaries.select("day", "users", ahead.alias("age")).withColumn("day", F.date_add("day", F.col("age")))
              .filter(F.col("day") <= F.lit(last)))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(name)
              for name, n in PERIODS.items()]
    return days.join(spread.groupBy("day").agg(*counts), "day", "left").fillna(0, list(PERIODS))


def users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the number of users active from ``first`` to ``last``, both included."""
    chosen = summaries.filter(F.col("day").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users"))


def run_active_customers(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Store the daily summaries, then answer from them alone."""
    store_daily_summaries(events, path)
    return active_customers(spark.read.parquet(path))


EXACT_ACTIVE_CUSTOMERS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_timestamp::DATE AS day FROM shop_events),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM e)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE e.day = d.day) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE e.day > d.day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM d LEFT JOIN e ON e.day <= d.day AND e.day > d.day - 30 GROUP BY d.day
"""
