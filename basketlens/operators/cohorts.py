"""Customer cohorts by month of first purchase, and how many of them return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import is_completed, round_half_up, safe_pct
from basketlens.functions.stats import scalar


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each cohort that buys in every month from its first one on.

    Orders are first reduced to one row per buyer and month, so a buyer's
    window holds months, not orders; repeated rows change nothing. Everything
    after the count per cohort and month is as small as the calendar. Months
    without a returning buyer are listed with 0, up to the latest month with
    a completed order.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    months = (orders.filter(is_completed() & F.col("user_id").isNotNull())
              .select("user_id", month.alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("user_id"))
    counts = (months.withColumn("first", first)
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    latest = scalar(counts.agg(F.max(F.col("first") + F.col("months_after"))))
    grid = (counts.filter("months_after = 0")
            .select("first", F.col("active").alias("customers"), latest.alias("latest"))
            .select("first", "customers", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("first"))).alias("months_after")))
    active = F.coalesce("active", F.lit(0)).cast("long")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return (grid.join(counts, ["first", "months_after"], "left")
            .select(cohort.alias("cohort"), "months_after", "customers", active.alias("active"),
                    round_half_up(safe_pct(active, "customers"), 1).alias("retention_pct"))
            .orderBy("cohort", "months_after"))


COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date) AS m FROM shop_orders
  WHERE order_status = 'completed' AND user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(m) AS first FROM months GROUP BY 1),
cohorts AS (SELECT first, COUNT(*) AS customers FROM firsts GROUP BY 1),
grid AS (
  SELECT first, customers, UNNEST(range(0, datediff('month', first, (SELECT MAX(m) FROM months)) + 1)) AS months_after
  FROM cohorts),
active AS (
  SELECT first, datediff('month', first, m) AS months_after, COUNT(*) AS active
  FROM months JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(months_after AS INTEGER) AS months_after, customers,
       COALESCE(active, 0) AS active, ROUND(100.0 * COALESCE(active, 0) / customers, 1)::DOUBLE AS retention_pct
FROM grid LEFT JOIN active USING (first, months_after)
"""
