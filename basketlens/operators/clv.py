"""Customer lifetime value: purchase history and a 12-month projection
capped at its own 99th percentile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import elapsed_days, is_completed, money, money_sum
from basketlens.functions.stats import cached, equal_width_histogram, exact_quantiles, ranked_top_k, scalar
from basketlens.operators.rfm import _hist_sql


def purchase_history(orders: DataFrame) -> DataFrame:
    """Per buyer over completed orders: spend, count, mean value and active
    span in whole days (at least 1)."""
    return (orders.filter(is_completed() & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("total_spent"),
                 F.count(F.lit(1)).cast("long").alias("order_count"),
                 F.avg(money("total_amount")).cast("double").alias("avg_order_value"),
                 F.greatest(elapsed_days(F.min("order_date"), F.max("order_date")), F.lit(1))
                 .cast("long").alias("days_active")))


PURCHASE_HISTORY_SQL = """
SELECT user_id,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE), 0.0) AS total_spent,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(AVG(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) AS avg_order_value,
       CAST(GREATEST(date_sub('day', MIN(order_date), MAX(order_date)), 1) AS BIGINT) AS days_active
FROM shop_orders WHERE order_status = 'completed' AND user_id IS NOT NULL GROUP BY user_id
"""


def clv_projection(history: DataFrame) -> DataFrame:
    """Adds ``purchase_rate`` (orders per 30-day period) and the uncapped
    12-month value ``clv_raw``."""
    rate = F.col("order_count") / (F.col("days_active") / F.lit(30.0) + F.lit(1.0))
    return (history.withColumn("purchase_rate", rate.cast("double"))
            .withColumn("clv_raw", F.col("avg_order_value") * F.col("purchase_rate") * F.lit(12.0)))


def customer_clv(orders: DataFrame, cap_quantile: float = 0.99, approximate: bool = False,
                 accuracy: int = 100000) -> DataFrame:
    """Purchase history with the 12-month value capped at its own quantile.

    The exact cap interpolates between closest ranks; ``approximate=True``
    takes it from a quantile sketch (rank error ``1 / accuracy``).
    """
    return clv_of_history(purchase_history(orders), cap_quantile, approximate, accuracy)


def clv_of_history(history: DataFrame, cap_quantile: float = 0.99, approximate: bool = False,
                   accuracy: int = 100000) -> DataFrame:
    """``customer_clv`` from the purchase history of each buyer."""
    projected = clv_projection(history)
    clv = capped_at_quantile(projected, "clv_raw", cap_quantile, approximate, accuracy)
    return projected.select("user_id", "total_spent", "order_count", "avg_order_value",
                            "days_active", "purchase_rate", clv.alias("clv_12m"))


def capped_at_quantile(df: DataFrame, value_col: str, q: float = 0.99,
                       approximate: bool = False, accuracy: int = 100000):
    """``value_col`` capped above at its own q-quantile over ``df``; null stays null.

    Uncapped 1, 2, 4 and 10 give 1, 2, 4 and 9.82 at q = 0.99.
    """
    if approximate:
        cap = scalar(df.agg(F.percentile_approx(value_col, q, accuracy).cast("double")))
    else:
        with cached(df):
            cap = F.lit(exact_quantiles(df, value_col, [q])[0]).cast("double")
    value = F.col(value_col)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.least(value, cap))


_PROJECTED_SQL = f"""
SELECT *, avg_order_value * purchase_rate * 12.0 AS clv_raw FROM (
  SELECT *, order_count / (days_active / 30.0 + 1.0) AS purchase_rate FROM ({PURCHASE_HISTORY_SQL}))
"""

CUSTOMER_CLV_SQL = f"""
WITH p AS ({_PROJECTED_SQL}), cap AS (SELECT quantile_cont(clv_raw, 0.99) AS c FROM p)
SELECT user_id, total_spent, order_count, avg_order_value, days_active, purchase_rate,
       CASE WHEN clv_raw IS NULL THEN NULL ELSE LEAST(clv_raw, (SELECT c FROM cap)) END AS clv_12m
FROM p
"""


def clv_summary(clv: DataFrame) -> DataFrame:
    """Mean, maximum, customer count and total of the capped value."""
    return clv.agg(F.avg("clv_12m").alias("avg_clv"), F.max("clv_12m").alias("top_clv"),
                   F.count(F.lit(1)).cast("long").alias("customers"),
                   F.sum("clv_12m").alias("total_clv"))


CLV_SUMMARY_SQL = f"""
SELECT AVG(clv_12m) AS avg_clv, MAX(clv_12m) AS top_clv, CAST(COUNT(*) AS BIGINT) AS customers,
       SUM(clv_12m) AS total_clv
FROM ({CUSTOMER_CLV_SQL})
"""


def top_clv_customers(clv: DataFrame, k: int = 50) -> DataFrame:
    """The k highest capped values; ties at the cap go by user id."""
    ranked = ranked_top_k(clv, k, [F.col("clv_12m").desc_nulls_last(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "total_spent", "order_count", "avg_order_value",
                         "days_active", "purchase_rate", "clv_12m")


TOP_CLV_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY clv_12m DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, total_spent, order_count, avg_order_value, days_active, purchase_rate, clv_12m
FROM ({CUSTOMER_CLV_SQL}) ORDER BY clv_12m DESC NULLS LAST, user_id LIMIT 50
"""


def clv_histogram(clv: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of non-null capped values, all bins listed."""
    return equal_width_histogram(clv, "clv_12m", bins, "customers")


CLV_HISTOGRAM_SQL = _hist_sql(CUSTOMER_CLV_SQL, "clv_12m", 40, "customers", False)
