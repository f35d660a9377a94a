"""Sales KPIs over orders, order lines and the catalog.

A completed order is an ``shop_orders`` row whose status is exactly
``completed``; case or space variants are other statuses. Repeated export
rows count each time, as they do in the shop's own reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    is_completed, money, money_sum, round_half_up, safe_pct,
)
from basketlens.functions.stats import scalar


def total_revenue(orders: DataFrame) -> DataFrame:
    """Sum of completed order amounts; null when none has an amount."""
    return (orders.filter(is_completed())
            .agg(money_sum("total_amount").alias("total_revenue")))


TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) AS total_revenue
FROM shop_orders WHERE order_status = 'completed'
"""


def total_customers(orders: DataFrame) -> DataFrame:
    """Distinct non-null buyers over orders of any status."""
    return orders.agg(F.count_distinct("user_id").cast("long").alias("total_customers"))


TOTAL_CUSTOMERS_SQL = """
SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS total_customers FROM shop_orders
"""


def completed_order_count(orders: DataFrame) -> DataFrame:
    """Number of completed order rows."""
    return orders.agg(F.count_if(is_completed()).cast("long").alias("completed_orders"))


COMPLETED_ORDER_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE order_status = 'completed') AS BIGINT) AS completed_orders
FROM shop_orders
"""


def _mean_amount(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n.cast("double"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Mean completed order amount; null when there is none."""
    return (orders.filter(is_completed())
            .agg(_mean_amount(F.sum(money("total_amount")), F.count("total_amount")).alias("avg_order_value")))


AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(AVG(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) AS avg_order_value
FROM shop_orders WHERE order_status = 'completed'
"""


def _repeat_columns(per_user: DataFrame) -> list:
    buyers = F.count_if(F.col("n_completed") >= 1)
    repeat = F.count_if(F.col("n_completed") > 1)
    return [
        buyers.cast("long").alias("buyers"),
        repeat.cast("long").alias("repeat_customers"),
        round_half_up(safe_pct(repeat, buyers), 1).alias("repeat_pct"),
        F.when(repeat > 0, F.lit(100.0)).alias("legacy_repeat_pct"),
    ]


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Buyers, repeat buyers and the repeat percentage, with the figure the
    old dashboard showed (always 100.0 when anyone repeats) alongside."""
    per_user = (orders.filter(F.col("user_id").isNotNull() & is_completed())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_completed")))
    return per_user.agg(*_repeat_columns(per_user))


REPEAT_PURCHASE_RATE_SQL = """
WITH per_user AS (
  SELECT user_id, COUNT(*) AS n FROM shop_orders
  WHERE user_id IS NOT NULL AND order_status = 'completed' GROUP BY user_id)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       ROUND(100.0 * COUNT(*) FILTER (WHERE n > 1) / NULLIF(COUNT(*), 0), 1)::DOUBLE AS repeat_pct,
       CASE WHEN COUNT(*) FILTER (WHERE n > 1) > 0 THEN 100.0 END::DOUBLE AS legacy_repeat_pct
FROM per_user
"""


def cancellation_rate(orders: DataFrame) -> DataFrame:
    """Cancelled rows as a percentage of all rows, one decimal."""
    return orders.agg(round_half_up(
        safe_pct(F.count_if(F.col("order_status") == "cancelled"), F.count(F.lit(1))), 1)
        .alias("cancellation_rate_pct"))


CANCELLATION_RATE_SQL = """
SELECT ROUND(100.0 * COUNT(*) FILTER (WHERE order_status = 'cancelled')
             / NULLIF(COUNT(*), 0), 1)::DOUBLE AS cancellation_rate_pct
FROM shop_orders
"""


def executive_kpis(orders: DataFrame) -> DataFrame:
    """All headline KPIs in one row, from one scan and one per-user grouping.

    Rows are first reduced per buyer (the null buyer is one group, so its
    revenue and orders still count), then summarised globally.
    """
    completed = is_completed()
    per_user = orders.groupBy("user_id").agg(
        F.sum(F.when(completed, money("total_amount"))).alias("revenue"),
        F.count(F.when(completed, money("total_amount"))).alias("n_amounts"),
        F.count_if(completed).alias("n_completed"),
        F.count_if(F.col("order_status") == "cancelled").alias("n_cancelled"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    buyers = F.count_if(F.col("user_id").isNotNull() & (F.col("n_completed") >= 1))
    repeat = F.count_if(F.col("user_id").isNotNull() & (F.col("n_completed") > 1))
    return per_user.agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count("user_id").cast("long").alias("total_customers"),
        F.coalesce(F.sum("n_completed"), F.lit(0)).cast("long").alias("completed_orders"),
        _mean_amount(F.sum("revenue"), F.sum("n_amounts")).alias("avg_order_value"),
        buyers.cast("long").alias("buyers"),
        repeat.cast("long").alias("repeat_customers"),
        round_half_up(safe_pct(repeat, buyers), 1).alias("repeat_pct"),
        F.when(repeat > 0, F.lit(100.0)).alias("legacy_repeat_pct"),
        round_half_up(safe_pct(F.sum("n_cancelled"), F.sum("n_rows")), 1)
        .alias("cancellation_rate_pct"),
    )


EXECUTIVE_KPIS_SQL = """
WITH per_user AS (
  SELECT user_id, COUNT(*) FILTER (WHERE order_status = 'completed') AS n
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT
  (SELECT CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) FROM shop_orders
    WHERE order_status = 'completed') AS total_revenue,
  (SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) FROM shop_orders) AS total_customers,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_orders WHERE order_status = 'completed')
    AS completed_orders,
  (SELECT CAST(AVG(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) FROM shop_orders
    WHERE order_status = 'completed') AS avg_order_value,
  (SELECT CAST(COUNT(*) FILTER (WHERE n >= 1) AS BIGINT) FROM per_user) AS buyers,
  (SELECT CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) FROM per_user) AS repeat_customers,
  (SELECT ROUND(100.0 * COUNT(*) FILTER (WHERE n > 1)
          / NULLIF(COUNT(*) FILTER (WHERE n >= 1), 0), 1)::DOUBLE FROM per_user) AS repeat_pct,
  (SELECT CASE WHEN COUNT(*) FILTER (WHERE n > 1) > 0 THEN 100.0 END::DOUBLE FROM per_user)
    AS legacy_repeat_pct,
  (SELECT ROUND(100.0 * COUNT(*) FILTER (WHERE order_status = 'cancelled')
          / NULLIF(COUNT(*), 0), 1)::DOUBLE FROM shop_orders) AS cancellation_rate_pct
"""


def distinct_order_kpis(orders: DataFrame) -> DataFrame:
    """The headline KPIs with orders that were exported repeatedly counted once.

    Rows with equal order_id are copies of one order. ``repeated_rows`` is how
    many rows that leaves out; exporting a row once more changes nothing else.
    """
    once = (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("user_id", "order_status", "total_amount")).alias("order")))
    repeated = scalar(once.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))))
    return (executive_kpis(once.select("order.*"))
            .select(repeated.alias("repeated_rows"), "total_revenue", "completed_orders", "avg_order_value",
                    "buyers", "repeat_customers", "repeat_pct", "cancellation_rate_pct"))


DISTINCT_ORDER_KPIS_SQL = f"""
WITH raw AS (SELECT * FROM shop_orders),
once AS (SELECT DISTINCT ON (order_id) * FROM raw)
SELECT (SELECT COUNT(*) FROM raw) - (SELECT COUNT(*) FROM once) AS repeated_rows,
       total_revenue, completed_orders, avg_order_value, buyers, repeat_customers, repeat_pct, cancellation_rate_pct
FROM ({EXECUTIVE_KPIS_SQL.replace("shop_orders", "once")})
"""


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue and completed rows per ``yyyy-MM`` month, ascending."""
    return (orders.filter(is_completed())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(money_sum("total_amount").alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("orders"))
            .orderBy("month"))


MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_orders WHERE order_status = 'completed' GROUP BY 1 ORDER BY 1
"""


def completed_order_copies(orders: DataFrame) -> DataFrame:
    """``(order_id, copies)``: how many completed rows each order has.

    Lines join to this instead of to raw orders, so an order exported twice
    still weighs its lines twice without fanning the lines out.
    """
    return (orders.filter(is_completed())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")))


def completed_line_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``(product_id, revenue)`` from lines of completed orders."""
    return (items.join(completed_order_copies(orders), "order_id")
            .groupBy("product_id")
            .agg(F.sum(money("item_total") * F.col("copies")).alias("revenue")))


def category_revenue(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed line revenue per exact category text, highest first.

    Lines are reduced to one row per product before the catalog join, so
    the catalog is joined at product grain, not line grain.
    """
    per_product = completed_line_revenue(items, orders)
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("revenue").cast("double").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


CATEGORY_REVENUE_SQL = """
SELECT p.category,
       CAST(SUM(CAST(i.item_total AS DECIMAL(20,4))) AS DOUBLE) AS revenue
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_products p ON i.product_id = p.product_id
WHERE o.order_status = 'completed'
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category
"""


_DRILL_DOWN = {"category": "all_categories", "month": "all_months", "order_status": "all_statuses"}


def revenue_subtotals(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Line revenue and orders by category, month and order status, with the
    subtotals over every choice of these columns and the grand total.

    The ``all_*`` columns are true where a row adds up over a column; null with
    false means a product without category or an order without status. Lines are
    reduced to one row per order and group before the groupings multiply them.
    """
    copies = (orders.groupBy("order_id", F.substring(F.col("order_date").cast("string"), 1, 7).alias("month"), "order_status")
              .agg(F.count(F.lit(1)).alias("copies")))
    lines = (items.join(copies, "order_id").join(products.select("product_id", "category"), "product_id")
             .groupBy("order_id", *_DRILL_DOWN).agg(F.sum(money("item_total") * F.col("copies")).alias("revenue")))
    return (lines.cube(*_DRILL_DOWN)
            .agg(*[(F.grouping(column) == 1).alias(flag) for column, flag in _DRILL_DOWN.items()],
                 F.sum("revenue").cast("double").alias("revenue"), F.count_distinct("order_id").alias("orders")))


REVENUE_SUBTOTALS_SQL = """
SELECT category, month, order_status, grouping(category) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       grouping(order_status) = 1 AS all_statuses, sum(item_total::DECIMAL(20,4))::DOUBLE AS revenue,
       count(DISTINCT order_id) AS orders
FROM (SELECT i.order_id, item_total, p.category, strftime(order_date, '%Y-%m') AS month, order_status
      FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id)
GROUP BY CUBE (category, month, order_status)
"""


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Rows per exact status value, the null status included."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).cast("long").alias("count"))


ORDER_STATUS_BREAKDOWN_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS count FROM shop_orders GROUP BY 1
"""


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating (0 and null included), ascending."""
    return (reviews.groupBy("rating").agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy(F.col("rating").asc_nulls_first()))


RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(COUNT(*) AS BIGINT) AS count FROM shop_reviews GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
