"""RFM segmentation: recency, frequency and monetary value of each buyer,
quintile scores and the five segments.

Everything is computed over completed orders. Recency counts whole elapsed
days up to the latest completed order of the whole table, not the clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import elapsed_days, is_completed, money, money_sum
from basketlens.functions.stats import (
    cached, equal_width_histogram, exact_edges, quantile_edges, quintile_score, scalar,
)

SEGMENTS = ("VIP", "Loyal", "Regular", "At Risk", "Lost")
METRICS = ("recency", "frequency", "monetary")


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Per buyer: days since their last completed order, completed rows, spend."""
    completed = orders.filter(is_completed())
    snapshot = scalar(completed.agg(F.max("order_date")))
    return (completed.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("order_date").alias("_last"),
                 F.count(F.lit(1)).cast("long").alias("frequency"),
                 F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("monetary"))
            .select("user_id", elapsed_days("_last", snapshot).cast("long").alias("recency"),
                    "frequency", "monetary"))


RFM_METRICS_SQL = """
WITH c AS (SELECT * FROM shop_orders WHERE order_status = 'completed')
SELECT user_id,
       CAST(date_sub('day', MAX(order_date), (SELECT MAX(order_date) FROM c)) AS BIGINT) AS recency,
       CAST(COUNT(*) AS BIGINT) AS frequency,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(20,4))) AS DOUBLE), 0.0) AS monetary
FROM c WHERE user_id IS NOT NULL GROUP BY user_id
"""


def rfm_scores(metrics: DataFrame, approximate: bool = False, accuracy: int = 100000,
               on_ties: str = "collapse") -> DataFrame:
    """Quintile scores 1-5 per metric and their sum.

    Edges are the minimum, the 20/40/60/80th percentiles and the maximum over
    all buyers; no single task holds every buyer's value. A value scores 1 plus the number
    of inner edges strictly below it (recency is reversed: 6 minus that). If
    any two edges of a metric coincide, every buyer scores 3 on it, unless
    ``on_ties="keep"``, which counts the edges all the same.
    ``approximate=True`` uses sketch percentiles for very large buyer bases.
    """
    if approximate:
        sketch = scalar(metrics.agg(F.struct(*[
            quantile_edges(m, approximate=True, accuracy=accuracy).alias(m) for m in METRICS])))
        edges = {m: sketch.getField(m) for m in METRICS}
    else:
        # Recency and frequency are whole numbers with few distinct values
        # (at most the days in the data's span, and at most sqrt(2 * orders)
        # since d distinct order counts need 1 + 2 + ... + d orders), so
        # Spark's exact percentile, which merges value counts in one task,
        # stays small. Spend can take a distinct value per buyer, so its
        # edges come from a distributed sort instead.
        counted = scalar(metrics.agg(F.struct(*[
            quantile_edges(m).alias(m) for m in ("recency", "frequency")])))
        edges = {m: counted.getField(m) for m in ("recency", "frequency")}
        with cached(metrics):
            edges["monetary"] = exact_edges(metrics, "monetary")
    r = F.lit(6) - quintile_score("recency", edges["recency"], on_ties)
    f = quintile_score("frequency", edges["frequency"], on_ties)
    m = quintile_score("monetary", edges["monetary"], on_ties)
    return (metrics
            .withColumn("recency_score", r.cast("int"))
            .withColumn("frequency_score", f)
            .withColumn("monetary_score", m)
            .withColumn("rfm_score", (F.col("recency_score") + F.col("frequency_score")
                                      + F.col("monetary_score")).cast("int")))


def _score_sql(metric: str, reverse: bool) -> str:
    count = " + ".join(f"CASE WHEN e.{metric}[{i}] < m.{metric} THEN 1 ELSE 0 END"
                       for i in range(2, 6))
    base = f"(1 + {count})"
    score = f"(6 - {base})" if reverse else base
    return (f"CAST(CASE WHEN len(list_distinct(e.{metric})) < 6 THEN 3 ELSE {score} END AS INTEGER)"
            f" AS {metric}_score")


def _edges_sql(metric: str) -> str:
    return (f"[MIN({metric})::DOUBLE, quantile_cont({metric}, 0.2), quantile_cont({metric}, 0.4),"
            f" quantile_cont({metric}, 0.6), quantile_cont({metric}, 0.8), MAX({metric})::DOUBLE]"
            f" AS {metric}")


RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
e AS (SELECT {_edges_sql('recency')}, {_edges_sql('frequency')}, {_edges_sql('monetary')} FROM m),
s AS (
  SELECT m.user_id, m.recency, m.frequency, m.monetary,
         {_score_sql('recency', True)}, {_score_sql('frequency', False)},
         {_score_sql('monetary', False)}
  FROM m, e)
SELECT *, CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score FROM s
"""


def segment_of(r: str = "recency_score", f: str = "frequency_score",
               m: str = "monetary_score"):
    """First match wins: VIP, Loyal, Regular, At Risk, else Lost."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("VIP"))
            .when((r >= 3) & (f >= 3), F.lit("Loyal"))
            .when(r >= 3, F.lit("Regular"))
            .when((r <= 2) & (f >= 3), F.lit("At Risk"))
            .otherwise(F.lit("Lost")))


def segments_of_metrics(metrics: DataFrame, approximate: bool = False) -> DataFrame:
    """``metrics`` with scores and segment."""
    return rfm_scores(metrics, approximate=approximate).withColumn("segment", segment_of())


def rfm_segments(orders: DataFrame, approximate: bool = False) -> DataFrame:
    """Every buyer with a completed order, with metrics, scores and segment."""
    return segments_of_metrics(rfm_metrics(orders), approximate)


RFM_SEGMENTS_SQL = f"""
SELECT *, CASE
  WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'VIP'
  WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal'
  WHEN recency_score >= 3 THEN 'Regular'
  WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
  ELSE 'Lost' END AS segment
FROM ({RFM_SCORES_SQL})
"""


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers in each of the five segments, 0 for an empty one."""
    counts = rfm.agg(*[F.count_if(F.col("segment") == s).alias(f"c{i}")
                       for i, s in enumerate(SEGMENTS)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(f"c{i}").cast("long").alias("customers"))
        for i, s in enumerate(SEGMENTS)])))


SEGMENT_COUNTS_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
labels(segment) AS (VALUES ('VIP'), ('Loyal'), ('Regular'), ('At Risk'), ('Lost'))
SELECT l.segment, CAST(COUNT(s.user_id) AS BIGINT) AS customers
FROM labels l LEFT JOIN s ON s.segment = l.segment GROUP BY l.segment
"""


def segment_avg_spend(rfm: DataFrame) -> DataFrame:
    """Mean monetary value per non-empty segment, highest first."""
    return (rfm.groupBy("segment")
            .agg(F.avg(money("monetary")).cast("double").alias("avg_spend"))
            .orderBy(F.col("avg_spend").desc(), "segment"))


SEGMENT_AVG_SPEND_SQL = f"""
SELECT segment, CAST(AVG(CAST(monetary AS DECIMAL(20,4))) AS DOUBLE) AS avg_spend
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment ORDER BY avg_spend DESC
"""

HISTOGRAM_BINS = (("recency", 30), ("frequency", 20), ("monetary", 30))


def rfm_histograms(metrics: DataFrame, bins: Sequence[tuple[str, int]] = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of the three metrics, all bins listed."""
    out = None
    for metric, n in bins:
        h = equal_width_histogram(metrics, metric, n, "users").select(
            F.lit(metric).alias("metric"), "bin", "bin_start", "bin_end", "users")
        out = h if out is None else out.unionByName(h)
    return out


def _hist_sql(source: str, metric: str, n: int, count_name: str, metric_label: bool) -> str:
    label = f"'{metric}' AS metric, " if metric_label else ""
    return f"""
SELECT {label}CAST(b.bin AS INTEGER) AS bin, st.lo + (b.bin - 1) * st.w AS bin_start,
       st.lo + b.bin * st.w AS bin_end, CAST(COUNT(v.x) AS BIGINT) AS {count_name}
FROM (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / {float(n)} AS w
      FROM (SELECT CAST({metric} AS DOUBLE) AS x FROM ({source}) WHERE {metric} IS NOT NULL)) st
CROSS JOIN range(1, {n + 1}) b(bin)
LEFT JOIN (SELECT CAST({metric} AS DOUBLE) AS x FROM ({source}) WHERE {metric} IS NOT NULL) v
  ON (CASE WHEN st.w = 0 THEN 1 ELSE LEAST(CAST(FLOOR((v.x - st.lo) / st.w) AS INTEGER) + 1, {n}) END)
     = b.bin
WHERE st.lo IS NOT NULL
GROUP BY b.bin, st.lo, st.w
"""


RFM_HISTOGRAMS_SQL = " UNION ALL ".join(
    _hist_sql(RFM_METRICS_SQL, m, n, "users", True) for m, n in HISTOGRAM_BINS)


def customer_lookup(rfm: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """RFM rows of the given ids, matched exactly; unknown ids give no row."""
    return rfm.filter(F.col("user_id").isin(list(dict.fromkeys(user_ids))))


DEFAULT_LOOKUP_IDS = ("U000000001", "U000000007", "U000000042", "u000000001", "U999999999")

CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM ({RFM_SEGMENTS_SQL})
WHERE user_id IN ({", ".join(repr(u) for u in DEFAULT_LOOKUP_IDS)})
"""


def rfm_scores_approx(orders: DataFrame, accuracy: int = 100000) -> DataFrame:
    """RFM scores from sketch percentile edges, for very large buyer bases."""
    return (rfm_scores(rfm_metrics(orders), approximate=True, accuracy=accuracy)
            .select("user_id", "recency_score", "frequency_score", "monetary_score", "rfm_score"))
