"""The batch warehouse build.

Reads the six raw tables, fits and saves the sentiment classifier, scores
every review, computes RFM segments, lifetime value, churn predictions and
product health, and writes ten warehouse tables. Every write replaces its
table, so a rerun, also after a stop part way, starts over and leaves the
same result.

Scored reviews are written before churn and health read them back, which
materialises the model output once and cuts the lineage of later stages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.stats import cached
from basketlens.operators import churn, clv, health, rfm, sentiment
from basketlens.plans.models import ModelStore
from basketlens.sources import load_shop_tables
from basketlens.sources import schemas as S
from basketlens.sources.warehouse import WAREHOUSE_TABLES, read_table, write_table

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    warehouse_dir: str
    store_dir: str
    sentiment_metrics: dict
    churn_metrics: dict


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, store_dir: str,
                    fmt: str = "parquet") -> BuildResult:
    """Run the whole build from ``source_dir`` into ``warehouse_dir``."""
    raw = load_shop_tables(spark, source_dir, fmt)
    for name in (S.USERS, S.ORDERS, S.ORDER_ITEMS, S.PRODUCTS, S.EVENTS):
        write_table(raw.table(name), warehouse_dir, name)
    store = ModelStore(spark, store_dir)
    text_model = sentiment.train_sentiment_model(raw.reviews)
    store.save_sentiment(text_model)
    log.info("sentiment hold-out: %s", text_model.metrics)
    write_table(sentiment.score_reviews(text_model, raw.reviews), warehouse_dir, S.REVIEWS)

    orders = read_table(spark, warehouse_dir, S.ORDERS)
    items = read_table(spark, warehouse_dir, S.ORDER_ITEMS)
    products = read_table(spark, warehouse_dir, S.PRODUCTS)
    events = read_table(spark, warehouse_dir, S.EVENTS)
    scored = read_table(spark, warehouse_dir, S.REVIEWS)

    write_table(rfm.rfm_segments(orders), warehouse_dir, "rfm_segments")
    write_table(clv.customer_clv(orders), warehouse_dir, "customer_clv")

    features = churn.churn_features(orders, scored, events)
    with cached(features):
        churn_model = churn.train_churn_model(features)
        store.save_churn(churn_model)
        log.info("churn hold-out: %s", churn_model.metrics)
        write_table(churn.churn_predictions(churn_model, features), warehouse_dir,
                    "churn_predictions")
    write_table(health.product_health(products, items, orders, scored), warehouse_dir,
                "product_health")
    return BuildResult(warehouse_dir, store_dir, text_model.metrics, churn_model.metrics)


def written_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """``(table_name, row_count)`` of the ten warehouse tables as written."""
    out = None
    for name in WAREHOUSE_TABLES:
        counted = (read_table(spark, warehouse_dir, name).groupBy()
                   .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out
