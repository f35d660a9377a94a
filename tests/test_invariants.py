"""Invariants that hold on any input, and checks of the physical plans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import behavior, clv, health, recommend, rfm, sales
from basketlens.plans import jobs
from basketlens.sources import MissingColumnError, conform
from basketlens.sources import schemas as S
from basketlens.sources.loader import load_shop_tables
from tests import builders as B
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rfm_does_not_depend_on_partitioning(spark, odd_dir):
    orders = load_shop_tables(spark, odd_dir).orders
    assert _rows(rfm.rfm_segments(orders)) == _rows(rfm.rfm_segments(orders.repartition(13)))


def test_segment_counts_sum_to_buyers(spark, odd_dir):
    segments = jobs.rfm_segments(spark, odd_dir)
    total = sum(r.customers for r in rfm.segment_counts(segments).collect())
    buyers = sales.repeat_purchase_rate(load_shop_tables(spark, odd_dir).orders).first().buyers
    assert total == segments.count() == buyers


def test_health_stays_within_bounds(spark, sf_small):
    h = jobs.product_health(spark, sf_small)
    row = h.agg(F.min("health_score").alias("lo"), F.max("health_score").alias("hi"),
                F.count(F.lit(1)).alias("n")).first()
    assert 0.0 <= row.lo <= row.hi <= 85.0
    assert row.n == load_shop_tables(spark, sf_small).products.count()


def test_recommendations_never_name_bought_products(spark, odd_dir):
    recs = jobs.category_recommendations(spark, odd_dir)
    bought = jobs.user_purchases(spark, odd_dir)
    assert recs.join(bought, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").count().filter(F.col("count") > 8).count() == 0


def test_recommendations_equal_full_candidate_join(spark, odd_dir):
    t = load_shop_tables(spark, odd_dir)
    purchases = recommend.user_purchases(t.items, t.products, t.orders)
    fast = recommend.category_recommendations(purchases, t.products)
    cats = purchases.filter(F.col("category").isNotNull()).select("user_id", "category").distinct()
    full = (cats.join(t.products, "category")
            .join(purchases.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"))
    from basketlens.functions.stats import ranked_top_k
    brute = ranked_top_k(full, 8, [F.col("rating").desc_nulls_last(), F.col("product_id")],
                         partition_by=["user_id"])
    cols = ["user_id", "rank", "product_id"]
    assert _rows(fast.select(*cols)) == _rows(brute.select(*cols))


def test_empty_inputs_do_not_raise(spark):
    orders, items = B.orders(spark, []), B.items(spark, [])
    products, events = B.products(spark, []), B.events(spark, [])
    assert rfm.rfm_segments(orders).count() == 0
    assert clv.customer_clv(orders).count() == 0
    assert clv.clv_summary(clv.customer_clv(orders)).first().customers == 0
    assert recommend.copurchase_pairs(items).count() == 0
    assert behavior.conversion_funnel(events).count() == 4
    assert health.product_sales(items, orders).count() == 0
    assert rfm.segment_counts(rfm.rfm_segments(orders)).count() == 5


def test_missing_required_column_is_an_error(spark):
    # A made-up orders table that lacks most columns.
    df = spark.createDataFrame([("o1", "u1")], "order_id string, user_id string")
    with pytest.raises(MissingColumnError):
        conform(df, S.ORDERS)


def test_extra_columns_pass_through(spark, sf_small):
    orders = load_shop_tables(spark, sf_small).orders
    assert "payment_method" in orders.columns


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PLANNED = ("rfm_segments", "customer_clv", "category_revenue", "copurchase_pairs",
           "category_recommendations", "events_by_category", "executive_kpis",
           "tfidf_vocabulary", "tfidf_weights", "aspect_sentiment", "review_sentiment_scores",
           "product_health", "review_analysis", "churn_features")


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.total_revenue(spark, sf_small))
    assert "ReadSchema: struct<order_status:string,total_amount:double>" in plan
    assert "EqualTo(order_status,completed)" in plan
