"""Hand-worked cases of cohorts, open carts, similar buyers, profiles and the live funnel."""

from __future__ import annotations

import re

import pytest

from basketlens.functions.lexicons import COMPLAINT_PHRASES
from basketlens.operators.carts import abandoned_carts
from basketlens.operators.cohorts import cohort_retention
from basketlens.operators.review_rules import complaint_report
from basketlens.operators.sales import distinct_order_kpis
from basketlens.operators.similar_buyers import collaborative_recommendations
from basketlens.plans import jobs
from basketlens.streaming.event_funnel import run_event_funnel
from tests import builders as b


def event(eid, kind, when, user="u1", product="p1"):
    return {"event_id": int(eid), "user_id": user, "product_id": product, "event_type": kind, "event_timestamp": b.ts(when)}


def test_cohorts_list_months_without_buyers(spark):
    orders = b.orders(spark, [
        b.order("1", "a", "2023-01-31T23:00:00"), b.order("2", "a", "2023-03-01T00:00:00"), b.order("3", "b", "2023-01-02T00:00:00"),
        b.order("3", "b", "2023-01-02T00:00:00"), b.order("4", "b", "2023-04-02T00:00:00", status="cancelled")])
    rows = [tuple(r) for r in cohort_retention(orders).collect()]
    assert rows == [("2023-01", 0, 2, 2, 100.0), ("2023-01", 1, 2, 0, 0.0), ("2023-01", 2, 2, 1, 50.0)]


def test_cohorts_of_no_orders(spark):
    assert cohort_retention(b.orders(spark, [])).collect() == []


def test_exporting_an_order_again_changes_only_the_repeats(spark):
    rows = [b.order("1", "a", "2023-01-01T00:00:00", amount=5.0), b.order("2", None, "2023-01-01T00:00:00", amount=None),
            b.order("3", "a", "2023-01-01T00:00:00", status="cancelled")]
    once = distinct_order_kpis(b.orders(spark, rows)).first()
    again = distinct_order_kpis(b.orders(spark, rows + rows[:2])).first()
    assert (once.repeated_rows, again.repeated_rows) == (0, 2)
    assert once[1:] == again[1:] == (5.0, 2, 5.0, 1, 0, 0.0, 33.3)
    assert distinct_order_kpis(b.orders(spark, [])).first()[:3] == (0, None, 0)


def test_cart_is_open_until_the_product_is_bought(spark):
    catalog = b.products(spark, [b.product("p1")])
    events = [event("1", "cart", "2023-01-01T10:00:00"), event("2", "purchase", "2023-01-01T11:00:00"),
              event("3", "cart", "2023-01-02T10:00:00"), event("3", "cart", "2023-01-02T10:00:00"), event("4", "cart", "2023-01-02T12:00:00"),
              event("5", "cart", "2023-01-01T10:00:00", "u2"), event("6", "purchase", "2023-01-01T10:00:00", "u2"),
              event("7", "cart", "2023-01-01T10:00:00", "u3", "gone"), event("8", "Purchase", "2023-01-01T11:00:00", "u3", "gone")]
    rows = {(r.user_id, r.product_id): r for r in abandoned_carts(b.events(spark, events), catalog).collect()}
    assert set(rows) == {("u1", "p1"), ("u3", "gone")}
    assert (rows["u1", "p1"].cart_adds, rows["u1", "p1"].last_cart_at) == (2, b.ts("2023-01-02T12:00:00"))
    assert rows["u3", "gone"].product_name is None


def test_similar_buyers_lead_to_the_other_product(spark):
    catalog = b.products(spark, [b.product("P"), b.product("Q", category=None)])
    bought = spark.createDataFrame([("A", "P"), ("A", "Q"), ("B", "P")], "user_id string, product_id string")
    rows = [tuple(r) for r in collaborative_recommendations(bought, catalog).collect()]
    assert rows == [("B", 1, "Q", "Product Q", None, 0.707106781)]


def test_neighbours_are_spread_over_rows_only_with_their_buyer(spark, capsys):
    catalog = b.products(spark, [b.product("P"), b.product("Q")])
    bought = spark.createDataFrame([("A", "P"), ("A", "Q"), ("B", "P")], "user_id string, product_id string")
    collaborative_recommendations(bought, catalog).explain()
    moved = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert moved and not [keys for keys in moved if "user_id" in keys and "product" in keys]


def test_complaints_share_and_top_product(spark):
    def review(rid, product, text):
        return {"review_id": rid, "user_id": "u", "product_id": product, "rating": 1, "review_text": text,
                "review_date": b.ts("2023-01-01T00:00:00")}

    catalog = b.products(spark, [b.product("p1"), b.product("p2"), b.product("p3", category=None)])
    plain = complaint_report(b.reviews(spark, [review("1", "p1", "fine"), review("2", "p1", None)]), catalog)
    assert plain.collect() == []
    label, phrases = COMPLAINT_PHRASES[0]
    bad = phrases[0].upper()
    reviews = [review("1", "p2", bad), review("1", "p2", bad), review("2", "p1", bad), review("3", "p1", "fine"),
               review("4", "p3", bad), review("5", "gone", bad)]
    rows = {(r.category, r.complaint): tuple(r)[2:] for r in complaint_report(b.reviews(spark, reviews), catalog).collect()}
    assert rows["Toys", label] == (2, 66.7, "p1", 1)
    assert rows[None, label] == (1, 100.0, "p3", 1)


def test_live_funnel_counts_late_and_repeated_events_once_across_restarts(spark, tmp_path):
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    first = [event("1", "view", "2023-01-01T10:59:00"), event("1", "view", "2023-01-01T10:59:00"), event("2", "View", "2023-01-01T10:00:00")]
    late = [event("1", "view", "2023-01-01T10:59:00"), event("3", "cart", "2022-06-01T00:00:00", None, None),
            event("4", "purchase", "2023-01-01T10:00:00")]
    b.events(spark, first).coalesce(1).write.parquet(source)
    assert [tuple(r) for r in run_event_funnel(spark, source, out, state).collect()] == [(b.ts("2023-01-01T10:00:00"), 1, 0, 0, 0)]
    b.events(spark, late).coalesce(1).write.mode("append").parquet(source)
    rows = sorted(tuple(r) for r in run_event_funnel(spark, source, out, state, max_files_per_trigger=1).collect())
    assert rows == [(b.ts("2022-06-01T00:00:00"), 0, 1, 0, 0), (b.ts("2023-01-01T10:00:00"), 1, 0, 0, 1)]


@pytest.fixture(scope="module")
def profiles(spark, sf_small):
    return jobs.customer_profiles(spark, sf_small).cache()


def test_profiles_agree_with_the_stored_tables(spark, sf_small, profiles):
    assert profiles.count() == profiles.select("user_id").distinct().count()
    counts = {r[0]: r[1] for r in profiles.where("segment is not null").groupBy("segment").count().collect()}
    assert counts == {r.segment: r.customers for r in jobs.warehouse_sql_report(
        spark, sf_small, "select segment, count(*) as customers from rfm_segments group by segment", {}).collect()}
    users = jobs.warehouse_sql_report(spark, sf_small, "select count(distinct user_id) from shop_users", {}).first()[0]
    assert profiles.where("signup_date is not null").count() == users
