"""Visits, journeys, touchpoints, cart alerts and active customers: cases at the
edges of their time limits, and streams that go on."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest

from basketlens.operators import active_customers, journeys, touchpoints
from basketlens.plans import jobs
from basketlens.session import stream_dir
from basketlens.sources.warehouse import register_warehouse
from basketlens.streaming import cart_alerts, event_funnel
from tests import builders
from tests.conftest import assert_same_rows, duck_rows
from tests.builders import ts


def events(spark, *rows):
    """rows: (event_id, user_id, product_id, event_type, time)."""
    names = ("event_id", "user_id", "product_id", "event_type")
    return builders.events(spark, [dict(zip(names, row), event_timestamp=ts(row[4])) for row in rows])


def test_visits_end_after_exactly_the_gap(spark):
    found = journeys.customer_visits(events(
        spark, (1, "A", "P", "view", "2024-01-01T23:40:00"), (2, "A", "Q", "cart", "2024-01-02T00:09:59"),
        (2, "A", "Q", "cart", "2024-01-02T00:09:59"), (3, "A", "P", "purchase", "2024-01-02T00:30:00"),
        (4, "A", None, "view", "2024-01-02T01:00:00"), (5, None, "P", "view", "2024-01-02T01:00:00"))).collect()
    assert {tuple(r)[2:] for r in found} == {(ts("2024-01-02T00:30:00"), 3, 2, 1, 1), (ts("2024-01-02T01:00:00"), 1, 0, 0, 0)}


def test_journeys_keep_order_and_limit(spark):
    rows = [  # product, kind, time; each product is one journey of one user.
        ("late_cart", "view", "2024-01-01T00:00:00"), ("late_cart", "cart", "2024-01-31T00:00:00.000001"),
        ("edge", "view", "2024-01-01T00:00:00"), ("edge", "cart", "2024-01-30T00:00:00"), ("edge", "purchase", "2024-01-31T00:00:00"),
        ("same", "view", "2024-01-01T00:00:00"), ("same", "cart", "2024-01-01T00:00:00"),
        ("second_view", "view", "2023-01-01T00:00:00"), ("second_view", "view", "2024-01-01T00:00:00"),
        ("second_view", "cart", "2024-01-02T00:00:00"), ("second_view", "purchase", "2024-01-02T00:00:00")]
    found = journeys.purchase_journeys(events(spark, *[(i, "A", p, kind, at) for i, (p, kind, at) in enumerate(rows)]),
                                       builders.products(spark, [builders.product(p) for p in {r[0] for r in rows}])).first()
    assert tuple(found) == ("Toys", 4, 2, 1, 50.0, 25.0)


def test_touchpoints_take_the_last_event_up_to_the_order(spark):
    orders = builders.orders(spark, [builders.order("O1", "A", "2024-01-05T10:00:00"), builders.order("O1", "A", "2024-01-05T10:00:00"),
                                     builders.order("O2", "A", "2024-03-01T00:00:00"), builders.order("O3", None, "2024-03-01T00:00:00"),
                                     builders.order("O4", "A", "2023-12-31T00:00:00")])
    seen = events(spark, (1, "A", "P", "view", "2024-01-01T00:00:00"), (2, "A", None, "view", "2024-01-05T10:00:00"),
                  (3, "A", "Q", "view", "2024-01-05T10:00:00"), (4, "A", None, "cart", "2024-01-05T10:00:01"))
    found = {r.order_id: (r.event_id, r.product_id) for r in touchpoints.order_touchpoints(orders, seen).collect()}
    assert found == {"O1": (3, "Q"), "O2": (4, None), "O3": (None, None), "O4": (None, None)}


def test_long_journeys_take_running_totals_only(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    steps = [(rng.choice("ABC"), rng.choice("PQRS"), rng.choice(["view", "cart", "purchase"]), rng.randrange(90)) for _ in range(70)]
    found = journeys.purchase_journeys(
        events(spark, *[(i, user, item, kind, (start + dt.timedelta(days=day)).isoformat()) for i, (user, item, kind, day) in enumerate(steps)]),
        builders.products(spark, [builders.product(item, item) for item in "PQRS"]))
    # A frame that reaches to the end of a journey is read again for each of its rows.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    expected = {}
    for user, item in {step[:2] for step in steps if step[2] == "view"}:
        days = {kind: [d for u, p, k, d in steps if (u, p, k) == (user, item, kind)] for kind in ("view", "cart", "purchase")}
        carted = [(v, c) for v in days["view"] for c in days["cart"] if v < c <= v + 30]
        bought = any(c < b <= v + 30 for v, c in carted for b in days["purchase"])
        expected[item] = tuple(map(sum, zip(expected.get(item, (0, 0, 0)), (1, bool(carted), bought))))
    assert {r.category: (r.viewed, r.carted, r.bought) for r in found.collect()} == expected


@pytest.mark.parametrize("report, sql", [
    (jobs.customer_visits, journeys.CUSTOMER_VISITS_SQL), (jobs.purchase_journeys, journeys.PURCHASE_JOURNEYS_SQL),
    (jobs.order_touchpoints, touchpoints.ORDER_TOUCHPOINTS_SQL), (jobs.unbought_cart_alerts, cart_alerts.UNBOUGHT_CARTS_SQL)])
def test_reports_equal_their_sql(spark, sf_small, report, sql):
    assert_same_rows([tuple(r) for r in report(spark, sf_small).collect()], duck_rows(sf_small, sql))


def test_active_customers_stay_close_to_exact_counts(spark, sf_mid, tmp_path):
    found = jobs.active_customers(spark, sf_mid).collect()
    exact = {r[0]: r[1:] for r in duck_rows(sf_mid, active_customers.EXACT_ACTIVE_CUSTOMERS_SQL)}
    assert len(found) == len(exact)
    assert all(abs(a - b) <= max(1, 0.05 * b) for r in found for a, b in zip(tuple(r)[1:], exact[r.day]))
    rows = events(spark, *[(i, f"U{i % 3}", "P", "view", f"2024-01-0{1 + i % 5}T00:00:00") for i in range(9)])
    days = active_customers.daily_summaries(rows)
    assert active_customers.users_between(days, dt.date(2024, 1, 1), dt.date(2024, 1, 5)).first().users == 3
    assert active_customers.users_between(days, dt.date(2025, 1, 1), dt.date(2025, 1, 5)).first().users == 0


def test_late_events_change_alerts(spark, tmp_path):
    def arrive(name, *rows):
        events(spark, *rows).coalesce(1).write.parquet(str(tmp_path / "in" / name))
        found = cart_alerts.run_cart_alerts(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), str(tmp_path / "state"))
        return {r.event_id for r in found.collect()}

    assert arrive("1", (1, "A", "P", "cart", "2024-01-01T12:00:00"), (2, "A", "Q", "cart", "2024-01-01T12:00:00")) == set()
    assert arrive("2", (3, "B", "P", "view", "2024-01-02T12:00:00")) == {1, 2}
    # Exactly a day later still counts as bought, a moment more doesn't.
    assert arrive("3", (4, "A", "P", "purchase", "2024-01-02T12:00:00"), (5, "A", "Q", "purchase", "2024-01-02T12:00:01"),
                  (2, "A", "Q", "cart", "2024-01-01T12:00:00"), (6, "C", "P", "cart", "2023-06-01T00:00:00")) == {2, 6}


def test_a_new_file_continues_the_stream(spark, sf_small, tmp_path):
    shutil.copyfile(f"{sf_small}/shop_events.parquet", tmp_path / "shop_events.parquet")
    count = lambda: sum(r.views for r in jobs.live_event_funnel(spark, str(tmp_path)).collect())
    before = count()
    events(spark, (-1, "A", "P", "view", "2024-01-01T12:00:00")).toPandas().to_parquet(
        tmp_path / "shop_events.parquet-2", coerce_timestamps="us")
    assert count() == before + 1
    output = Path(stream_dir(spark, "event-funnel", str(tmp_path)).removeprefix("file:")) / "output"
    assert {folder.name for folder in output.glob("batch_id=*")} == {"batch_id=0", "batch_id=1"}


def test_hours_don_t_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = event_funnel.hourly_funnel(events(spark, (1, "A", "P", "view", "2024-03-10T02:30:00"))).selectExpr("cast(hour as string) h").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.h == "2024-03-10 02:00:00"


def test_unfinished_tables_are_not_registered(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rfm_segments"))
    (tmp_path / "customer_clv" / "_temporary").mkdir(parents=True)
    assert register_warehouse(spark, str(tmp_path)) == ["rfm_segments"]
