"""Hand-worked cases for the rules that are easy to get wrong.

Every table here is invented for the test and built in memory.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.functions.text import aspect_map, clean_text, complaint_labels
from basketlens.operators import (
    behavior, churn, clv, health, recommend, rfm, sales, sentiment, text_features,
)
from tests import builders as B


def test_repeat_rate_and_legacy_figure(spark):
    rows = [B.order("o1", "u1", "2024-01-01T00:00:00"),
            B.order("o2", "u2", "2024-01-01T00:00:00"), B.order("o3", "u2", "2024-01-02T00:00:00"),
            B.order("o4", "u3", "2024-01-01T00:00:00"), B.order("o5", "u3", "2024-01-02T00:00:00"),
            B.order("o6", "u3", "2024-01-03T00:00:00")]
    r = sales.repeat_purchase_rate(B.orders(spark, rows)).first()
    assert (r.buyers, r.repeat_customers, r.repeat_pct, r.legacy_repeat_pct) == (3, 2, 66.7, 100.0)


def test_repeat_rate_without_buyers_is_null(spark):
    r = sales.repeat_purchase_rate(B.orders(spark, [])).first()
    assert (r.buyers, r.repeat_customers, r.repeat_pct, r.legacy_repeat_pct) == (0, 0, None, None)


def test_executive_kpis_on_empty_table(spark):
    r = sales.executive_kpis(B.orders(spark, [])).first()
    assert r.completed_orders == 0 and r.total_customers == 0 and r.buyers == 0
    assert r.total_revenue is None and r.avg_order_value is None and r.cancellation_rate_pct is None


def test_recency_counts_elapsed_days(spark):
    rows = [B.order("o1", "u1", "2024-01-01T23:00:00"), B.order("o2", "u2", "2024-01-02T01:00:00")]
    got = {r.user_id: r.recency for r in rfm.rfm_metrics(B.orders(spark, rows)).collect()}
    assert got == {"u1": 0, "u2": 0}


def test_status_must_match_exactly(spark):
    rows = [B.order("o1", "u1", "2024-01-01T00:00:00", "completed", 10.0),
            B.order("o2", "u1", "2024-01-01T00:00:00", "Completed", 20.0),
            B.order("o3", "u1", "2024-01-01T00:00:00", "completed ", 30.0),
            B.order("o4", "u1", "2024-01-01T00:00:00", None, 40.0)]
    df = B.orders(spark, rows)
    assert sales.total_revenue(df).first().total_revenue == 10.0
    assert sales.completed_order_count(df).first().completed_orders == 1


def _metrics(spark, values):
    return spark.createDataFrame(
        [(f"u{i:02d}", 5, 1, float(v)) for i, v in enumerate(values)],
        "user_id string, recency bigint, frequency bigint, monetary double")


def test_quintile_scores_on_values_one_to_ten(spark):
    df = spark.createDataFrame([(f"u{v:02d}", v, v, float(v)) for v in range(1, 11)],
                               "user_id string, recency bigint, frequency bigint, monetary double")
    got = {r.user_id: r for r in rfm.rfm_scores(df).collect()}
    expected = [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    for v, score in zip(range(1, 11), expected):
        row = got[f"u{v:02d}"]
        assert row.frequency_score == score and row.monetary_score == score
        assert row.recency_score == 6 - score
        assert row.rfm_score == 6 - score + 2 * score


def test_coinciding_edges_score_three(spark):
    df = _metrics(spark, [1, 1, 1, 1, 1, 1, 2, 2, 3, 5])
    assert {r.monetary_score for r in rfm.rfm_scores(df).collect()} == {3}


def test_segment_rules(spark):
    df = spark.createDataFrame([(4, 4, 4), (4, 4, 3), (3, 2, 5), (2, 3, 1), (2, 2, 5)],
                               "recency_score int, frequency_score int, monetary_score int")
    got = [r.segment for r in df.select(rfm.segment_of().alias("segment")).collect()]
    assert got == ["VIP", "Loyal", "Regular", "At Risk", "Lost"]


def test_segment_counts_list_all_five(spark):
    df = spark.createDataFrame([("u1", "VIP"), ("u2", "VIP"), ("u3", "Lost")],
                               "user_id string, segment string")
    got = {r.segment: r.customers for r in rfm.segment_counts(df).collect()}
    assert got == {"VIP": 2, "Loyal": 0, "Regular": 0, "At Risk": 0, "Lost": 1}


def test_clv_single_order(spark):
    r = clv.customer_clv(B.orders(spark, [B.order("o1", "u1", "2024-01-01T00:00:00",
                                                  amount=100.0)])).first()
    assert r.days_active == 1
    assert r.clv_12m == pytest.approx(1161.290323, abs=1e-6)


def test_clv_two_orders_sixty_days_apart(spark):
    rows = [B.order("o1", "u1", "2024-01-01T00:00:00", amount=100.0),
            B.order("o2", "u1", "2024-03-01T00:00:00", amount=200.0)]
    assert clv.customer_clv(B.orders(spark, rows)).first().clv_12m == pytest.approx(1200.0)


def test_clv_cap_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    got = [r.c for r in df.select(clv.capped_at_quantile(df, "v").alias("c")).collect()]
    assert got[:3] == [1.0, 2.0, 4.0] and got[3] == pytest.approx(9.82) and got[4] is None


def test_churn_label_edge(spark):
    rows = [B.order("o1", "u1", "2024-01-01T00:00:00"), B.order("o2", "u2", "2023-12-31T00:00:00"),
            B.order("o3", "u3", "2024-03-31T00:00:00", "cancelled")]
    got = {r.user_id: (r.days_since, r.churned)
           for r in churn.churn_labels(B.orders(spark, rows)).collect()}
    assert got["u1"] == (90, 0) and got["u2"] == (91, 1) and got["u3"] == (0, 0)


def test_churn_features_fill_gaps(spark):
    orders = B.orders(spark, [B.order("o1", "u1", "2024-01-01T00:00:00", amount=None)])
    scored = spark.createDataFrame([], "user_id string, rating int, predicted_sentiment int")
    events = B.events(spark, [])
    r = churn.churn_features(orders, scored, events).first()
    for name in ("avg_rating", "review_count", "neg_review_count", "total_events", "cart_events",
                 "view_events", "purchase_events", "avg_order_value", "total_spent"):
        assert r[name] == 0, name


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.0,), (0.33,), (0.34,), (0.66,), (0.67,), (1.0,)],
                               "churn_probability double")
    got = [r.b for r in df.select(churn.risk_band().alias("b")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", "High"]


def test_clean_text_example(spark):
    # Invented review text with punctuation, digits and an apostrophe.
    df = spark.createDataFrame([("I don't like it, NOT well-made!! 10/10",), (None,),
                                ("  Tabs\tand nbsp  ",)], "t string")
    got = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
    assert got == ["dont like wellmade", "", "tabs nbsp"]


def test_clean_text_laws(spark):
    df = spark.createDataFrame([("The BEST, the best!",), ("ÉCOLE café x",)], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]
    assert [r.c for r in once.collect()] == ["best best", "cole caf x"]


def test_tfidf_weights_stay_within_the_review(spark):
    reviews = B.reviews(spark, [{"review_id": f"R{i % 3}", "rating": 5, "review_text": "good good sound"} for i in range(6)])
    weights = text_features.tfidf_weights(reviews, text_features.tfidf_vocabulary(reviews))
    # Terms of many reviews are never sorted or grouped together.
    assert "Window" not in weights._jdf.queryExecution().toString()
    assert weights.count() == 3 * 4
    unrated = reviews.withColumn("rating", F.lit(3))
    assert text_features.tfidf_weights(reviews, text_features.tfidf_vocabulary(unrated)).count() == 0


def test_tfidf_weights_two_documents(spark):
    rows = [{"review_id": "r1", "product_id": "p", "rating": 5, "review_text": "red box",
             "review_date": B.ts("2024-01-01T00:00:00")},
            {"review_id": "r2", "product_id": "p", "rating": 1, "review_text": "red",
             "review_date": B.ts("2024-01-01T00:00:00")}]
    reviews = B.reviews(spark, rows)
    vocab = text_features.tfidf_vocabulary(reviews)
    got = {r.term: r.weight for r in text_features.tfidf_weights(reviews, vocab)
           .filter(F.col("review_id") == "r1").collect()}
    assert got == pytest.approx({"red": 0.449436, "box": 0.631667, "red box": 0.631667}, abs=1e-6)


def test_vocabulary_drops_one_letter_words_before_bigrams(spark):
    rows = [{"review_id": "r1", "product_id": "p", "rating": 5, "review_text": "great x value",
             "review_date": B.ts("2024-01-01T00:00:00")}]
    terms = {r.term for r in text_features.tfidf_vocabulary(B.reviews(spark, rows)).collect()}
    assert terms == {"great", "value", "great value"}


def test_attribution_value(spark):
    weights = spark.createDataFrame([("r1", "good", 0.5)], "review_id string, term string, weight double")
    table = spark.createDataFrame([("good", 1.0, 2.0, 0.1)], sentiment.TERM_TABLE_SCHEMA)
    assert sentiment.term_attributions(weights, table).first().value == pytest.approx(0.8)


def test_aspects_match_substrings(spark):
    df = spark.createDataFrame([("Great chocolate",), ("good price but slow",)], "t string")
    got = [r.m for r in df.select(aspect_map("t").alias("m")).collect()]
    assert got[0] == {"Delivery": "Positive"}
    assert got[1] == {"Price/Value": "Positive", "Performance": "Positive"}


def test_complaints_match_exact_phrases(spark):
    df = spark.createDataFrame([("wrong item sent",), ("It doesn’t work",),
                                ("It doesn't work",), ("fine",)], "t string")
    got = [r.c for r in df.select(complaint_labels("t").alias("c")).collect()]
    assert got == [["Delivery Issue"], [], ["Performance"], []]


def _health_inputs(spark):
    products = B.products(spark, [B.product("p1"), B.product("p2"), B.product("p3")])
    orders = B.orders(spark, [B.order("o1", "u1", "2024-01-01T00:00:00")])
    items = B.items(spark, [{"order_id": "o1", "product_id": "p2", "user_id": "u1",
                             "quantity": 1, "item_total": 50.0},
                            {"order_id": "o1", "product_id": "p1", "user_id": "u1",
                             "quantity": 1, "item_total": 0.0}])
    scored = spark.createDataFrame(
        [("p2", 5, 1), ("p2", 5, 1), ("p3", 1, 0)],
        "product_id string, rating int, predicted_sentiment int")
    return products, items, orders, scored


def test_health_score_cases(spark):
    got = {r.product_id: r.health_score
           for r in health.product_health(*_health_inputs(spark)).collect()}
    assert got == {"p1": 12.5, "p2": 85.0, "p3": 0.0}


def test_copurchase_counts_line_pairs(spark):
    lines = []
    for o in ("o1", "o2", "o3"):
        lines += [{"order_id": o, "product_id": "A", "user_id": "u", "quantity": 1,
                   "item_total": 1.0}] * 2
        lines.append({"order_id": o, "product_id": "B", "user_id": "u", "quantity": 1,
                      "item_total": 1.0})
    got = [tuple(r) for r in recommend.copurchase_pairs(B.items(spark, lines)).collect()]
    assert got == [(1, "A", "B", 6)]


def test_no_recommendation_when_category_is_exhausted(spark):
    purchases = spark.createDataFrame([("u1", "p1", "Toys"), ("u1", "p2", "Toys")],
                                      "user_id string, product_id string, category string")
    products = B.products(spark, [B.product("p1"), B.product("p2"), B.product("p3", "Books")])
    assert recommend.category_recommendations(purchases, products).count() == 0


def test_recommendations_skip_bought_and_order_by_rating(spark):
    catalog = [B.product(f"p{i}", "Toys", rating=float(i % 5)) for i in range(20)]
    catalog.append(B.product("px", "Toys", rating=None))
    products = B.products(spark, catalog)
    purchases = spark.createDataFrame([("u1", "p4", "Toys"), ("u1", "p9", "Toys")],
                                      "user_id string, product_id string, category string")
    got = [r.product_id for r in recommend.category_recommendations(purchases, products, 4)
           .orderBy("rank").collect()]
    assert got == ["p14", "p19", "p13", "p18"]


def test_abandonment_without_carts_and_with_more_purchases(spark):
    def ev(i, kind):
        return {"event_id": i, "user_id": "u", "product_id": "p", "event_type": kind,
                "event_timestamp": B.ts("2024-01-31T10:00:00")}
    none = behavior.conversion_rates(B.events(spark, [ev(1, "view")])).first()
    assert none.abandonment_pct == 100.0
    more = behavior.conversion_rates(B.events(spark, [ev(1, "cart"), ev(2, "cart"),
                                                      ev(3, "purchase"), ev(4, "purchase"),
                                                      ev(5, "purchase")])).first()
    assert more.abandonment_pct == pytest.approx(-50.0)


def test_monthly_trend_splits_months(spark):
    rows = [{"event_id": 1, "event_type": "view", "event_timestamp": B.ts("2024-01-31T23:59:00")},
            {"event_id": 2, "event_type": "view", "event_timestamp": B.ts("2024-02-01T00:01:00")}]
    got = [(r.month, r.events) for r in behavior.monthly_event_trend(B.events(spark, rows)).collect()]
    assert got == [("2024-01", 1), ("2024-02", 1)]


def test_equal_width_histogram_edges(spark):
    from basketlens.functions.stats import equal_width_histogram
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = {r.bin: r.n for r in equal_width_histogram(df, "x", 4, "n").collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1}
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = {r.bin: r.n for r in equal_width_histogram(const, "x", 3, "n").collect()}
    assert got == {1: 2, 2: 0, 3: 0}
    empty = spark.createDataFrame([], "x double")
    assert equal_width_histogram(empty, "x", 3, "n").count() == 0


def test_holdout_flag_matches_md5(spark):
    import hashlib
    from basketlens.functions.columns import holdout_flag
    ids = [f"R{i:011d}" for i in range(200)] + ["", "ü-id"]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    got = {r.k: r.t for r in df.select("k", holdout_flag("k").alias("t")).collect()}
    for k in ids:
        expected = hashlib.md5(f"42:{k}".encode("utf-8")).hexdigest()[:8] < "33333333"
        assert got[k] == expected, k
    share = sum(got.values()) / len(got)
    assert 0.1 < share < 0.3


def test_holdout_accuracy(spark):
    from basketlens.functions.stats import holdout_accuracy
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)],
                               "label double, prediction double")
    r = holdout_accuracy(df).first()
    assert (r.test_rows, r.accuracy, r.majority_share) == (4, 0.5, 0.75)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from basketlens.functions.stats import exact_quantiles
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 700), rng.normal(100, 30, 300).round(2),
                             np.full(500, 7.0)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 0.99, 1.0]
    got = exact_quantiles(df.repartition(5), "v", probs)
    assert got == pytest.approx(list(np.quantile(values, probs)), abs=1e-9)
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5]) == [None]
    one = spark.createDataFrame([(4.0,)], "v double")
    assert exact_quantiles(one, "v", [0.0, 0.5, 1.0]) == [4.0, 4.0, 4.0]


def test_number_rows_is_a_distributed_row_number(spark):
    from pyspark.sql import Window
    from basketlens.functions.stats import number_rows
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                     (F.col("id") % 13).alias("g")).repartition(7)
    order = [F.col("g").desc(), F.col("k").asc()]
    fast = {(r.k, r.rank) for r in number_rows(df, order).collect()}
    slow = {(r.k, r.rank) for r in df.withColumn("rank", F.row_number().over(
        Window.orderBy(*order))).collect()}
    assert fast == slow


def test_clean_text_laws_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcXYZ éÉ'-!?.,09\t\n  ") + ["the", "not", "dont"])

    @settings(max_examples=1, deadline=None)
    @given(st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=20, max_size=20))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        once = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
        upper = [r.c for r in spark.createDataFrame([(t.upper(),) for t in texts], "t string")
                 .select(clean_text("t").alias("c")).collect()]
        again = [r.c for r in spark.createDataFrame([(c,) for c in once], "t string")
                 .select(clean_text("t").alias("c")).collect()]
        for c in once:
            assert c == c.strip() and "  " not in c
            assert set(c) <= set("abcdefghijklmnopqrstuvwxyz ")
        assert again == once
        assert upper == once

    check()
