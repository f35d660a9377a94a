"""Findings and recommended actions on small tables with hand-worked answers."""

from __future__ import annotations

from basketlens.operators import insights, review_rules, rfm
from tests import builders


def _negative_category(spark, scored):
    products = spark.createDataFrame(
        [("P1", "Audio"), ("P2", "Audio"), ("P3", "Garden"), ("P4", None)], "product_id string, category string")
    return insights.most_negative_category(
        spark.createDataFrame(scored, "product_id string, predicted_sentiment int"), products)


def _feed(spark, churn, category, negative, events, critical, segment, cancelled):
    return [tuple(r) for r in insights.insight_feed(
        spark.createDataFrame([(churn,)], "alert_users long"),
        spark.createDataFrame(category, "category string, revenue double"), negative,
        insights.cart_abandonment(spark.createDataFrame(events, "event_type string")),
        spark.createDataFrame([(critical,)], "critical_products long"),
        spark.createDataFrame(segment, "segment string, revenue double"),
        spark.createDataFrame([(cancelled,)], "cancellation_rate_pct double")).orderBy("position").collect()]


def test_feed_names_each_finding(spark):
    scored = [("P1", 0), ("P1", 0), ("P2", 1), ("P3", 0), ("P3", 1), ("P9", 0)]
    events = [("cart",)] * 4 + [("purchase",), ("view",), (None,)]
    assert _feed(spark, 12, [("Garden", 250.5)], _negative_category(spark, scored), events, 3, [("VIP", 900.0)], 7.5) == [
        (1, "High Churn Alert", "critical", None, 12.0),
        (2, "Top Revenue Category", "positive", "Garden", 250.5),
        (3, "Highest Complaint Category", "warning", "Audio", 66.7),
        (4, "Cart Abandonment", "warning", None, 75.0),
        (5, "Critical Products", "critical", None, 3.0),
        (6, "Top Revenue Segment", "positive", "VIP", 900.0),
        (7, "Cancellation Rate", "warning", None, 7.5)]


def test_feed_without_data_still_lists_all_findings(spark):
    rows = _feed(spark, 0, [(None, 10.0)], _negative_category(spark, []), [("view",)], 0, [], None)
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [r[3:] for r in rows] == [
        (None, 0.0), (None, 10.0), (None, None), (None, None), (None, 0.0), (None, None), (None, None)]


def test_actions_name_the_worst_category_and_the_critical_count(spark):
    critical = spark.createDataFrame([(4,)], "critical_products long")
    found = {r.position: r for r in insights.recommended_actions(_negative_category(spark, [("P3", 0)]), critical).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert found[2].subject == "Garden" and "Garden category" in found[2].description
    assert found[5].subject == "4" and "the 4 products" in found[5].description
    assert all(found[i].subject is None for i in (1, 3, 4, 6))
    unknown = {r.position: r for r in insights.recommended_actions(_negative_category(spark, []), critical).collect()}
    assert unknown[2].subject is None and "unknown category" in unknown[2].description


def test_review_tags_shuffle_no_text(spark):
    rows = builders.reviews(spark, [{"review_id": "R1", "review_text": "bad quality, late delivery"}] * 2)
    for report in (review_rules.aspect_sentiment, review_rules.complaint_detection):
        found = report(rows)
        assert found.count() == found.distinct().count() > 0
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("Aggregate")]
        assert "review_text" not in above


def test_scores_leave_the_callers_cache(spark):
    metrics = spark.createDataFrame([(f"U{i}", i, i, float(i)) for i in range(9)],
                                    "user_id string, recency long, frequency long, monetary double").cache()
    rfm.rfm_scores(metrics)
    assert metrics.storageLevel.useMemory
    metrics.unpersist()
