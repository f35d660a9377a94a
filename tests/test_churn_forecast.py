"""The forecast sees only the past and copes with customers who all act alike."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.operators import churn, churn_forecast, rfm
from tests import builders
from tests.builders import ts


def shop(spark, rows):
    scored = builders.reviews(spark, []).withColumn("predicted_sentiment", F.lit(1))
    return builders.orders(spark, rows), scored, builders.events(spark, [])


def test_later_orders_change_no_earlier_features(spark):
    rows = [builders.order("O1", "A", "2024-01-01T00:00:00"), builders.order("O2", "B", "2024-01-20T00:00:00")]
    as_of = ts("2024-02-01T00:00:00")
    later = [builders.order("O3", "A", "2024-03-01T00:00:00", amount=99.0), builders.order("O4", "C", "2024-12-01T00:00:00")]
    before = churn_forecast.features_as_of(*shop(spark, rows), as_of).select("user_id", *churn.FEATURES).collect()
    known = churn_forecast.features_as_of(*shop(spark, rows + later), as_of)
    assert sorted(known.select("user_id", *churn.FEATURES).collect()) == sorted(before)
    assert {(r.user_id, r.days_since, r.churned) for r in known.collect()} == {("A", 31, 0), ("B", 12, 1)}


def test_customers_who_all_leave_or_none_at_all(spark):
    rows = [builders.order(f"O{i}", f"U{i}", "2023-06-20T00:00:00") for i in range(20)]
    tables = shop(spark, rows + [builders.order("O99", "X", "2023-12-20T00:00:00")])
    model = churn_forecast.train_forecast(*tables)
    found = churn_forecast.churn_forecast(model, *tables).collect()
    assert [(r.user_id, r.churned_next) for r in found] == [("X", None)] and 0 <= found[0].churn_probability <= 1
    empty = shop(spark, [])
    assert churn_forecast.train_forecast(*empty) is None and churn_forecast.churn_forecast(None, *empty).count() == 0


def test_options_for_ties_and_zero(spark):
    metrics = spark.createDataFrame([(f"U{i}", i, 1 + (i > 7), float(i)) for i in range(10)],
                                    "user_id string, recency long, frequency long, monetary double")
    assert {r.frequency_score for r in rfm.rfm_scores(metrics).collect()} == {3}
    assert {(r.frequency, r.frequency_score) for r in rfm.rfm_scores(metrics, on_ties="keep").collect()} == {(1, 1), (2, 5)}
    zero = spark.createDataFrame([(0.0,), (0.5,)], "churn_probability double")
    assert [r[0] for r in zero.select(churn.risk_band()).collect()] == [None, "Medium"]
    assert [r[0] for r in zero.select(churn.risk_band(include_zero=True)).collect()] == ["Low", "Medium"]
