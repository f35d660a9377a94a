"""Stored tables and models: what is saved is what later reports use."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from basketlens.__main__ import report_names
from basketlens.functions.stats import VECTORS_PER_FIT_PARTITION, fit_partitions
from basketlens.operators import churn, sentiment
from basketlens.plans import jobs
from basketlens.plans.build import build_warehouse
from tests import builders


def test_forest_does_not_depend_on_the_layout(spark, sf_small):
    features = jobs._churn_features(spark, sf_small).cache()
    runs = []
    for frame in (features, features.repartition(5, "n_orders" if "n_orders" in features.columns else features.columns[1])):
        model = churn.train_churn_model(frame, num_trees=10)
        runs.append({r.user_id: r.churn_probability for r in churn.churn_predictions(model, features).collect()})
    assert runs[0] == runs[1]


def test_reloaded_models_score_alike(spark, sf_small):
    found = jobs.model_store_reload(spark, sf_small).groupBy("model").agg(F.count_if(~F.col("matches_fitted")).alias("bad"))
    assert {(r.model, r.bad) for r in found.collect()} == {("sentiment", 0), ("churn", 0)}


def test_sql_report_reads_the_stored_warehouse(spark, sf_small):
    sql = "SELECT count(*) n, (SELECT count(predicted_sentiment) FROM shop_reviews) r FROM rfm_segments WHERE segment = :s"
    row = jobs.warehouse_sql_report(spark, sf_small, sql, {"s": "VIP"}).first()
    assert row.n == jobs.rfm_segments(spark, sf_small).where("segment = 'VIP'").count() and row.r > 0


def test_equal_texts_get_equal_analyses_without_a_shuffle(spark, sf_small):
    text = "The quality is bad and delivery was late, but the price is good. Great sound, terrible battery."
    rows = builders.reviews(spark, [{"review_id": f"R{i}", "review_text": text} for i in range(200)]).repartition(7)
    found = sentiment.analyze_reviews(jobs.sentiment_model(spark, sf_small), rows)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange RoundRobin")[0]
    assert len({str(r[1:]) for r in map(tuple, found.collect())}) == 1


def test_changed_files_get_a_new_fit(spark, sf_small, tmp_path):
    for name in ("shop_orders", "shop_reviews"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    from basketlens.session import scoped_dir
    before = scoped_dir(spark, "models", str(tmp_path))
    assert before == scoped_dir(spark, "models", str(tmp_path))
    shutil.copyfile(f"{sf_small}/shop_orders.parquet", tmp_path / "shop_reviews.parquet")
    assert before != scoped_dir(spark, "models", str(tmp_path))


def test_mean_order_value_is_the_same_in_both_reports(spark):
    rows = [builders.order(f"O{i}", f"U{i % 3}", f"{dt.date(2024, 1, 1 + i)}T10:00:00", amount=10.0 / (i + 1)) for i in range(7)]
    from basketlens.operators import sales
    orders = builders.orders(spark, rows)
    assert sales.executive_kpis(orders).first().avg_order_value == sales.average_order_value(orders).first().avg_order_value


def test_report_names_are_reports():
    assert not {"churn_model", "sentiment_model"} & set(report_names()) and "rfm_segments" in report_names()


def test_training_reviews_are_dealt_evenly(spark):
    rows = builders.reviews(spark, [{"review_id": f"R{i}", "rating": 1 + i % 5, "review_text": "good"} for i in range(100)])
    labelled = sentiment._labelled(rows.coalesce(1), 42)
    assert labelled.rdd.getNumPartitions() == fit_partitions(80) and labelled.count() == 80
    assert "review_text" not in labelled.columns and "clean_text" not in labelled.columns


def test_terms_are_let_go_before_the_classifier_is_fitted(spark, monkeypatch):
    rows = builders.reviews(spark, [{"review_id": f"R{i}", "rating": 1 + i % 5, "review_text": "good"} for i in range(100)])
    labelled = sentiment._labelled(rows, 42)
    kept = []

    def fit(self, train):
        kept.append(labelled.storageLevel.useMemory)
        raise InterruptedError

    monkeypatch.setattr(sentiment, "_labelled", lambda reviews, seed: labelled)
    monkeypatch.setattr(sentiment.LogisticRegression, "fit", fit)
    with pytest.raises(InterruptedError):
        sentiment.train_sentiment_model(rows)
    assert kept == [False]


def test_fits_on_vectors_pass_over_few_partitions():
    assert fit_partitions(10_000_000, most_rows=VECTORS_PER_FIT_PARTITION) == 40


def test_scores_and_features_are_computed_once(spark, sf_small):
    spark.catalog.clearCache()  # A cached table names no files.
    for table in (jobs._scored, jobs._churn_features):
        files = set(table(spark, sf_small).inputFiles())
        assert files == set(table(spark, sf_small).inputFiles())
        assert files and not any(sf_small in file for file in files)


def test_the_build_keeps_its_churn_features_for_the_predictions(spark, sf_small, tmp_path, monkeypatch):
    kept = []

    def fit(features):
        kept.append(features.storageLevel.useMemory)
        raise InterruptedError

    monkeypatch.setattr(churn, "train_churn_model", fit)
    with pytest.raises(InterruptedError):
        build_warehouse(spark, sf_small, str(tmp_path / "warehouse"), str(tmp_path / "models"))
    assert kept == [True]
