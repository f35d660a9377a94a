"""Properties of the fitted models, the model store and the review stream."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from basketlens.operators import churn, sentiment, text_features
from basketlens.plans.models import ModelStore
from basketlens.sources import load_shop_tables
from basketlens.streaming.review_stream import read_review_analysis, start_review_analysis
from tests import builders as B


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return load_shop_tables(spark, sf_mid)


@pytest.fixture(scope="module")
def text_model(tables):
    return sentiment.train_sentiment_model(tables.reviews)


def test_sentiment_beats_majority(text_model):
    m = text_model.metrics
    assert m["train_rows"] > 0 and m["test_rows"] > 0
    assert m["accuracy"] > m["majority_share"]


def test_every_review_is_scored(text_model, tables):
    scored = sentiment.score_reviews(text_model, tables.reviews)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count("predicted_sentiment").alias("scored"),
                     F.min("sentiment_confidence").alias("lo"),
                     F.max("sentiment_confidence").alias("hi")).first()
    assert row.n == tables.reviews.count() == row.scored
    assert 0.5 <= row.lo <= row.hi <= 1.0
    per_text = (scored.groupBy("clean_text")
                .agg(F.countDistinct("predicted_sentiment", "sentiment_confidence").alias("k")))
    assert per_text.filter(F.col("k") > 1).count() == 0


def test_attributions_sum_to_margin_gap(spark, text_model, tables):
    reviews = text_features.distinct_reviews(tables.reviews).limit(40)
    values = sentiment.review_term_attributions(text_model, reviews)
    present = values.groupBy("review_id").agg(F.sum("value").alias("present"),
                                              F.collect_set("term").alias("terms"))
    margins = (text_model.pipeline.transform(text_features.with_terms(reviews))
               .select("review_id", F.element_at(vector_to_array("rawPrediction"), 2)
                       .alias("margin")))
    coef = dict(zip(text_model.terms, text_model.coefficients))
    mean = dict(zip(text_model.terms, text_model.background_mean))
    background_margin = text_model.intercept + sum(coef[t] * mean[t] for t in coef)
    rows = present.join(margins, "review_id").collect()
    assert rows
    for r in rows:
        absent = sum(-coef[t] * mean[t] for t in coef if t not in set(r.terms))
        assert r.present + absent == pytest.approx(r.margin - background_margin, abs=1e-6)


def test_store_round_trip(spark, text_model, tables):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.save_sentiment(text_model)
    again = store.load_sentiment()
    assert again.terms == text_model.terms and again.coefficients == text_model.coefficients
    a = sentiment.score_reviews(text_model, tables.reviews).select(
        "review_id", "clean_text", "predicted_sentiment", "sentiment_confidence")
    b = sentiment.score_reviews(again, tables.reviews).select(
        "review_id", "clean_text", "predicted_sentiment", "sentiment_confidence")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_churn_forest(spark, text_model, tables):
    scored = sentiment.score_reviews(text_model, tables.reviews)
    features = churn.churn_features(tables.orders, scored, tables.events)
    model = churn.train_churn_model(features, num_trees=20)
    m = model.metrics
    assert m["accuracy"] >= m["majority_share"]
    preds = churn.churn_predictions(model, features)
    row = preds.agg(F.min("churn_probability").alias("lo"), F.max("churn_probability").alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    assert 0.0 <= row.lo <= row.hi <= 1.0 and row.n == features.count()
    churned = preds.groupBy("churned").agg(F.avg("churn_probability").alias("p"))
    p = {r.churned: r.p for r in churned.collect()}
    assert p[1] > p[0]


def test_churn_forest_with_one_class(spark):
    # Made-up orders, all on one day, so no buyer has churned.
    rows = [B.order(f"o{i}", f"u{i}", "2024-01-01T00:00:00") for i in range(30)]
    features = churn.churn_features(
        B.orders(spark, rows),
        spark.createDataFrame([], "user_id string, rating int, predicted_sentiment int"),
        B.events(spark, []))
    model = churn.train_churn_model(features, num_trees=5)
    got = churn.churn_predictions(model, features).select("churn_probability").collect()
    assert len(got) == 30 and all(r.churn_probability == 0.0 for r in got)


def _analysis_rows(df):
    return sorted((r.review_id, r.sentiment, round(r.confidence_pct, 9),
                   tuple(sorted(r.aspects.items())), tuple(r.complaints),
                   tuple((t.term, round(t.value, 9)) for t in r.top_terms))
                  for r in df.collect())


def test_stream_equals_batch_and_survives_restart(spark, text_model, tables):
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    reviews = tables.reviews.limit(600).persist()
    parts = reviews.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(os.path.join(work, f"part{i}"))
    os.makedirs(source)

    def publish(i):
        for name in os.listdir(os.path.join(work, f"part{i}")):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(work, f"part{i}", name),
                            os.path.join(source, f"{i}-{name}"))

    publish(0)
    start_review_analysis(spark, source, text_model, out, ckpt, 1).awaitTermination()
    publish(1)
    start_review_analysis(spark, source, text_model, out, ckpt, 1).awaitTermination()
    # A stop after a batch was written but before it was committed: drop the
    # last commit marker, so the restart reads that batch again.
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    publish(2)
    start_review_analysis(spark, source, text_model, out, ckpt, 1).awaitTermination()
    streamed = read_review_analysis(spark, out)
    batch = sentiment.analyze_reviews(text_model, spark.read.parquet(source))
    assert _analysis_rows(streamed) == _analysis_rows(batch)
    reviews.unpersist()


def test_analysis_matches_standalone_reports(spark, text_model, tables):
    reviews = tables.reviews
    analysis = sentiment.analyze_reviews(text_model, reviews)
    top = sentiment.top_attributions(sentiment.review_term_attributions(text_model, reviews))
    expected = {}
    for r in top.collect():
        expected.setdefault(r.review_id, []).append((r.rank, r.term, round(r.value, 9)))
    got = {}
    for r in analysis.select("review_id", "top_terms").distinct().collect():
        got[r.review_id] = [(i + 1, t.term, round(t.value, 9)) for i, t in enumerate(r.top_terms)]
    for review_id, terms in got.items():
        assert terms == sorted(expected.get(review_id, [])), review_id
    scored = sentiment.score_reviews(text_model, reviews).filter(
        F.col("review_text").rlike(r"(?U)\S"))
    assert analysis.count() == scored.count()
    pairs = (scored.select("review_id", "predicted_sentiment").distinct()
             .join(analysis.select("review_id", "sentiment").distinct(), "review_id"))
    mismatched = pairs.filter((F.col("predicted_sentiment") == 1) != (F.col("sentiment") == "Positive"))
    assert mismatched.count() == 0


def test_stream_output_is_empty_before_any_batch(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "never-written")
    df = read_review_analysis(spark, out)
    assert df.count() == 0 and "top_terms" in df.columns
