"""Named reports: each takes a session and the folder of raw shop tables.

Every function here reads whole tables from ``source_dir`` (Parquet files
named after the tables) and returns a lazy DataFrame. They are thin: the
work lives in ``basketlens.operators``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    behavior, carts, churn, clv, cohorts, health, insights, journeys, recommend, review_reports, review_rules,
    similar_buyers, touchpoints,
)
from basketlens.operators import active_customers as active
from basketlens.operators import churn_forecast as forecast
from basketlens.operators import rfm as rfm_ops
from basketlens.operators import sales, sentiment, text_features
from basketlens.plans.build import build_warehouse, written_row_counts
from basketlens.plans.models import ModelStore
from basketlens.session import scoped_dir, stream_dir
from basketlens.sources import load_shop_tables
from basketlens.sources import schemas as S
from basketlens.sources import source_row_counts as _source_row_counts
from basketlens.sources import loader
from basketlens.sources.loader import source_path
from basketlens.sources.warehouse import WAREHOUSE_TABLES, register_warehouse, warehouse_sql
from basketlens.streaming.cart_alerts import run_cart_alerts
from basketlens.streaming.event_funnel import run_event_funnel
from basketlens.streaming.review_stream import run_review_analysis

# Fitted models per (Spark application, source folder), so reports in one
# application share one fit until the folder's files change.
_FITTED: dict = {}


def _tables(spark: SparkSession, source_dir: str):
    return load_shop_tables(spark, source_dir)


def _memo(spark: SparkSession, kind: str, source_dir: str, fit):
    key = (spark.sparkContext.applicationId, kind, scoped_dir(spark, kind, source_dir))
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def _stored(spark: SparkSession, kind: str, source_dir: str, make) -> DataFrame:
    """``make()`` as a table in the shared folder, written once per application, so
    that a report and its model fit don't each compute it again."""
    def write() -> str:
        path = f"{scoped_dir(spark, kind, source_dir)}-{uuid.uuid4().hex}"
        make().write.parquet(path)
        return path

    return spark.read.parquet(_memo(spark, kind, source_dir, write))


def sentiment_model(spark: SparkSession, source_dir: str) -> sentiment.SentimentModel:
    """The review classifier fitted on ``source_dir`` (once per application)."""
    return _memo(spark, "sentiment", source_dir,
                 lambda: sentiment.train_sentiment_model(_tables(spark, source_dir).reviews))


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "scored-reviews", source_dir, lambda: sentiment.score_reviews(
        sentiment_model(spark, source_dir), _tables(spark, source_dir).reviews))


def _churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return _stored(spark, "churn-features", source_dir, lambda: churn.churn_features(
        t.orders, _scored(spark, source_dir), t.events))


def churn_model(spark: SparkSession, source_dir: str) -> churn.ChurnModel:
    """The saved churn forest of ``source_dir``, fitted and saved first if there is none."""
    def saved() -> churn.ChurnModel:
        store = ModelStore(spark, scoped_dir(spark, "models", source_dir))
        if not store.has_churn():
            store.save_churn(churn.train_churn_model(_churn_features(spark, source_dir)))
        return store.load_churn()

    return _memo(spark, "churn", source_dir, saved)


def _predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_predictions(churn_model(spark, source_dir),
                                   _churn_features(spark, source_dir))


def _health(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return health.product_health(t.products, t.items, t.orders, _scored(spark, source_dir))


# Sources ---------------------------------------------------------------------

def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_row_counts(_tables(spark, source_dir))


def source_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return loader.source_quality(_tables(spark, source_dir))


# Sales KPIs ------------------------------------------------------------------

def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.total_revenue(_tables(spark, source_dir).orders)


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.total_customers(_tables(spark, source_dir).orders)


def completed_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.completed_order_count(_tables(spark, source_dir).orders)


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.average_order_value(_tables(spark, source_dir).orders)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.repeat_purchase_rate(_tables(spark, source_dir).orders)


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cancellation_rate(_tables(spark, source_dir).orders)


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.executive_kpis(_tables(spark, source_dir).orders)


def distinct_order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.distinct_order_kpis(_tables(spark, source_dir).orders)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_tables(spark, source_dir).orders)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_revenue(_tables(spark, source_dir).orders)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return sales.category_revenue(t.items, t.products, t.orders)


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return sales.revenue_subtotals(t.items, t.products, t.orders)


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_status_breakdown(_tables(spark, source_dir).orders)


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.rating_distribution(_tables(spark, source_dir).reviews)


# RFM -------------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.rfm_metrics(_tables(spark, source_dir).orders)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.rfm_scores(rfm_ops.rfm_metrics(_tables(spark, source_dir).orders))


def rfm_scores_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.rfm_scores_approx(_tables(spark, source_dir).orders)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.rfm_segments(_tables(spark, source_dir).orders)


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.segment_counts(rfm_segments(spark, source_dir))


def segment_avg_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.segment_avg_spend(rfm_segments(spark, source_dir))


def rfm_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ops.rfm_histograms(rfm_metrics(spark, source_dir))


def customer_lookup(spark: SparkSession, source_dir: str,
                    user_ids=rfm_ops.DEFAULT_LOOKUP_IDS) -> DataFrame:
    return rfm_ops.customer_lookup(rfm_segments(spark, source_dir), user_ids)


# Lifetime value -------------------------------------------------------------

def purchase_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv.purchase_history(_tables(spark, source_dir).orders)


def customer_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv.customer_clv(_tables(spark, source_dir).orders)


def customer_clv_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv.customer_clv(_tables(spark, source_dir).orders, approximate=True)


def clv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv.clv_summary(customer_clv(spark, source_dir))


def top_clv_customers(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    return clv.top_clv_customers(customer_clv(spark, source_dir), k)


def clv_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return clv.clv_histogram(customer_clv(spark, source_dir))


# Behaviour ------------------------------------------------------------------

def event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.event_counts(_tables(spark, source_dir).events)


def conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.conversion_rates(_tables(spark, source_dir).events)


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.conversion_funnel(_tables(spark, source_dir).events)


def monthly_event_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.monthly_event_trend(_tables(spark, source_dir).events)


def events_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return behavior.events_by_category(t.events, t.products)


def top_carted_products(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    t = _tables(spark, source_dir)
    return behavior.top_carted_products(t.events, t.products, k)


def daily_event_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.daily_event_trend(_tables(spark, source_dir).events)


def session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.session_funnel(_tables(spark, source_dir).events)


def device_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return behavior.device_conversion(_tables(spark, source_dir).events)


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return carts.abandoned_carts(t.events, t.products)


def live_event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the raw events into the stored hourly table, then returns it."""
    run_dir = stream_dir(spark, "event-funnel", source_dir)
    return run_event_funnel(spark, source_path(source_dir, S.EVENTS) + "*", f"{run_dir}/output", f"{run_dir}/checkpoint")


def unbought_cart_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the raw events into the stored alerts, then returns those due."""
    run_dir = stream_dir(spark, "cart-alerts", source_dir)
    return run_cart_alerts(spark, source_path(source_dir, S.EVENTS) + "*", f"{run_dir}/output", f"{run_dir}/checkpoint")


def customer_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.customer_visits(_tables(spark, source_dir).events)


def purchase_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return journeys.purchase_journeys(t.events, t.products)


def order_touchpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return touchpoints.order_touchpoints(t.orders, t.events)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the daily summaries, then counts the users of each period from them."""
    return active.run_active_customers(spark, _tables(spark, source_dir).events,
                                       scoped_dir(spark, "daily-customers", source_dir))


# Recommendations ------------------------------------------------------------

def copurchase_pairs(spark: SparkSession, source_dir: str, min_count: int = 3,
                     limit: int | None = 500) -> DataFrame:
    return recommend.copurchase_pairs(_tables(spark, source_dir).items, min_count, limit)


def bought_together(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.bought_together(recommend.copurchase_pairs(t.items), t.products, k)


def top_product_pairs(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.top_product_pairs(recommend.copurchase_pairs(t.items), t.products, k)


def user_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.user_purchases(t.items, t.products, t.orders)


def category_recommendations(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    t = _tables(spark, source_dir)
    return recommend.category_recommendations(
        recommend.user_purchases(t.items, t.products, t.orders), t.products, k)


def collaborative_recommendations(spark: SparkSession, source_dir: str, k: int = 8, n: int = 50) -> DataFrame:
    t = _tables(spark, source_dir)
    return similar_buyers.collaborative_recommendations(
        recommend.user_purchases(t.items, t.products, t.orders), t.products, k, n)


# Review text ------------------------------------------------------------------

def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_features.clean_reviews(_tables(spark, source_dir).reviews)


def sentiment_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_features.sentiment_labels(_tables(spark, source_dir).reviews)


def tfidf_vocabulary(spark: SparkSession, source_dir: str, size: int = 3000) -> DataFrame:
    return text_features.tfidf_vocabulary(_tables(spark, source_dir).reviews, size)


def tfidf_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    reviews = _tables(spark, source_dir).reviews
    return text_features.tfidf_weights(reviews, text_features.tfidf_vocabulary(reviews))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_features.holdout_split(_tables(spark, source_dir).reviews)


def aspect_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_rules.aspect_sentiment(_tables(spark, source_dir).reviews)


def complaint_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_rules.complaint_detection(_tables(spark, source_dir).reviews)


def complaint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return review_rules.complaint_report(t.reviews, t.products)


def sentiment_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits the classifier, saves it to the model store, reports hold-out accuracy."""
    model = sentiment_model(spark, source_dir)
    ModelStore(spark, scoped_dir(spark, "models", source_dir)).save_sentiment(model)
    return sentiment.model_metrics(spark, model)


def review_sentiment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scored(spark, source_dir)


def term_attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentiment.review_term_attributions(sentiment_model(spark, source_dir),
                                              _tables(spark, source_dir).reviews)


def top_term_attributions(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    ranked = sentiment.top_attributions(term_attributions(spark, source_dir), k)
    return ranked.select("review_id", "rank", "term", "value")


def review_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis of every non-blank review with the classifier from the store."""
    store = ModelStore(spark, scoped_dir(spark, "models", source_dir))
    if not store.has_sentiment():
        store.save_sentiment(sentiment_model(spark, source_dir))
    return sentiment.analyze_reviews(store.load_sentiment(), _tables(spark, source_dir).reviews)


def review_analysis_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the raw reviews through the saved classifier into an output
    table with a checkpoint, then returns that table."""
    run_dir = stream_dir(spark, "review-stream", source_dir)
    # The stream keeps its own copy, so reviews that arrive later are judged alike.
    store = ModelStore(spark, f"{run_dir}/models")
    if not store.has_sentiment():
        store.save_sentiment(sentiment_model(spark, source_dir))
    model = store.load_sentiment()
    source = source_path(source_dir, S.REVIEWS) + "*"
    return run_review_analysis(spark, source, model, f"{run_dir}/output", f"{run_dir}/checkpoint")


def model_store_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saves both fitted models, reloads them and scores with the copies.

    One row per review and per buyer: ``model``, ``id``, the reloaded copy's
    ``score`` and whether it equals that of the model in memory.
    """
    store = ModelStore(spark, scoped_dir(spark, "reloaded-models", source_dir))
    text_model, features = sentiment_model(spark, source_dir), _churn_features(spark, source_dir)
    forest = churn.train_churn_model(features)
    store.save_sentiment(text_model)
    store.save_churn(forest)
    reviews = _tables(spark, source_dir).reviews

    def compared(model: str, key: str, score: str, fresh: DataFrame, fitted: DataFrame, same: list[str]) -> DataFrame:
        before = fitted.select(*same, F.col(score).alias("fitted")).dropDuplicates(same)
        return fresh.join(before, same, "left").select(
            F.lit(model).alias("model"), F.col(key).alias("id"), F.col(score).alias("score"),
            F.col(score).eqNullSafe(F.col("fitted")).alias("matches_fitted"))

    texts = compared("sentiment", "review_id", "sentiment_confidence", sentiment.score_reviews(store.load_sentiment(), reviews),
                     _scored(spark, source_dir), ["review_id", "clean_text"])
    return texts.union(compared("churn", "user_id", "churn_probability", churn.churn_predictions(store.load_churn(), features),
                                churn.churn_predictions(forest, features), ["user_id"]))


def review_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.review_overview(_scored(spark, source_dir))


def sentiment_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.sentiment_by_category(_scored(spark, source_dir),
                                                _tables(spark, source_dir).products)


# Churn ------------------------------------------------------------------------

def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_labels(_tables(spark, source_dir).orders)


def user_order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.user_order_features(_tables(spark, source_dir).orders)


def user_review_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.user_review_features(_scored(spark, source_dir))


def user_event_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.user_event_features(_tables(spark, source_dir).events)


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _churn_features(spark, source_dir)


def churn_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits the forest, saves it to the model store, reports hold-out accuracy."""
    model = churn_model(spark, source_dir)
    ModelStore(spark, scoped_dir(spark, "models", source_dir)).save_churn(model)
    return churn.churn_model_metrics(spark, model)


def churn_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _predictions(spark, source_dir)


def churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_summary(_predictions(spark, source_dir))


def churn_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_histogram(_predictions(spark, source_dir))


def high_risk_customers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return churn.high_risk_customers(_predictions(spark, source_dir), k)


def churn_alert_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_alert_count(_predictions(spark, source_dir))


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits the forecast on the past and saves it, then scores with the saved copy."""
    t, scored = _tables(spark, source_dir), _scored(spark, source_dir)
    store = ModelStore(spark, scoped_dir(spark, "forecast-models", source_dir))
    if not store.has_churn() and (fitted := forecast.train_forecast(t.orders, scored, t.events)):
        store.save_churn(fitted)
    return forecast.churn_forecast(store.load_churn() if store.has_churn() else None, t.orders, scored, t.events)


# Product health -----------------------------------------------------------------

def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return health.product_sales(t.items, t.orders)


def product_review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.product_review_stats(_scored(spark, source_dir))


def health_components(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return health.health_components(t.products, health.product_sales(t.items, t.orders),
                                    health.product_review_stats(_scored(spark, source_dir)))


def product_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return _health(spark, source_dir)


def health_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.health_categories(_tables(spark, source_dir).products)


def health_table(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    return health.health_table(_health(spark, source_dir), category)


def health_summary(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    return health.health_summary(_health(spark, source_dir), category)


def healthiest_products(spark: SparkSession, source_dir: str, k: int = 15,
                        category: str | None = None) -> DataFrame:
    return health.healthiest_products(_health(spark, source_dir), k, category)


def weakest_products(spark: SparkSession, source_dir: str, k: int = 15,
                     category: str | None = None) -> DataFrame:
    return health.weakest_products(_health(spark, source_dir), k, category)


def health_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.health_by_category(_health(spark, source_dir))


def critical_product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return health.critical_product_count(_health(spark, source_dir))


# Insights -----------------------------------------------------------------------

def most_negative_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.most_negative_category(_scored(spark, source_dir),
                                           _tables(spark, source_dir).products)


def top_revenue_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.top_revenue_category(t.items, t.products, t.orders)


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.cart_abandonment(_tables(spark, source_dir).events)


def top_revenue_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.top_revenue_segment(rfm_segments(spark, source_dir))


def insight_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.insight_feed(
        churn_alert_count(spark, source_dir), top_revenue_category(spark, source_dir),
        most_negative_category(spark, source_dir), cart_abandonment(spark, source_dir),
        critical_product_count(spark, source_dir), top_revenue_segment(spark, source_dir),
        cancellation_rate(spark, source_dir))


def recommended_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.recommended_actions(most_negative_category(spark, source_dir),
                                        critical_product_count(spark, source_dir))


# Warehouse ----------------------------------------------------------------------

def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse into the shared folder and returns written row counts."""
    warehouse_dir = scoped_dir(spark, "warehouse", source_dir)
    store_dir = scoped_dir(spark, "models", source_dir)
    build_warehouse(spark, source_dir, warehouse_dir, store_dir)
    return written_row_counts(spark, warehouse_dir)


REPORT_SQL = """
SELECT p.category,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.item_total) AS DOUBLE) AS revenue,
       COUNT(DISTINCT e.user_id) AS carting_users
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_products p ON i.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT user_id, product_id FROM shop_events WHERE event_type = :event_type) e
  ON e.product_id = i.product_id AND e.user_id = i.user_id
WHERE o.order_status = :status AND o.order_date >= :since
GROUP BY p.category
ORDER BY revenue DESC NULLS LAST, p.category
"""


def warehouse_sql_report(spark: SparkSession, source_dir: str, sql: str = REPORT_SQL,
                         args: dict | None = None) -> DataFrame:
    """Runs a report's SQL with bound parameters over the stored warehouse
    tables, raw and derived; the warehouse is built first if it is absent."""
    warehouse_dir = scoped_dir(spark, "warehouse", source_dir)
    if len(register_warehouse(spark, warehouse_dir)) < len(WAREHOUSE_TABLES):
        warehouse_build(spark, source_dir)
    params = args if args is not None else {
        "status": "completed", "event_type": "cart", "since": _dt.datetime(2023, 1, 1)}
    return warehouse_sql(spark, warehouse_dir, sql, params)


CUSTOMER_PROFILES_SQL = """
SELECT user_id, u.email, u.city, u.signup_date, r.segment, r.rfm_score, c.clv_12m,
       p.order_date AS last_order_date, p.churned, p.churn_probability, p.churn_risk
FROM shop_users u
FULL JOIN rfm_segments r USING (user_id)
FULL JOIN customer_clv c USING (user_id)
FULL JOIN churn_predictions p USING (user_id)
WHERE user_id IS NOT NULL
"""


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer known to any stored table: contact, segment,
    lifetime value and churn risk, null where a table doesn't know them."""
    return warehouse_sql_report(spark, source_dir, CUSTOMER_PROFILES_SQL, {})
