"""Reports compared with DuckDB SQL over the same tables.

Each pair is a named report and the SQL that states what it returns; both
read the raw shop tables of the same folder.
"""

from __future__ import annotations

import pytest

from basketlens.operators import (
    behavior, carts, churn, clv, cohorts, health, insights, recommend, review_rules, rfm, sales, similar_buyers,
    text_features,
)
from basketlens.plans import jobs
from basketlens.sources import loader
from basketlens.streaming import event_funnel
from tests.conftest import assert_same_rows, duck_rows

PAIRS = {
    "source_row_counts": (jobs.source_row_counts, loader.SOURCE_ROW_COUNTS_SQL),
    "source_quality": (jobs.source_quality, loader.SOURCE_QUALITY_SQL),
    "daily_event_trend": (jobs.daily_event_trend, behavior.DAILY_EVENT_TREND_SQL),
    "session_funnel": (jobs.session_funnel, behavior.SESSION_FUNNEL_SQL),
    "device_conversion": (jobs.device_conversion, behavior.DEVICE_CONVERSION_SQL),
    "total_revenue": (jobs.total_revenue, sales.TOTAL_REVENUE_SQL),
    "total_customers": (jobs.total_customers, sales.TOTAL_CUSTOMERS_SQL),
    "completed_order_count": (jobs.completed_order_count, sales.COMPLETED_ORDER_COUNT_SQL),
    "average_order_value": (jobs.average_order_value, sales.AVERAGE_ORDER_VALUE_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, sales.REPEAT_PURCHASE_RATE_SQL),
    "cancellation_rate": (jobs.cancellation_rate, sales.CANCELLATION_RATE_SQL),
    "executive_kpis": (jobs.executive_kpis, sales.EXECUTIVE_KPIS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    "category_revenue": (jobs.category_revenue, sales.CATEGORY_REVENUE_SQL),
    "order_status_breakdown": (jobs.order_status_breakdown, sales.ORDER_STATUS_BREAKDOWN_SQL),
    "rating_distribution": (jobs.rating_distribution, sales.RATING_DISTRIBUTION_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "segment_counts": (jobs.segment_counts, rfm.SEGMENT_COUNTS_SQL),
    "segment_avg_spend": (jobs.segment_avg_spend, rfm.SEGMENT_AVG_SPEND_SQL),
    "rfm_histograms": (jobs.rfm_histograms, rfm.RFM_HISTOGRAMS_SQL),
    "customer_lookup": (jobs.customer_lookup, rfm.CUSTOMER_LOOKUP_SQL),
    "purchase_history": (jobs.purchase_history, clv.PURCHASE_HISTORY_SQL),
    "customer_clv": (jobs.customer_clv, clv.CUSTOMER_CLV_SQL),
    "clv_summary": (jobs.clv_summary, clv.CLV_SUMMARY_SQL),
    "top_clv_customers": (jobs.top_clv_customers, clv.TOP_CLV_CUSTOMERS_SQL),
    "clv_histogram": (jobs.clv_histogram, clv.CLV_HISTOGRAM_SQL),
    "event_counts": (jobs.event_counts, behavior.EVENT_COUNTS_SQL),
    "conversion_rates": (jobs.conversion_rates, behavior.CONVERSION_RATES_SQL),
    "conversion_funnel": (jobs.conversion_funnel, behavior.CONVERSION_FUNNEL_SQL),
    "monthly_event_trend": (jobs.monthly_event_trend, behavior.MONTHLY_EVENT_TREND_SQL),
    "events_by_category": (jobs.events_by_category, behavior.EVENTS_BY_CATEGORY_SQL),
    "top_carted_products": (jobs.top_carted_products, behavior.TOP_CARTED_PRODUCTS_SQL),
    "copurchase_pairs": (jobs.copurchase_pairs, recommend.COPURCHASE_PAIRS_SQL),
    "bought_together": (jobs.bought_together, recommend.BOUGHT_TOGETHER_SQL),
    "top_product_pairs": (jobs.top_product_pairs, recommend.TOP_PRODUCT_PAIRS_SQL),
    "user_purchases": (jobs.user_purchases, recommend.USER_PURCHASES_SQL),
    "category_recommendations": (jobs.category_recommendations,
                                 recommend.CATEGORY_RECOMMENDATIONS_SQL),
    "top_revenue_segment": (jobs.top_revenue_segment, insights.TOP_REVENUE_SEGMENT_SQL),
    "top_revenue_category": (jobs.top_revenue_category, insights.TOP_REVENUE_CATEGORY_SQL),
    "cart_abandonment": (jobs.cart_abandonment, insights.CART_ABANDONMENT_SQL),
    "churn_labels": (jobs.churn_labels, churn.CHURN_LABELS_SQL),
    "user_order_features": (jobs.user_order_features, churn.USER_ORDER_FEATURES_SQL),
    "user_event_features": (jobs.user_event_features, churn.USER_EVENT_FEATURES_SQL),
    "product_sales": (jobs.product_sales, health.PRODUCT_SALES_SQL),
    "health_categories": (jobs.health_categories, health.HEALTH_CATEGORIES_SQL),
    "clean_reviews": (jobs.clean_reviews, text_features.CLEAN_REVIEWS_SQL),
    "sentiment_labels": (jobs.sentiment_labels, text_features.SENTIMENT_LABELS_SQL),
    "tfidf_vocabulary": (jobs.tfidf_vocabulary, text_features.TFIDF_VOCABULARY_SQL),
    "tfidf_weights": (jobs.tfidf_weights, text_features.TFIDF_WEIGHTS_SQL),
    "holdout_split": (jobs.holdout_split, text_features.HOLDOUT_SPLIT_SQL),
    "aspect_sentiment": (jobs.aspect_sentiment, review_rules.ASPECT_SENTIMENT_SQL),
    "complaint_detection": (jobs.complaint_detection, review_rules.COMPLAINT_DETECTION_SQL),
    "complaint_report": (jobs.complaint_report, review_rules.COMPLAINT_REPORT_SQL),
    "distinct_order_kpis": (jobs.distinct_order_kpis, sales.DISTINCT_ORDER_KPIS_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "abandoned_carts": (jobs.abandoned_carts, carts.ABANDONED_CARTS_SQL),
    "live_event_funnel": (jobs.live_event_funnel, event_funnel.HOURLY_FUNNEL_SQL),
    "collaborative_recommendations": (jobs.collaborative_recommendations,
                                      similar_buyers.COLLABORATIVE_RECOMMENDATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    import os
    from tests.conftest import data_root
    source_dir = os.path.join(data_root(), scale)
    job, sql = PAIRS[name]
    actual = [tuple(r) for r in job(spark, source_dir).collect()]
    expected = duck_rows(source_dir, sql)
    assert_same_rows(actual, expected)
