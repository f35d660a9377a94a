"""Reports downstream of the models, compared with SQL on stand-in model output.

The stand-ins are made up for the test and are not predictions: a review is
"positive" when rated 4 or 5, or rated 3 with an even last id digit; a
buyer's churn probability is min(days_since, 200) / 200.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from basketlens.operators import churn, health, insights, review_reports
from basketlens.sources import load_shop_tables
from basketlens.sources.schemas import SOURCE_TABLES
from tests.conftest import assert_same_rows, data_root

STANDIN_SENTIMENT_SQL = """
CASE WHEN rating >= 4 THEN 1
     WHEN rating = 3 AND CAST(right(review_id, 1) AS INTEGER) % 2 = 0 THEN 1 ELSE 0 END
"""


def standin_scored(reviews):
    even = (F.substring("review_id", -1, 1).cast("int") % 2) == 0
    pred = (F.when(F.col("rating") >= 4, 1).when((F.col("rating") == 3) & even, 1)
            .otherwise(0).cast("int"))
    return reviews.withColumn("predicted_sentiment", pred)


def standin_predictions(features):
    prob = F.least(F.col("days_since"), F.lit(200)).cast("double") / F.lit(200.0)
    return features.withColumn("churn_probability", prob).withColumn("churn_risk", churn.risk_band())


def duck(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        if name != "shop_reviews":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    con.execute(f"CREATE VIEW shop_reviews AS SELECT *, {STANDIN_SENTIMENT_SQL} AS predicted_sentiment "
                f"FROM read_parquet('{source_dir}/shop_reviews.parquet')")
    con.execute(f"CREATE VIEW churn_predictions AS SELECT *, "
                f"LEAST(days_since, 200) / 200.0 AS churn_probability FROM ({churn.CHURN_FEATURES_SQL})")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _health(t, scored):
    return health.product_health(t.products, t.items, t.orders, scored)


CASES = {
    "product_review_stats": (lambda t, s, p: health.product_review_stats(s),
                             health.PRODUCT_REVIEW_STATS_SQL),
    "health_components": (lambda t, s, p: health.health_components(
        t.products, health.product_sales(t.items, t.orders), health.product_review_stats(s)),
        health.HEALTH_COMPONENTS_SQL),
    "product_health": (lambda t, s, p: _health(t, s), health.PRODUCT_HEALTH_SQL),
    "health_by_category": (lambda t, s, p: health.health_by_category(_health(t, s)),
                           health.HEALTH_BY_CATEGORY_SQL),
    "health_table": (lambda t, s, p: health.health_table(_health(t, s)), health.HEALTH_TABLE_SQL),
    "healthiest_products": (lambda t, s, p: health.healthiest_products(_health(t, s)),
                            health.HEALTHIEST_PRODUCTS_SQL),
    "weakest_products": (lambda t, s, p: health.weakest_products(_health(t, s)),
                         health.WEAKEST_PRODUCTS_SQL),
    "health_summary": (lambda t, s, p: health.health_summary(_health(t, s)),
                       health.HEALTH_SUMMARY_SQL),
    "critical_product_count": (lambda t, s, p: health.critical_product_count(_health(t, s)),
                               health.CRITICAL_PRODUCT_COUNT_SQL),
    "review_overview": (lambda t, s, p: review_reports.review_overview(s),
                        review_reports.REVIEW_OVERVIEW_SQL),
    "sentiment_by_category": (lambda t, s, p: review_reports.sentiment_by_category(s, t.products),
                              review_reports.SENTIMENT_BY_CATEGORY_SQL),
    "most_negative_category": (lambda t, s, p: insights.most_negative_category(s, t.products),
                               insights.MOST_NEGATIVE_CATEGORY_SQL),
    "user_review_features": (lambda t, s, p: churn.user_review_features(s),
                             churn.USER_REVIEW_FEATURES_SQL),
    "churn_features": (lambda t, s, p: churn.churn_features(t.orders, s, t.events),
                       churn.CHURN_FEATURES_SQL),
    "churn_summary": (lambda t, s, p: churn.churn_summary(p), churn.CHURN_SUMMARY_SQL),
    "high_risk_customers": (lambda t, s, p: churn.high_risk_customers(p),
                            churn.HIGH_RISK_CUSTOMERS_SQL),
    "churn_alert_count": (lambda t, s, p: churn.churn_alert_count(p), churn.CHURN_ALERT_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_downstream_report_matches_sql(spark, name, scale):
    source_dir = os.path.join(data_root(), scale)
    t = load_shop_tables(spark, source_dir)
    scored = standin_scored(t.reviews)
    predictions = standin_predictions(churn.churn_features(t.orders, scored, t.events))
    build, sql = CASES[name]
    actual = [tuple(r) for r in build(t, scored, predictions).collect()]
    assert_same_rows(actual, duck(source_dir, sql))
