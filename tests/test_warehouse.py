"""Sources, the warehouse build, the SQL runner and the approximate reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlens.operators import clv, rfm
from basketlens.plans.build import build_warehouse, written_row_counts
from basketlens.sources import load_shop_tables, read_source, source_row_counts
from basketlens.sources import schemas as S
from basketlens.sources.warehouse import WAREHOUSE_TABLES, read_table, warehouse_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="csv-")
    tables = load_shop_tables(spark, sf_small)
    for name in S.SOURCE_TABLES:
        (tables.table(name).coalesce(1).write.mode("overwrite")
         .option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(os.path.join(folder, f"{name}.csv")))
    for name in S.SOURCE_TABLES:
        back = read_source(spark, folder, name, fmt="csv")
        original = tables.table(name)
        assert back.schema == original.schema, name
        a, b = _rows(back), _rows(original)
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        assert a == b, (name, diff)


def test_source_counts_keep_every_row(spark, sf_small):
    got = {r.table_name: r.row_count for r in source_row_counts(load_shop_tables(spark, sf_small))
           .collect()}
    for name in S.SOURCE_TABLES:
        assert got[name] == spark.read.parquet(f"{sf_small}/{name}.parquet").count()


@pytest.fixture(scope="module")
def built(spark, sf_small):
    root = tempfile.mkdtemp(prefix="warehouse-")
    warehouse, store = os.path.join(root, "wh"), os.path.join(root, "models")
    result = build_warehouse(spark, sf_small, warehouse, store)
    return result, warehouse


def test_build_writes_ten_tables(spark, sf_small, built):
    result, warehouse = built
    counts = {r.table_name: r.row_count for r in written_row_counts(spark, warehouse).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    raw = load_shop_tables(spark, sf_small)
    for name in S.SOURCE_TABLES:
        assert counts[name] == raw.table(name).count()
    orders = raw.orders
    buyers = (orders.filter((F.col("order_status") == "completed") & F.col("user_id").isNotNull())
              .select("user_id").distinct().count())
    assert counts["rfm_segments"] == counts["customer_clv"] == buyers
    assert counts["churn_predictions"] == orders.select("user_id").dropna().distinct().count()
    assert counts["product_health"] == raw.products.count()
    assert result.sentiment_metrics["accuracy"] > result.sentiment_metrics["majority_share"]
    scored = read_table(spark, warehouse, S.REVIEWS)
    assert {"sentiment_label", "clean_text", "predicted_sentiment",
            "sentiment_confidence"} <= set(scored.columns)


def test_rebuild_gives_the_same_counts(spark, sf_small, built):
    _, warehouse = built
    before = _rows(written_row_counts(spark, warehouse))
    build_warehouse(spark, sf_small, warehouse, os.path.join(os.path.dirname(warehouse), "models"))
    assert _rows(written_row_counts(spark, warehouse)) == before


def test_sql_over_the_warehouse_binds_parameters(spark, built):
    _, warehouse = built
    df = warehouse_sql(spark, warehouse,
                       "SELECT segment, COUNT(*) AS n FROM rfm_segments WHERE recency <= :days "
                       "GROUP BY segment", {"days": 100000})
    total = sum(r.n for r in df.collect())
    assert total == read_table(spark, warehouse, "rfm_segments").count()


def test_approximate_scores_stay_close(spark, sf_mid):
    orders = load_shop_tables(spark, sf_mid).orders
    metrics = rfm.rfm_metrics(orders)
    exact = rfm.rfm_scores(metrics).select("user_id", "recency_score", "frequency_score",
                                           "monetary_score")
    approx = rfm.rfm_scores_approx(orders).select(
        "user_id", *[F.col(c).alias(f"a_{c}") for c in
                     ("recency_score", "frequency_score", "monetary_score")])
    joined = exact.join(approx, "user_id")
    n = joined.count()
    assert n == metrics.count()
    for c in ("recency_score", "frequency_score", "monetary_score"):
        diff = joined.filter(F.abs(F.col(c) - F.col(f"a_{c}")) > 1).count()
        assert diff == 0, c


def test_approximate_clv_cap_is_within_rank_band(spark, sf_mid):
    orders = load_shop_tables(spark, sf_mid).orders
    approx = clv.customer_clv(orders, approximate=True)
    raw = clv.clv_projection(clv.purchase_history(orders)).select("user_id", "clv_raw")
    values = sorted(r.clv_raw for r in raw.collect() if r.clv_raw is not None)
    n = len(values)
    lo, hi = values[int(0.989 * n) - 1], values[min(int(0.991 * n), n - 1)]
    capped = approx.join(raw, "user_id").filter(F.col("clv_12m") < F.col("clv_raw"))
    caps = {r.clv_12m for r in capped.collect()}
    assert len(caps) <= 1
    for cap in caps:
        assert lo <= cap <= hi


def test_command_line_lists_and_runs_reports(spark, sf_small, capsys):
    from basketlens.__main__ import main, report_names
    names = report_names()
    assert "rfm_segments" in names and "warehouse_build" in names
    assert main(["report", "segment_counts", sf_small]) == 0
    out = capsys.readouterr().out
    assert "VIP" in out and "Lost" in out
