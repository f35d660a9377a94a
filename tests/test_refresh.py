"""Batches taken in one after the other give what a full build gives."""

from __future__ import annotations

from basketlens.operators.customer_totals import CUSTOMER_VALUES_SQL, customer_totals
from basketlens.plans import refresh
from basketlens.sources import load_shop_tables
from tests.conftest import assert_same_rows, duck_rows


def values(spark, folder):
    return [tuple(r) for r in refresh.customer_values(spark, folder).collect()]


def test_late_repeated_and_interrupted_batches(spark, sf_small, tmp_path):
    orders = load_shop_tables(spark, sf_small).orders
    late, early = orders.filter("order_date >= '2024-01-01'"), orders.filter("order_date < '2024-01-01'")
    state, tables = str(tmp_path / "state"), str(tmp_path / "tables")
    assert refresh.refresh_warehouse(spark, late, "late", state, tables)

    # What a job leaves that stops after writing the new totals, but not yet the names of the batches.
    customer_totals(orders).write.parquet(f"{state}/b/totals")
    assert {r.batch for r in refresh.TotalsStore(spark, state).batches().collect()} == {"late"}

    assert refresh.refresh_warehouse(spark, early, "early", state, tables)
    assert_same_rows(values(spark, tables), duck_rows(sf_small, CUSTOMER_VALUES_SQL))
    assert not refresh.refresh_warehouse(spark, late, "late", state, tables)
    assert_same_rows(values(spark, tables), duck_rows(sf_small, CUSTOMER_VALUES_SQL))
