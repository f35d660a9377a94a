"""Keeps the stored customer tables current as batches of orders arrive.

The state folder has two places. Each holds per-customer totals and the names of
the batches that are in them. A batch is added by writing new totals, then the new
list of names, to the place that isn't current; the finished list makes it the
current one. A job that stops before has therefore changed nothing, and one that
stops later finds its batch taken in already. No order is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.customer_totals import (
    TOTALS_SCHEMA, add_totals, clv_from_totals, customer_totals, segments_from_totals,
)
from basketlens.sources.warehouse import is_complete, read_table, write_table

_PLACES = ("a", "b")


class TotalsStore:
    """Customer totals of all batches taken in so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _current(self) -> tuple[int, str | None]:
        """The number of batches taken in, and the place that holds them."""
        sizes = [(self.spark.read.parquet(f"{self.path}/{place}/batches").count(), place)
                 for place in _PLACES if is_complete(self.spark, f"{self.path}/{place}/batches")]
        return max(sizes, default=(0, None))

    def batches(self) -> DataFrame:
        """The names of the batches taken in."""
        _, place = self._current()
        return (self.spark.read.parquet(f"{self.path}/{place}/batches") if place
                else self.spark.createDataFrame([], "batch string"))

    def totals(self) -> DataFrame:
        _, place = self._current()
        return (self.spark.read.parquet(f"{self.path}/{place}/totals") if place
                else self.spark.createDataFrame([], TOTALS_SCHEMA))

    def take_in(self, orders: DataFrame, batch: str) -> bool:
        """Add the orders of a batch; False if a batch of this name is in already."""
        _, place = self._current()
        names = self.batches()
        if names.filter(F.col("batch") == F.lit(batch)).limit(1).count():
            return False
        free = f"{self.path}/{_PLACES[1] if place == _PLACES[0] else _PLACES[0]}"
        add_totals(self.totals(), customer_totals(orders)).write.mode("overwrite").parquet(f"{free}/totals")
        (names.union(self.spark.createDataFrame([(batch,)], "batch string")).coalesce(1)
         .write.mode("overwrite").parquet(f"{free}/batches"))
        return True


def refresh_warehouse(spark: SparkSession, orders: DataFrame, batch: str, state_dir: str, warehouse_dir: str) -> bool:
    """Take in a named batch of orders and replace ``rfm_segments`` and
    ``customer_clv`` by those of all orders so far.

    The tables are also written for a batch that was taken in before, because the
    job may have stopped in between. Returns whether the batch was new.
    """
    store = TotalsStore(spark, state_dir)
    fresh = store.take_in(orders, batch)
    write_table(segments_from_totals(store.totals()), warehouse_dir, "rfm_segments")
    write_table(clv_from_totals(store.totals()), warehouse_dir, "customer_clv")
    return fresh


def customer_values(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Segment and lifetime value of every customer in the stored tables."""
    segments = read_table(spark, warehouse_dir, "rfm_segments")
    values = read_table(spark, warehouse_dir, "customer_clv").select("user_id", "days_active", "clv_12m")
    return (segments.join(values, "user_id")
            .select("user_id", "recency", "frequency", "monetary", "rfm_score", "segment", "days_active", "clv_12m"))
