"""Alerts for products put in the cart and not bought within a day.

Each micro-batch writes its cart and purchase events, split by day, to a folder of
its own, replacing it. Then the days that the batch touches are judged again from
all events of these days and the next, so a late purchase withdraws an alert and a
late cart event still gets one. A batch that runs again after a stop rewrites the
same folders. Work and memory depend on the days touched, not on the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources import schemas as S
from basketlens.sources.loader import conform
from basketlens.sources.warehouse import path_exists

HOURS = 24
_STEPS = "event_id bigint, user_id string, product_id string, event_type string, event_timestamp timestamp_ntz"


def judged_carts(steps: DataFrame, hours: int = HOURS) -> DataFrame:
    """One row per cart event: event_id, user_id, product_id, carted_at and bought,
    whether the user bought the product at that moment or up to ``hours`` later."""
    onward = (Window.partitionBy("user_id", "product_id").orderBy("event_timestamp")
              .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    purchase = F.min(F.when(F.col("event_type") == "purchase", F.col("event_timestamp"))).over(onward)
    in_time = purchase <= F.col("event_timestamp") + F.make_dt_interval(hours=F.lit(hours))
    return (steps.withColumn("bought", F.coalesce(in_time, F.lit(False)))
            .filter(F.col("event_type") == "cart").dropDuplicates(["event_id"])
            .select("event_id", "user_id", "product_id", F.col("event_timestamp").alias("carted_at"), "bought"))


def start_cart_alerts(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files of ``source``; ``output_dir`` gets the
    events by batch and the judged cart events by day."""
    reader = spark.readStream.schema(S.SCHEMAS[S.EVENTS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = conform(reader.parquet(source), S.EVENTS).select(
        "event_id", "user_id", "product_id", "event_type", "event_timestamp")
    out = output_dir.rstrip("/")

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        (batch.agg(F.max("event_timestamp").alias("latest")).write.mode("overwrite").parquet(f"{out}/latest/batch_id={batch_id}"))
        steps = (batch.filter(F.col("event_type").isin("cart", "purchase") & F.col("user_id").isNotNull()
                              & F.col("product_id").isNotNull()).withColumn("day", F.to_date("event_timestamp")))
        steps.write.mode("overwrite").partitionBy("day").parquet(f"{out}/steps/batch_id={batch_id}")
        every = session.read.schema(f"{_STEPS}, batch_id int, day date").parquet(f"{out}/steps")
        met = every.filter(F.col("batch_id") == batch_id).select("day").distinct()
        # A purchase can also settle a cart event of the day before.
        touched = [r["day"] for r in met.union(met.select(F.date_sub("day", 1))).distinct().collect()]
        if touched:
            needed = every.filter(F.col("day").isin(touched) | F.date_sub("day", 1).isin(touched))
            carts = judged_carts(needed).withColumn("day", F.to_date("carted_at")).filter(F.col("day").isin(touched))
            (carts.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(f"{out}/carts"))

    writer = stream.writeStream.foreachBatch(judge_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_cart_alerts(spark: SparkSession, output_dir: str, hours: int = HOURS) -> DataFrame:
    """The alerts as of the last finished batch. Cart events less than ``hours``
    older than the latest event are still open and not listed."""
    schema = "event_id bigint, user_id string, product_id string, carted_at timestamp_ntz"
    out = output_dir.rstrip("/")
    if not path_exists(spark, f"{out}/carts"):
        return spark.createDataFrame([], schema)
    latest = spark.read.schema("latest timestamp_ntz").parquet(f"{out}/latest").agg(F.max("latest").alias("latest"))
    carts = spark.read.schema(f"{schema}, bought boolean, day date").parquet(f"{out}/carts")
    closed = F.col("carted_at") <= F.col("latest") - F.make_dt_interval(hours=F.lit(hours))
    return (carts.filter(~F.col("bought")).join(F.broadcast(latest), closed)
            .select("event_id", "user_id", "product_id", "carted_at"))


def run_cart_alerts(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available now, then return the alerts."""
    start_cart_alerts(spark, source, output_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return read_cart_alerts(spark, output_dir)


UNBOUGHT_CARTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events)
SELECT event_id, user_id, product_id, event_timestamp AS carted_at FROM e c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_timestamp <= (SELECT max(event_timestamp) FROM e) - INTERVAL {HOURS} HOUR
  AND NOT EXISTS (FROM e p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
                  AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL {HOURS} HOUR)
"""
