"""Hourly funnel counts kept current from the live event stream.

The stream remembers every event id it has passed on, so an event delivered
again, however much later, counts once. What is new in a micro-batch is
counted per hour and written to that batch's own ``batch_id=N`` folder,
replacing it. The hourly table is the sum over these small folders. A late
event therefore simply adds to its own hour, and a batch that is run again
after a stop rewrites its folder instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.behavior import FUNNEL_STAGES
from basketlens.sources import schemas as S
from basketlens.sources.loader import conform

_COUNTS = [f"{stage}s" for stage in FUNNEL_STAGES]


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Funnel events per hour and type; hours without any have no row."""
    kind, at = F.col("event_type"), F.col("event_timestamp")
    # Put together from its parts, because cutting a time to the hour goes through the session's zone.
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return (events.filter(kind.isin(*FUNNEL_STAGES))
            .groupBy(hour.alias("hour"))
            .agg(*[F.count_if(kind == stage).alias(name) for stage, name in zip(FUNNEL_STAGES, _COUNTS)]))


def start_event_funnel(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files of ``source`` into ``output_dir``.

    The ids seen so far are the query's state and live in ``checkpoint_dir``.
    They grow with the number of events, so a long-running job should keep
    them in the RocksDB state store.
    """
    reader = spark.readStream.schema(S.SCHEMAS[S.EVENTS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = (conform(reader.parquet(source), S.EVENTS)
             .select("event_id", "event_type", "event_timestamp").dropDuplicates(["event_id"]))
    out = output_dir.rstrip("/")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_funnel(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = fresh.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_event_funnel(spark: SparkSession, output_dir: str) -> DataFrame:
    """The hourly table as of the last finished batch."""
    schema = ", ".join(["hour timestamp_ntz", *[f"{name} long" for name in _COUNTS]])
    return (spark.read.schema(schema).parquet(output_dir)
            .groupBy("hour").agg(*[F.sum(name).alias(name) for name in _COUNTS]))


def run_event_funnel(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available now, then return the hourly table."""
    start_event_funnel(spark, source, output_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return read_event_funnel(spark, output_dir)


HOURLY_FUNNEL_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views, COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'wishlist') AS wishlists, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM (SELECT DISTINCT ON (event_id) * FROM shop_events)
WHERE event_type IN ('view', 'cart', 'wishlist', 'purchase') GROUP BY 1
"""
