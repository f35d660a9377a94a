"""Streaming review analysis.

Reviews arrive as Parquet files in a folder (or matching a glob). Each
micro-batch is analysed with the saved classifier and written to its own
``batch_id=N`` folder of the output table, replacing that folder. The query's
checkpoint records which files each batch read, so after a stop the last
unfinished batch is read again and rewrites the same folder: no output row
is lost or repeated. Rows are analysed one by one, with no window, watermark
or state, so late reviews are handled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.sentiment import SentimentModel, analyze_reviews
from basketlens.sources import schemas as S
from basketlens.sources.loader import conform


def start_review_analysis(spark: SparkSession, source: str, model: SentimentModel,
                          output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` into ``output_dir``.

    ``model`` is loaded once by the caller (normally from the model store)
    and shared by every batch; it is never refitted here.
    """
    reader = spark.readStream.schema(S.SCHEMAS[S.REVIEWS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = conform(reader.parquet(source), S.REVIEWS)
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        analyze_reviews(model, batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ANALYSIS_SCHEMA = ("review_id string, sentiment string, confidence_pct double, "
                   "aspects map<string,string>, complaints array<string>, "
                   "top_terms array<struct<term:string,value:double>>")


def read_review_analysis(spark: SparkSession, output_dir: str) -> DataFrame:
    """The output table: every analysed row, without the batch column; empty
    when no batch has been written yet."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], ANALYSIS_SCHEMA)
    return spark.read.parquet(output_dir).drop("batch_id")


def run_review_analysis(spark: SparkSession, source: str, model: SentimentModel,
                        output_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available now, then return the output table."""
    query = start_review_analysis(spark, source, model, output_dir, checkpoint_dir,
                                  max_files_per_trigger)
    query.awaitTermination()
    return read_review_analysis(spark, output_dir)
