"""Model store: save and reload the fitted text vectoriser and classifier,
the explainer background and the churn forest.

Layout under the store folder::

    sentiment/pipeline   MLlib PipelineModel (vectoriser stages + classifier)
    sentiment/terms      Parquet (position, term, idf, coef, background_mean)
    sentiment/meta       JSON, one row: intercept and hold-out metrics
    churn/pipeline       MLlib PipelineModel (assembler + random forest)
    churn/meta           JSON, one row: hold-out metrics
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from basketlens.operators.churn import ChurnModel
from basketlens.operators.sentiment import SentimentModel

_META_COLUMNS = ("train_rows", "test_rows", "accuracy", "majority_share")
_META_SCHEMA = "train_rows bigint, test_rows bigint, accuracy double, majority_share double, intercept double"


class ModelStore:
    """Fitted models kept in one folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _meta_frame(self, metrics: dict, intercept: float | None = None):
        row = [metrics.get(c) for c in _META_COLUMNS] + [intercept]
        return self.spark.createDataFrame(
            [tuple(row)],
            _META_SCHEMA)

    def save_sentiment(self, model: SentimentModel) -> None:
        base = f"{self.path}/sentiment"
        model.pipeline.write().overwrite().save(f"{base}/pipeline")
        rows = [(i, t, idf, c, m) for i, (t, idf, c, m) in enumerate(
            zip(model.terms, model.idf, model.coefficients, model.background_mean))]
        (self.spark.createDataFrame(
            rows, "position int, term string, idf double, coef double, background_mean double")
         .coalesce(1).write.mode("overwrite").parquet(f"{base}/terms"))
        (self._meta_frame(model.metrics, model.intercept)
         .coalesce(1).write.mode("overwrite").json(f"{base}/meta"))

    def load_sentiment(self) -> SentimentModel:
        base = f"{self.path}/sentiment"
        pipeline = PipelineModel.load(f"{base}/pipeline")
        terms = self.spark.read.parquet(f"{base}/terms").orderBy("position").collect()
        meta = self.spark.read.schema(_META_SCHEMA).json(f"{base}/meta").first()
        metrics = {c: meta[c] for c in _META_COLUMNS}
        return SentimentModel(pipeline, [r["term"] for r in terms], [r["idf"] for r in terms],
                              [r["coef"] for r in terms], float(meta["intercept"]),
                              [r["background_mean"] for r in terms], metrics)

    def save_churn(self, model: ChurnModel) -> None:
        base = f"{self.path}/churn"
        model.pipeline.write().overwrite().save(f"{base}/pipeline")
        self._meta_frame(model.metrics).coalesce(1).write.mode("overwrite").json(f"{base}/meta")

    def load_churn(self) -> ChurnModel:
        base = f"{self.path}/churn"
        meta = self.spark.read.schema(_META_SCHEMA).json(f"{base}/meta").first()
        return ChurnModel(PipelineModel.load(f"{base}/pipeline"),
                          {c: meta[c] for c in _META_COLUMNS})

    def has_sentiment(self) -> bool:
        return self._exists(f"{self.path}/sentiment/meta/_SUCCESS")

    def has_churn(self) -> bool:
        return self._exists(f"{self.path}/churn/meta/_SUCCESS")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
