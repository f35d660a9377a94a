"""The analytics warehouse: ten Parquet tables in one folder, and a SQL
runner for reports over them.

The warehouse holds the six raw tables (reviews with their sentiment scores)
and four derived tables. Each write replaces the table as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.schemas import SOURCE_TABLES

DERIVED_TABLES = ("rfm_segments", "customer_clv", "churn_predictions", "product_health")
WAREHOUSE_TABLES = SOURCE_TABLES + DERIVED_TABLES


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """Write one table, replacing any earlier version; returns its path."""
    path = table_path(warehouse_dir, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; a stopped write leaves no mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def register_tables(spark: SparkSession, paths: Mapping[str, str]) -> list[str]:
    """Register each existing Parquet path as a temporary view of its name."""
    registered = []
    for name, path in paths.items():
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def register_warehouse(spark: SparkSession, warehouse_dir: str,
                       names: Iterable[str] = WAREHOUSE_TABLES) -> list[str]:
    """Register the finished tables in ``warehouse_dir`` as views."""
    paths = {n: table_path(warehouse_dir, n) for n in names}
    return register_tables(spark, {n: path for n, path in paths.items() if is_complete(spark, path)})


def warehouse_sql(spark: SparkSession, warehouse_dir: str, sql: str,
                  args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``sql`` over the warehouse tables, with named parameters bound.

    Values are passed as ``:name`` parameters, never spliced into the text.
    """
    register_warehouse(spark, warehouse_dir)
    return spark.sql(sql, args=dict(args) if args else None)
