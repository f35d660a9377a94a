"""Readers for the raw shop tables.

Tables are read as they are, with every repeated, late and dirty row. Declared
columns are cast to their declared types (a no-op for typed Parquet, so
filters and column pruning still reach the scan); other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlens.sources import schemas as S


class MissingColumnError(ValueError):
    """A source table lacks a column that the jobs need."""


def _check_columns(df: DataFrame, table: str) -> None:
    missing = [c for c in S.REQUIRED[table] if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check required columns and cast declared ones to their types."""
    _check_columns(df, table)
    declared = {f.name: f.dataType for f in S.SCHEMAS[table].fields}
    cols = []
    for name in df.columns:
        dtype = declared.get(name)
        if dtype is not None and df.schema[name].dataType != dtype:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from CSV files with a header line, columns matched by name.

    Quoted values keep line breaks, quotes, backslashes and outer spaces; an empty
    field is null. A record with too few or too many fields, a value that doesn't fit
    its column's type, and files whose headers differ are errors, raised when the
    rows are read. A quoted value may hold line breaks, so each file is read by one
    task: large exports should come as several files in one folder.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("mode", "FAILFAST").option("enforceSchema", False).option("columnPruning", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    df = reader.csv(path)
    _check_columns(df, table)
    declared = {f.name: f.dataType for f in S.SCHEMAS[table].fields}

    def typed(name: str) -> Column:
        text = F.nullif(F.col(name), F.lit(""))
        if name not in declared or declared[name] == StringType():
            return text.alias(name)
        value = text.try_cast(declared[name])
        wrong = F.raise_error(F.concat(F.lit(f"{table}.{name} holds a value of another type: "), text))
        return F.when(text.isNotNull() & value.isNull(), wrong.cast(declared[name])).otherwise(value).alias(name)

    return df.select(*map(typed, df.columns))


def read_source(spark: SparkSession, source_dir: str, table: str,
                fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``source_dir`` in Parquet or CSV."""
    path = source_path(source_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        return read_csv(spark, path, table)
    else:
        raise ValueError(f"unsupported source format: {fmt}")
    return conform(df, table)


# What is left of the reviews in a CSV export: an empty text becomes null.
TYPED_REVIEWS_SQL = """
SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id, nullif(product_id, '') AS product_id,
       rating, nullif(review_text, '') AS review_text, review_date FROM shop_reviews
"""


@dataclass
class ShopTables:
    """The six raw tables of one shop, read lazily from one folder."""

    spark: SparkSession
    source_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name, self.fmt)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self.table(S.USERS)

    @property
    def orders(self) -> DataFrame:
        return self.table(S.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.table(S.ORDER_ITEMS)

    @property
    def products(self) -> DataFrame:
        return self.table(S.PRODUCTS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(S.REVIEWS)

    @property
    def events(self) -> DataFrame:
        return self.table(S.EVENTS)


def load_shop_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> ShopTables:
    """All six raw tables of ``source_dir``; each is checked on first use."""
    return ShopTables(spark, source_dir, fmt)


def source_row_counts(tables: ShopTables) -> DataFrame:
    """One row per raw table with the number of rows read, nothing dropped."""
    frames = [
        tables.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in S.SOURCE_TABLES
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in S.SOURCE_TABLES)


# Key column of each raw table, and whether rows sharing it are promised copies.
TABLE_KEYS = {
    S.USERS: "user_id", S.ORDERS: "order_id", S.PRODUCTS: "product_id",
    S.REVIEWS: "review_id", S.EVENTS: "event_id", S.ORDER_ITEMS: None,
}


def source_quality(tables: ShopTables) -> DataFrame:
    """Per raw table: rows, distinct keys, rows beyond the first per key
    (repeated exports), rows with a null key, and fully repeated rows.

    Each figure comes from one grouping per table with map-side combine.
    """
    frames = []
    for name in S.SOURCE_TABLES:
        df = tables.table(name)
        key = TABLE_KEYS[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        repeated = per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                               .alias("repeated_rows"))
        if key:
            keyed = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                           F.count_distinct(key).cast("long").alias("distinct_keys"),
                           F.count_if(F.col(key).isNull()).cast("long").alias("null_keys"))
        else:
            keyed = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                           F.lit(None).cast("long").alias("distinct_keys"),
                           F.lit(None).cast("long").alias("null_keys"))
        frames.append(keyed.unionByName(repeated, allowMissingColumns=True)
                      .agg(F.lit(name).alias("table_name"),
                           F.max("row_count").alias("row_count"),
                           F.max("distinct_keys").alias("distinct_keys"),
                           F.max("null_keys").alias("null_keys"),
                           F.max("repeated_rows").alias("repeated_rows")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _quality_sql(name: str) -> str:
    key = TABLE_KEYS[name]
    distinct = f"CAST(COUNT(DISTINCT {key}) AS BIGINT)" if key else "CAST(NULL AS BIGINT)"
    nulls = (f"CAST(COUNT(*) FILTER (WHERE {key} IS NULL) AS BIGINT)" if key
             else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
            f"{distinct} AS distinct_keys, {nulls} AS null_keys, "
            f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) "
            f"AS repeated_rows FROM {name}")


SOURCE_QUALITY_SQL = " UNION ALL ".join(_quality_sql(name) for name in S.SOURCE_TABLES)
