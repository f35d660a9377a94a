"""Stable shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone. There
is no ring or table to keep, and adding a shard moves rows only into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from basketlens.llm.common import read_table, settled

SLOT_BLOCKS = 1024


def jump(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit hash among ``shards`` shards."""
    state = hashes.astype(np.uint64)
    shard, after = np.zeros(len(state), dtype=np.int64), np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = after[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        after[live] = ((shard[live] + 1) * (float(1 << 31) / step)).astype(np.int64)
        live = live[after[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column; a null key has a shard like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf(IntegerType())
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(dtype=np.int64), shards).astype(np.int32))

    return assign(F.xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, size (UTF-8 bytes of the text plus 1),
    text_crc32, law (``key``), shard, slot, grown_shard (with one shard more).

    Slots number the rows of a shard from 0 without gaps. They are counted in
    blocks of a shard and repeated rows are counted together, so neither a
    large shard nor a frequent key is numbered in one task. A null text has
    size 1 and the checksum of an empty text.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = (docs.select(F.col(key).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                        F.crc32(body).alias("text_crc32"))
            .groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("shard", shard_of(F.col("doc_id"), shards))
            .withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(SLOT_BLOCKS)).cast("int")))
    rows = settled(rows)
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("shard", "block").agg(F.sum("copies").alias("n"))
             .select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    before = (Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("base") + F.coalesce(F.sum("copies").over(before), F.lit(0))
    return (rows.join(F.broadcast(bases), ["shard", "block"]).withColumn("first", first)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards."""
    return assign_shards(read_table(spark, source_dir, "documents"), 8)
