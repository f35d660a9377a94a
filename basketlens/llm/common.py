"""Helpers shared by the text operations: reading, settling and filtering."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import shared_dir

BITMAP_BITS = 1 << 26
GROUP_CHARS = 1_000_000
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting what its session hands to a Python worker at once.

    Spark limits such batches by rows first, and 10,000 long texts fill hundreds
    of megabytes once a worker has unpacked them. The session keeps the limit of
    about ``BATCH_BYTES``; results don't depend on it.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def return_free_memory() -> None:
    """Give memory that nothing uses any more back to the system. Allocators keep
    it for the process, and a Python worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def tidy(function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable:
    """``function`` for ``mapInPandas``, returning free memory after each batch and at the end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for made in function(batches):
            yield made
            del made
            return_free_memory()
        return_free_memory()

    return run


def in_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts, null as empty, in lists of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once for each row."""
    return F.transform(F.array(value), use)[0]


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later uses neither repeat the work nor depend on the executors that did it.
    """
    folder = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _bit(value: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(bits))


def _flag(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))


def bitmap(keys: DataFrame, key: str, bits: int = BITMAP_BITS) -> DataFrame:
    """A membership bitmap of ``key``: at most ``bits / 64`` rows, however many keys."""
    bit = _bit(F.col(key), bits)
    return (keys.select(F.shiftright(bit, 6).alias("_word"),
                        _flag(bit).alias("_bits"))
            .groupBy("_word").agg(F.bit_or("_bits").alias("_bits")))


def maybe_in(df: DataFrame, key: str, members: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Rows of ``df`` whose ``key`` is probably set in the bitmap ``members``.

    Keeps every row that is a member and few others, without a shuffle of
    ``df``: only the bitmap, whose size is bounded by ``bits``, is broadcast.
    """
    bit = _bit(df[key], bits)
    return (df.join(F.broadcast(members), F.shiftright(bit, 6) == members["_word"])
            .where(members["_bits"].bitwiseAND(_flag(bit)) != 0).select(*[df[c] for c in df.columns]))


def surely_not_in(df: DataFrame, key: str, members: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """The rows of ``df`` that ``maybe_in`` leaves out."""
    bit = _bit(df[key], bits)
    return (df.join(F.broadcast(members), F.shiftright(bit, 6) == members["_word"], "left")
            .where(F.coalesce(members["_bits"].bitwiseAND(_flag(bit)) == 0, F.lit(True)))
            .select(*[df[c] for c in df.columns]))


def marked(df: DataFrame, key: str, members: DataFrame, name: str, bits: int = BITMAP_BITS) -> DataFrame:
    """``df`` with a boolean column ``name``: whether its ``key`` is in ``members``.

    One bitmap marks the members and another all other keys of ``df``. Only
    rows that both match are shuffled for the exact check. A null is no member.
    """
    members = settled(members.select(F.col(key).cast(df.schema[key].dataType)).where(F.col(key).isNotNull()).distinct())
    others = df.select(key).where(F.col(key).isNotNull()).join(members, key, "left_anti")
    bit, found, flags = _bit(F.col(key), bits), df, []
    for number, keys in enumerate((members, others)):
        words = settled(bitmap(keys, key, bits)).toDF(f"_word{number}", f"_bits{number}")
        found = found.join(F.broadcast(words), F.shiftright(bit, 6) == F.col(f"_word{number}"), "left")
        flags.append(F.coalesce(F.col(f"_bits{number}").bitwiseAND(_flag(bit)) != 0, F.lit(False)))
    unsure = found.where(flags[0] & flags[1]).select(*df.columns)
    checked = unsure.join(members.withColumn(name, F.lit(True)), key, "left")
    return (found.where(~(flags[0] & flags[1])).select(*df.columns, flags[0].alias(name))
            .union(settled(checked.select(*df.columns, F.coalesce(name, F.lit(False)).alias(name)))))


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``dropped``.

    Only rows that the bitmap can't clear are shuffled for the exact check.
    Rows with a null key stay.
    """
    dropped = settled(dropped.select(key).where(F.col(key).isNotNull()).distinct())
    marks = settled(bitmap(dropped, key))
    perhaps = maybe_in(df, key, marks).join(dropped, key, "left_anti").select(*df.columns)
    return surely_not_in(df, key, marks).union(perhaps)
