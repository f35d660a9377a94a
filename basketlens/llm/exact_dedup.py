"""Exact duplicates by composable polynomial fingerprints.

A text is cut into byte chunks that tasks hash on their own. The hash of a
concatenation follows from the hashes of its parts, ``H(AB) = H(A) p^|B| +
H(B)``, so each chunk adds its hash, shifted by the number of bytes behind it,
to the text's fingerprint, in any order and from any task. Texts with equal
fingerprints are then compared chunk by chunk before they count as equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.common import bitmap, maybe_in, read_table, settled, surely_not_in

CHUNK_BYTES = 1 << 16
_MODULUS = (1 << 31) - 1
_BASES = (1_103_515_245, 1_566_083_941)


def _descending_powers(base: int, n: int) -> np.ndarray:
    powers = [1]
    for _ in range(n - 1):
        powers.append(powers[-1] * base % _MODULUS)
    return np.array(powers[::-1], dtype=np.uint64)


_POWERS: list[np.ndarray] = []


def chunk_hashes(chunk: bytes, bytes_after: int) -> tuple[int, int]:
    """The chunk's share of the two fingerprints of a text that goes on for
    ``bytes_after`` more bytes; the shares of all chunks are summed."""
    if not _POWERS:
        _POWERS.extend(_descending_powers(base, CHUNK_BYTES) for base in _BASES)
    data = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    tail = len(_POWERS[0]) - len(data)
    return tuple(int(np.dot(data, powers[tail:])) % _MODULUS * pow(base, bytes_after, _MODULUS) % _MODULUS
                 for base, powers in zip(_BASES, _POWERS))


@F.pandas_udf(StructType([StructField("a", LongType()), StructField("b", LongType())]))
def _shares(chunk: pd.Series, bytes_after: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([chunk_hashes(c, n) for c, n in zip(chunk, bytes_after)], columns=["a", "b"])


def normalised(text: Column) -> Column:
    """The text with each run of white space (bytes 32 and 9 to 13) as one
    space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk of ``body`` (binary), an empty text having one."""
    size = F.octet_length("body")
    last = F.greatest(F.floor((size - 1) / F.lit(CHUNK_BYTES)), F.lit(0)).cast("int")
    return (texts.withColumn("n_bytes", size)
            .withColumn("part", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("chunk", F.substring("body", F.col("part") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
            .drop("body"))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per distinct (key, text): doc_id, text_sha256, n_bytes, fp_a, fp_b and
    ``copies``, the number of rows that hold this very pair."""
    body = docs.select(F.col(key).alias("doc_id"), normalised(F.col(text)).cast("binary").alias("body"))
    parts = _chunks(body.withColumn("text_sha256", F.sha2("body", 256)))
    after = F.greatest(F.col("n_bytes") - (F.col("part") + 1) * CHUNK_BYTES, F.lit(0)).cast("long")
    shares = parts.select("doc_id", "text_sha256", "n_bytes", "part", _shares("chunk", after).alias("h"))
    copies = F.count_if(F.col("part") == 0)
    share = lambda name: F.expr(f"(sum(h.{name}) div count_if(part = 0)) % {_MODULUS}")
    return (shares.groupBy("doc_id", "text_sha256", "n_bytes")
            .agg(share("a").alias("fp_a"), share("b").alias("fp_b"), copies.alias("copies")))


def _unequal(docs: DataFrame, groups: DataFrame, prints: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprints whose texts differ after all, found by comparing chunks."""
    members = prints.join(groups.where("texts > 1").select("fp_a", "fp_b", "n_bytes"), ["fp_a", "fp_b", "n_bytes"])
    members = members.select("doc_id", "text_sha256", "fp_a", "fp_b")
    body = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("raw"))
    body = (maybe_in(body, "doc_id", bitmap(members, "doc_id"))
            .select("doc_id", normalised(F.col("raw")).cast("binary").alias("body"))
            .withColumn("text_sha256", F.sha2("body", 256)))
    parts = _chunks(body.join(members, ["doc_id", "text_sha256"]))
    return (parts.groupBy("fp_a", "fp_b", "n_bytes", "part")
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .where("low != high").select("fp_a", "fp_b", "n_bytes").distinct())


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256,
    n_bytes.

    Texts are equal when they agree after each run of white space became one
    space; null is an empty text. Of equal texts the row with the smallest key
    stays (``kept``); a null key sorts first, and of fully repeated rows one
    stays. Columns of ``docs`` other than the two named are not read.
    """
    prints = settled(fingerprints(docs, key, text))
    groups = prints.groupBy("fp_a", "fp_b", "n_bytes").agg(F.count(F.lit(1)).alias("texts"))
    differ = settled(_unequal(docs, groups, prints, key, text)).withColumn("differ", F.lit(True))
    same = ["fp_a", "fp_b", "n_bytes", "told_apart"]
    prints = (prints.join(differ, ["fp_a", "fp_b", "n_bytes"], "left")
              .withColumn("told_apart", F.when(F.col("differ"), F.col("text_sha256")).otherwise("")))
    sizes = prints.groupBy(*same).agg(F.min(F.struct("doc_id", "text_sha256")).alias("first"),
                                      F.sum("copies").alias("group_size"))
    rows = prints.join(sizes, same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                       ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).alias("kept"),
                       "text_sha256", F.col("n_bytes").cast("long").alias("n_bytes"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the smallest key's.

    Only rows whose key belongs to a group with copies are shuffled.
    """
    found = settled(find_copies(docs, key, text).select(F.col("doc_id").alias(key), "text_sha256", "kept"))
    marks = settled(bitmap(found.where("not kept"), key))
    kept = found.where("kept").select(F.struct(F.col(key)).alias("_key"), F.col("text_sha256").alias("_sha"))
    perhaps = (maybe_in(docs, key, marks)
               .select(F.struct("*").alias("row"), F.struct(F.col(key)).alias("_key"),
                       F.sha2(normalised(F.col(text)).cast("binary"), 256).alias("_sha"))
               .join(kept, ["_key", "_sha"], "left_semi").dropDuplicates(["_key", "_sha"]))
    return surely_not_in(docs, key, marks).union(perhaps.select("row.*"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return find_copies(read_table(spark, source_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256, strlen(body) AS n_bytes
FROM t WINDOW same AS (PARTITION BY body)
"""
