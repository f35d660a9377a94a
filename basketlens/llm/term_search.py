"""Ranks all documents for each of many items by the terms that they share.

No index of the documents is built. The terms of all items form one automaton
(Aho-Corasick) that every worker gets and that finds each occurrence in one pass
over a text. A term stands between two separators in it, so it never matches
inside a longer term; neighbouring terms share theirs. What the automaton finds
leads to the items that hold the term. A first pass over the documents counts how
many hold each term, a second one scores them, and each task passes on only the
best documents of each item.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from basketlens.llm.common import read_table

TOP = 50
BLOCK_TERMS = 200_000
SALTS = 64
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PENDING = 1_000_000
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _letters(folded: bytes) -> str:
    """Folded UTF-8 bytes as the automaton takes them, one character for each byte."""
    return f" {folded.decode('latin-1')} "


@dataclass
class TermAutomaton:
    """The terms of a block of items. ``items[t]`` holds the items with term t."""

    automaton: ahocorasick.Automaton
    items: list[np.ndarray]
    n_items: int

    @classmethod
    def of(cls, terms_by_item: list[list[str]]) -> TermAutomaton:
        owners: dict[str, list[int]] = {}
        for item, terms in enumerate(terms_by_item):
            for term in terms:
                owners.setdefault(term, []).append(item)
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(owners):
            automaton.add_word(_letters(term.encode("utf-8")), number)
        automaton.make_automaton()
        return cls(automaton, [np.array(each) for each in owners.values()], len(terms_by_item))

    def count(self, text: str | None) -> tuple[int, Counter]:
        """How many terms a text has, and how often it has each term of the items."""
        folded = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
        return len(folded.split()), Counter(map(itemgetter(1), self.automaton.iter(_letters(folded))))


@dataclass
class Weights:
    """What scores need to know of all documents: how many have terms, how many
    terms they have together, and the weight of each term of the items."""

    documents: int
    terms: int
    weight: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, found) -> Weights:
        """Count ``texts``; only one number for each term of the items reaches the driver."""
        size = len(found.value.items)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            holders, documents, terms = np.zeros(size, dtype=np.int64), 0, 0
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    n, counts = found.value.count(text)
                    documents, terms = documents + (n > 0), terms + n
                    holders[list(counts)] += 1
            rows = np.concatenate([holders, [documents, terms]])
            met = np.flatnonzero(rows)
            yield pa.record_batch({"number": pa.array(met, pa.int64()), "n": pa.array(rows[met], pa.int64())})

        summed = texts.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
        totals = {row["number"]: row["n"] for row in summed.collect()}
        documents = totals.get(size, 0)
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(size)]
        return cls(documents, totals.get(size + 1, 0), np.array(weight, dtype=np.int64))


class BestDocuments:
    """The best documents of each item among those seen so far."""

    def __init__(self, n_items: int, key: pa.DataType, top: int):
        self.schema = pa.schema([("item", pa.int32()), ("doc_id", key), ("score", pa.int64())])
        self.top, self.kept = top, self.schema.empty_table()
        self.floor = np.ones(n_items, dtype=np.int64)
        self.pending, self.size = [], 0

    def add(self, keys: pa.Array, rows: list[int], items: list[np.ndarray], scores: list[np.ndarray]) -> None:
        """Take in scores of at least ``floor``: for each of ``rows`` of ``keys``, items and scores."""
        if not rows:
            return
        at = np.repeat(rows, [len(each) for each in items])
        self.pending.append(pa.table([pa.array(np.concatenate(items), pa.int32()), keys.take(pa.array(at)),
                                      pa.array(np.concatenate(scores), pa.int64())], schema=self.schema))
        self.size += len(at)
        if self.size >= _PENDING:
            self.settle()

    def settle(self) -> None:
        """Keep the ``top`` best documents of each item; equal scores go by key, nulls last."""
        every = pa.concat_tables([self.kept, *self.pending])
        every = every.take(pc.sort_indices(every, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        items = every["item"].to_numpy()
        place = np.arange(len(items)) - np.searchsorted(items, items)
        self.kept = every.take(pa.array(np.flatnonzero(place < self.top)))
        full = np.flatnonzero(place == self.top - 1)
        self.floor[items[full]] = every["score"].to_numpy()[full]
        self.pending, self.size = [], 0


def _scores(counts: Counter, n: int, found: TermAutomaton, weights: Weights) -> np.ndarray:
    """A text's score for every item, in whole numbers."""
    terms = np.fromiter(counts.keys(), dtype=np.int64, count=len(counts))
    times = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    length = 100 - 50 + 50 * n * weights.documents // weights.terms
    shares = weights.weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * length))
    holders = [found.items[t] for t in terms]
    scores = np.zeros(found.n_items, dtype=np.int64)
    np.add.at(scores, np.concatenate(holders), np.repeat(shares, [len(each) for each in holders]))
    return scores


def _best_documents(texts: DataFrame, terms_by_item: list[list[str]], top: int) -> DataFrame:
    """(item, doc_id, score) of each task's best documents; ``item`` is a place in the list."""
    context, key = texts.sparkSession.sparkContext, texts.schema["doc_id"].dataType
    found = context.broadcast(TermAutomaton.of(terms_by_item))
    weights = context.broadcast(Weights.of(texts, found))
    arrow_key = to_arrow_type(key)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(found.value.n_items, arrow_key, top)
        for batch in batches:
            rows, items, scores = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                n, counts = found.value.count(text)
                if counts:
                    every = _scores(counts, n, found.value, weights.value)
                    high = np.flatnonzero(every >= best.floor)
                    if len(high):
                        rows.append(row)
                        items.append(high)
                        scores.append(every[high])
            best.add(batch.column("doc_id").cast(arrow_key), rows, items, scores)
        best.settle()
        yield from best.kept.to_batches()

    schema = StructType([StructField("item", IntegerType()), texts.schema["doc_id"], StructField("score", LongType())])
    return texts.mapInArrow(search, schema)


def _first(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, list[str]]]]:
    """Items with their distinct terms, in lists of about ``BLOCK_TERMS`` terms."""
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    terms = items.select(F.col(key).alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    block, size = [], 0
    for item, rows in groupby(terms.distinct().orderBy("item", "term").toLocalIterator(), key=itemgetter("item")):
        block.append((item, [row["term"] for row in rows]))
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_matches(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; only A-Z are lower-cased. Rare terms weigh more, repeated ones ever
    less, and long documents score lower; documents that share no term with an
    item are never listed. Equal scores go by the document's key, nulls last.

    Every row of ``docs`` counts, repeated ones too; null and empty texts have no
    terms. Rows of ``items`` with equal keys, or with null keys, are one item with
    the terms of all their texts. Items are searched in blocks of bounded size,
    each in two passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    item_type = items.schema[item_key].dataType
    names = StructType([StructField("item", IntegerType()), StructField("item_id", item_type)])
    result = None
    for block in _blocks(items, item_key, item_text):
        found = _best_documents(texts, [terms for _, terms in block], top)
        found = _first(found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), top, "item", "salt")
        named = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(block)], names)
        ranked = _first(found, top, "item").join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
        result = ranked if result is None else result.union(ranked)
    if result is None:
        columns = [names["item_id"], StructField("rank", IntegerType()), texts.schema["doc_id"], StructField("score", LongType())]
        return spark.createDataFrame([], StructType(columns))
    return result


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return best_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH d AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), q AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM d GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d WHERE term IN (SELECT term FROM q) GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, totals GROUP BY term, docs),
scored AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM q JOIN tf USING (term) JOIN w USING (term) JOIN sizes USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""
