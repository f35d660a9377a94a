"""Finds benchmark passages inside documents, with a few edits allowed.

If a passage of n characters occurs with at most k edits, text and passage
share at least ``n - q + 1 - k q`` character q-grams (the q-gram lemma), all on
diagonals at most k apart. Shared q-grams are therefore counted in overlapping
bands of diagonals; a band with enough of them is checked by banded alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import in_small_batches, read_table

GRAM = 8
EDIT_PERCENT = 10
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def folded(text: str | None) -> str:
    """Lower case with every run of white space as one space, ends trimmed."""
    return " ".join((text or "").lower().split())


def edit_budget(n: int) -> int:
    """Edits allowed for a passage of ``n`` characters: ``EDIT_PERCENT`` of its
    length, or fewer where the lemma would ask for no shared q-gram at all."""
    return max(0, min(n * EDIT_PERCENT // 100, (n - GRAM) // GRAM))


def _grams(text: str) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` characters, from doubling steps."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if len(codes) < GRAM:
        return codes[:0]
    for step, factor in zip((1, 2, 4), _FACTORS):
        codes = codes[:-step] * factor + codes[step:]
        codes ^= codes >> np.uint64(29)
    return codes * _FACTORS[0]


def banded_distance(passage: str, text: str, low: int, high: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into some stretch of ``text``, and where
    that stretch ends; above ``budget``, budget + 1 and -1.

    Only alignments on the diagonals ``low`` to ``high`` count: character i of the
    passage meets characters i + low to i + high of the text. Each row of the
    table holds these cells alone.
    """
    at = text.find(passage, max(low, 0), max(high + len(passage), 0))
    if at >= 0:
        return 0, at + len(passage)
    there = np.full(len(passage) + high - low + 1, -1, dtype=np.int64)
    codes = np.frombuffer(text[max(low, 0):max(high + len(passage), 0)].encode("utf-32-le", "surrogatepass"), dtype="<u4")
    there[max(-low, 0):max(-low, 0) + len(codes)] = codes
    ramp = np.arange(high - low + 1)
    outside = budget + 1
    row = np.where((ramp + low >= 0) & (ramp + low <= len(text)), 0, outside)
    for number, char in enumerate(passage, 1):
        best = row + (there[number - 1:number + high - low] != ord(char))
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        ends = ramp + low + number
        best[(ends < 0) | (ends > len(text))] = outside
        row = np.minimum.accumulate(best - ramp) + ramp
        if row.min() > budget:
            return budget + 1, -1
    row[ramp + low + len(passage) > len(text)] = outside
    end = int(row.argmin())
    return (int(row[end]), low + end + len(passage)) if row[end] <= budget else (budget + 1, -1)


class PassageIndex:
    """Passages with the q-grams that lead to them."""

    def __init__(self, passages: list[tuple[str, str]]):
        self.ids = [name for name, _ in passages]
        self.texts = [folded(text) for _, text in passages]
        grams = [_grams(text) for text in self.texts]
        lengths = np.array([len(text) for text in self.texts], dtype=np.int64)
        budgets = np.array([edit_budget(n) for n in lengths], dtype=np.int64)
        self.budgets, self.needed = budgets, np.maximum(lengths - GRAM + 1 - budgets * GRAM, 1)
        self.least = int(self.needed.min()) if len(grams) else 1
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, dtype=np.int64)])
        values = np.concatenate(grams or [np.zeros(0, dtype=np.uint64)])
        order = np.argsort(values, kind="stable")
        self.owner, self.offset = owner[order], offset[order]
        self.values, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.values >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = [i for i, text in enumerate(self.texts) if 0 < len(text) < GRAM]

    def _regions(self, grams: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, first diagonal, last diagonal) of the bands with enough q-grams.

        Neighbouring bands overlap by half, so any alignment within the budget
        lies wholly in one of them."""
        places = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        if len(places) < self.least:
            return []
        slot = np.minimum(np.searchsorted(self.values, grams[places]), len(self.values) - 1)
        real = self.values[slot] == grams[places]
        places, slot = places[real], slot[real]
        times = self.count[slot]
        entry = np.repeat(self.first[slot] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        passage = self.owner[entry]
        enough = np.bincount(passage, minlength=len(self.needed)) >= self.needed
        if not enough.any():
            return []
        some = enough[passage]
        passage, diagonal = passage[some], np.repeat(places, times)[some] - self.offset[entry[some]]
        width = self.budgets[passage] + 1
        band = diagonal // width
        span = int(len(grams) + max(map(len, self.texts)) + 4)
        key = np.concatenate([passage * 2 * span + band + span, passage * 2 * span + band - 1 + span])
        found, shared = np.unique(key, return_counts=True)
        which = found // (2 * span)
        keep = shared >= self.needed[which]
        which, band = which[keep], found[keep] % (2 * span) - span
        return [(int(p), int(b * (self.budgets[p] + 1)), int((b + 2) * (self.budgets[p] + 1) - 1)) for p, b in zip(which, band)]

    def search(self, text: str | None) -> list[tuple[str, int, int]]:
        """(passage id, edits, end) of each passage that the text contains."""
        text, best = folded(text), {}
        for passage in self.short:
            if found := re.search(rf"(?<!\w){re.escape(self.texts[passage])}(?!\w)", text):
                best[passage] = (0, found.end())
        if len(text) >= GRAM and len(self.values):
            for passage, low, high in self._regions(_grams(text)):
                budget = int(self.budgets[passage])
                edits, end = banded_distance(self.texts[passage], text, low, high, budget)
                if edits < best.get(passage, (budget + 1,))[0]:
                    best[passage] = (edits, end)
        return [(self.ids[passage], edits, end) for passage, (edits, end) in sorted(best.items())]


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The passages in lists of at most about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    rows = benchmark.select(F.col(key).cast("string").alias("k"), F.col(text).alias("t")).where("t is not null").distinct()
    for row in rows.toLocalIterator():
        block.append((row["k"], row["t"]))
        size += len(row["t"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark passage that it contains: doc_id,
    item_id, edits, end_char (in the text with white space folded).

    Case and white space don't count. Passages of fewer than ``GRAM`` characters
    must stand between words. The benchmark is searched in blocks of
    bounded size, each in one pass over the documents. Null or empty texts and
    passages match nothing; repeated document rows give repeated results.
    """
    spark = docs.sparkSession
    rows = in_small_batches(docs).select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id string, item_id string, edits int, end_char long"
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_key, item_text):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = PassageIndex(shared.value)
            for batch in batches:
                hits = [(name, *hit) for name, body in zip(batch["doc_id"], batch["text"]) for hit in index.search(body)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "edits", "end_char"])

        found = found.union(rows.mapInPandas(search, schema))
    return found.select(F.col("doc_id").cast(docs.schema[key].dataType).alias("doc_id"),
                        F.col("item_id").cast(benchmark.schema[item_key].dataType).alias("item_id"), "edits", "end_char")


def leaked_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the passages."""
    return find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
