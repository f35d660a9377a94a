"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one a period later
and which no neighbouring word extends. Words are appended to a growing
sequence. As soon as a block whose length is a power of two is complete, a
catcher waits for it: while further words arrive, it compares the newest words,
as many as the block has, with the block. A match at a distance of one to two
block lengths, and again at twice the distance, is a square that repeats, and
squares of one period merge into a run. Any run of four periods or more holds
such a block, so none is missed.

The comparisons are made for many texts and for all catchers of one block
length at a time, on arrays of block hashes. Runs are then measured on the
words themselves, so a shared hash can't invent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import in_groups
from basketlens.llm.shingles import mix

MIN_PERIODS = 4
MIN_WORDS = 6
_MATRIX_CELLS = 1 << 22


@dataclass
class Squares:
    """The runs found so far in a sequence of words and which of them reaches
    furthest from each word on."""

    words: np.ndarray
    runs: dict[tuple[int, int], int] = field(default_factory=dict)

    def __post_init__(self):
        self.reach = np.zeros(len(self.words), dtype=np.int64)
        self.period = np.ones(len(self.words), dtype=np.int64)

    def known(self, at: np.ndarray, period: int | np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether a run that was found explains why the stretches from ``at`` to ``end`` repeat."""
        return (self.reach[at] >= end) & (period % self.period[at] == 0)

    def _equal_words(self, at: int, period: int, step: int) -> int:
        """How many words from ``at`` on, going by ``step``, equal those a period later."""
        count, width = 0, 16
        while True:
            near = at + step * count
            room = len(self.words) - period - near if step > 0 else near + 1
            size = min(width, max(room, 0))
            here = self.words[near:near + size] if step > 0 else self.words[near - size + 1:near + 1][::-1]
            there = (self.words[near + period:near + period + size] if step > 0
                     else self.words[near + period - size + 1:near + period + 1][::-1])
            differ = np.flatnonzero(here != there)
            if len(differ) or not size:
                return count + (int(differ[0]) if len(differ) else 0)
            count, width = count + size, width * 2

    def merge(self, at: int, period: int) -> None:
        """Extend a square with this period that holds the word ``at`` to its whole run."""
        start = at - self._equal_words(at - 1, period, -1)
        end = at + self._equal_words(at, period, 1) + period
        if end - start < 2 * period:
            return
        self.runs.setdefault((start, end), period)
        further = self.reach[start:end] < end
        self.reach[start:end][further] = end
        self.period[start:end][further] = period


def _caught(hashes: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block start, distance) of every complete block of ``size`` words that
    comes again one to two block lengths later and once more as far behind."""
    blocks = np.arange(0, len(hashes), size)
    later = np.concatenate([hashes, np.zeros(2 * size, dtype=np.uint64)])
    windows = np.lib.stride_tricks.sliding_window_view(later[size:], size)
    for first in range(0, len(blocks), max(1, _MATRIX_CELLS // size)):
        some = blocks[first:first + max(1, _MATRIX_CELLS // size)]
        row, distance = np.nonzero(windows[some] == hashes[some][:, None])
        at, distance = some[row], distance + size
        inside = at + 2 * distance < len(hashes)
        at, distance = at[inside], distance[inside]
        again = hashes[at + 2 * distance] == hashes[at]
        yield at[again], distance[again]


def find_runs(words: np.ndarray, longest: int | None = None, min_periods: int = MIN_PERIODS,
              min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers, by
    start and period. ``period`` is the smallest one of the run, and the length
    is at least ``min_words`` and ``min_periods`` (4 or more) periods. No run may
    be longer than ``longest`` words."""
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods can't be found")
    found, size = Squares(words), 1
    hashes = mix(words.astype(np.uint64) + np.uint64(1))
    while size * min_periods <= (len(words) if longest is None else longest) and len(hashes) > 2 * size:
        for at, distance in _caught(hashes, size):
            fresh = ~found.known(at, distance, at + 2 * distance + size)
            for start, period in zip(at[fresh].tolist(), distance[fresh].tolist()):
                if not found.known(start, period, start + 2 * period + size):
                    found.merge(start, period)
        hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.runs.items()
                  if end - start >= max(min_words, min_periods * period))


def _split(texts: list[str]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words and runs of each text. All texts form one sequence; a number
    that no word has stands between two of them."""
    numbers: dict[bytes, int] = {}
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    lengths = np.array([len(each) for each in words], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    sequence = np.empty(starts[-1], dtype=np.int64)
    for at, each in zip(starts, words):
        sequence[at:at + len(each)] = [numbers.setdefault(word, len(numbers)) for word in each]
    sequence[starts[1:] - 1] = len(numbers) + np.arange(len(words))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for start, length, period in find_runs(sequence, int(lengths.max(initial=0))):
        owner = int(np.searchsorted(starts, start, side="right")) - 1
        runs[owner].append((start - int(starts[owner]), length, period))
    yield from zip(words, runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of every run, words joined by a space."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


def _report(texts: Iterable[str | None]) -> Iterator[tuple]:
    for group in in_groups(texts):
        for words, runs in _split(group):
            top = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            yield (len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
                   hashlib.sha256(listed.encode()).hexdigest(), collapse(words, runs).decode("utf-8", "surrogatepass"))


_COLUMNS = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed"]


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_runs; start, length, period and
    exponent_milli (1000 * length / period) of the run with most periods, null if
    there is no run; runs_sha256 (of a line ``start,length,period`` for each run)
    and collapsed, the text with one period of every run.

    Words are runs of characters other than the space and the control characters
    9 to 13, compared exactly. A run has ``MIN_PERIODS`` periods and ``MIN_WORDS``
    words or more. Null and empty texts have no words and an empty ``collapsed``.
    Repeated rows are all returned; other columns of ``docs`` are not read.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame(list(_report(batch["text"])), columns=_COLUMNS)
            made = made.astype({name: "Int64" for name in _COLUMNS[:5]})
            yield pd.concat([batch[["doc_id"]], made], axis=1)

    rows = docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    found = rows.mapInPandas(report, "doc_id string, n_runs long, start long, length long, period long, "
                                     "exponent_milli long, runs_sha256 string, collapsed string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[key].dataType))
