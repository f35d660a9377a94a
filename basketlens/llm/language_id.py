"""Language of texts, with spans for texts that mix languages.

A model of letter triples per language scores each word. The script of a
word's first letter narrows the candidates to languages seen in that script.
A Viterbi pass over a text's words, with a penalty for every switch of
language, labels its spans; the text gets the language of most of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from basketlens.llm.common import in_groups, in_small_batches, read_table

UNDETERMINED = "und"
TRAINING_ROWS = 5_000
GRAM_SLOTS = 1 << 16
SWITCH_PENALTY = 12.0
WORD_CACHE = 200_000
_WORD = re.compile(r"[^\W\d_]+")
# First code points of ranges of scripts; letters below the first are Latin.
_SCRIPT_STARTS = np.array([
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai and other scripts of Southeast Asia
    0x10A0,  # Georgian
    0x1100,  # Hangul letters, Ethiopic and smaller scripts
    0x1E00,  # Latin with marks
    0x1F00,  # Greek with marks
    0x2C00,  # smaller scripts
    0x3040,  # kana
    0x3400,  # Chinese characters
    0xAC00,  # Hangul syllables
    0xD7B0,  # all others
])
_LATIN_AGAIN = 10


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none if the text has no letter."""
    words = _WORD.findall((text or "").lower())
    return words if any(word.isalpha() for word in words) else []


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of every letter triple of the words, each word padded with a space
    on both sides; where each word's triples start; and its script."""
    codes = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 2)[:-1]])
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77F) + codes[2:] * np.uint64(0xC2B2AE3D27D))
    slots = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    inside = np.ones(len(slots), dtype=bool)
    for gap in (0, 1):
        inside[(starts + lengths + gap)[:-1]] = False
    scripts = np.searchsorted(_SCRIPT_STARTS, codes[starts + 1].astype(np.int64), side="right")
    return np.where(inside, slots, GRAM_SLOTS), starts, np.where(scripts == _LATIN_AGAIN, 0, scripts)


@dataclass
class LanguageModel:
    """Log-probabilities per language and slot, and the scripts of each language."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Words by languages: how much better than the best each language does
        (0 or less). A script that no language was seen in rules out none."""
        slots, starts, scripts = _grams(words)
        scores = np.add.reduceat(self.weights[slots], starts, axis=0)
        allowed = self.scripts[scripts]
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e3)
        return (scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on whole labelled texts.

    Rows with a null label or text are not used. About ``max_rows`` rows per
    language are taken, chosen by a hash of the text; rarer languages give all
    of theirs. The model has ``GRAM_SLOTS`` weights per language.
    """
    labelled = in_small_batches(docs).select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((GRAM_SLOTS + 1, 0)), np.zeros((len(_SCRIPT_STARTS) + 1, 0), bool))
    limits = F.create_map(*[F.lit(x) for name in languages
                            for x in (name, int(min(1.0, max_rows / counts[name]) * 2 ** 31))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2 ** 31)) <= limits[F.col("lang")])
    number = {name: i for i, name in enumerate(languages)}
    scripts_from = GRAM_SLOTS + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), scripts_from + len(_SCRIPT_STARTS) + 1), dtype=np.int64)
        for batch in batches:
            for body, name in zip(batch["text"], batch["lang"]):
                if words := words_of(body):
                    slots, _, scripts = _grams(words)
                    total[number[name]] += np.bincount(np.concatenate([slots, scripts_from + scripts]),
                                                       minlength=total.shape[1])
        row, slot = np.nonzero(total)
        yield pd.DataFrame({"row": row, "slot": slot, "n": total[row, slot]})

    summed = sample.mapInPandas(count, "row int, slot int, n long").groupBy("row", "slot").agg(F.sum("n").alias("n"))
    found = summed.toPandas()
    table = np.zeros((scripts_from + len(_SCRIPT_STARTS) + 1, len(languages)))
    table[found["slot"], found["row"]] = found["n"]
    grams, scripts = table[:GRAM_SLOTS] + 0.1, table[scripts_from:]
    weights = np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, weights.astype(np.float32), scripts > 0.001 * scripts.sum(axis=0))


def label_words(scores: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """The best language index of every word of every text (Viterbi).

    All texts advance together, one word at a time, longest text first.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order], dtype=np.int64)
    if not len(order) or not lengths[0]:
        return [np.zeros(0, dtype=np.int64) for _ in scores]
    flat = np.concatenate([scores[i] for i in order])
    begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    came = np.empty(flat.shape, dtype=np.int16)
    best = np.zeros((len(order), flat.shape[1]), dtype=np.float64)
    own = np.arange(flat.shape[1])
    for step, n in enumerate(active):
        at, state = begin[:n] + step, best[:n]
        top = state.argmax(axis=1)
        switch = state[np.arange(n), top][:, None] - penalty
        came[at] = np.where(switch > state, top[:, None], own)
        best[:n] = np.maximum(state, switch) + flat[at]
    labels = np.empty(len(flat), dtype=np.int64)
    now = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = begin[:active[step]] + step
        labels[at] = now[:len(at)]
        now[:len(at)] = came[at, now[:len(at)]]
    result: list = [None] * len(scores)
    for i, a, n in zip(order, begin, lengths):
        result[i] = labels[a:a + n]
    return result


class _Labeller:
    """Scores distinct words once while they stay in the worker's table."""

    def __init__(self, model: LanguageModel):
        self.model, self.slot = model, {}
        self.table = np.zeros((0, len(model.languages)), dtype=np.float32)

    def scores(self, texts: list[list[str]]) -> list[np.ndarray]:
        fresh = set().union(*texts).difference(self.slot)
        if len(self.slot) + len(fresh) > WORD_CACHE:
            self.slot, self.table = {}, self.table[:0]
            fresh = set().union(*texts)
        if fresh:
            words = list(fresh)
            self.slot.update(zip(words, range(len(self.table), len(self.table) + len(words))))
            self.table = np.concatenate([self.table, self.model.word_scores(words)])
        return [self.table[np.fromiter(map(self.slot.__getitem__, words), dtype=np.int64, count=len(words))]
                for words in texts]

    def predict(self, bodies: Iterable[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """Language, score and spans of each text. Only a bounded number of
        characters is split into words and scored at a time."""
        for group in in_groups(bodies):
            yield from self._predict_group(group)

    def _predict_group(self, bodies: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
        names = self.model.languages
        scores = self.scores([words_of(body) if names else [] for body in bodies])
        for labels, each in zip(label_words(scores), scores):
            if not len(labels):
                yield UNDETERMINED, 0.0, []
                continue
            share = np.bincount(labels, minlength=len(names)) / len(labels)
            top = int(share.argmax())
            fit = float(np.exp(each[labels == top, top]).mean())
            yield names[top], float(share[top]) * fit, _spans(labels, names)


def _spans(labels: np.ndarray, languages: list[str]) -> list[dict]:
    starts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist()]
    return [{"first_word": a, "words": b - a, "lang": languages[labels[a]]}
            for a, b in zip(starts, [*starts[1:], len(labels)])]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a column ``into``: a struct of lang_pred, score and spans.

    ``score`` is the share of the text's words in spans of its language, scaled
    by how sure the scores are of them. A null text, one without a letter, and
    any text under a model without languages is ``und`` with score 0 and no
    spans. The column replaces one of the same name; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = StructType([StructField("first_word", IntegerType()), StructField("words", IntegerType()),
                       StructField("lang", StringType())])

    @F.pandas_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                              StructField("spans", ArrayType(span))]))
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(shared.value)
        for batch in batches:
            yield pd.DataFrame(list(labeller.predict(batch)), columns=["lang_pred", "score", "spans"])

    return in_small_batches(docs).withColumn(into, label(F.col(text)))


def held_out(key: Column) -> Column:
    """A fifth of the keys, chosen by checksum and never used for training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a model trained on four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")
