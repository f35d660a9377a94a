"""Cross-entropy difference of documents under two language models.

One model is trained on texts of the wanted kind, the other on the whole
collection. Both are smoothed bigram models over the same words, so their
losses compare word by word. A document scores the mean by which the wanted
kind's model predicts its words better than the background model.

With c the counts of a model, N its number of words and K = ``PRIOR_WORDS``, the
word w after v has the probability ``(c(v, w) + K c(w) / N) / (c(v) + K)``. The
background's counts are scaled down to the size of the wanted kind's, so that
both lean on single words to the same degree. Each occurrence is left out of the
counts that predict it, so documents gain nothing from having been counted. The
wanted kind's c(w) / N takes ``BACKGROUND_SHARE`` from the background's, which
gives every word a chance. Words with fewer than ``MIN_WORDS`` occurrences in both
models, at equal size, are equally improbable in both. A text's first word
follows no word.

The counts grow with the collection and never meet in one place. Occurrences
are dealt into buckets by their word. A bucket thus knows c(w), c(v, w) and, for
its words as predecessors of others, c(v): it adds up its share of every
document's loss, and the shares are summed per document. Words and pairs of
words that are frequent enough to overfill a bucket are counted beforehand: the
pairs are scored where they stand, and the other pairs that end in a frequent
word are dealt by both words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import in_groups, marked, read_table, settled
from basketlens.llm.shingles import mix, placed_words

PRIOR_WORDS = 100.0
MIN_WORDS = 5
BACKGROUND_SHARE = 0.05
FREQUENT = 20_000
BUCKET_WORDS = 2_000_000
SLICES = 16
_COUNTED, _WANTED, _FIRST, _FOLLOWED, _COMMON = 1, 2, 4, 8, 16
_LOW = np.uint64(0xFFFFFFFF)
_SENT = np.dtype([("word", "<u4"), ("pair", "<u4"), ("text", "<u4"), ("flags", "u1")])
_SHARE = np.dtype([("text", "<u4"), ("loss", "<f4", 2)])
_PART = "part string, ids array<string>, n_words binary, shares binary"


@dataclass
class Words:
    """The words of several texts in a row: hash, number of the text, flags, and
    a hash of each word with the one before it."""

    word: np.ndarray
    text: np.ndarray
    flags: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, texts: list[str], flags: np.ndarray) -> Words:
        data = [text.encode("utf-8", "surrogatepass") for text in texts]
        ends = np.cumsum([len(each) + 1 for each in data])
        starts, word = placed_words(b" ".join(data))
        text = np.searchsorted(ends, starts, side="right")
        first = np.diff(text, prepend=-1) != 0
        followed = ~np.append(first[1:], True)[:len(first)]
        before = np.concatenate([word[:1], word[:-1]])
        return cls(word, text, flags[text] | first * _FIRST | followed * _FOLLOWED,
                   mix(before * np.uint64(0x9E3779B97F4A7C15) + word))


def _members(flags: np.ndarray) -> np.ndarray:
    """Whether each occurrence counts for the wanted kind and for the background."""
    return np.stack([flags & _WANTED != 0, flags & _COUNTED != 0], axis=1).astype(np.float64)


def _totals(slot: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The sums of both columns of ``weights`` per slot."""
    return np.stack([np.bincount(slot, each, size) for each in weights.T], axis=1)


def _grouped(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str | None], Words, int]]:
    """Row ids, words and number of texts, for about a million characters at a time."""
    for batch in batches:
        done, ids, flags = 0, batch["doc_id"].tolist(), batch["flags"].to_numpy()
        for texts in in_groups(batch["text"]):
            rows = slice(done, done + len(texts))
            yield ids[rows], Words.of(texts, flags[rows]), len(texts)
            done += len(texts)


@dataclass
class Frequent:
    """Frequent words and pairs, sorted by hash, with their exact counts in both
    models, the number of words of each model, and that of all texts.

    A word has two more counts: its occurrences that another word follows.
    """

    words: np.ndarray
    pairs: np.ndarray
    word_counts: np.ndarray
    pair_counts: np.ndarray
    sizes: np.ndarray
    n_words: int

    @staticmethod
    def find(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``wanted`` stands in the sorted ``hashes``, and whether it does."""
        if not len(hashes):
            return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
        place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return place, hashes[place] == wanted

    @property
    def scale(self) -> np.ndarray:
        return np.array([1.0, self.sizes[0] / max(self.sizes[1], 1.0)])

    def word_loss(self, pair: np.ndarray, word: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """The part of the losses that depends on a word and its pair, from their counts."""
        own = _members(flags)
        pair = np.where((flags & _FIRST != 0)[:, None], 0.0, pair - own) * self.scale
        share = (word - own) / np.maximum(self.sizes, 1.0)
        share[:, 0] += BACKGROUND_SHARE * (share[:, 1] - share[:, 0])
        known = (word * self.scale).max(axis=1) >= MIN_WORDS
        rare = PRIOR_WORDS * MIN_WORDS / max(self.sizes[0], MIN_WORDS)
        return -np.log(np.where(known[:, None], pair + PRIOR_WORDS * share, rare))

    def context_loss(self, followed: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """The part that a word adds to the losses of the next one, and for a
        text's first word its own."""
        context = np.log((followed - _members(flags)) * self.scale + PRIOR_WORDS)
        return (np.where((flags & _FOLLOWED != 0)[:, None], context, 0.0)
                + np.where((flags & _FIRST != 0)[:, None], np.log(PRIOR_WORDS), 0.0))


def _frequent(rows: DataFrame) -> Frequent:
    """The most frequent words and pairs with their counts over all texts.

    Every part of the texts names those that make up 1 in ``FREQUENT`` of it or
    more, so none that is twice as frequent overall can be missed.
    """
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, _ in _grouped(batches):
            for kind, hashes in enumerate((words.word, words.pair[words.flags & _FIRST == 0])):
                found, n = np.unique(hashes, return_counts=True)
                often = n * FREQUENT >= len(words.word)
                yield pd.DataFrame({"kind": kind, "hash": found[often].view(np.int64), "n": n[often]})

    named = settled(rows.mapInPandas(name, "kind int, hash long, n long").groupBy("kind", "hash").agg(F.sum("n").alias("n")))
    tops = []
    for kind in (0, 1):
        top = named.where(F.col("kind") == kind).orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash").toArrow()
        tops.append(np.sort(top["hash"].to_numpy().view(np.uint64)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_words, n_pairs = len(tops[0]), len(tops[1])
        total = np.zeros((2 * n_words + n_pairs + 2, 2))
        for _, words, _ in _grouped(batches):
            members = _members(words.flags)
            place, common = Frequent.find(tops[0], words.word)
            followed = common & (words.flags & _FOLLOWED != 0)
            pair, often = Frequent.find(tops[1], words.pair)
            often &= words.flags & _FIRST == 0
            total += _totals(np.concatenate([place[common], n_words + place[followed], 2 * n_words + pair[often]]),
                             np.concatenate([members[common], members[followed], members[often]]), len(total))
            total[-2] += members.sum(axis=0)
            total[-1] += len(members)
        yield pd.DataFrame({"slot": np.arange(len(total)), "wanted": total[:, 0], "counted": total[:, 1]})

    sums = rows.mapInPandas(count, "slot int, wanted double, counted double").groupBy("slot").agg(
        F.sum("wanted"), F.sum("counted")).orderBy("slot").toPandas().to_numpy()[:, 1:]
    if not len(sums):
        sums = np.zeros((2, 2))
    n = len(tops[0])
    return Frequent(*tops, np.concatenate([sums[:n], sums[n:2 * n]], axis=1), sums[2 * n:-2], sums[-2], int(sums[-1, 0]))


def _deal(rows: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """Each part of the texts with the losses known in place, and its other
    occurrences packed by bucket."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (ids, words, n) in enumerate(_grouped(batches)):
            part = f"{TaskContext.get().partitionId()}-{number}"
            place, common = Frequent.find(frequent.words, words.word)
            pair, often = Frequent.find(frequent.pairs, words.pair)
            first = words.flags & _FIRST != 0
            here = common & (often | first)
            loss = np.zeros((len(place), 2))
            counts = frequent.word_counts[place[common]]
            loss[common] = frequent.context_loss(counts[:, 2:], words.flags[common])
            counts = frequent.pair_counts[np.where(first, 0, pair)[here]] if len(frequent.pairs) else np.zeros((here.sum(), 2))
            loss[here] += frequent.word_loss(counts, frequent.word_counts[place[here], :2], words.flags[here])
            yield pd.DataFrame({"bucket": [number % buckets], "part": part, "ids": [ids], "shares": [_packed(words.text, loss)],
                                "n_words": [np.bincount(words.text, minlength=n).tobytes()]})
            away = ~here
            sent = np.zeros(away.sum(), _SENT)
            sent["word"] = np.where(common, place, words.word & _LOW)[away]
            sent["pair"] = (words.pair & _LOW)[away]
            sent["text"] = words.text[away]
            sent["flags"] = (words.flags | common * _COMMON)[away]
            bucket = (np.where(common, words.pair, words.word)[away] >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            pieces = np.split(sent[order], starts[1:]) if len(found) else []
            yield pd.DataFrame({"bucket": found.astype(np.int32), "part": part, "ids": None, "n_words": None,
                                "shares": [piece.tobytes() for piece in pieces]})

    return rows.mapInPandas(deal, f"bucket int, {_PART}")


def _packed(text: np.ndarray, loss: np.ndarray) -> bytes:
    """The summed losses of each text that occurs in ``text``."""
    found, slot = np.unique(text, return_inverse=True)
    shares = np.zeros(len(found), _SHARE)
    shares["text"], shares["loss"] = found, _totals(slot, loss, len(found))
    return shares.tobytes()


def _losses(sent: np.ndarray, frequent: Frequent) -> np.ndarray:
    """The losses of occurrences, given all occurrences of the same words or,
    for frequent words, of the same pairs."""
    flags, common = sent["flags"], sent["flags"] & _COMMON != 0
    members = _members(flags)
    _, slot = np.unique(sent["word"].astype(np.uint64) | common.astype(np.uint64) << np.uint64(32), return_inverse=True)
    size = int(slot.max(initial=-1)) + 1
    word = _totals(slot, members, size)[slot]
    word[common] = frequent.word_counts[sent["word"][common], :2]
    followed = _totals(slot, members * (flags & _FOLLOWED != 0)[:, None], size)[slot]
    _, slot = np.unique(slot.astype(np.uint64) << np.uint64(32) | sent["pair"], return_inverse=True)
    pair = _totals(slot, members * (flags & _FIRST == 0)[:, None], int(slot.max(initial=-1)) + 1)[slot]
    loss = frequent.word_loss(pair, word, flags)
    loss[~common] += frequent.context_loss(followed[~common], flags[~common])
    return loss


def _settle_bucket(rows: pd.DataFrame, frequent: Frequent) -> pd.DataFrame:
    """The losses of one bucket's occurrences, summed per text. Words are taken
    in ``SLICES`` turns, so that the tables in use stay small."""
    known = rows["n_words"].notna()
    away = rows[~known]
    sent = np.frombuffer(b"".join(away["shares"]), _SENT)
    turn = (np.where(sent["flags"] & _COMMON != 0, sent["pair"], sent["word"]) % SLICES).astype(np.uint8)
    loss = np.zeros((len(sent), 2), np.float32)
    for number in range(SLICES):
        found = np.flatnonzero(turn == number)
        loss[found] = _losses(sent[found], frequent)
    ends = np.cumsum([len(each) // _SENT.itemsize for each in away["shares"]], dtype=int)
    shares = [_packed(text, part) for text, part in zip(np.split(sent["text"], ends[:-1]), np.split(loss, ends[:-1]))]
    return pd.concat([rows[known], away.assign(shares=shares[:len(away)])])[["part", "ids", "n_words", "shares"]]


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean losses of the texts of one part."""
    head = rows[rows["n_words"].notna()].iloc[0]
    shares = np.frombuffer(b"".join(rows["shares"]), _SHARE)
    n_words = np.frombuffer(head["n_words"], np.int64)
    with np.errstate(invalid="ignore"):
        means = _totals(shares["text"], shares["loss"].astype(float), len(n_words)) / n_words[:, None]
    return pd.DataFrame({"doc_id": head["ids"], "n_words": n_words, "target_loss": means[:, 0], "background_loss": means[:, 1]})


def score_texts(docs: DataFrame, wanted: DataFrame, key: str = "doc_id", text: str = "text",
                counted: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, target_loss, background_loss
    and score, the mean loss difference per word (higher is closer to the target).

    The models count all documents, and those whose key is in ``wanted``. Rows
    for which ``counted`` is not true are scored only. A text without words, or
    null, has 0 words and null losses and score. Rows with a null key count for
    the background; repeated rows count and are returned as often as they occur.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.lit(True) if counted is None else counted, F.lit(False)).alias("counted"))
    rows = marked(rows, "doc_id", wanted.select(F.col(key).alias("doc_id")), "wanted").select(
        F.col("doc_id").cast("string").alias("doc_id"), "text",
        F.when(F.col("counted"), F.when(F.col("wanted"), _COUNTED | _WANTED).otherwise(_COUNTED)).otherwise(0).alias("flags"))
    frequent = _frequent(rows)
    dealt = _deal(rows, frequent, 1 + int(frequent.n_words // BUCKET_WORDS))
    shares = dealt.groupBy("bucket").applyInPandas(lambda found: _settle_bucket(found, frequent), _PART)
    scored = shares.groupBy("part").applyInPandas(
        _summed, "doc_id string, n_words long, target_loss double, background_loss double")
    losses = [F.when(F.col("n_words") > 0, F.col(name)).alias(name) for name in ("target_loss", "background_loss")]
    return (scored.select(F.col("doc_id").cast(docs.schema[key].dataType).alias("doc_id"), "n_words", *losses)
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good."""
    docs = read_table(spark, source_dir, "documents")
    return score_texts(docs, read_table(spark, source_dir, "labels").where("quality = 1"))
