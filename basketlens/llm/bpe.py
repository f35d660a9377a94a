"""Byte-pair encoding of whole texts with reuse of repeated content.

A rolling hash over the text's bytes cuts it into chunks at places that
depend on nearby content only, so texts that share a passage share most of
its chunks. Each worker encodes a chunk once and keeps the result for later
documents. A cut may fall anywhere, and tokens next to it can be wrong. The
join is repaired by encoding again the stretch around it, together with the
nearest words of both chunks. If the result doesn't agree with the chunks on
these words, the stretch grows, at last to the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.common import in_groups, in_small_batches, read_table, tidy

WORD_CACHE = 200_000
CHUNK_CACHE = 20_000
JOIN_CACHE = 100_000
GROUP_CHARS = 250_000
ID_BYTES = array("i").itemsize
CHUNK_MASK = np.uint64((1 << 10) - 1)
_WINDOW = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNSAFE = re.compile(r"\s ")
_SAFE = re.compile(r"(?<=\S)(?= )")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with its truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_pieces(text: str) -> list[str]:
    """The text cut at every safe point; the pieces add up to the text."""
    if _UNSAFE.search(text):
        return _SAFE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + piece for piece in rest]] if first else [" " + piece for piece in rest]


def cuts(text: str) -> list[int]:
    """Byte offsets in UTF-8 where the rolling hash ends a chunk."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) < _WINDOW:
        return []
    windows = np.ndarray(len(data) - _WINDOW + 1, np.dtype("<u8"), data, strides=(1,))
    return (np.flatnonzero((windows * _MULTIPLIER) >> np.uint64(40) & CHUNK_MASK == 0) + _WINDOW).tolist()


def stretches(text: str) -> list[str]:
    """The text as alternating chunk cores and joins, which add up to it.

    A core reaches from the first safe point of a chunk to its last, a join
    from there over the cut to the next core; chunks without a safe point
    become part of the join.
    """
    data, parts, done = text.encode("utf-8", "surrogatepass"), [], 0
    for cut in cuts(text):
        left, right = data.rfind(b" ", done + 1, cut), data.find(b" ", cut)
        while left > 0 and data[left - 1] <= 32 or left > 0 and data[left - 1] >= 128:
            left = data.rfind(b" ", done + 1, left)
        while right > 0 and (data[right - 1] <= 32 or data[right - 1] >= 128):
            right = data.find(b" ", right + 1)
        if left > done and right > 0:
            parts += [data[done:left], data[left:right]]
            done = right
    return [part.decode("utf-8", "surrogatepass") for part in [*parts, data[done:]]]


def last_words(text: str, n: int) -> str:
    """The end of a text from its n-th last safe point, or all of it."""
    at = len(text)
    while n and at > 0:
        at = text.rfind(" ", 0, at)
        n -= at > 0 and not text[at - 1].isspace()
    return text[max(at, 0):]


def first_words(text: str, n: int) -> str:
    """A text up to its n-th safe point, or all of it."""
    at = 0
    while n and at >= 0:
        at = text.find(" ", at + 1)
        n -= at > 0 and not text[at - 1].isspace()
    return text[:at] if at >= 0 else text


class PieceEncoder:
    """Encodes safe pieces, several at a time where word marks tell them apart."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.strings = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.closes = np.array([s.endswith("</w>") for s in self.strings])
        self.opens = np.array([s.startswith("\u0120") for s in self.strings])

    def _encode_words(self, words: list[str]) -> list[bytes] | None:
        """Ids of pieces made of a space and letters, from one call on their
        concatenation; None if the tokens don't show one word per piece."""
        ids = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids
        packed = np.array(ids, dtype=np.intc)
        starts = np.flatnonzero(self.opens[packed])
        if self.closes.any():
            starts = np.concatenate([[0], np.flatnonzero(self.closes[packed])[:-1] + 1])
        if len(starts) != len(words):
            return None
        data, bounds = packed.tobytes(), (np.append(starts, len(ids)) * ID_BYTES).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each distinct piece, packed as C integers: hundreds of
        thousands of pieces are kept, and number objects would fill the worker."""
        words = [piece for piece in pieces if piece[:1] == " " and piece[1:].isalpha()]
        found = dict(zip(words, self._encode_words(words) or ())) if words else {}
        rest = [piece for piece in pieces if piece not in found]
        coded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False) if rest else []
        found.update(zip(rest, [array("i", e.ids).tobytes() for e in coded]))
        return found


class ChunkCodec:
    """Encodes texts exactly as the tokenizer does on the whole text, special
    strings inside the text included, and keeps what it encoded."""

    def __init__(self, path: str):
        self.encoder = PieceEncoder(path)
        self.tokenizer = self.encoder.tokenizer
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, array] = {}
        self.joins: dict[tuple[str, str, str], array | None] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Make sure that ``words`` holds the ids of all given pieces."""
        missing = pieces.difference(self.words)
        if len(self.words) + len(missing) > WORD_CACHE:
            self.words.clear()
            missing = pieces
        if missing:
            self.words.update(self.encoder.encode(list(missing)))

    def _ids(self, pieces: list[str]) -> array:
        return array("i", b"".join(map(self.words.__getitem__, pieces)))

    def _agreed(self, stretches: list[tuple[str, str, str]]) -> list[array | None]:
        """The ids of each join, from encoding it between the end of one chunk and
        the start of the next; None where these don't keep their own ids."""
        sides = [(safe_pieces(left), safe_pieces(right)) for left, _, right in stretches]
        self._learn(set(chain.from_iterable(chain.from_iterable(sides))))
        found = []
        for (left, right), coded in zip(sides, self.tokenizer.encode_batch_fast(
                ["".join(parts) for parts in stretches], add_special_tokens=False)):
            ids, before, after = array("i", coded.ids), self._ids(left), self._ids(right)
            end = len(ids) - len(after)
            agree = len(before) <= end and ids[:len(before)] == before and ids[end:] == after
            found.append(ids[len(before):end] if agree else None)
        return found

    def _repaired(self, left: str, join: str, right: str) -> array | None:
        """The ids of a join, from a stretch that grows until both chunks agree
        with it; None if they never do."""
        n, stretch = 1, ("", join, "")
        while stretch != (left, join, right):
            n *= 4
            stretch = last_words(left, n), join, first_words(right, n)
            if (ids := self._agreed([stretch])[0]) is not None:
                return ids
        return None

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each whole text; null counts as empty."""
        for group in in_groups(texts, GROUP_CHARS):
            plans, fresh, joins = [], {}, {}
            for text in group:
                parts, plan = stretches(text), []
                for core in parts[::2]:
                    digest = hashlib.blake2b(core.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                    if digest not in self.chunks and digest not in fresh:
                        fresh[digest] = safe_pieces(core)
                    plan.append(digest)
                for left, join, right in zip(parts[::2], parts[1::2], parts[2::2]):
                    stretch = last_words(left, 1), join, first_words(right, 1)
                    if stretch not in self.joins and stretch not in joins:
                        joins[stretch] = None
                    plan.append((stretch, left, right))
                plans.append(plan)
            joins = dict(zip(joins, self._agreed(list(joins)))) if joins else {}
            self._learn(set(chain.from_iterable(fresh.values())))
            coded = {digest: self._ids(pieces) for digest, pieces in fresh.items()}
            for text, plan in zip(group, plans):
                yield self._assembled(text, plan, coded, joins)
            for kept, new, size in ((self.chunks, coded, CHUNK_CACHE), (self.joins, joins, JOIN_CACHE)):
                if len(kept) + len(new) > size:
                    kept.clear()
                kept.update(new)

    def _assembled(self, text: str, plan: list, coded: dict, joins: dict) -> list[int]:
        """The ids of a text from those of its chunks and joins."""
        n = len(plan) // 2 + 1
        ids = list(coded[plan[0]] if plan[0] in coded else self.chunks[plan[0]])
        for digest, (stretch, left, right) in zip(plan[1:n], plan[n:]):
            join = joins[stretch] if stretch in joins else self.joins[stretch]
            if join is None and (join := self._repaired(left, stretch[1], right)) is None:
                return self.tokenizer.encode(text, add_special_tokens=False).ids
            ids += join
            ids += coded[digest] if digest in coded else self.chunks[digest]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.encoder.strings.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


_CODECS: dict[str, ChunkCodec] = {}


def codec(path: str) -> ChunkCodec:
    """This worker's codec of a file, kept over its tasks."""
    if path not in _CODECS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _CODECS[path] = ChunkCodec(path)
    return _CODECS[path]


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id and input_ids, the ids of the whole text.

    Null and empty texts have no ids. ``path`` must be readable on every
    worker. Columns of ``docs`` other than the two named are not read. What a
    task keeps for reuse goes with it, as the worker may serve other jobs next.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        coder = ChunkCodec(path)
        for batch in batches:
            # Packed one text at a time: a batch of number objects takes nine times the room.
            ids = [np.array(found, dtype=np.int32) for found in coder.encode(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "input_ids": ids})

    return _typed(docs, key, text, tidy(encode), "input_ids array<int>")


def _typed(docs: DataFrame, key: str, text: str, function, columns: str) -> DataFrame:
    rows = in_small_batches(docs).select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    made = rows.mapInPandas(function, f"doc_id string, {columns}")
    return made.withColumn("doc_id", F.col("doc_id").cast(docs.schema[key].dataType))


def codec_digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return per row doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by a space) and decoded_sha256."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, sha = codec(path), lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        decimal = list(map(str, range(len(coder.encoder.strings))))
        for batch in batches:
            coded = list(coder.encode(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(ids) for ids in coded],
                                "ids_sha256": [sha(" ".join(map(decimal.__getitem__, ids))) for ids in coded],
                                "decoded_sha256": [sha(coder.decode(ids)) for ids in coded]})

    return _typed(docs, key, text, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_codec_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the lower-case word vocabulary."""
    return codec_digests(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
