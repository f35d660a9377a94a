"""Token counts of whole texts without keeping their tokens.

Most words of a text are single tokens. Which vocabulary strings encode alone
as exactly one token is proved once, when a worker loads the vocabulary; a
word among them counts as one without any merging. Only the other pieces are
merged, each distinct one once while it stays in the worker's table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.bpe import ID_BYTES, PieceEncoder, safe_pieces, tokenizer_path
from basketlens.llm.common import in_groups, read_table

PIECE_CACHE = 600_000
TOKEN_LIMIT = 512


def whole_tokens(encoder: PieceEncoder) -> list[str]:
    """The vocabulary strings that encode, alone, as the one token they name."""
    tokenizer = encoder.tokenizer
    texts = tokenizer.decode_batch([[i] for i in range(len(encoder.strings))], skip_special_tokens=False)
    coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [text for number, (text, e) in enumerate(zip(texts, coded)) if e.ids == [number]]


class TokenCounter:
    """Counts tokens exactly as an encoding of the whole text has them."""

    def __init__(self, path: str):
        self.encoder = PieceEncoder(path)
        self.whole = dict.fromkeys(whole_tokens(self.encoder), 1)
        self.known = dict(self.whole)

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Tokens of each text; null counts as empty."""
        for group in in_groups(texts):
            cut = [safe_pieces(text) for text in group]
            pieces = set(chain.from_iterable(cut))
            missing = pieces.difference(self.known)
            if len(self.known) + len(missing) > PIECE_CACHE:
                self.known = dict(self.whole)
                missing = pieces.difference(self.known)
            if missing:
                found = self.encoder.encode(list(missing))
                self.known.update((piece, len(ids) // ID_BYTES) for piece, ids in found.items())
            for own in cut:
                yield sum(map(self.known.__getitem__, own))


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens).

    Special strings inside a text count as the tokenizer takes them by default.
    Null and empty texts have no bytes and no tokens. Columns of ``docs`` other
    than the two named are not read.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if path not in _COUNTERS:
            _COUNTERS[path] = TokenCounter(path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": list(_COUNTERS[path].count(batch["text"]))})

    rows = docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInPandas(count, "doc_id string, n_bytes long, n_tokens long")
            .select(F.col("doc_id").cast(docs.schema[key].dataType).alias("doc_id"), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary."""
    return count_tokens(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
