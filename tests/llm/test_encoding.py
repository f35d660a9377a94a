"""Encoding, counting and language of texts."""

from __future__ import annotations

import hashlib
import random
import subprocess
import sys
import tracemalloc

import pytest

from basketlens.llm import bpe, language_id, token_counts
from tests.llm.conftest import ENGLISH, GERMAN, prose

PIECES = ["a", "É", "é", "Σ", "İ", " ", "  ", "\n", "　", "\x1c", "'s", "²", "!", "😀", "́", "中", "word", "<|endoftext|>"]


def odd_texts() -> list[str | None]:
    """Made-up mixtures of letters, marks, white space and special strings."""
    pick = random.Random(4)
    short = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 40))) for _ in range(1500)]
    return [None, "", " ", *short, "".join(pick.choice(PIECES) for _ in range(20_000)), prose(ENGLISH, 5000, 1), "x" * 9000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_tokenizer_on_whole_texts(name):
    path, texts = bpe.tokenizer_path(name), odd_texts()
    codec, tokenizer = bpe.ChunkCodec(path), bpe.load_tokenizer(path)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_joins_grow_until_both_sides_agree(monkeypatch):
    codec, text = bpe.ChunkCodec(bpe.tokenizer_path("byte_bpe_50k.json")), prose(ENGLISH, 4000, 6)
    expected, tried, agreed = codec.tokenizer.encode(text, add_special_tokens=False).ids, [], codec._agreed

    def doubtful(stretches):
        tried.extend(stretches)
        return [ids if len(left) > 40 else None for (left, _, _), ids in zip(stretches, agreed(stretches))]

    monkeypatch.setattr(codec, "_agreed", doubtful)
    assert next(codec.encode([text])) == expected and max(len(left) for left, _, _ in tried) > 40
    codec = bpe.ChunkCodec(bpe.tokenizer_path("byte_bpe_50k.json"))
    monkeypatch.setattr(codec, "_agreed", lambda stretches: [None] * len(stretches))
    assert next(codec.encode([text])) == expected


def test_byte_level_round_trip():
    codec, text = bpe.ChunkCodec(bpe.tokenizer_path("byte_bpe_50k.json")), prose(GERMAN, 3000, 2) + " 中 😀\n\n x"
    assert codec.decode(next(codec.encode([text]))) == text


def test_chunks_are_shared_between_texts():
    passage = prose(ENGLISH, 4000, 5)
    first, second = (set(bpe.stretches(start + passage)[::2]) for start in ("Some words. ", "Others, and more of them. "))
    assert len(first & second) > 0.8 * len(first)


def test_kept_words_take_little_memory():
    codec, words = bpe.ChunkCodec(bpe.tokenizer_path("word_bpe_49k.json")), [f" {a}{b}{c}{a}" for a in GERMAN for b in ENGLISH for c in ENGLISH]
    words = list(dict.fromkeys(words))
    codec._learn({words[0]})
    tracemalloc.start()
    codec._learn(set(words))
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert list(codec._ids(words[:9])) == codec.tokenizer.encode("".join(words[:9]), add_special_tokens=False).ids
    assert taken < 150 * len(words)


def test_counts_equal_the_tokenizer():
    path, texts = bpe.tokenizer_path("byte_bpe_50k.json"), odd_texts()
    tokenizer = bpe.load_tokenizer(path)
    assert list(token_counts.TokenCounter(path).count(texts)) == [
        len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_encoding_frames(docs, no_docs):
    path = bpe.tokenizer_path("word_bpe_49k.json")
    digests = bpe.codec_digests(docs, path).collect()
    assert len(digests) == docs.count()
    assert {r.ids_sha256 for r in digests if r.doc_id in (20, 21, 22)} == {hashlib.sha256(b"").hexdigest()}
    coded = {r.doc_id: r.input_ids for r in bpe.encode_texts(docs, path).collect()}
    assert coded[20] == [] and len(coded[24]) > 30_000
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, bpe.tokenizer_path("byte_bpe_50k.json")).collect()}
    assert (counts[20].n_bytes, counts[20].n_tokens, counts[20].over_limit, counts[24].over_limit) == (0, 0, False, True)
    assert bpe.encode_texts(no_docs, path).count() == token_counts.count_tokens(no_docs, path).count() == 0


def test_language_of_odd_rows(docs, no_docs):
    model = language_id.train(docs)
    found = {r.doc_id: r.language for r in language_id.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 9, 24)] == ["en", "de", "en"]
    assert [found[i].lang_pred for i in (20, 21, 22, 23)] == ["und"] * 4
    assert language_id.train(no_docs).languages == []
    assert {r.language.lang_pred for r in language_id.identify(docs, language_id.train(no_docs)).collect()} == {"und"}


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_worker_keeps_no_free_memory_after_its_task():
    # In a process of its own, as other tests leave gaps in this one's memory.
    code = """
from basketlens.llm.common import tidy
def held():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 / 1e6
def work(batches):
    for batch in batches:
        blocks = [bytes(2000) for _ in range(100_000)]
        pinned.append(blocks[-1])
        yield len(blocks)
pinned, before = [], held()
assert list(tidy(work)([1, 2])) == [100_000] * 2
print(held() - before)
"""
    grown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert float(grown) < 50


def test_spans_of_a_mixed_text(spark, docs):
    text = f"{prose(ENGLISH, 60, 7)} {prose(GERMAN, 30, 8)}"
    frame = spark.createDataFrame([(text,)], "text string")
    spans = language_id.identify(frame, language_id.train(docs)).first().language.spans
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[0].words - 60) <= 2


def test_held_out_accuracy(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    held = language_id.document_languages(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert held.where("lang_pred = lang").count() > 0.97 * held.count()
