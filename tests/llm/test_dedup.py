"""Exact and near duplicates against brute force over all rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from basketlens.llm import components, exact_dedup, near_dedup
from basketlens.llm.exact_dedup import CHUNK_BYTES, chunk_hashes
from tests.conftest import assert_same_rows, duck_rows
from tests.llm.conftest import ENGLISH, prose


def test_chunk_hashes_compose():
    data = bytes(range(256)) * 300
    whole = chunk_hashes(data[:CHUNK_BYTES], len(data) - CHUNK_BYTES)
    rest = chunk_hashes(data[CHUNK_BYTES:], 0)
    for cut in (1, 1000, CHUNK_BYTES - 1):
        parts = [chunk_hashes(data[:cut], len(data) - cut), chunk_hashes(data[cut:CHUNK_BYTES], len(data) - CHUNK_BYTES), rest]
        for side in (0, 1):
            assert sum(p[side] for p in parts) % ((1 << 31) - 1) == (whole[side] + rest[side]) % ((1 << 31) - 1)


def test_copies_match_brute_force(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        body = next(b for i, b in rows if i == row.doc_id and exact_digest(b) == row.text_sha256)
        same = [i for i, b in rows if b == body]
        assert row.group_size == len(same)
        assert row.keep_id == (None if None in same else min(same))
    assert sum(r.kept for r in found) == len({b for _, b in rows})


def exact_digest(text: str) -> str:
    import hashlib
    return hashlib.sha256(text.encode()).hexdigest()


def test_copies_of_documents_match_sql(spark, sf_small):
    expected = duck_rows_of(sf_small)
    assert_same_rows([tuple(r) for r in exact_dedup.document_copies(spark, sf_small).collect()], expected)


def duck_rows_of(folder: str) -> list[tuple]:
    return duck_rows(folder, exact_dedup.DOCUMENT_COPIES_SQL.replace(
        "FROM documents", f"FROM read_parquet('{folder}/documents.parquet')"))


def test_equal_fingerprints_of_unequal_texts_are_told_apart(spark, monkeypatch):
    prints = exact_dedup.fingerprints
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda *a: prints(*a).selectExpr(
        "doc_id", "text_sha256", "n_bytes", "0L fp_a", "0L fp_b", "copies"))
    rows = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "abc")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.find_copies(rows).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_without_copies_keeps_one_row_of_each_text(docs):
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts)) == exact_dedup.find_copies(docs).where("kept").count()


def _sets(rows, words):
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        yield doc_id, {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def _components(rows, words):
    sets = [(i, s) for i, s in _sets(rows, words)]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in sets}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_brute_force(spark, words):
    rows, number = [], 0
    for length in (1, 3, 6, 12, 40, 300):
        for version in range(6):
            text = prose(ENGLISH, length, length).split()
            for edit in range(version):
                text[(edit * 37) % len(text)] = f"w{version}"
            rows.append((number, " ".join(text).title() if version == 3 else "\n".join(text)))
            number += 1
    rows += [(100, None), (101, ""), (102, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(frame, words=words).collect()}
    assert found == _components(rows, words)


def test_a_link_inside_a_crowd_of_almost_similar_texts_is_found(spark):
    base, pick, crowd = [f"w{i}" for i in range(300)], random.Random(5), []
    while len(crowd) < 900:
        places = set(pick.sample(range(30, 270, 6), 5))
        if all(len(places & other) < 4 for other in crowd):
            crowd.append(places)
    changed = [*crowd, {6, 12, 18}, {24, 282, 288}]
    rows = [(i, " ".join(f"{word}-{i}" if at in places else word for at, word in enumerate(base)))
            for i, places in enumerate(changed)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {901: 900}


def test_links_join_every_group_that_similar_sets_connect():
    sets = [np.arange(start, start + 100) for start in (0, 5, 10, 15, 60, 200, 205, 900)]
    groups = np.array([1, 1, 1, 4, 5, 6, 7, 8])
    links = near_dedup.joining_links(np.arange(8), groups, sets, 80)
    assert sorted(tuple(sorted(groups[list(link)])) for link in links) == [(1, 4), (6, 7)]


def test_near_duplicates_of_odd_rows(docs, no_docs):
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.component_id for r in found if r.doc_id in (0, 26, 27)} == {0}
    assert near_dedup.near_duplicates(no_docs).count() == exact_dedup.find_copies(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60) if i != 30] + [(5, 5)], "u long, v long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_signature_agreement_estimates_similarity():
    pick = np.random.default_rng(3)
    pool = pick.integers(0, 2 ** 63, 1200).astype(np.uint64)
    a, b = np.unique(pool[:1100]), np.unique(pool[100:])
    assert abs((near_dedup.signature(a) == near_dedup.signature(b)).mean() - 1000 / 1200) < 0.12
