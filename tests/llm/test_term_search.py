"""Ranked search against a statement of the same ranking in SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from basketlens.llm import term_search
from tests.llm.conftest import ENGLISH, prose


def by_sql(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": pa.array([d[0] for d in docs], pa.int64()),
                                        "text": pa.array([d[1] for d in docs], pa.string())}))
    con.register("benchmark", pa.table({"item_id": pa.array([i[0] for i in items], pa.int64()),
                                        "text": pa.array([i[1] for i in items], pa.string())}))
    return sorted(con.execute(term_search.BENCHMARK_MATCHES_SQL).fetchall(), key=str)


def search(spark, docs, items, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = term_search.best_matches(frame, spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("block", [1, term_search.BLOCK_TERMS])
def test_ranks_equal_the_sql(spark, monkeypatch, block):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", block)
    docs = [(i, prose(ENGLISH, 5 + i % 40, i % 90)) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " ,;! "), (503, "THE-the Überfluß über the"), (504, "x" * 50_000 + " the")]
    items = [(1, "the of THE and"), (2, "über ÜBER Überfluß"), (3, None), (4, "..."), (5, "nowhere"), (6, "would there")]
    assert search(spark, docs, items) == by_sql(docs, items)


def test_many_copies_are_ranked_by_key(spark, monkeypatch):
    monkeypatch.setattr(term_search, "_PENDING", 100)
    docs = [(i, "same words here" if i < 3000 else "others") for i in range(6000)]
    found = search(spark, docs, [(1, "words")])
    assert sorted((rank, doc) for _, rank, doc, _ in found) == [(i + 1, i) for i in range(50)]


def test_terms_match_whole_terms_only(spark):
    found = search(spark, [(1, "yesterday"), (2, "say yes,no"), (3, "éyes")], [(1, "yes"), (1, "no"), (None, "éyes"), (None, "say")])
    assert {(item, doc) for item, _, doc, _ in found} == {(1, 2), (None, 3), (None, 2)}


def test_odd_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "the word", "x")], "item_id int, text string, doc_id string")
    found = term_search.best_matches(docs, items).collect()
    assert [r.rank for r in sorted(found, key=lambda r: r.rank)] == list(range(1, len(found) + 1))
    assert sum(r.doc_id == 27 for r in found) in (0, 2)
    assert term_search.best_matches(no_docs, items).count() == 0
    assert term_search.best_matches(docs, items.where("item_id > 1")).count() == 0
