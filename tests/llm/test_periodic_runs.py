"""Repeated stretches against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketlens.llm.periodic_runs import find_runs, repeated_stretches


def tried(words: list[int], min_periods: int, min_words: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at - start >= period:
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items()
                  if length >= max(min_words, min_periods * period))


@pytest.mark.parametrize("min_periods, min_words", [(4, 6), (5, 2)])
def test_runs_equal_those_of_trying_everything(min_periods, min_words):
    pick = random.Random(3)
    for _ in range(3000):
        letters, words = pick.choice([1, 2, 3, 4]), []
        for _ in range(pick.randrange(8)):
            words += [pick.randrange(letters) for _ in range(pick.randrange(1, 12))] * pick.choice([1, 1, 2, 3, 5, 9])
        assert find_runs(np.array(words, dtype=np.int64), None, min_periods, min_words) == tried(words, min_periods, min_words)


def test_fewer_than_four_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, dtype=np.int64), min_periods=3)


def test_runs_end_with_their_text(spark):
    rows = [(i, "go go go") for i in range(50)] + [(99, "well " + "no, " * 7 + "no"), (100, "a b " * 5_000 + "c c c c c c")]
    found = {r.doc_id: r for r in repeated_stretches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].n_runs == 0 and found[i].collapsed == "go go go" for i in range(50))
    assert tuple(found[99])[1:6] == (1, 1, 7, 1, 7000) and found[99].collapsed == "well no, no"
    assert tuple(found[100])[1:6] == (2, 0, 10_000, 2, 5_000_000) and found[100].collapsed == "a b c"


def test_odd_rows(docs, no_docs):
    found = repeated_stretches(docs).collect()
    assert len(found) == docs.count() and repeated_stretches(no_docs).count() == 0
    assert {r.collapsed for r in found if r.doc_id in (20, 21, 22)} == {""}
    assert {tuple(r)[1:6] for r in found if r.doc_id == 20} == {(0, None, None, None, None)}
