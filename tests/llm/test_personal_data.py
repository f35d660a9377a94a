"""Spans of personal data against Python's regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from basketlens.llm import personal_data
from tests.llm.conftest import ENGLISH, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def checked(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True, "ip": lambda: max(map(int, found.split("."))) <= 255,
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def expected(text: str | None) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "") if checked(kind, m[0]))


def test_strict_formats_equal_python(spark):
    # Made-up pieces of addresses and numbers, joined at random.
    pieces = ["a", "b.", "@", "1", "255", "256", ".", "1.2.3.4", "+", "+1 ", "(", ")", "-", " ", "4111 1111 1111 1111", "x@y.zz",
              "_", "é", "\U0001F600", "", "\n", "00", "12", "-12", "a@b.co"]
    pick = random.Random(5)
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(60))) for _ in range(1500)] + [None, "a@b.c " * 1000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for row in personal_data.personal_data(rows, {}).collect():
        assert row.base_spans == row.spans == expected(texts[row.doc_id])


def test_trees_add_what_is_written_differently(spark):
    # Made-up numbers and names; a fifth of the phone numbers lack the "+" of the strict format.
    pick, rows = random.Random(7), []
    for i in range(1200):
        number = f"1 ({pick.randrange(200, 999)}) {pick.randrange(100, 999)}-{pick.randrange(1000, 9999)}"
        other = f"{pick.randrange(10 ** 7, 10 ** 9)}"
        rows.append((i, f"{prose(ENGLISH, 12, i)}. Call {'' if i % 5 == 0 else '+'}{number} now. {prose(ENGLISH, 5, i)} part no={other};x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    models = personal_data.train(docs)
    assert "phone" in models
    found = personal_data.personal_data(docs, models).collect()
    added = {r.doc_id for r in found if r.spans != r.base_spans}
    hidden = {i for i, _ in rows if i % 5 == 0}
    assert len(added & hidden) > 0.9 * len(hidden) and len(added - hidden) < 0.02 * len(rows)
    cut = docs.where("doc_id in (0, 1)").select(personal_data.redacted(F.col("text"), models).alias("t")).collect()
    assert all("[phone] now. " in r.t and "part no=" in r.t for r in cut)


def test_odd_rows(docs, no_docs):
    assert personal_data.train(no_docs) == {} and personal_data.personal_data(no_docs, {}).count() == 0
    found = personal_data.personal_data(docs, personal_data.train(docs)).collect()
    assert len(found) == docs.count() and all(r.n_email == 0 for r in found if r.doc_id in (20, 21, None))
