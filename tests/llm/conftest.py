"""Small invented documents for the text operations."""

from __future__ import annotations

import random

import pytest

ENGLISH = "the of and to in that was with for on they from have this which were their been would there".split()
GERMAN = "der die und den von das mit sich des auf für ist dem nicht ein eine als auch es werden".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, _bits long, shard string"


def prose(words: list[str], n: int, seed: int) -> str:
    """Made-up prose from a word list."""
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", "er", "ing", "en"]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with nulls, empty and long texts, copies, repeated rows and
    columns named like those the operations use inside."""
    long_text = prose(ENGLISH, 30_000, 1)
    texts = [prose(ENGLISH, 80, i) for i in range(2, 10)] + [prose(GERMAN, 80, i) for i in range(10, 18)]
    rows = [(i, text, "en" if i < 8 else "de") for i, text in enumerate(texts)]
    rows += [(20, None, "en"), (21, "", None), (22, " \t\n ", "en"), (23, "12 345", None), (24, long_text, "en"),
             (25, long_text.replace(" ", "\n", 1), "en"), (26, texts[0], None), (27, texts[0], "en"), (27, texts[0], "en"),
             (28, texts[1] + " and more", "en"), (None, texts[2], "en"), (None, None, None), (29, "Word", "en")]
    return spark.createDataFrame([(i, t, lang, None, 1, 7, 7, "x") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
