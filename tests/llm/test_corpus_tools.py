"""Archives, scoring, chats, shards and decontamination."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import chat_format, decontaminate, lm_scoring, sharding, warc
from basketlens.llm.common import BATCH_BYTES, in_small_batches, marked
from basketlens.session import shared_dir
from tests.llm.conftest import ENGLISH, GERMAN, prose


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archive_round_trip(spark, small_splits):
    # Made-up pages that quote archive records, to mislead a reader that looks for marks only.
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bodies = [None, "", "abc", quoted, quoted * 3 + "x", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", "é" * 500,
              *["WARC/1.1\r\nContent-Length: " + "9" * digits + "\r\n\r\n" for digits in (18, 20, 5000)]]
    rows = [(i, None if i % 5 == 0 else f"http://a.example/{i} x", bodies[i % 11] if i % 3 else f"page {i}") for i in range(60)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    found = {r.page_id: tuple(r) for r in warc.archive_report(pages, f"{shared_dir(spark)}/{uuid.uuid4().hex}").collect()}
    first: dict = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    for i, _, html in rows:
        body, response = (html or "").encode(), first[html or ""]
        assert found[i] == (i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                            "response" if response == i else "revisit", None if response == i else response)
    assert len(found) == len(rows)


def test_no_pages_make_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_report(pages, f"{shared_dir(spark)}/{uuid.uuid4().hex}").count() == 0


def test_scores_prefer_the_wanted_kind_on_unseen_texts(spark):
    rows = [(i, prose(ENGLISH if i % 2 else GERMAN, 120, i)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = frame.where("doc_id % 2 = 1 and doc_id < 150").select("doc_id")
    found = lm_scoring.score_texts(frame, wanted, counted=F.col("doc_id") < 150).where("doc_id >= 150").collect()
    scores = {r.doc_id: r.score for r in found}
    assert min(scores[i] for i in scores if i % 2) > max(scores[i] for i in scores if not i % 2)


def losses_by_hand(texts: dict[int, str], wanted: set[int]) -> dict[int, list[float]]:
    """Mean loss of each text under both models, from plain counts."""
    words = {i: text.lower().split() for i, text in texts.items()}
    models = []
    for members in (wanted, set(words)):
        single, before, pairs = Counter(), Counter(), Counter()
        for i in members:
            single.update(words[i])
            before.update(words[i][:-1])
            pairs.update(zip(words[i], words[i][1:]))
        models.append((members, single, before, pairs, single.total()))
    least, prior, mixed, found = lm_scoring.MIN_WORDS, lm_scoring.PRIOR_WORDS, lm_scoring.BACKGROUND_SHARE, {}
    for i, text in words.items():
        sums = [0.0, 0.0]
        for kind, (members, single, before, pairs, size) in enumerate(models):
            scale, own = models[0][4] / size, i in members
            for last, word in zip([None, *text], text):
                context = 0 if last is None else (before[last] - own) * scale
                pair = 0 if last is None else (pairs[last, word] - own) * scale
                shares = [(m[1][word] - (i in m[0])) / m[4] for m in models]
                share = shares[1] if kind else (1 - mixed) * shares[0] + mixed * shares[1]
                known = max(models[0][1][word], models[1][1][word] * models[0][4] / models[1][4]) >= least
                chance = (pair + prior * share if known else prior * least / models[0][4]) / (context + prior)
                sums[kind] -= math.log(chance)
        found[i] = [each / len(text) for each in sums]
    return found


@pytest.mark.parametrize(("frequent", "bucket"), [(20_000, 2_000_000), (30, 700), (1, 100)])
def test_scores_equal_plain_counts(spark, monkeypatch, frequent, bucket):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "BUCKET_WORDS", bucket)
    texts = {i: prose(ENGLISH if i % 3 else GERMAN, 1 + i * 3, i) + f" only{i}" for i in range(60)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    wanted = frame.where("doc_id % 4 = 1")
    expected = losses_by_hand(texts, {i for i in texts if i % 4 == 1})
    found = lm_scoring.score_texts(frame, wanted).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [row.target_loss, row.background_loss] == pytest.approx(expected[row.doc_id], rel=1e-5)


@pytest.mark.parametrize("bits", [64, 1 << 12])
def test_marked_rows_are_exact_when_bitmaps_are_full(spark, bits):
    frame = spark.range(1000).selectExpr("nullif(id, 0) doc_id", "id text").union(spark.range(5).selectExpr("id", "id"))
    rows = marked(frame, "doc_id", spark.range(0, 1500, 3).selectExpr("cast(id as int) doc_id"), "inside", bits)
    assert rows.count() == frame.count()
    found = rows.where("inside")
    assert sorted(r.doc_id for r in found.collect()) == sorted([*range(3, 1000, 3), 0, 3])


def test_scores_of_odd_rows(docs, no_docs):
    rows = lm_scoring.score_texts(docs, docs.where("lang = 'en'")).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    assert [found[i].n_words for i in (20, 21, 22)] == [0, 0, 0] and found[20].score is None and found[24].n_words == 30_000
    assert lm_scoring.score_texts(docs, no_docs).where("score is not null").count() == docs.where(r"text rlike '\\S'").count()
    assert lm_scoring.score_texts(no_docs, no_docs).count() == 0


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert left.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == sorted(
        str(r.doc_id) for r in docs.collect() if any(c.isalpha() for c in r.text or ""))


def test_chats_keep_only_maximal_conversations(spark):
    # Made-up chat turns; conversations 2 and 3 are earlier states or copies of 1.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", None), (None, "<|im_end|>")]
    rows = [(c, i, r, t) for c, n in ((1, 4), (2, 2), (3, 4)) for i, (r, t) in enumerate(turns[:n])]
    rows += [(4, 0, "user", "Hi"), (4, 1, "assistant", "Bye"), (4, 1, "assistant", "Bye"), (None, None, None, None)]
    rows += [(5, i, "user", str(i)) for i in range(600)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    found = chat_format.format_chats(frame).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in found] == [(None, 0, 1), (1, 0, 4), (4, 0, 2), (5, 0, 600), (5, 1, 600), (5, 2, 600)]
    assert found[2].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    assert found[1].text.count("<|im_end|>") == 4
    assert "".join(r.text for r in found[3:]) == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(600))
    assert chat_format.format_chats(frame.limit(0)).count() == 0


def test_shards_are_stable_and_numbered(spark, docs, no_docs):
    rows = docs.union(docs.limit(3))
    found = sharding.assign_shards(rows, 4).collect()
    assert len(found) == rows.count()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    assert sharding.assign_shards(no_docs, 4).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)


def test_passages_are_found_with_few_edits(spark, docs, no_docs):
    passage = prose(ENGLISH, 40, 99)
    edited = passage.replace("the", "teh", 2).upper().replace(" ", "\n ", 3)
    texts = {1: f"Before. {passage} After.", 2: f"{prose(GERMAN, 200, 3)} {edited}", 3: prose(ENGLISH, 4000, 98),
             4: passage[:len(passage) // 2], 5: None, 6: ""}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (1, passage)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_passages(frame, items).collect()}
    assert set(found) == {(1, 1), (2, 1)} and found[1, 1] == 0 and 0 < found[2, 1] <= decontaminate.edit_budget(len(passage))
    assert decontaminate.find_passages(no_docs, items).count() == decontaminate.find_passages(docs, items.limit(0)).count() == 0


def fewest_edits(passage: str, text: str) -> int:
    """Edits between a passage and the stretch of the text most like it, from the full table."""
    row = [0] * (len(text) + 1)
    for number, char in enumerate(passage, 1):
        last, row = row, [number]
        for place, there in enumerate(text, 1):
            row.append(min(last[place] + 1, row[-1] + 1, last[place - 1] + (char != there)))
    return min(row)


def test_passage_search_equals_the_full_table():
    pick, hits = random.Random(8), 0
    for case in range(400):
        letters = "abc " if case % 2 else "abcdefghijkl "
        passage = decontaminate.folded("".join(pick.choices(letters, k=pick.randint(8, 90))))
        copy = list(passage)
        for _ in range(pick.randint(0, len(passage) // 7)):
            at = pick.randrange(len(copy) + 1)
            copy[at:at + pick.randint(0, 1)] = pick.choices(letters, k=pick.randint(0, 1))
        around = ["".join(pick.choices(letters, k=pick.choice([0, 3, 60]))) for _ in range(2)]
        text = decontaminate.folded("".join([around[0], *copy, around[1]]))
        found = decontaminate.PassageIndex([("p", passage)]).search(text)
        edits = fewest_edits(passage, text)
        if len(passage) >= decontaminate.GRAM:
            assert [hit[1] for hit in found] == [edits] * (edits <= decontaminate.edit_budget(len(passage)))
            hits += len(found)
    assert 100 < hits < 400


def test_python_workers_get_long_texts_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)], "characters": [batch["text"].str.len().sum()]})

    found = in_small_batches(texts).mapInPandas(count, "rows long, characters long").collect()
    assert sum(row["rows"] for row in found) == 3000
    assert max(row["characters"] for row in found) < 2 * BATCH_BYTES
