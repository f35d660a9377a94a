"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict formats always count. Looser patterns propose further spans, which may
overlap, such as a phone number without country code or an address with its "@"
spelled out. Boosted trees then judge every proposal by its shape and the words
around it. They learn from the collection itself: a proposal that a strict format
confirms is an example of personal data. What decides the strict format, like the
"@" or a checksum, is not among the features, so the trees recognise the same kind
of data where it is written differently. Each kind has its own threshold, set on
held-out proposals, and a kind whose proposals can't be told apart adds nothing.

Everything runs in Spark expressions within the row; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import once, read_table, settled

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 50_000
CONFIRMED_SHARE = 0.75
LEAST_CONFIRMED = 20
CONTEXT = 30
TREES, DEPTH = 12, 3

_MAILBOX, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# An address begins where its run of characters does, or right after the address before it.
STRICT = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?(?:@|[(\[]at[)\]])\x20?", r"\x20?(?:\.|[(\[]dot[)\]])\x20?"
LOOSE = {
    "email": rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
    "phone": r"(?<![0-9+])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])",
}
# What every match of a pattern holds; texts without it are not searched any further.
HINTS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"[0-9][\x20().-]*[0-9]"}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
# The mark is a private character; one that a text holds is read as its neighbour.
_MARK, _NEIGHBOUR = "\uE000", "\uE001"
_SUM_BLOCK = 256


def _running_sums(numbers: Column) -> Column:
    """What is in front of each number: 0, a, a + b, ... Long arrays are summed in
    blocks, so that the work doesn't grow with the square of their length."""
    zero = F.array(F.lit(0).cast("long"))

    def sums(values: Column) -> Column:
        return F.aggregate(values, zero, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return once(before, lambda base: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            F.slice(block, 1, F.size(block) - 1), lambda x: x + base[i]))))

    def summed(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
        return once(F.transform(starts, lambda i: sums(F.slice(values, i, F.lit(_SUM_BLOCK)))), joined)

    return once(numbers, summed)


def matches(text: Column, pattern: str, hint: str = "") -> Column:
    """The leftmost matches that don't overlap: an array of start, end (in
    characters, end exclusive), found, before and after. Every match must hold one of ``hint``."""
    def located(pieces: Column) -> Column:
        def spans(starts: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), lambda i: F.struct(
                starts[i].alias("start"), starts[i + 1].alias("end"), pieces[i].alias("found"),
                F.right(pieces[i - 1], F.lit(CONTEXT)).alias("before"), F.left(pieces[i + 1], F.lit(CONTEXT)).alias("after")))

        lengths = F.transform(pieces, lambda piece: F.length(piece).cast("long"))
        return F.when(F.size(pieces) > 1, once(_running_sums(lengths), spans)).otherwise(F.array())

    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    return F.when(text.rlike(hint), once(F.split(marked, _MARK), located)).otherwise(F.array())


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


# What a match of a strict format must fulfil besides.
CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(_IP_PARTS),
    "card": lambda found: once(_digits(found), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d)),
    "phone": lambda found: F.length(_digits(found)).between(9, 15),
}


def _confirmed(kind: str, strict: Column) -> Column:
    """The matches of a strict format that pass its check."""
    return F.filter(strict, lambda span: CHECKS[kind](span["found"]))


def features(span: Column) -> Column:
    """Numbers that describe a proposal: the size of its parts, what stands next
    to it and the kind of text around it."""
    found, around = span["found"], F.concat(span["before"], span["after"])
    digits, groups = _digits(found), F.filter(F.split(found, "[^0-9]+"), lambda part: part != "")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    numbers = [
        F.length(digits), count(found, r"[\x20.-]"), count(found, "[A-Za-z]"), F.size(groups),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        F.coalesce(F.length(F.element_at(F.split(found, r"[^A-Za-z0-9]+"), -1)), F.lit(0)),
        span["before"].rlike(r"(^|[\s:(\[,;])$"), span["after"].rlike(r"^([\s.,;:)\]]|$)"),
        count(around, "[0-9]"), count(around, r"[^\w\s]"),
        around.rlike(r"(?i)\b(?:e-?mail|contact|write|tel|phone|call|fax|mobile|card|visa|pay|ip|host|server)\b"),
    ]
    return F.array(*[number.cast("double") for number in numbers])


def _tree(node, values: Column) -> Column:
    """A fitted regression tree as an expression over the features."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return (F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values))
            .otherwise(_tree(node.rightChild(), values)))


@dataclass
class SpanModel:
    """Boosted trees for one kind and the least score that selects a proposal."""

    trees: list
    weights: list[float]
    threshold: float

    def score(self, span: Column) -> Column:
        return once(features(span), lambda values: sum(
            (_tree(tree, values) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0)))


def _readable(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(_MARK), F.lit(_NEIGHBOUR))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proposals(text: Column, kind: str, strict: Column) -> Column:
    """What the looser pattern of a kind finds; without one, its strict format unchecked."""
    return matches(text, LOOSE[kind], HINTS[kind]) if kind in LOOSE else strict


def train(docs: DataFrame, text: str = "text", max_texts: int = TRAINING_TEXTS) -> dict[str, SpanModel]:
    """Fit a model for each kind on about ``max_texts`` whole texts, chosen by a
    hash of the text.

    A threshold is the least score from which on ``CONFIRMED_SHARE`` of the
    held-out proposals are confirmed by a strict format, and above 0, where the
    trees hold personal data more likely than not. A kind has no model if too few
    proposals are confirmed, if all are, or if no score is that reliable.
    """
    total = docs.count()
    share = int(min(1.0, max_texts / max(total, 1)) * 2 ** 31)
    sample = docs.select(_readable(F.col(text)).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(2 ** 31)) <= share)

    def labelled(kind: str) -> Column:
        def judged(strict: Column) -> Column:
            return once(_confirmed(kind, strict), lambda known: F.transform(_proposals(F.col("text"), kind, strict), lambda p: F.struct(
                F.lit(kind).alias("kind"), F.exists(known, lambda s: _overlaps(s, p)).cast("double").alias("label"),
                features(p).alias("features"), F.xxhash64(p["found"], p["before"]).alias("draw"))))

        return once(matches(F.col("text"), STRICT[kind], HINTS[kind]), judged)

    found = sample.select(F.inline(F.concat(*map(labelled, KINDS))))
    found = settled(found.withColumn("held_out", F.pmod("draw", F.lit(4)) == 0).withColumn("x", array_to_vector("features")))
    sizes = {(row["kind"], row["label"]): row["count"] for row in found.groupBy("kind", "label").count().collect()}
    models = {}
    for kind in KINDS:
        if sizes.get((kind, 1.0), 0) < LEAST_CONFIRMED or (kind, 0.0) not in sizes:
            continue
        rows = found.where(F.col("kind") == kind)
        fitted = GBTClassifier(featuresCol="x", maxIter=TREES, maxDepth=DEPTH, seed=42).fit(rows.where("not held_out"))
        margin = vector_to_array("rawPrediction")[1]
        judged = fitted.transform(rows.where("held_out")).groupBy(margin.alias("score")).agg(
            F.sum("label").alias("good"), F.count(F.lit(1)).alias("n"))
        # One row for each score that the trees can give, so the window is small.
        above = Window.orderBy(F.desc("score"))
        reliable = (judged.select("score", (F.sum("good").over(above) / F.sum("n").over(above)).alias("confirmed"))
                    .where((F.col("confirmed") >= CONFIRMED_SHARE) & (F.col("score") > 0)).agg(F.min("score")).first()[0])
        if reliable is not None:
            # The sum of the trees may be rounded differently in an expression.
            trees = [tree._call_java("rootNode") for tree in fitted.trees]
            models[kind] = SpanModel(trees, list(fitted.treeWeights), reliable - 1e-9)
    return models


def find_spans(text: Column, models: dict[str, SpanModel]) -> Column:
    """A struct of two arrays, each with kind (its place in ``KINDS``), start and
    end: ``base``, what the strict formats find, and ``added``, the selected
    proposals. Those overlap no other span; of two that overlap, the one that starts
    first stays, and the longer one of two that start together."""
    def placed(number: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def selected(kind: str, proposals: Column) -> Column:
        return F.filter(proposals, lambda p: models[kind].score(p) >= models[kind].threshold)

    def sorted_out(strict: list[Column], body: Column) -> Column:
        base = F.concat(*[placed(i, _confirmed(kind, found)) for i, (kind, found) in enumerate(zip(KINDS, strict))])
        chosen = [placed(i, selected(kind, _proposals(body, kind, found)))
                  for i, (kind, found) in enumerate(zip(KINDS, strict)) if kind in models]
        every = F.concat(*chosen) if chosen else F.slice(base, 1, 0)

        def apart(known: Column) -> Column:
            free = F.filter(every, lambda p: ~F.exists(known, lambda s: _overlaps(s, p)))
            in_turn = F.array_sort(free, lambda a, b: F.when(a["start"] != b["start"], F.sign(a["start"] - b["start"]))
                                   .otherwise(F.sign(b["end"] - a["end"])).cast("int"))
            added = F.aggregate(in_turn, F.slice(known, 1, 0), lambda kept, p: F.when(
                F.coalesce(F.get(kept, F.size(kept) - 1)["end"] > p["start"], F.lit(False)), kept)
                .otherwise(F.concat(kept, F.array(p))))
            return F.struct(known.alias("base"), added.alias("added"))

        return once(base, apart)

    def matched(body: Column) -> Column:
        found = F.array(*[matches(body, STRICT[kind], HINTS[kind]) for kind in KINDS])
        return once(found, lambda strict: sorted_out([strict[i] for i in range(len(KINDS))], body))

    return once(_readable(text), matched)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, models: dict[str, SpanModel], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id; n_email, n_ip, n_card and n_phone, the spans
    of the strict formats; base_spans, these spans, and spans, all of them, as
    ``kind:start:end`` in characters, end exclusive.

    Null and empty texts have no spans. Repeated rows and rows with a null key are
    returned like others; other columns of ``docs`` are not read.
    """
    found = docs.select(F.col(key).alias("doc_id"), find_spans(F.col(text), models).alias("found"))
    kinds = F.transform("found.base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(i).eqNullSafe)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, _listed(F.col("found.base")).alias("base_spans"),
                        _listed(F.concat("found.base", "found.added")).alias("spans"))


def redacted(text: Column, models: dict[str, SpanModel]) -> Column:
    """The text with every span replaced by its kind in brackets; null stays null."""
    names = F.array(*map(F.lit, KINDS))

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
        return F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
            acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
                F.concat(acc["done"], F.substring(text, acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
                         F.lit("["), names[s["kind"]], F.lit("]")).alias("done"), s["end"].alias("at"))),
            lambda acc: F.concat(acc["done"], F.substring(text, acc["at"].cast("int") + 1, F.length(text))))

    by_start = lambda a, b: F.sign(a["start"] - b["start"]).cast("int")
    found = once(find_spans(text, models), lambda f: F.array_sort(F.concat(f["base"], f["added"]), by_start))
    return F.when(text.isNotNull(), once(found, cut))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents; the spans of the strict formats as a digest."""
    docs = read_table(spark, source_dir, "documents")
    found = personal_data(docs, train(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
