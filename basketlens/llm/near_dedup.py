"""Near-duplicate documents by MinHash.

A text's word shingles are hashed once; the top bits of a hash choose one of
``BINS`` bins and each bin keeps its smallest hash (one-permutation hashing).
An empty bin borrows from a bin chosen by hashing its number (optimal
densification). Bands of bins form bucket keys. A bucket of n texts yields a
star of n - 1 candidate pairs around one text instead of all pairs; further
rounds put another text in the middle and test only members that are not yet
connected with it. Each candidate is confirmed on the full shingle sets. Most
buckets are settled by then; in the others every pair of texts that is still
unconnected is compared, so no link within a bucket is missed. That last step
grows with the square of a bucket of texts that are almost similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import bitmap, in_small_batches, maybe_in, read_table, settled, tidy
from basketlens.llm.components import connected_components
from basketlens.llm.shingles import mix, shingle_hashes

BINS = 128
BAND_WIDTHS = (4, 8)
ROUNDS = 3
SHORT_SET = 64
BLOCK_SHINGLES = 500_000

_SHIFT = np.uint64(64 - (BINS.bit_length() - 1))
_BINS = np.arange(BINS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty shingle set."""
    at = np.searchsorted(shingles, _BINS << _SHIFT)
    values = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (at < len(shingles)) & (values >> _SHIFT == _BINS)
    donor = np.arange(BINS)
    empty, attempt = np.flatnonzero(~filled), 1
    while len(empty):
        pick = (mix(empty.astype(np.uint64) * np.uint64(BINS * 31) + np.uint64(attempt)) >> _SHIFT).astype(int)
        hit = filled[pick]
        donor[empty[hit]] = pick[hit]
        empty, attempt = empty[~hit], attempt + 1
    return values[donor]


def bucket_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the buckets that a shingle set falls in.

    Small sets fill few bins, so up to ``SHORT_SET`` shingles the set also
    takes its smallest hashes as keys, as many as any set that is similar
    enough must share one of.
    """
    if not len(shingles):
        return shingles
    bins, keys = signature(shingles), []
    for width in BAND_WIDTHS:
        bands = bins.reshape(-1, width)
        key = np.arange(len(bands), dtype=np.uint64) + np.uint64(width << 32)
        for column in bands.T:
            key = mix(key * np.uint64(31) + column)
        keys.append(key)
    if len(shingles) <= SHORT_SET:
        keys.append(mix(shingles[:len(shingles) + 1 + (-percent * len(shingles)) // 100]))
    return np.concatenate(keys)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two shingle sets is at least ``percent``."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: doc_id, stamp, n_shingles, node (a hash of the whole set) and keys."""
    def row(text: str | None) -> tuple[int, int, np.ndarray]:
        shingles = shingle_hashes(text, words)
        node = mix(np.array([mix(shingles + np.uint64(len(shingles))).sum()], np.uint64)).astype(np.int64)
        return len(shingles), int(node[0]), bucket_keys(shingles, percent).astype(np.int64)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame([row(text) for text in batch["text"]], columns=["n_shingles", "node", "keys"])
            yield batch[["doc_id", "stamp"]].join(made)

    return texts.mapInPandas(tidy(profile), "doc_id string, stamp long, n_shingles long, node long, keys array<long>")


def _texts(wanted: DataFrame, source: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the distinct nodes ``wanted``; no other texts are shuffled."""
    ends = nodes.join(wanted, "node").select("node", "doc_id", "stamp")
    return (maybe_in(source, "doc_id", bitmap(ends, "doc_id"))
            .join(ends, ["doc_id", "stamp"]).dropDuplicates(["node"]).select("node", "text"))


def _confirmed(pairs: DataFrame, source: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate pairs (hub, node) that are similar on their full sets."""
    texts = _texts(pairs.select("hub").union(pairs.select("node")).toDF("node").distinct(), source, nodes)
    both = (pairs.join(texts.withColumnRenamed("text", "text_a"), "node")
            .join(texts.select(F.col("node").alias("hub"), F.col("text").alias("text_b")), "hub"))

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None
        for batch in batches:
            keep = []
            for this, text_a, text_b in zip(batch["hub"], batch["text_a"], batch["text_b"]):
                if this != hub:
                    hub, hub_set = this, shingle_hashes(text_b, words)
                keep.append(similar(hub_set, shingle_hashes(text_a, words), percent))
            yield batch.loc[keep, ["hub", "node"]]

    return both.select("hub", "node", "text_a", "text_b").mapInPandas(tidy(confirm), "hub long, node long")


def joining_links(nodes: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all groups which similar sets connect.

    Two sets of different groups are never both in the largest group, so only
    the others are looked up among all.
    """
    names, groups = np.unique(groups, return_inverse=True)
    outside = np.flatnonzero(groups != np.bincount(groups, minlength=len(names)).argmax())
    sizes = np.array([len(each) for each in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values)
    values, owners, links = values[order], owners[order], []
    for at in outside:
        start = np.searchsorted(values, sets[at])
        found = np.searchsorted(values, sets[at], side="right") - start
        places = np.arange(found.sum()) + np.repeat(start - np.cumsum(found) + found, found)
        shared = np.bincount(owners[places], minlength=len(sets))
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (groups != groups[at]))
        if len(near):
            joined, first = np.unique(groups[near], return_index=True)
            links += [(int(nodes[at]), int(nodes[other])) for other in near[first]]
            groups[np.isin(groups, joined)] = groups[at]
    return links


def _remaining_links(members: DataFrame, source: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (hub, node) between groups that still share a bucket, from members (bucket, node, group).

    A bucket with many shingles is dealt into blocks, and every two blocks
    meet in one task, so a task's memory doesn't grow with the bucket.
    """
    sized = members.join(nodes.select("node", "n_shingles"), "node")
    blocks = (sized.groupBy("bucket")
              .agg(F.min("group").alias("low"), F.max("group").alias("high"),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
              .where("low != high").select("bucket", "blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    met = settled(members.join(blocks, "bucket").withColumn("own", own).withColumn("other", F.explode(others))
                  .select("bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "group"))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"],
                                "shingles": [shingle_hashes(text, words).view(np.int64) for text in batch["text"]]})

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        links = joining_links(cell["node"].to_numpy(), cell["group"].to_numpy(), list(cell["shingles"]), percent)
        return pd.DataFrame(links, columns=["hub", "node"], dtype="int64")

    sets = _texts(met.select("node").distinct(), source, nodes).mapInPandas(tidy(shingle), "node long, shingles array<long>")
    return met.join(sets, "node").groupBy("bucket", "a", "b").applyInPandas(compare, "hub long, node long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; component_id is the
    smallest key that links lead to. Empty and null texts have no shingles and
    stand alone, as do rows with a null key (component_id null, kept).
    Repeated rows are all returned.
    """
    id_type = docs.schema[key].dataType
    source = in_small_batches(docs).select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"),
                         F.xxhash64(F.col(text)).alias("stamp"))
    profiles = settled(_profiles(source, words, percent))
    real = profiles.where("n_shingles > 0 and doc_id is not null")
    first = real.groupBy("node").agg(F.min(F.struct("doc_id", "stamp", "keys", "n_shingles")).alias("f"))
    nodes = first.select("node", "f.doc_id", "f.stamp", "f.n_shingles")

    keyed = first.select("node", F.explode(F.array_distinct("f.keys")).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = settled(keyed.join(shared, "bucket"))
    seen, links = members.withColumn("group", F.col("node")), []
    for _ in range(ROUNDS):
        order = F.xxhash64("node", "bucket")
        hubs = (seen.groupBy("bucket")
                .agg(F.min(F.struct(order.alias("o"), "node", "group")).alias("h"),
                     F.min("group").alias("low"), F.max("group").alias("high"))
                .where("low != high").select("bucket", F.col("h.node").alias("hub"), F.col("h.group").alias("hub_group")))
        # A hub is tested against all that it isn't connected with, so it is done with its bucket.
        tested = settled(seen.join(hubs, "bucket").where("node != hub"))
        pairs = settled(tested.where("group != hub_group").select("hub", "node").distinct())
        links.append(settled(_confirmed(pairs, source, nodes, words, percent)))
        linked = connected_components(reduce(DataFrame.union, links), "hub", "node")
        seen = (tested.select("bucket", "node").join(linked, "node", "left")
                .select("bucket", "node", F.coalesce("component", "node").alias("group")))
    links.append(settled(_remaining_links(settled(seen), source, nodes, words, percent)))
    linked = connected_components(reduce(DataFrame.union, links), "hub", "node")
    typed = real.select(F.col("doc_id").cast(id_type).alias("doc_id"), "node").join(linked, "node", "left")
    typed = typed.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = typed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = typed.select("node", "component").distinct().join(smallest, "component").select("node", "component_id")
    own = F.col("doc_id").cast(id_type)
    return (profiles.withColumn("node", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("node")))
            .join(found, "node", "left")
            .select(own.alias("doc_id"), "n_shingles", F.coalesce("component_id", own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4)
