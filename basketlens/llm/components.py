"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import settled


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star operation: every node passes its smallest neighbour (or
    itself) on to its larger neighbours (``large``) or to its smaller ones."""
    if large:
        links = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = links.join(least, "u")
    if large:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    kept = moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.union(least.where("u != m").select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """(node, component) for every linked node, the component being its
    smallest node.

    Alternates large-star and small-star steps until nothing changes: each
    step is one grouping and one join on a node, so no component and no
    neighbourhood is ever gathered in one place.
    """
    state = settled(links.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u != v"))
    before = None
    while True:
        now = tuple(state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
        state = settled(_star(_star(state, large=True), large=False))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
