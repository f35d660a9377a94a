"""Small statistics used across reports: equal-width histograms, quantile
edges, min-max scaling and ranked top-k.

Global scalars (a minimum, a maximum, a percentile) are attached to rows as
scalar subqueries: Spark evaluates them once and inlines the value, so no
join or cross product is needed to apply them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import col


def scalar(df: DataFrame) -> Column:
    """The single value of a one-row, one-column frame, as a scalar subquery."""
    return df.scalar()


def equal_width_histogram(values: DataFrame, value_col: str, bins: int,
                          count_name: str) -> DataFrame:
    """Histogram of non-null ``value_col`` in ``bins`` equal-width bins.

    Bins run from the minimum to the maximum; bin b covers
    ``[lo + (b-1) w, lo + b w)`` except that the maximum falls in the last
    bin, and a constant column puts every value in bin 1. All bins are
    listed, empty ones with 0; there are no rows when there are no values.
    """
    x = values.select(F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = scalar(stats.select(F.struct("lo", "hi")))
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    bin_of = (F.when(width == 0, F.lit(1))
              .otherwise(F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))))
    counts = x.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = (stats.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
                    F.col("lo"), ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


QUINTILES = (0.2, 0.4, 0.6, 0.8)
EDGE_PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

_PARTITION_SHIFT = 33


def _fixed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so every
    later use sees the same partitions (range-partition bounds come from a
    sample and may differ between two evaluations of the same plan)."""
    from basketlens.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Keeps ``df`` cached for the block; a cache that the caller made stays."""
    level = df.storageLevel
    ours = not (level.useMemory or level.useDisk)
    if ours:
        df.persist()
    try:
        yield
    finally:
        if ours:
            df.unpersist()


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float]) -> list:
    """Exact quantiles of non-null ``value_col``, interpolated linearly between
    closest ranks (NumPy's default): ``x[lo] + (x[hi] - x[lo]) * frac`` for
    rank ``h = (n - 1) p``. Returns None for each p when there are no values.

    The values are sorted across the cluster (range partitioning), numbered
    within each partition and checkpointed; only the per-partition row counts and
    the few rows at the wanted ranks come back to the Spark driver, so no
    task or driver ever holds all values, however many distinct ones there
    are. Ties are equal values, so their order does not matter.
    """
    ordered = _fixed(df.select(F.col(value_col).cast("double").alias("x"))
                     .filter(F.col("x").isNotNull())
                     .orderBy("x")
                     .withColumn("_id", F.monotonically_increasing_id()))
    counts = {r["pid"]: r["n"] for r in ordered.groupBy(
        F.shiftright("_id", _PARTITION_SHIFT).alias("pid")).count()
        .withColumnRenamed("count", "n").collect()}
    total = sum(counts.values())
    if total == 0:
        return [None for _ in probs]
    starts, running = {}, 0
    for pid in sorted(counts):
        starts[pid] = running
        running += counts[pid]

    def row_id(rank: int) -> int:
        pid = max(p for p in starts if starts[p] <= rank)
        return (pid << _PARTITION_SHIFT) + (rank - starts[pid])

    wanted = {}
    for p in probs:
        h = (total - 1) * float(p)
        lo = int(h // 1)
        hi = min(lo + 1, total - 1)
        wanted[p] = (lo, hi, h - lo)
    ids = {row_id(r) for lo, hi, _ in wanted.values() for r in (lo, hi)}
    picked = {r["_id"]: r["x"] for r in
              ordered.filter(F.col("_id").isin(list(ids))).select("_id", "x").collect()}
    out = []
    for p in probs:
        lo, hi, frac = wanted[p]
        a, b = picked[row_id(lo)], picked[row_id(hi)]
        out.append(a + (b - a) * frac)
    return out


def quantile_edges(value: str | Column, probs: Sequence[float] = QUINTILES,
                   approximate: bool = False, accuracy: int = 100000) -> Column:
    """Aggregate ``[min, q_1, ..., q_k, max]`` over non-null ``value`` with
    sketch quantiles (rank error ``1 / accuracy`` of the row count); minimum
    and maximum stay exact. For exact edges use :func:`exact_edges`.
    """
    x = col(value).cast("double")
    if approximate:
        inner = F.percentile_approx(x, list(probs), accuracy).cast("array<double>")
    else:
        inner = F.percentile(x, list(probs))
    return F.concat(F.array(F.min(x)), inner, F.array(F.max(x)))


def exact_edges(df: DataFrame, value_col: str, probs: Sequence[float] = EDGE_PROBS) -> Column:
    """Literal array of exact quantiles of ``value_col`` over ``df``."""
    return F.array(*[F.lit(v).cast("double") for v in exact_quantiles(df, value_col, probs)])


def quintile_score(value: str | Column, edges: Column, on_ties: str = "collapse") -> Column:
    """1 + the number of the four inner edges strictly below ``value``. When any two
    of the six edges coincide, every row gets 3, or its count with ``on_ties="keep"``."""
    if on_ties not in ("collapse", "keep"):
        raise ValueError(f"on_ties must be 'collapse' or 'keep', not {on_ties!r}")
    v = col(value).cast("double")
    count = F.lit(1)
    for i in range(2, 6):
        count = count + F.when(F.element_at(edges, i) < v, 1).otherwise(0)
    if on_ties == "keep":
        return count.cast("int")
    collapsed = F.size(F.array_distinct(edges)) < F.size(edges)
    return F.when(collapsed, F.lit(3)).otherwise(count).cast("int")


ROWS_PER_FIT_PARTITION = 50_000

#: For short numeric rows. A fit passes over them up to hundreds of times, and each
#: pass starts a task for every partition.
VECTORS_PER_FIT_PARTITION = 250_000


def fit_partitions(rows: int, least: int = 8, most_rows: int = ROWS_PER_FIT_PARTITION) -> int:
    """Partitions for a model fit, from the number of rows alone, so that equal data
    is laid out alike on every cluster."""
    return max(least, -(-rows // most_rows))


def minmax_score(df: DataFrame, value_col: str, eps: float = 1e-9) -> Column:
    """``(x - min) / (max - min + eps) * 100`` clipped to 0-100, over ``df``."""
    bounds = scalar(df.agg(F.struct(F.min(value_col).alias("lo"),
                                    F.max(value_col).alias("hi"))))
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    raw = (F.col(value_col) - lo) / (hi - lo + F.lit(eps)) * F.lit(100.0)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))


def ranked_top_k(df: DataFrame, k: int | None, order: Sequence[Column],
                 partition_by: Sequence[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1.. in ``order`` (within ``partition_by`` groups), first k kept.

    A global top-k is a sort with a limit, which Spark runs as a per-partition
    top-k merged once, so only k rows per task ever move. A per-group top-k
    filters a row number; for small k Spark applies the group limit on the
    map side before the exchange. Without k every row is numbered by
    :func:`number_rows`, which keeps the sort distributed.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        out = df.withColumn(rank_col, F.row_number().over(w))
        if k is not None:
            out = out.filter(F.col(rank_col) <= k)
        return out.withColumn(rank_col, F.col(rank_col).cast("int"))
    if k is not None:
        return (df.orderBy(*order).limit(k)
                .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")))
    return number_rows(df, order, rank_col)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1.. in ``order`` without gathering rows in one task.

    Rows are sorted across range partitions, numbered within each and
    checkpointed, so the numbering is fixed; the per-partition counts (one
    row per partition, so their size is bounded by the partition count) give
    each partition its starting number. ``order`` should be a total order
    (end it with a key) for the numbers to be stable.
    """
    ordered = _fixed(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    pid = F.shiftright("_row_id", _PARTITION_SHIFT)
    starts = (ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_pid", "_start"))
    local = F.col("_row_id") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return (ordered.withColumn("_pid", pid)
            .join(F.broadcast(starts), "_pid")
            .withColumn(rank_col, (F.col("_start") + local + 1).cast("int"))
            .drop("_pid", "_start", "_row_id"))


def holdout_accuracy(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: held-out rows, the share predicted correctly, and the larger
    class's share (the accuracy of always guessing the majority)."""
    share = F.avg(F.col(label).cast("double"))
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.greatest(share, F.lit(1.0) - share).alias("majority_share"))
