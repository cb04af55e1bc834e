"""Spearman rank correlation without a global sort on one partition.

Exact mid-ranks ("average ranks" for ties) need, for every distinct value,
the number of rows below it. A window ordered over the whole column would
pull every row into one task, so ranks are built in three distributed steps:

1. rows are reduced to one row per distinct (group, x, y) with a count, and
   then to one row per distinct (group, value) with a count;
2. distinct values are cut into value-range buckets at approximate
   quantiles (a fixed number of split points, so its size does not grow with
   the data); per (group, bucket) totals give each bucket's offset;
3. a running sum inside each (group, bucket) window gives the rows below a
   value within its bucket; offset + below + (count + 1) / 2 is its mid-rank.

The buckets only spread the work: ranks are exact whatever the split points.
The correlation is the Pearson correlation of the two rank columns, from
weighted sums of the centred ranks (well conditioned however large the
counts). A constant column or fewer than two pairs gives NULL, never an
error.

``approx_spearman`` skips step 3 and gives every value of a bucket the
bucket's mid-rank; with a few thousand quantile buckets the error stays far
below 0.01 while the work is a scan plus small aggregates.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.session import checkpointed

# Split points used to spread exact ranking over tasks.
RANK_BUCKETS = 512
# Quantile buckets used by the approximate correlation.
APPROX_BUCKETS = 4096
_QUANTILE_ERROR = 1e-4


def _split_points(points) -> list[float]:
    points = sorted({float(q) for q in points if q is not None})
    # Bucketizer needs at least one inner split, also for empty input.
    return [float("-inf")] + (points or [0.0]) + [float("inf")]


def _splits_for(df: DataFrame, columns: list[str], buckets: int, extra=None) -> list[list[float]]:
    """Bucketizer split points for each column, from one approximate-quantile job.

    Only ``buckets - 1`` quantiles per column come back to the driver,
    whatever the size of the data.
    """
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = (df.approxQuantile(columns, probs, _QUANTILE_ERROR) if buckets > 1
                 else [[] for _ in columns])
    extra = extra or [() for _ in columns]
    return [_split_points(list(q) + list(e)) for q, e in zip(quantiles, extra)]


def _bucketize(df: DataFrame, column: str, splits: list[float], out: str) -> DataFrame:
    b = Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep")
    return b.transform(df).withColumn(out, F.col(out).cast("int"))


def _centred_value_ranks(pairs: DataFrame, groups: list[str], column: str,
                         weight: str, splits: list[float]) -> DataFrame:
    """Exact centred mid-rank per (groups, value): rank - (n + 1) / 2."""
    values = pairs.groupBy(*groups, column).agg(F.sum(weight).alias("_cnt"))
    values = _bucketize(values, column, splits, "_b")
    bucket_totals = values.groupBy(*groups, "_b").agg(F.sum("_cnt").alias("_btot"))
    per_group = Window.partitionBy(*groups)
    before = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucket_totals
               .withColumn("_boff", F.coalesce(F.sum("_btot").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_btot").over(per_group))
               .drop("_btot"))
    in_bucket = (Window.partitionBy(*groups, "_b").orderBy(column)
                 .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (values.join(offsets, [*groups, "_b"], "inner")
              .withColumn("_below", F.coalesce(F.sum("_cnt").over(in_bucket), F.lit(0))))
    rank = (F.col("_boff") + F.col("_below")).cast("double") + (F.col("_cnt") + 1) / 2.0
    return ranked.select(*groups, column,
                         (rank - (F.col("_n") + 1) / 2.0).alias(f"_r_{column}"))


def _correlation_from_ranks(df: DataFrame, groups: list[str], rx: str, ry: str,
                            weight: str, keep_spread: bool = False) -> DataFrame:
    """Pearson correlation of centred rank columns, with the pair count."""
    w = F.col(weight)
    agg = df.groupBy(*groups).agg(
        F.sum(w).alias("pairs"),
        F.sum(w * F.col(rx) * F.col(ry)).alias("_sxy"),
        F.sum(w * F.col(rx) * F.col(rx)).alias("_sxx"),
        F.sum(w * F.col(ry) * F.col(ry)).alias("_syy"))
    denom = F.sqrt(F.col("_sxx")) * F.sqrt(F.col("_syy"))
    coefficient = F.when(
        (F.col("pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / denom)))
    spread = [(F.col("_sxx") > 0).alias("x_varies"), (F.col("_syy") > 0).alias("y_varies")]
    return agg.select(*groups, coefficient.alias("coefficient"),
                      F.col("pairs").cast("long").alias("pairs"),
                      *(spread if keep_spread else []))


def spearman(df: DataFrame, x: str, y: str, groups=(), buckets: int = RANK_BUCKETS,
             keep_spread: bool = False) -> DataFrame:
    """Exact Spearman correlation of ``x`` and ``y`` per group (or overall).

    ``df`` holds complete pairs (non-NULL doubles). Returns one row per group
    present with ``coefficient`` and ``pairs``; without groups, one row,
    also for empty input. ``keep_spread`` adds ``x_varies`` and ``y_varies``,
    true when that column holds more than one distinct value.
    """
    groups = list(groups)
    pairs = checkpointed(df.groupBy(*groups, x, y).agg(F.count(F.lit(1)).alias("_w")))
    x_splits, y_splits = _splits_for(pairs, [x, y], buckets)
    rx = _centred_value_ranks(pairs, groups, x, "_w", x_splits)
    ry = _centred_value_ranks(pairs, groups, y, "_w", y_splits)
    ranked = pairs.join(rx, [*groups, x], "inner").join(ry, [*groups, y], "inner")
    result = _correlation_from_ranks(ranked, groups, f"_r_{x}", f"_r_{y}", "_w", keep_spread)
    if groups:
        return result
    extra = ["x_varies", "y_varies"] if keep_spread else []
    return result.select(F.col("coefficient"),
                         F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
                         *extra)


def approx_spearman(df: DataFrame, x: str, y: str, buckets: int = APPROX_BUCKETS) -> DataFrame:
    """Spearman correlation from quantile buckets instead of exact ranks.

    Every value takes the mid-rank of its bucket. Bucket edges come from
    approximate quantiles plus the exact minimum and maximum. Each edge value
    has a bucket of its own, so a value that many pairs share is never merged
    with the rare ones around it, and the result is NULL exactly when the
    exact coefficient is. ``pairs`` is exact.
    """
    df = checkpointed(df.select(x, y))
    bounds = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"),
                    F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if bounds["x0"] is None:
        return _correlation_from_ranks(
            df.select(F.lit(0.0).alias("_rx"), F.lit(0.0).alias("_ry"),
                      F.lit(1).alias("_w")).where(F.lit(False)), [], "_rx", "_ry", "_w")
    xs, ys = _splits_for(df, [x, y], buckets,
                         extra=[(bounds["x0"], bounds["x1"]), (bounds["y0"], bounds["y1"])])
    xs, ys = ([*splits[:1], *sorted({v for s in splits[1:-1] for v in (s, math.nextafter(s, math.inf))}), splits[-1]]
              for splits in (xs, ys))
    cells = _bucketize(_bucketize(df, x, xs, "_bx"), y, ys, "_by")
    cells = cells.groupBy("_bx", "_by").agg(F.count(F.lit(1)).alias("_w"))

    def bucket_ranks(col: str) -> DataFrame:
        # One row per bucket (at most ``buckets`` rows), so one ordered
        # window over all of them is small whatever the input size.
        totals = cells.groupBy(col).agg(F.sum("_w").alias("_cnt"))
        everything = Window.partitionBy()
        before = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
        rank = (F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("double")
                + (F.col("_cnt") + 1) / 2.0)
        return totals.select(col, (rank - (F.sum("_cnt").over(everything) + 1) / 2.0)
                             .alias(f"_r{col}"))

    ranked = cells.join(bucket_ranks("_bx"), "_bx").join(bucket_ranks("_by"), "_by")
    return _correlation_from_ranks(ranked, [], "_r_bx", "_r_by", "_w")
