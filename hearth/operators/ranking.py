"""Exact average-tie percentile rank without a single-partition window.

p(v) = (rows with a smaller value + (rows with an equal value + 1) / 2) / rows with a value

A plain ``Window.orderBy`` would move every row to one task.  Instead:

1. rows are counted per distinct value (partial aggregation, so a value held by a
   third of the rows becomes one row before the shuffle);
2. a few cut points from ``approxQuantile`` over the distinct values split the value
   range into buckets of similar size; the cut points only steer balance, never the
   answer, and are fixed before the plan is built, so that every branch of it agrees;
3. per-bucket totals (one row per bucket) give each bucket's offset;
4. inside a bucket, a window ordered by value adds up the smaller counts;
5. the per-value percentile is joined back to the rows on the value.

With ``by`` columns the rank is computed independently within each group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import materialize, shuffle_partitions


def with_bucket(df: DataFrame, column: str, cuts: Sequence[float], out: str = "_b") -> DataFrame:
    """``df`` with the number of cut points that are not above ``column``."""
    inner = sorted({float(c) for c in cuts if math.isfinite(c)})
    if not inner:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf, *inner, math.inf]
    found = Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep").transform(df)
    return found.withColumn(out, F.col(out).cast("int"))


def cut_points(values: DataFrame, column: str, buckets: int) -> list[float]:
    """Approximate equal-count cut points of ``column`` (at most ``buckets - 1``)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.approxQuantile(column, probs, 1.0 / (4 * buckets))
    return sorted(set(c for c in cuts if c == c))


def value_counts_below(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per (by..., distinct non-NULL value): ``_smaller`` (rows with a smaller
    value), ``_n`` (rows with this value) and ``_total`` (rows with a value)."""
    by = list(by)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = cut_points(counts, value, buckets or shuffle_partitions(df.sparkSession))
    counts = with_bucket(counts, value, cuts)

    totals = counts.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.sum("_bn").over(group).alias("_total"),
    )
    # One row per bucket (times the groups): small by construction.
    offsets = F.broadcast(offsets) if not by else offsets

    within = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(offsets, [*by, "_b"], "inner").select(
        *by,
        value,
        (F.col("_off") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias("_smaller"),
        "_n",
        "_total",
    )


def value_percentiles(
    df: DataFrame,
    value: str,
    out: str = "percentile",
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per (by..., distinct non-NULL value) with its average-tie percentile."""
    by = list(by)
    ranked = value_counts_below(df, value, by, buckets)
    smaller_plus_half = F.col("_smaller").cast("double") + (F.col("_n") + F.lit(1)).cast("double") / F.lit(2.0)
    return ranked.select(*by, value, (smaller_plus_half / F.col("_total")).alias(out))


def with_percentile(
    df: DataFrame,
    value: str,
    out: str = "percentile",
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """``df`` with an average-tie percentile of ``value`` (NULL stays NULL)."""
    df = materialize(df)
    ranks = value_percentiles(df, value, out, by, buckets)
    return df.join(ranks, [*by, value], "left")
