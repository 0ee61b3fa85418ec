"""Affordability ratios, the index, per-ZIP means, percentiles and tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import ieee_div, nan_to_null
from hearth.operators.ranking import with_bucket, with_percentile
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.session import materialize

RATIO_COLUMNS = [
    "price_to_income_ratio",
    "annual_rent_to_income_ratio",
    "rent_to_home_value_ratio",
    "affordability_index",
]
METRIC_COLUMNS = [
    "zip",
    "price_to_income_ratio",
    "rent_to_home_value_ratio",
    "annual_rent_to_income_ratio",
    "affordability_index",
    "affordability_tier",
]


def weighted_index(price_to_income: Column, rent_to_income: Column, options: ScoringOptions = DEFAULT_OPTIONS) -> Column:
    """The affordability index of a pair of ratios."""
    weighted = F.lit(options.price_weight) * price_to_income + F.lit(options.rent_weight) * rent_to_income
    return ieee_div(F.lit(100.0), nan_to_null(weighted))


def with_ratios(joined: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add the three ratios and the index to rows carrying value, rent and income."""
    v, i = F.col("median_home_value"), F.col("median_household_income")
    rent = F.col("fmr_2br") * F.lit(12.0)
    pti = ieee_div(v, i)
    rti = ieee_div(rent, i)
    index = weighted_index(F.col("price_to_income_ratio"), F.col("annual_rent_to_income_ratio"), options)
    return (
        joined.withColumn("price_to_income_ratio", pti)
        .withColumn("annual_rent_to_income_ratio", rti)
        .withColumn("rent_to_home_value_ratio", ieee_div(rent, v))
        .withColumn("affordability_index", index)
    )


def score_joined_rows(joined: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Ratios, index and a row-level percentile for every joined ZIP and rent-area row."""
    scored = with_ratios(joined, options)
    return with_percentile(scored, "affordability_index", "affordability_percentile").select(
        *joined.columns, *RATIO_COLUMNS[:3], "affordability_index", "affordability_percentile"
    )


def ordered_mean(values: Column) -> Column:
    """Mean of an array without NULLs, summed in ascending order so equal inputs give
    bit-equal means whatever their order; NULL when it is empty or when infinities of
    both signs meet."""
    added = lambda acc, x: F.struct((acc["total"] + x).alias("total"), (acc["n"] + 1).alias("n"))
    mean = lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"])
    return nan_to_null(F.aggregate(F.sort_array(values), F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")), added, mean))


def sorted_mean(c: str) -> Column:
    """:func:`ordered_mean` of a group's non-NULL values.

    The values of one ZIP are its county's rent areas, a handful of rows.
    """
    return ordered_mean(F.collect_list(F.col(c)))


def tier_of(p: Column, edges: Sequence[float]) -> Column:
    """Tier 1..5 of a percentile, right-closed at the four edges; NULL stays NULL."""
    e1, e2, e3, e4 = edges
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(p <= F.lit(e1), F.lit(1))
        .when(p <= F.lit(e2), F.lit(2))
        .when(p <= F.lit(e3), F.lit(3))
        .when(p <= F.lit(e4), F.lit(4))
        .otherwise(F.lit(5))
    )


def zip_means(scored_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ZIP: the mean ratios and index over its rows that have an index."""
    return (
        scored_rows.where(F.col("affordability_index").isNotNull())
        .groupBy(*by, "zip")
        .agg(*[sorted_mean(c).alias(c) for c in RATIO_COLUMNS])
    )


def tiered(
    means: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Nationwide (or per-group) average-tie percentile of the index and its tier."""
    ranked = with_percentile(means, "affordability_index", "_p", by)
    return ranked.withColumn(
        "affordability_tier", tier_of(F.col("_p"), options.tier_edges)
    ).select(*by, *METRIC_COLUMNS)


def tier_starts(
    indexes: DataFrame, by: str, cuts: Sequence[float], options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Per value of ``by``, the lowest ``affordability_index`` of each of the tiers 2 to 5, as the array
    ``starts``; NULL for a tier that is not reached.

    Indexes are counted by range first, which combines within each task.  Almost every range lies
    inside one tier; only the indexes of the others are then ranked one by one.  ``cuts`` separate
    the ranges and steer no more than how many that are.
    """
    ranged = with_bucket(indexes.where(F.col("affordability_index").isNotNull()), "affordability_index", cuts, "_range")
    sizes = ranged.groupBy(by, "_range").agg(F.count("*").alias("_n"), F.min("affordability_index").alias("_first"))
    group = Window.partitionBy(by)
    ranges = sizes.select("*", (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_below"), F.sum("_n").over(group).alias("_total"))
    # The average-tie percentile of the value after ``below`` others that ``n`` rows hold.
    tier = lambda below, n: tier_of((below.cast("double") + (n + 1).cast("double") / 2.0) / F.col("_total"), options.tier_edges)
    below, n = F.col("_below"), F.col("_n")
    ranges = materialize(ranges.withColumn("_low", tier(below, F.lit(1))).withColumn("_high", tier(below + n - 1, F.lit(1))))
    whole = ranges.where("_low = _high").select(by, F.col("_first").alias("_value"), F.col("_low").alias("_tier"))
    mixed = F.broadcast(ranges.where("_low < _high").select(by, "_range", "_below", "_total"))
    values = ranged.join(mixed, [by, "_range"]).groupBy(by, "_range", "_below", "_total", "affordability_index").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(by, "_range").orderBy("affordability_index")) - n
    ranked = values.withColumn("_tier", tier(below + before, n)).select(by, F.col("affordability_index").alias("_value"), "_tier")
    first = [F.min(F.when(F.col("_tier") >= t, F.col("_value"))) for t in (2, 3, 4, 5)]
    return whole.unionByName(ranked).groupBy(by).agg(F.array(*first).alias("starts"))


def tier_from(index: Column, starts: Column) -> Column:
    """The tier of an index by the :func:`tier_starts` of its group."""
    reached = sum((F.when(index >= starts[i], 1).otherwise(0) for i in range(4)), F.lit(1))
    return F.when(index.isNotNull(), reached)


def compute_metrics(joined: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One scored, tiered row per ZIP from the metrics join."""
    return tiered(zip_means(with_ratios(joined, options)), options)
