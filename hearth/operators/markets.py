"""Median home values of the nation, every state and every metro area over time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.monthly import parse_numbers
from hearth.functions.text import MISSING_TEXT, clean_text, clean_zip, normalize_state
from hearth.operators.history import MOST_BROADCAST_KEYS, month_values, small_side, split_by_repeats
from hearth.operators.ranking import cut_points, with_bucket
from hearth.session import materialize
from hearth.sources.tables import HOME_VALUE_COLUMNS, normalize_headers, period_a_year_before, period_columns, require_columns

#: Ranges of values whose rows are counted first; only ranges that hold a median are looked at closely.
RANGES = 256
#: ZIPs of a metro area whose months are sorted together; larger areas are counted by range.
MOST_ZIPS = 10_000
AREA = ["level", "area", "period"]


def _levels() -> Column:
    """The nation, the state and, unless it is missing, the metro area of a row."""
    level = lambda name, area: F.struct(F.lit(name).alias("level"), area.alias("area"))
    every = F.array(level("nation", F.lit("all")), level("state", F.col("state")), level("metro", F.col("metro")))
    return F.when(F.col("metro") == MISSING_TEXT, F.slice(every, 1, 2)).otherwise(every)


def _by_level(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_level", F.explode(_levels())).select("_level.*", *[c for c in rows.columns if c not in ("state", "metro")])


def _around_median(counts: DataFrame, order: str, group: Sequence[str], below: Column, total: Column) -> DataFrame:
    """The rows of ``counts`` that hold one of the middle places of their group, with ``_before``, the
    values before them, and whether they hold the ``lower`` and the ``upper`` middle place."""
    before = below + F.sum("n").over(Window.partitionBy(*group).orderBy(order)) - F.col("n")
    holds = lambda place: (F.col("_before") < place) & (place <= F.col("_before") + F.col("n"))
    lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    marked = counts.withColumn("_before", before).withColumn("lower", holds(lower)).withColumn("upper", holds(upper))
    return marked.where(F.col("lower") | F.col("upper"))


def exact_medians(values: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """The exact median of ``value`` for each level, area and period, and the number of ``single`` rows.

    The values are counted by range first, which combines within each task, so the nation's
    millions of values become a few hundred rows.  Values are then counted one by one only
    within the ranges that hold the middle places.  No group is collected or sorted as a whole.
    """
    ranged = with_bucket(values, "value", cuts, "range")
    sizes = ranged.groupBy("state", "metro", "period", "range").agg(F.count("*").alias("n"), F.sum("single").alias("single"))
    by_range = materialize(_by_level(sizes).groupBy(*AREA, "range").agg(F.sum("n").alias("n"), F.sum("single").alias("single")))
    totals = by_range.groupBy(*AREA).agg(F.sum("n").alias("total"), F.sum("single").alias("single"))
    middle = _around_median(by_range.drop("single").join(totals, AREA), "range", AREA, F.lit(0), F.col("total"))
    middle = materialize(middle.select(*AREA, "range", "total", F.col("_before").alias("below")))
    if middle.count() <= MOST_BROADCAST_KEYS:
        middle = F.broadcast(middle)
    close = _by_level(ranged.select("state", "metro", "period", "range", "value")).join(middle, [*AREA, "range"])
    by_value = close.groupBy(*AREA, "range", "value", "total", "below").agg(F.count("*").alias("n"))
    found = _around_median(by_value, "value", [*AREA, "range"], F.col("below"), F.col("total"))
    sides = [F.max(F.when(F.col(side), F.col("value"))).alias(side) for side in ("lower", "upper")]
    medians = found.groupBy(*AREA).agg(*sides)
    median = F.when(F.col("lower") == F.col("upper"), F.col("lower")).otherwise((F.col("lower") + F.col("upper")) / 2)
    return medians.withColumn("median", median).join(totals, AREA).select(*AREA, "median", "single")


def _medians_by_month(rows: pa.Table, periods: Sequence[str]) -> pa.Table:
    """The median of each month over the ZIPs of one metro area, and how many have a value."""
    values = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
    # Missing values come last.
    values = np.sort(values, axis=0)
    n = np.count_nonzero(~np.isnan(values), axis=0)
    months = np.arange(values.shape[1])
    lower, upper = values[np.maximum(n - 1, 0) // 2, months], values[np.minimum(n // 2, len(values) - 1), months]
    found = {"area": [rows["metro"][0].as_py()] * len(n), "period": list(periods), "median": np.where(lower == upper, lower, (lower + upper) / 2), "single": n}
    return pa.table(found).filter(pa.array(n > 0))


def metro_medians(rows: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Exact medians like :func:`exact_medians`, for metro areas whose ZIPs fit into one batch.

    ``rows`` has a row per ZIP with its ``metro`` and the array ``values``.  Few ZIPs of a metro area
    share a range of values, so counting them by range would shuffle a row per value and month.
    """
    found = rows.select("metro", "values").groupBy("metro").applyInArrow(
        lambda table: _medians_by_month(table, periods), "area string, period string, median double, single long"
    )
    return found.select(F.lit("metro").alias("level"), *found.columns)


def home_value_market_trends(home_values: DataFrame) -> DataFrame:
    """Per month, the median home value and its change in a year for the nation, each state and each metro area.

    Rows equal in ZIP, state, metro area and value count once a month; rows without a value
    don't count, and zero is a value.
    """
    hv = normalize_headers(home_values)
    require_columns(hv, HOME_VALUE_COLUMNS, "home values")
    periods = sorted(period_columns(hv))
    if not periods:
        raise ValueError("home values have no period column of the form mYYYY_MM_DD")
    places = [clean_zip("regionname").alias("zip"), normalize_state("state").alias("state"), clean_text("metro").alias("metro")]
    rows = hv.select(*places, month_values(periods).alias("texts")).repartition("zip")
    # Stored, because reading hundreds of text columns again costs more than all that follows.
    rows = materialize(rows.select("zip", "state", "metro", parse_numbers(F.col("texts")).alias("values")))

    def long(wide: DataFrame) -> DataFrame:
        entries = F.arrays_zip(F.array(*map(F.lit, periods)).alias("period"), F.col("values").alias("value"))
        months = wide.select("zip", "state", "metro", F.explode_outer(entries).alias("_m"))
        return months.select("zip", "state", "metro", "_m.period", "_m.value").where(F.col("value").isNotNull())

    single, several = split_by_repeats(rows, "zip")
    # Rows that are equal in all months are one; ZIPs that still repeat are compared month by month.
    once, differing = split_by_repeats(materialize(several.distinct()), "zip")
    single = single.unionByName(once)
    several = materialize(long(differing).distinct())
    metros = rows.groupBy("metro").agg(F.count("*").alias("rows")).where((F.col("rows") <= MOST_ZIPS) & (F.col("metro") != MISSING_TEXT))
    small = small_side(metros.join(differing.select("metro").distinct(), "metro", "left_anti").select("metro", F.lit(True).alias("small")))
    single = single.join(small, "metro", "left")
    # The metro areas done by themselves take part in the nation and their state only.
    others = F.when(F.col("small"), F.lit(MISSING_TEXT)).otherwise(F.col("metro"))
    values = long(single.withColumn("metro", others)).withColumn("single", F.lit(1)).unionByName(several.withColumn("single", F.lit(0)))
    # The cut points only steer how evenly values are spread over ranges; some months are enough.
    some = F.array(*[F.col("values")[i] for i in range(0, len(periods), max(len(periods) // 8, 1))])
    cuts = cut_points(rows.select(F.explode(some).alias("value")), "value", RANGES)
    medians = exact_medians(values.drop("zip"), cuts).unionByName(metro_medians(single.where("small"), periods))
    medians = materialize(medians)
    again = _by_level(several).groupBy(*AREA).agg(F.count_distinct("zip").alias("again"))
    year_before = F.create_map(*[F.lit(x) for p in periods for x in (p, period_a_year_before(p))])
    earlier = medians.select("level", "area", F.col("period").alias("_before"), F.col("median").alias("_earlier"))
    joined = medians.join(again, AREA, "left").withColumn("_before", year_before[F.col("period")])
    change = F.when(F.col("_earlier") != 0, F.col("median") / F.col("_earlier") - 1)
    return joined.join(earlier, ["level", "area", "_before"], "left").select(
        *AREA, (F.col("single") + F.coalesce("again", F.lit(0))).alias("zips"), F.col("median").alias("median_home_value"), change.alias("yearly_change")
    )
