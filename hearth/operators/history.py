"""Affordability over the monthly home-value history.

The wide table is matched to county codes once per region, then turned into one row
per (period, region).  ZIPs are checked and counties joined while a region is still one
row; tiers are ranked independently within each period.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.monthly import monthly_indexes, parse_numbers
from hearth.functions.numbers import parse_number
from hearth.functions.text import clean_text, clean_zip, normalize_county, normalize_state
from hearth.operators.cleaning import county_crosswalk
from hearth.operators.model import Tables, check_key, county_side
from hearth.operators.ranking import cut_points
from hearth.operators.scoring import tier_from, tier_starts
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.session import materialize, shuffle_partitions
from hearth.sources.tables import (
    HOME_VALUE_COLUMNS,
    latest_period,
    normalize_headers,
    period_a_year_before,
    period_columns,
    require_columns,
)

#: Repeated keys that are sent to all executors; more of them are shuffled.
MOST_BROADCAST_KEYS = 500_000
#: Ranges of values whose rows are counted before any are looked at closely.
RANGES = 256


def explode_months(wide: DataFrame, ids: Sequence[str], months: dict[str, Column]) -> DataFrame:
    """One row per (id columns, month) from arrays that hold an entry per month.

    The wide rows are first spread over the shuffle partitions: each becomes hundreds of rows,
    and a table stored in few large splits would otherwise do all of it in a handful
    of tasks.  Exploding arrays stays inside generated code where a many-way unpivot does not.
    """
    spread = wide.repartition(shuffle_partitions(wide.sparkSession))
    entries = F.arrays_zip(*[values.alias(name) for name, values in months.items()])
    return spread.select(*ids, F.explode(entries).alias("_m")).select(*ids, *[F.col(f"_m.{n}").alias(n) for n in months])


def month_values(periods: Sequence[str]) -> Column:
    """The texts of the month columns ``periods`` as one array."""
    return F.array(*[F.col(f"`{p}`") for p in periods])


def melt_periods(wide: DataFrame, ids: Sequence[str], periods: Sequence[str], value: str = "_text") -> DataFrame:
    """One row per (id columns, period) from one column per period."""
    return explode_months(wide, ids, {"period": F.array(*map(F.lit, periods)), value: month_values(periods)})


def small_side(rows: DataFrame) -> DataFrame:
    """``rows``, stored, and marked to be sent to all executors unless there are too many."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST_KEYS else rows


def split_by_repeats(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` no other row has, and those that share theirs.

    Only the keys are counted.  What must be compared or made distinct month by month is then
    the few rows of the second part, not the whole table times its months.
    """
    repeated = small_side(rows.groupBy(key).count().where("count > 1").select(key))
    return rows.join(repeated, key, "left_anti"), rows.join(repeated, key, "left_semi")


def wide_zip_info(
    home_values: DataFrame, rents_clean: DataFrame, periods: Sequence[str], options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Each ZIP with its county code and its home values at all ``periods``: ``zip``, ``fips`` and the array ``values``.

    Fails if the ZIP table of some period would repeat a ZIP.
    """
    hv = normalize_headers(home_values)
    require_columns(hv, HOME_VALUE_COLUMNS, "home values")
    if not periods:
        raise ValueError("home values have no period column of the form mYYYY_MM_DD")
    require_columns(hv, periods, "home values")
    r = options.repairs
    rows = hv.select(
        clean_zip("regionname", pad_zip=r.pad_zip, null_text=r.null_text).alias("zip"),
        clean_text("city", r.null_text).alias("city"),
        normalize_state("state", r.null_text).alias("state"),
        clean_text("metro", r.null_text).alias("metro"),
        normalize_county("countyname", r.null_text).alias("county"),
        month_values(periods).alias("texts"),
    )
    # A table stored in few large splits is then worked on by all tasks.
    rows = rows.repartition("zip")
    rows = rows.join(small_side(county_crosswalk(rents_clean)), ["state", "county"], "left")
    ids = ["zip", "city", "metro", "fips"]
    # Stored, because reading hundreds of text columns again costs more than all that follows.
    rows = materialize(rows.select(*ids, parse_numbers(F.col("texts"), r.positive_only).alias("values")))
    single, several = split_by_repeats(rows, "zip")
    several = materialize(several)
    every = explode_months(several, ids, {"period": F.array(*map(F.lit, periods)), "value": F.col("values")})
    check_key(every.distinct(), "zip_info", ["period", "zip"])
    # Checked, so rows of one ZIP differ in no month and any one of them will do.
    return single.unionByName(several.dropDuplicates(["zip"])).select("zip", "fips", "values")


def monthly_zip_info(
    home_values: DataFrame,
    rents_clean: DataFrame,
    options: ScoringOptions = DEFAULT_OPTIONS,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """The ZIP table as it would be built at each period: ``period``, ``zip``, ``fips`` and ``median_home_value``.

    Fails if the ZIP table of some period would repeat a ZIP.
    """
    periods = list(periods) if periods is not None else period_columns(normalize_headers(home_values))
    wide = wide_zip_info(home_values, rents_clean, periods, options)
    return each_month(wide, periods, "values", "median_home_value")


def each_month(wide: DataFrame, periods: Sequence[str], values: str, name: str) -> DataFrame:
    """A row per ZIP and period, with its entry of the array ``values`` as ``name``."""
    entries = F.arrays_zip(F.array(*map(F.lit, periods)).alias("period"), F.col(values).alias("value"))
    # No ZIP lacks its array; the outer form spares Spark from computing it once more to check that.
    return wide.select("zip", "fips", F.explode_outer(entries).alias("_m")).select("_m.period", "zip", "fips", F.col("_m.value").alias(name))


def zip_indexes(
    home_values: DataFrame, rents_clean: DataFrame, t: Tables, periods: Sequence[str], options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Each ZIP with the array ``indexes``, its index at each of the ``periods`` with today's rents and incomes."""
    area = F.struct(F.col("fmr_2br").alias("rent"), F.col("median_household_income").alias("income"))
    counties = small_side(county_side(t).groupBy("fips").agg(F.collect_list(area).alias("areas")))
    zips = wide_zip_info(home_values, rents_clean, periods, options).join(counties, "fips")
    indexes = monthly_indexes(F.col("values"), F.array("areas"), F.array(F.lit(0)), options)
    return materialize(zips.select("zip", "fips", indexes.alias("indexes")))


def monthly_tier_starts(indexes: DataFrame, periods: Sequence[str], options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per period, the index at which each nationwide tier of that month begins."""
    months = each_month(indexes, periods, "indexes", "affordability_index")
    # The cut points only steer how evenly indexes are spread over ranges; some months are enough.
    some = F.array(*[F.col("indexes")[i] for i in range(0, len(periods), max(len(periods) // 8, 1))])
    cuts = cut_points(indexes.select(F.explode(some).alias("_index")), "_index", RANGES)
    return small_side(tier_starts(months, "period", cuts, options))


def zip_month_scores(indexes: DataFrame, periods: Sequence[str], options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """``period``, ``zip``, ``fips``, ``affordability_index`` and ``affordability_tier`` of every ZIP with an index then."""
    scored = each_month(indexes, periods, "indexes", "affordability_index").where(F.col("affordability_index").isNotNull())
    tier = tier_from(F.col("affordability_index"), F.col("starts"))
    return scored.join(monthly_tier_starts(indexes, periods, options), "period").withColumn("affordability_tier", tier).drop("starts")


def affordability_index_history(
    home_values: DataFrame,
    rents_clean: DataFrame,
    t: Tables,
    periods: Sequence[str] | None = None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Each ZIP scored at each period with that period's nationwide tiers."""
    periods = list(periods) if periods is not None else period_columns(normalize_headers(home_values))
    return zip_month_scores(zip_indexes(home_values, rents_clean, t, periods, options), periods, options).drop("fips")


def tier_changes_year_over_year(
    home_values: DataFrame,
    rents_clean: DataFrame,
    t: Tables,
    base_period: str | None = None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Tier and index at the latest month against a base month (default a year earlier)."""
    latest = latest_period(normalize_headers(home_values))
    base = base_period or period_a_year_before(latest)
    hist = affordability_index_history(home_values, rents_clean, t, sorted({base, latest}), options)
    b = hist.where(F.col("period") == base).select(
        "zip", F.col("affordability_index").alias("base_index"), F.col("affordability_tier").alias("base_tier")
    )
    a = hist.where(F.col("period") == latest).select(
        "zip",
        F.col("affordability_index").alias("latest_index"),
        F.col("affordability_tier").alias("latest_tier"),
    )
    return b.join(a, "zip", "inner").select(
        "zip",
        "base_index",
        "latest_index",
        "base_tier",
        "latest_tier",
        (F.col("latest_tier") - F.col("base_tier")).cast("int").alias("change"),
    )


def _next_period(period: str) -> str:
    year, month = int(period[1:5]), int(period[6:8])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"m{year:04d}_{month:02d}_{calendar.monthrange(year, month)[1]:02d}"


def forecast_next_month(
    home_values: DataFrame, window: int = 12, through: str | None = None
) -> DataFrame:
    """Forecast each ZIP's next-month median home value from its recent history.

    A least-squares line through the ZIP's last ``window`` usable months (up to and
    including ``through``, by default the latest month) is extended one month;
    with a single usable month the forecast is that value.  The fit uses only sums
    over the ZIP's rows, which Spark aggregates partially on every partition.
    """
    hv = normalize_headers(home_values)
    periods = sorted(period_columns(hv))
    if not periods:
        raise ValueError("home values have no period column of the form mYYYY_MM_DD")
    last = through or periods[-1]
    used = [p for p in periods if p <= last]
    index = {p: i for i, p in enumerate(used)}
    long = melt_periods(
        hv.select(clean_zip("regionname").alias("zip"), *[F.col(f"`{p}`") for p in used]), ["zip"], used
    )
    pos = F.element_at(F.create_map(*[x for p in used for x in (F.lit(p), F.lit(index[p]))]), F.col("period"))
    points = (
        long.select("zip", "period", parse_number("_text").alias("y"))
        .where(F.col("y").isNotNull())
        .distinct()
        .withColumn("x", pos.cast("double"))
    )
    newest = Window.partitionBy("zip").orderBy(F.col("x").desc())
    points = points.withColumn("_age", F.dense_rank().over(newest)).where(F.col("_age") <= window)
    fit = points.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max_by("y", "x").alias("last_value"),
        F.max_by("period", "x").alias("last_period"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(
        F.lit(0.0)
    )
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    x_next = F.lit(float(len(used)))
    forecast = F.when(F.col("n") >= 2, intercept + slope * x_next).otherwise(F.col("last_value"))
    return fit.select(
        "zip",
        "last_period",
        "last_value",
        F.lit(_next_period(last)).alias("forecast_period"),
        forecast.alias("forecast_value"),
        F.col("n").cast("int").alias("months_used"),
    )


def county_affordability_trend(history_scores: DataFrame, t: Tables) -> DataFrame:
    """Per county and month: scored ZIPs, mean ZIP index and the shares of ZIPs in the
    least (tier 1) and most (tiers 4-5) affordable tiers, from the per-month scores.

    Scores without ``fips`` get it from the ZIP table.  They are counted, summed and averaged per
    (county, month), partially within each task, before the few results meet the county names.
    """
    if "fips" not in history_scores.columns:
        zips = t.zip_info.where(F.col("fips").isNotNull()).select("zip", "fips").distinct()
        history_scores = history_scores.join(zips, "zip", "inner")
    counties = t.county_info.join(t.state_info, "state_fips", "inner").select("fips", "county_name", "state_name")
    tier = F.col("affordability_tier")
    per = history_scores.groupBy("fips", "period").agg(
        F.count(F.lit(1)).alias("_zips"),
        F.avg("affordability_index").alias("_index"),
        F.sum(F.when(tier == 1, 1).otherwise(0)).alias("_least"),
        F.sum(F.when(tier >= 4, 1).otherwise(0)).alias("_most"),
    )
    return (
        per.join(counties, "fips", "inner")
        .groupBy("fips", "county_name", "state_name", "period")
        .agg(
            F.sum("_zips").alias("scored_zips"),
            F.min("_index").alias("_mean"),
            F.sum("_least").alias("_t1"),
            F.sum("_most").alias("_t45"),
        )
        .select(
            "fips",
            "county_name",
            "state_name",
            "period",
            F.col("scored_zips").cast("bigint"),
            F.when(~F.isnan("_mean"), F.col("_mean")).alias("mean_index"),
            (F.col("_t1") / F.col("scored_zips")).alias("least_affordable_share"),
            (F.col("_t45") / F.col("scored_zips")).alias("affordable_share"),
        )
    )
