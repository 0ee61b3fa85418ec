"""Rents over time: which rents held when, and what they did to affordability.

A county's rents come in yearly files and revisions, each of which replaces all
earlier rows of the county from its effective day on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.monthly import monthly_indexes
from hearth.functions.numbers import UNMATCHED_FIPS
from hearth.operators.cleaning import rent_rows
from hearth.operators.history import monthly_tier_starts, wide_zip_info
from hearth.operators.model import Tables
from hearth.operators.scoring import tier_from
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.session import materialize
from hearth.sources.tables import normalize_headers, period_a_year_before, period_columns

RENT_VALUES = ["hud_area_name", "fmr_1br", "fmr_2br", "fmr_3br"]


def dated_rents(rent_history: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Distinct cleaned rent rows with a usable county code and the day from which they hold."""
    rows = rent_rows(rent_history, options, keep=["effective_from"]).where(F.col("effective_from").isNotNull())
    return rows.where(F.col("fips") != UNMATCHED_FIPS).select("fips", "effective_from", *RENT_VALUES).distinct()


def rents_without_county(rent_history: DataFrame) -> DataFrame:
    """Rent-history rows, as given, whose code names no county."""
    names = normalize_headers(rent_history)
    marked = rent_rows(rent_history, keep=names.columns)
    repaired = marked.toDF(*[f"_{i}" for i in range(7)], *names.columns)
    return repaired.where(F.col("_3") == UNMATCHED_FIPS).select(*names.columns)


def rent_versions(rents: DataFrame) -> DataFrame:
    """Per county code its files in order: ``fips``, ``effective_from``, ``until`` (NULL for the last) and ``version``."""
    order = Window.partitionBy("fips").orderBy("effective_from")
    days = rents.select("fips", "effective_from").distinct()
    return days.select("*", F.lead("effective_from").over(order).alias("until"), F.row_number().over(order).alias("version"))


def rent_validity_periods(rents: DataFrame) -> DataFrame:
    """From when until when each row of rents held, over all files and revisions.

    Files that repeat a row unchanged continue its period; a row that vanishes for a file
    and comes back starts a new one.
    """
    rows = rents.join(rent_versions(rents), ["fips", "effective_from"])
    key = ["fips", *RENT_VALUES]
    run = F.col("version") - F.row_number().over(Window.partitionBy(*key).orderBy("version"))
    periods = rows.withColumn("_run", run).groupBy(*key, "_run")
    return periods.agg(F.min("effective_from").alias("valid_from"), F.max_by("until", "version").alias("valid_to")).drop("_run")


def period_end(period: str) -> Column:
    """The day in the name of a month column."""
    return F.to_date(F.lit(period[1:].replace("_", "-")))


def rents_in_force(rents: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The two-bedroom rents of each county code at the end of each month.

    A row per ``fips`` and month with rents: ``period`` and ``rents``, one entry per distinct
    (rent area, rent), which can be NULL.  Months before a county's first file have no row.
    """
    areas = F.collect_set(F.struct("hud_area_name", F.col("fmr_2br").alias("rent")))
    by_file = rents.groupBy("fips", "effective_from").agg(areas.alias("areas"))
    months = F.array(*[F.struct(F.lit(p).alias("period"), period_end(p).alias("day")) for p in periods])
    held = F.filter(months, lambda m: (m.day >= F.col("effective_from")) & (F.col("until").isNull() | (m.day < F.col("until"))))
    return (
        by_file.join(rent_versions(rents), ["fips", "effective_from"])
        .withColumn("month", F.explode(held))
        .select("fips", "month.period", F.transform("areas", lambda a: a.rent).alias("rents"))
    )


def county_incomes(t: Tables) -> DataFrame:
    """``fips``, ``state_name`` and ``median_household_income`` of the counties with all three."""
    counties = t.county_info.join(t.state_info, "state_fips")
    return t.acs_income_info.join(counties, "fips").select("fips", "state_name", "median_household_income")


def state_rent_burden_trend(rents: DataFrame, periods: Sequence[str], t: Tables) -> DataFrame:
    """Per state and month, the share of ZIPs whose annual two-bedroom rent exceeds 30% of income.

    Rent and income are the same for all ZIPs of a county, so ZIPs are only counted, once per
    county.  Both sides are compared in whole numbers: exactly 30% is no burden.
    """
    zips = t.zip_info.where(F.col("fips").isNotNull()).groupBy("fips").agg(F.count("*").alias("zips"))
    counties = county_incomes(t).where(F.col("median_household_income") > 0).join(zips, "fips")
    known = F.filter("rents", lambda r: r.isNotNull())
    total = F.aggregate(F.array_sort(known), F.lit(0.0), lambda acc, r: acc + r)
    burdened = F.lit(12 * 10) * total > F.lit(3) * F.col("median_household_income") * F.size(known)
    months = rents_in_force(rents, periods).where(F.size(known) > 0).join(counties, "fips")
    return (
        months.groupBy("state_name", "period")
        .agg(F.sum("zips").alias("zips"), F.sum(F.when(burdened, F.col("zips")).otherwise(0)).alias("burdened_zips"))
        .withColumn("burdened_share", F.col("burdened_zips") / F.col("zips"))
    )


def _dated_zips(
    home_values: DataFrame, rents_clean: DataFrame, rents: DataFrame, t: Tables, periods: Sequence[str], options: ScoringOptions
) -> DataFrame:
    """Each ZIP with its home ``values`` at all ``periods`` and its county's rents over time.

    ``files`` holds the ``areas`` (rent and income) of each of the county's rent files, oldest first, and
    ``held`` the place of the file in force at the end of each period, -1 before the first.
    """
    areas = F.collect_set(F.struct("hud_area_name", F.col("fmr_2br").alias("rent")))
    by_file = rents.groupBy("fips", "effective_from").agg(areas.alias("areas")).join(county_incomes(t), "fips")
    scored = F.transform("areas", lambda a: F.struct(a.rent.alias("rent"), F.col("median_household_income").alias("income")))
    files = F.array_sort(F.collect_list(F.struct("effective_from", scored.alias("areas"))))
    started = lambda day: F.size(F.filter("_files", lambda f: f.effective_from <= day)) - 1
    counties = by_file.groupBy("fips").agg(files.alias("_files")).select(
        "fips", F.col("_files.areas").alias("files"), F.transform(F.array(*map(period_end, periods)), started).alias("held")
    )
    return wide_zip_info(home_values, rents_clean, periods, options).join(materialize(counties), "fips")


def affordability_change_drivers(
    home_values: DataFrame, rents_clean: DataFrame, rents: DataFrame, t: Tables, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """For every ZIP and month, the index then and a year earlier, and what it would be if only
    home values or only rents had moved in between.

    Months are paired while each ZIP is one row with all its values and rents.
    """
    known = period_columns(normalize_headers(home_values))
    place = {p: i for i, p in enumerate(known)}
    pairs = [(p, place[p], place[period_a_year_before(p)]) for p in known if period_a_year_before(p) in place]
    if not pairs:
        raise ValueError("home values have no two month columns a year apart")
    zips = _dated_zips(home_values, rents_clean, rents, t, known, options)
    periods, now, ago = zip(*pairs)
    index = lambda value_at, rent_at: monthly_indexes(F.col("values"), F.col("files"), F.col("held"), options, value_at, rent_at)
    months = {
        "period": F.array(*map(F.lit, periods)),
        "affordability_index": index(now, now),
        "year_ago_index": index(ago, ago),
        "values_only_index": index(now, ago),
        "rents_only_index": index(ago, now),
    }
    rows = zips.select("zip", *[values.alias(name) for name, values in months.items()])
    # No ZIP lacks its arrays; the outer form spares Spark from computing them once more to check that.
    rows = rows.select("zip", F.explode_outer(F.arrays_zip(*months)).alias("_m")).select("_m.period", "zip", *[f"_m.{name}" for name in list(months)[1:]])
    return rows.where(F.col("affordability_index").isNotNull() & F.col("year_ago_index").isNotNull())


def tier_spells(tiers: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The longest runs of successive calendar months in which a ZIP has one tier.

    ``tiers`` has a row per ZIP and an array with the tier at each of the ascending ``periods``.
    """
    month = [int(p[1:5]) * 12 + int(p[6:8]) for p in periods]
    follows = F.array(*[F.lit(i > 0 and month[i] == month[i - 1] + 1) for i in range(len(month))])
    places = F.array(*[F.lit(i) for i in range(len(month))])
    at = lambda i: F.get("tiers", i)
    goes_on = lambda i: F.get(follows, i) & (at(i) == at(i - 1))
    first = F.filter(places, lambda i: at(i).isNotNull() & ~F.coalesce(goes_on(i), F.lit(False)))
    last = F.filter(places, lambda i: at(i).isNotNull() & ~F.coalesce(goes_on(i + 1), F.lit(False)))
    spells = tiers.select("zip", "tiers", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_s"))
    name = lambda i: F.get(F.array(*map(F.lit, periods)), i)
    return spells.select(
        "zip",
        name(F.col("_s.first")).alias("first_period"),
        name(F.col("_s.last")).alias("last_period"),
        (F.col("_s.last") - F.col("_s.first") + 1).alias("months"),
        at(F.col("_s.first")).alias("affordability_tier"),
    )


def affordability_tier_spells(
    home_values: DataFrame, rents_clean: DataFrame, rents: DataFrame, t: Tables, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Since when and for how long each ZIP has been in each tier, every month scored with the home
    values and rents of its time.

    A month without a tier, or without a column, ends a spell.
    """
    periods = sorted(period_columns(normalize_headers(home_values)))
    zips = _dated_zips(home_values, rents_clean, rents, t, periods, options)
    index = monthly_indexes(F.col("values"), F.col("files"), F.col("held"), options)
    indexes = materialize(zips.select("zip", "fips", index.alias("indexes")))
    starts = monthly_tier_starts(indexes, periods, options)
    # One row that says for every month where its tiers begin.
    by_period = starts.agg(F.map_from_entries(F.collect_list(F.struct("period", "starts"))).alias("_by_period"))
    all_starts = by_period.select(F.array(*[F.col("_by_period")[p] for p in periods]).alias("starts"))
    tiers = F.zip_with("indexes", "starts", tier_from).alias("tiers")
    return tier_spells(indexes.crossJoin(F.broadcast(materialize(all_starts))).select("zip", tiers), periods)
