"""Cleaning of the three raw inputs into distinct, join-ready rows.

Home values are matched to a county code through the rent file's (state, county)
crosswalk with a left equi-join; Spark sizes that join itself (broadcast while the
crosswalk is small, sort-merge with adaptive skew splitting beyond), so one very
large county cannot pin the join to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numbers import compose_fips, parse_number, repair_fips, split_county_state
from hearth.functions.text import clean_text, clean_zip, normalize_county, normalize_state
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.sources.tables import (
    HOME_VALUE_COLUMNS,
    RENT_COLUMNS,
    latest_period,
    normalize_headers,
    require_columns,
)

HOME_COLUMNS = ["zip", "city", "state", "metro", "county", "median_home_value", "fips"]
RENT_CLEAN_COLUMNS = ["state", "county", "hud_area_name", "fips", "fmr_1br", "fmr_2br", "fmr_3br"]
INCOME_COLUMNS = [
    "fips",
    "state_fips",
    "county_fips",
    "county_full_name",
    "county_name",
    "state_name",
    "median_household_income",
]


def home_value_rows(
    home_values: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS, period: str | None = None
) -> DataFrame:
    """One cleaned row per home-value row, before the county code is attached.

    ``period`` names the month column used as the current value; by default the
    latest one.  Only the six columns used are read from storage.
    """
    hv = normalize_headers(home_values)
    require_columns(hv, HOME_VALUE_COLUMNS, "home values")
    latest = latest_period(hv)
    period = period or latest
    require_columns(hv, [period], "home values")
    r = options.repairs
    return hv.select(
        clean_zip("regionname", pad_zip=r.pad_zip, null_text=r.null_text).alias("zip"),
        clean_text("city", r.null_text).alias("city"),
        normalize_state("state", r.null_text).alias("state"),
        clean_text("metro", r.null_text).alias("metro"),
        normalize_county("countyname", r.null_text).alias("county"),
        parse_number(F.col(f"`{period}`"), r.positive_only).alias("median_home_value"),
    )


def rent_rows(rents: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per rent-file row (repeats kept), with the columns in ``keep`` as they are."""
    fm = normalize_headers(rents)
    require_columns(fm, RENT_COLUMNS, "fair market rents")
    r = options.repairs
    return fm.select(
        normalize_state("stusps", r.null_text).alias("state"),
        normalize_county("countyname", r.null_text).alias("county"),
        F.col("hud_area_name"),
        repair_fips("fips").alias("fips"),
        parse_number("fmr_1", r.positive_only).alias("fmr_1br"),
        parse_number("fmr_2", r.positive_only).alias("fmr_2br"),
        parse_number("fmr_3", r.positive_only).alias("fmr_3br"),
        *keep,
    )


def clean_rents(rents: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Distinct rent rows: state, county, hud_area_name, repaired fips and three rents."""
    return rent_rows(rents, options).distinct()


def county_crosswalk(rents_clean: DataFrame) -> DataFrame:
    """Distinct (state, county, fips) triples of the cleaned rents; all codes kept.

    Works on the cleaned rows with or without their own distinct step."""
    return rents_clean.select("state", "county", "fips").distinct()


def attach_fips(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Left-join home-value rows to the crosswalk on (state, county).

    A pair with two codes yields two rows; an unmatched row keeps a NULL fips.
    """
    return rows.join(crosswalk, ["state", "county"], "left").select(*HOME_COLUMNS)


def matched_home_rows(
    home_values: DataFrame,
    rents_clean: DataFrame,
    options: ScoringOptions = DEFAULT_OPTIONS,
    period: str | None = None,
) -> DataFrame:
    """Home-value rows with their county codes, before duplicates are removed."""
    return attach_fips(home_value_rows(home_values, options, period), county_crosswalk(rents_clean))


def clean_home_values(
    home_values: DataFrame,
    rents_clean: DataFrame,
    options: ScoringOptions = DEFAULT_OPTIONS,
    period: str | None = None,
) -> DataFrame:
    """Distinct cleaned ZIP records with the period's value and the matched county code."""
    return matched_home_rows(home_values, rents_clean, options, period).distinct()


def income_rows(records: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Cleaned income records, one per parsed county record (duplicates kept)."""
    county_name, state_name = split_county_state("NAME")
    return records.select(
        compose_fips("state", "county").alias("fips"),
        F.col("state").alias("state_fips"),
        F.col("county").alias("county_fips"),
        F.col("NAME").alias("county_full_name"),
        county_name.alias("county_name"),
        state_name.alias("state_name"),
        parse_number("B19013_001E", options.repairs.positive_only).alias("median_household_income"),
        *[c for c in records.columns if c not in ("state", "county", "NAME", "B19013_001E")],
    )


def clean_income(records: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Distinct cleaned county income rows over all usable responses."""
    return income_rows(records, options).select(*INCOME_COLUMNS).distinct()


