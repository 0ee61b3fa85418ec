"""The normalised warehouse tables, their key checks and the two joins over them.

Dimension tables (state, county, rent area, income) are keyed by county code; the
ZIP-grain tables are the large ones.  Joins are written ZIP table first against a
pre-joined county-level side, so the big table is joined once; Spark picks
broadcast or sort-merge joins from the sizes it sees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.schemas import PRIMARY_KEYS, TABLE_SCHEMAS, VIEW_COLUMNS


def state_info(income_clean: DataFrame) -> DataFrame:
    return income_clean.select("state_fips", "state_name").distinct()


def county_info(income_clean: DataFrame) -> DataFrame:
    return income_clean.select("fips", "county_name", "state_fips").distinct()


def zip_info(home_clean: DataFrame) -> DataFrame:
    return home_clean.select("zip", "city", "metro", "median_home_value", "fips").distinct()


def hud_rent_info(rents_clean: DataFrame) -> DataFrame:
    return rents_clean.select("hud_area_name", "fips", "fmr_1br", "fmr_2br", "fmr_3br").distinct()


def acs_income_info(income_clean: DataFrame) -> DataFrame:
    return income_clean.select("fips", "median_household_income").distinct()


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (all parts non-NULL) held by two or more rows, with their row count.

    The count is pre-aggregated on each partition before the shuffle, so a key held by
    a large share of the rows costs no more than any other.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


class KeyViolation(ValueError):
    """A primary key would repeat in a warehouse table."""


def check_key(df: DataFrame, table: str, keys: list[str] | None = None) -> DataFrame:
    """Fail, naming the table and a few repeated keys, if ``df`` repeats its key."""
    keys = keys or PRIMARY_KEYS[table]
    sample = key_violations(df, keys).limit(5).collect()
    if sample:
        shown = "; ".join("|".join(str(r[k]) for k in keys) for r in sample)
        raise KeyViolation(f"primary key ({', '.join(keys)}) repeats in {table}: {shown}")
    return df


@dataclass(frozen=True)
class Tables:
    """The source-derived warehouse tables, as DataFrames."""

    state_info: DataFrame
    county_info: DataFrame
    zip_info: DataFrame
    hud_rent_info: DataFrame
    acs_income_info: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "state_info": self.state_info,
            "county_info": self.county_info,
            "zip_info": self.zip_info,
            "hud_rent_info": self.hud_rent_info,
            "acs_income_info": self.acs_income_info,
        }


def county_side(t: Tables) -> DataFrame:
    """Rent areas of each county with its income, county and state names (by fips)."""
    counties = t.county_info.join(t.state_info, "state_fips", "inner")
    return (
        t.hud_rent_info.join(t.acs_income_info, "fips", "inner")
        .join(counties, "fips", "inner")
        .select(
            "fips",
            "hud_area_name",
            "fmr_1br",
            "fmr_2br",
            "fmr_3br",
            "median_household_income",
            "county_name",
            "state_name",
        )
    )


METRICS_JOIN_COLUMNS = [
    "zip",
    "city",
    "fips",
    "median_home_value",
    "fmr_1br",
    "fmr_2br",
    "fmr_3br",
    "median_household_income",
    "county_name",
    "state_name",
]


def metrics_join(t: Tables) -> DataFrame:
    """One row per ZIP and rent area of its county, with income, county and state.

    Inner joins throughout: a ZIP, area or county without a partner drops out, and a
    NULL county code never matches.
    """
    z = t.zip_info.select("zip", "city", "fips", "median_home_value")
    return z.join(county_side(t), "fips", "inner").select(*METRICS_JOIN_COLUMNS)


def affordability_view(metrics: DataFrame, t: Tables, tiers: DataFrame) -> DataFrame:
    """The ten-column view: scored ZIPs with their ZIP, place, rent, income and tier rows.

    A ZIP repeats once per rent area of its county, each copy with its own rents and
    the ZIP's single index.  The tier table has five rows and is broadcast.
    """
    scored = metrics.select("zip", "affordability_index", "affordability_tier").join(
        t.zip_info.select("zip", "city", "median_home_value", "fips"), "zip", "inner"
    )
    return (
        scored.join(county_side(t), "fips", "inner")
        .join(
            F.broadcast(tiers.select(F.col("tier_id").alias("affordability_tier"), "description")),
            "affordability_tier",
            "inner",
        )
        .select(*VIEW_COLUMNS)
    )


def table_columns(table: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields]
