"""Warehouse table schemas, primary keys, declared references and the tier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, D, I = StringType(), DoubleType(), IntegerType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "state_info": _schema(("state_fips", S), ("state_name", S)),
    "affordability_tiers": _schema(("tier_id", I), ("tier_name", S), ("description", S)),
    "county_info": _schema(("fips", S), ("county_name", S), ("state_fips", S)),
    "zip_info": _schema(("zip", S), ("city", S), ("metro", S), ("median_home_value", D), ("fips", S)),
    "hud_rent_info": _schema(
        ("hud_area_name", S), ("fips", S), ("fmr_1br", D), ("fmr_2br", D), ("fmr_3br", D)
    ),
    "acs_income_info": _schema(("fips", S), ("median_household_income", D)),
    "affordability_metrics": _schema(
        ("zip", S),
        ("price_to_income_ratio", D),
        ("rent_to_home_value_ratio", D),
        ("annual_rent_to_income_ratio", D),
        ("affordability_index", D),
        ("affordability_tier", I),
    ),
}

# Tables in load order: parents before children.
TABLE_ORDER = [
    "state_info",
    "county_info",
    "zip_info",
    "hud_rent_info",
    "acs_income_info",
    "affordability_tiers",
    "affordability_metrics",
]

PRIMARY_KEYS: dict[str, list[str]] = {
    "state_info": ["state_fips"],
    "affordability_tiers": ["tier_id"],
    "county_info": ["fips"],
    "zip_info": ["zip"],
    "hud_rent_info": ["hud_area_name", "fips"],
    "acs_income_info": ["fips"],
    "affordability_metrics": ["zip"],
}

# Declared references (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("county_info", "state_fips", "state_info", "state_fips"),
    ("zip_info", "fips", "county_info", "fips"),
    ("hud_rent_info", "fips", "county_info", "fips"),
    ("acs_income_info", "fips", "county_info", "fips"),
    ("affordability_metrics", "zip", "zip_info", "zip"),
    ("affordability_metrics", "affordability_tier", "affordability_tiers", "tier_id"),
]

# The five affordability tiers: id, name and long description.  The descriptions
# of tiers 1 and 5 carry a literal doubled percent sign, as the published table does.
TIER_ROWS = [
    (1, "Very Unaffordable", "Less affordable than 90%% of zipcodes"),
    (2, "Below Average Affordability", "Between 10th and 40th percentile affordability"),
    (3, "Average Affordability", "Between 40th and 60th percentile affordability"),
    (4, "Above Average Affordability", "Between 60th and 90th percentile affordability"),
    (5, "Very Affordable", "More affordable than 90%% of zipcodes"),
]

VIEW_NAME = "zip_affordability_view"

VIEW_COLUMNS = [
    "zip",
    "city",
    "state_name",
    "median_home_value",
    "fmr_1br",
    "fmr_2br",
    "fmr_3br",
    "median_household_income",
    "affordability_index",
    "description",
]

# The record served for one ZIP: the view's columns with the tier description renamed.
RECORD_COLUMNS = VIEW_COLUMNS[:-1] + ["tier_description"]


def tier_table(spark: SparkSession) -> DataFrame:
    """The five-row tier dimension."""
    return spark.createDataFrame(TIER_ROWS, TABLE_SCHEMAS["affordability_tiers"])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a frame's columns, by name, into a table's schema order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields])
