"""Which raw records each ZIP's score rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import clean_zip
from hearth.operators.cleaning import income_rows, rent_rows
from hearth.operators.scoring import with_ratios
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.session import materialize
from hearth.sources.income import parse_income_payloads
from hearth.sources.tables import latest_period, normalize_headers

TRACE_COLUMNS = ["zip", "source", "record", "raw_value"]


def _trace(rows: DataFrame, source: str, record: str, raw_value: str) -> DataFrame:
    named = rows.select("zip", F.lit(source).alias("source"), F.col(record).cast("string"), F.col(raw_value).cast("string"))
    return named.toDF(*TRACE_COLUMNS).distinct()


def trace_scores(
    home_values: DataFrame,
    fair_market_rents: DataFrame,
    income_responses: DataFrame,
    joined: DataFrame,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """The raw records and figures behind every scored ZIP: ``zip``, ``source``, ``record`` and ``raw_value``.

    ``joined`` is the metrics join of the same inputs.  Home values are named by region id, rents by
    the code as the file has it, and incomes by response id; figures are the texts as given.
    A rent row counts if it gives the ZIP a row with an index.  A record that occurs under
    several ids has a row for each.

    County records meet ZIPs through the county code; a county's few records are first made
    distinct, so that copies of a response do not multiply the join.
    """
    scored = with_ratios(joined, options).where(F.col("affordability_index").isNotNull())
    scored = materialize(scored.select("zip", "fips", "median_home_value", "median_household_income").distinct())

    homes = normalize_headers(home_values)
    cleaned = clean_zip("regionname", pad_zip=options.repairs.pad_zip, null_text=options.repairs.null_text)
    homes = homes.select(cleaned.alias("zip"), "regionid", F.col(latest_period(homes)).alias("figure"))
    homes = homes.join(scored.select("zip").distinct(), "zip", "left_semi")

    given = normalize_headers(fair_market_rents).withColumn("given_fips", F.col("fips"))
    areas = rent_rows(given, options, keep=["given_fips", "fmr_2"]).select("fips", "fmr_2br", "given_fips", "fmr_2").distinct()
    areas = with_ratios(scored.join(areas, "fips"), options).where(F.col("affordability_index").isNotNull())

    incomes = parse_income_payloads(income_responses).withColumn("figure", F.col("B19013_001E"))
    incomes = income_rows(incomes, options).select("fips", "response_id", "figure").distinct()
    incomes = scored.select("zip", "fips").distinct().join(incomes, "fips")

    return (
        _trace(homes, "home_values", "regionid", "figure")
        .unionByName(_trace(areas, "fair_market_rents", "given_fips", "fmr_2"))
        .unionByName(_trace(incomes, "income_responses", "response_id", "figure"))
    )
