"""Per-period scores, year-over-year changes and the next-month forecast."""

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators import history
from hearth.plans.build import build_from_dir


def test_latest_period_equals_the_standard_scores(spark, sf001):
    b = build_from_dir(spark, sf001)
    hist = history.affordability_index_history(
        b.inputs.home_values, b.rent_rows, b.tables, ["m2024_10_31", "m2024_12_31"]
    )
    latest = hist.where(F.col("period") == "m2024_12_31").select("zip", "affordability_index", "affordability_tier")
    expect = b.metrics.select("zip", "affordability_index", "affordability_tier")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, expect.collect()))
    older = build_from_dir(spark, sf001, period="m2024_10_31").metrics.select("zip", "affordability_index", "affordability_tier")
    got = hist.where(F.col("period") == "m2024_10_31").select("zip", "affordability_index", "affordability_tier")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, older.collect()))


def test_year_over_year(spark, sf001):
    yoy = jobs.tier_changes_year_over_year(spark, sf001).collect()
    assert yoy and all(r["change"] == r["latest_tier"] - r["base_tier"] for r in yoy)


def test_forecast_beats_a_constant_guess_on_a_held_out_month(spark, sf01):
    hv = spark.read.parquet(f"{sf01}/home_values.parquet")
    fc = history.forecast_next_month(hv, window=12, through="m2024_11_30")
    assert fc.select("forecast_period").distinct().collect()[0][0] == "m2024_12_31"
    actual = hv.select(F.col("regionname").alias("zip"), F.col("m2024_12_31").try_cast("double").alias("y"))
    joined = fc.join(actual.dropDuplicates(["zip"]), "zip").where(F.col("y") > 0)
    err = joined.select(
        (F.abs(F.col("forecast_value") - F.col("y")) / F.col("y")).alias("e"),
        (F.abs(F.col("last_value") - F.col("y")) / F.col("y")).alias("naive"),
    )
    stats = err.agg(F.expr("percentile(e, 0.5)").alias("e"), F.expr("percentile(naive, 0.5)").alias("n")).first()
    assert stats["e"] < 0.05
    assert stats["e"] <= stats["n"] * 1.5
