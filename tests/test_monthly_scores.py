"""Scores of all months: what is computed once, and what is never shuffled by month; all rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from hearth.functions.monthly import monthly_indexes, parse_numbers
from hearth.functions.numbers import nan_to_null, parse_number
from hearth.operators import history, rents, scoring
from hearth.operators.ranking import value_percentiles
from hearth.options import DEFAULT_OPTIONS
from hearth.plans.build import Build, Inputs
from tests.fixtures import example_inputs


def test_an_index_computes_each_ratio_once(spark):
    assert str(nan_to_null(F.col("ratio"))).count("ratio") == 1
    row = spark.range(1).select(*[nan_to_null(F.lit(x).cast("double")).alias(n) for n, x in (("a", float("nan")), ("b", None), ("c", -2.5))])
    assert tuple(row.first()) == (None, None, -2.5)


@pytest.fixture(scope="module")
def build(spark):
    i = example_inputs(spark)
    # Without the row that gives a ZIP a second value in the older month.
    return Build(Inputs(i.home_values.where("RegionID <> '15'"), i.fair_market_rents, i.income_responses))


def test_months_are_tiered_without_shuffling_them(build):
    scores = history.affordability_index_history(build.inputs.home_values, build.rent_rows, build.tables)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    latest = scores.where("period = 'm2024_02_29'").select("zip", "affordability_index", "affordability_tier")
    assert sorted(latest.collect()) == sorted(build.metrics.select(*latest.columns).collect())


@pytest.mark.parametrize("cuts", [[], [3.0, 9.0, 9.5, 20.0], [float(i) for i in range(60)]])
def test_tiers_begin_where_the_exact_ranks_say(spark, cuts):
    chance = random.Random(4)
    value = lambda: chance.choice([7.0, float(chance.randrange(60)), float("inf"), float("-inf"), None])
    rows = spark.createDataFrame([(g, value()) for g in "abc" for _ in range(chance.randrange(1, 400))], "g string, affordability_index double")
    ranked = value_percentiles(rows, "affordability_index", "p", ["g"])
    expected = ranked.withColumn("tier", scoring.tier_of(F.col("p"), (0.1, 0.4, 0.6, 0.9))).drop("p")
    tier = scoring.tier_from(F.col("affordability_index"), F.col("starts"))
    found = rows.where("affordability_index is not null").distinct().join(scoring.tier_starts(rows, "g", cuts), "g")
    assert sorted(found.select("g", "affordability_index", tier).collect()) == sorted(expected.collect())


def test_spells_end_with_the_tier_and_at_missing_months(spark):
    periods = ["m2000_11_30", "m2000_12_31", "m2001_01_31", "m2001_03_31", "m2001_04_30"]
    tiers = spark.createDataFrame([("1", [2, 2, 2, 2, 3]), ("2", [None, 5, None, 5, 5]), ("3", [None] * 5)], "zip string, tiers array<int>")
    assert sorted(map(tuple, rents.tier_spells(tiers, periods).collect())) == [
        ("1", "m2000_11_30", "m2001_01_31", 3, 2),
        ("1", "m2001_03_31", "m2001_03_31", 1, 2),
        ("1", "m2001_04_30", "m2001_04_30", 1, 3),
        ("2", "m2000_12_31", "m2000_12_31", 1, 5),
        ("2", "m2001_03_31", "m2001_04_30", 2, 5),
    ]


def test_county_trend_takes_the_county_from_the_scores(build):
    periods = ["m2024_01_31", "m2024_02_29"]
    indexes = history.zip_indexes(build.inputs.home_values, build.rent_rows, build.tables, periods)
    scores = history.zip_month_scores(indexes, periods)
    trend = history.county_affordability_trend(scores, build.tables)
    assert sorted(trend.collect()) == sorted(history.county_affordability_trend(scores.drop("fips"), build.tables).collect())
    # The home values are not read again.
    assert "RegionName" not in trend._jdf.queryExecution().optimizedPlan().toString()


def test_month_columns_are_read_once(build):
    wide = history.wide_zip_info(build.inputs.home_values, build.rent_rows, ["m2024_01_31", "m2024_02_29"])
    assert "m2024_01_31" not in wide._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("positive_only", [False, True])
def test_numbers_of_an_array_parse_like_single_ones(spark, positive_only):
    texts = ["12", " -3.5\u00a0", "+5", ".5", "5.", "1e999", "-1e-999", "1e3", "0", "-0", "12d", "NaN", "Infinity", "1,250", "", " ", ".", None]
    texts += ["0.1234567890123456789", "123456789012345678901234567890", "\u0663", "1_0"]
    rows = spark.createDataFrame([(texts,), ([],), (["7"],)], "texts array<string>")
    one_by_one = F.transform("texts", lambda text: parse_number(text, positive_only))
    found = rows.select(parse_numbers(F.col("texts"), positive_only).alias("found"), one_by_one.alias("expected")).collect()
    assert [repr(r.found) for r in found] == [repr(r.expected) for r in found]


def test_indexes_of_all_months_equal_means_over_rent_areas(spark):
    areas = [[(900.0, 50_000.0), (700.0, 50_000.0), (None, 50_000.0)], [(800.0, 0.0)], [], [(0.0, 40_000.0), (1.0, None)]]
    values = [100_000.0, None, 0.0, -250_000.0, 3.0]
    cases = [(i, values, areas, held) for i, held in enumerate([[0, 0, 0, 0, 0], [-1, 0, 1, 2, 3], [3, 3, 3, 1, 1]])]
    ddl = "zip int, values array<double>, files array<array<struct<rent:double,income:double>>>, held array<int>"
    rows = spark.createDataFrame(cases, ddl)
    found = rows.select("zip", F.posexplode(monthly_indexes(F.col("values"), F.col("files"), F.col("held"), DEFAULT_OPTIONS)))
    month = rows.select("zip", "files", F.posexplode(F.arrays_zip("values", "held")))
    joined = month.select("zip", "pos", "col.values", F.explode_outer(F.get("files", "col.held")).alias("area")).select(
        "zip", "pos", F.col("values").alias("median_home_value"), F.col("area.rent").alias("fmr_2br"), F.col("area.income").alias("median_household_income")
    )
    means = scoring.with_ratios(joined).groupBy("zip", "pos").agg(scoring.sorted_mean("affordability_index").alias("expected"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(map(tuple, means.collect()), key=lambda r: r[:2])
    paired = monthly_indexes(F.col("values"), F.col("files"), F.col("held"), DEFAULT_OPTIONS, [3, 0], [0, 3])
    alone = monthly_indexes(F.array(F.col("values")[3], F.col("values")[0]), F.col("files"), F.array(F.col("held")[0], F.col("held")[3]), DEFAULT_OPTIONS)
    assert all(r[0] == r[1] for r in rows.select(paired, alone).collect())
