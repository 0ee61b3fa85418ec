"""Header checks, key checks and conflict reports on made-up rows."""

import pytest
from pyspark.sql import functions as F

from hearth.operators import cleaning, model, quality
from hearth.operators.model import KeyViolation
from hearth.plans.build import Build
from hearth.plans.warehouse import check_all_keys
from tests.fixtures import RENT_COLUMNS, RENT_ROWS, example_inputs


def test_missing_home_value_columns_are_all_named(spark):
    inputs = example_inputs(spark)
    hv = inputs.home_values.drop("Metro", "City")
    with pytest.raises(ValueError) as err:
        cleaning.home_value_rows(hv)
    assert "city" in str(err.value) and "metro" in str(err.value)


def test_no_period_column_fails(spark):
    hv = example_inputs(spark).home_values.drop("m2024_02_29", "m2024_01_31")
    with pytest.raises(ValueError):
        cleaning.home_value_rows(hv)


def test_month_names_must_be_month_ends(spark):
    from hearth.sources.tables import is_period_column, latest_period

    assert is_period_column("m2024_02_29") and not is_period_column("m2023_02_29")
    assert not is_period_column("m2024_13_31") and not is_period_column("2024-02-29")
    df = spark.createDataFrame([("a", "1", "2")], "x string, m2024_11_30 string, m2024_12_31 string")
    assert latest_period(df.select("x", "m2024_12_31", "m2024_11_30")) == "m2024_12_31"


def test_missing_rent_columns_fail(spark):
    rents = example_inputs(spark).fair_market_rents.drop("fmr_2", "fips")
    with pytest.raises(ValueError) as err:
        cleaning.clean_rents(rents)
    assert "fips" in str(err.value) and "fmr_2" in str(err.value)


def test_two_codes_for_one_county_break_the_zip_key(spark):
    # A made-up second rent row gives Alpha County a second county code.
    extra = [("GA", "alpha county", "Alpha South", "1309999999", "700", "900", "1200")]
    rents = spark.createDataFrame(RENT_ROWS + extra, ", ".join(f"{c} string" for c in RENT_COLUMNS))
    i = example_inputs(spark)
    b = Build(type(i)(i.home_values, rents, i.income_responses))
    conflicts = quality.crosswalk_conflicts(b.crosswalk, cleaning.home_value_rows(i.home_values)).collect()
    assert [(r["state"], r["county"], r["codes"]) for r in conflicts] == [("ga", "alpha county", ["13001", "13099"])]
    assert conflicts[0]["zip_rows"] == 6
    with pytest.raises(KeyViolation) as err:
        check_all_keys({"zip_info": b.tables.zip_info})
    assert "zip_info" in str(err.value)


def test_same_area_with_different_rents_breaks_the_rent_key(spark):
    extra = [("GA", "Beta County", "Beta Area", "1300399999", "650", "800", "1000")]
    rents = spark.createDataFrame(RENT_ROWS + extra, ", ".join(f"{c} string" for c in RENT_COLUMNS))
    rows = cleaning.rent_rows(rents).select("hud_area_name", "fips", "fmr_1br", "fmr_2br", "fmr_3br")
    got = [tuple(r) for r in quality.rent_key_conflicts(rows).collect()]
    assert got == [("Beta Area", "13003", 2)]
    with pytest.raises(KeyViolation):
        model.check_key(model.hud_rent_info(rows), "hud_rent_info")


def test_zip_value_conflicts_name_the_fields(spark):
    rows = spark.createDataFrame(
        [("1", "a", "m", 1.0, "01001"), ("1", "a", None, 2.0, "01001"), ("2", "b", "m", 1.0, None)],
        "zip string, city string, metro string, median_home_value double, fips string",
    )
    got = [tuple(r) for r in quality.zip_value_conflicts(rows).collect()]
    assert got == [("1", 2, ["median_home_value", "metro"])]


def test_primary_key_violations_join_composite_keys(spark):
    rents = spark.createDataFrame(
        [("A", "01001", 1.0, 2.0, 3.0), ("A", "01001", 1.0, 2.5, 3.0), ("B", None, 1.0, 2.0, 3.0), ("B", None, 9.0, 2.0, 3.0)],
        "hud_area_name string, fips string, fmr_1br double, fmr_2br double, fmr_3br double",
    )
    got = [tuple(r) for r in quality.primary_key_violations({"hud_rent_info": rents}).collect()]
    assert got == [("hud_rent_info", "A|01001", 2)]


def test_quarantine_reasons(spark):
    # Made-up saved responses: a failed fetch, a non-JSON body, a header without the
    # income field, and an empty array.
    extra = [
        (2, "2024-11-21 10:00:00", "made-up request 2", 503, "Service Unavailable"),
        (3, "2024-11-21 11:00:00", "made-up request 3", 200, "<html>oops</html>"),
        (4, "2024-11-21 12:00:00", "made-up request 4", 200, '[["NAME","state","county"],["X, Y","01","001"]]'),
        (5, "2024-11-21 13:00:00", "made-up request 5", 200, "[]"),
        (6, "2024-11-21 14:00:00", "made-up request 6", 200, '[["NAME","B19013_001E","state","county","extra"],["Q, R",null,"02"]]'),
    ]
    b = Build(example_inputs(spark, extra))
    got = {r["response_id"]: r["reason"] for r in b.quarantine.collect()}
    assert got == {2: "status", 3: "not_json", 4: "header", 5: "header"}
    short = b.income_records.where(F.col("response_id") == 6).collect()
    assert [(r["NAME"], r["B19013_001E"], r["state"], r["county"]) for r in short] == [("Q, R", None, "02", None)]
