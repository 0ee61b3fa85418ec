"""Column functions on edge cases."""

import pytest
from pyspark.sql import functions as F
from hearth.functions.numbers import compose_fips, ieee_div, parse_number, repair_fips, split_county_state
from hearth.functions.text import clean_zip, normalize_county, strip_ws
from hearth.operators.scoring import tier_of

INF = float("inf")


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_repair_fips(spark):
    raw = ["100199999", "603799999", "4815799999", None, "bad", "48157", "100199999.0", "12345699999", "0100199999", "inf"]
    assert _eval(spark, raw, repair_fips) == [
        "01001", "06037", "48157", "00000", "00000", "00000", "01001", "123456", "01001", "00000",
    ]


def test_parse_number(spark):
    raw = [" 12 ", "1e3", "-666666666", "0", "1,200", "$5", "12d", "NaN", "", None, "N/A", ".5", "5.", "0x1p3", "Infinity", "+7"]
    assert _eval(spark, raw, parse_number) == [
        12.0, 1000.0, -666666666.0, 0.0, None, None, None, None, None, None, None, 0.5, 5.0, None, None, 7.0,
    ]


def test_normalize_county(spark):
    raw = ["\tSt. Mary's  Parish\n", "  ALPHA   County", None, "Cádiz County"]
    got = _eval(spark, raw, normalize_county)
    assert got[:3] == ["st. mary's parish", "alpha county", "nan"]
    assert got[3] == "cádiz county" and got[3] != "cádiz county"


def test_strip_matches_python(spark):
    # Every character Python treats as white space, around a word.
    ws = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    assert _eval(spark, [ws + "a b" + ws], strip_ws) == ["a b"]


def test_clean_zip(spark):
    assert _eval(spark, ["01001", " 30001 ", "000", "12345-6789", None], clean_zip) == [
        "1001", "30001", "0", "12345-6789", "nan",
    ]
    assert _eval(spark, ["01001", "1001"], lambda c: clean_zip(c, pad_zip=True)) == ["01001", "01001"]


def test_compose_fips(spark):
    df = spark.createDataFrame([("1", "1"), (None, "001"), ("13", "7"), ("123", "4567")], "s string, c string")
    assert [r[0] for r in df.select(compose_fips("s", "c")).collect()] == ["01001", None, "13007", "1234567"]


def test_split_county_state(spark):
    df = spark.createDataFrame([("A, B, C",), ("Solo",), ("X County ,  Y",), (None,)], "n string")
    c, s = split_county_state("n")
    assert [tuple(r) for r in df.select(c, s).collect()] == [
        ("a", "b, c"), ("solo", None), ("x county", "y"), (None, None),
    ]


def test_ieee_div(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, -0.0), (None, 1.0), (INF, INF), (6.0, 3.0)], "a double, b double"
    )
    got = [r[0] for r in df.select(ieee_div("a", "b")).collect()]
    assert got == [INF, -INF, None, -INF, None, None, 2.0]


def test_index_examples(spark):
    from hearth.operators.scoring import with_ratios

    df = spark.createDataFrame(
        [(320000.0, 1450.0, 65000.0), (0.0, 1000.0, 0.0), (0.0, 0.0, 50000.0)],
        "median_home_value double, fmr_2br double, median_household_income double",
    )
    idx = [r["affordability_index"] for r in with_ratios(df).collect()]
    assert round(idx[0], 2) == 32.67
    assert idx[1] is None and idx[2] == INF


def test_tiers_are_right_closed(spark):
    got = _eval(spark, [0.1, 0.4, 0.6, 0.9, 1.0, 0.1000001, None], lambda c: tier_of(c, (0.1, 0.4, 0.6, 0.9)), "v double")
    assert got == [1, 2, 3, 4, 5, 2, None]


@pytest.mark.parametrize("text", ["Georgia", " georgia"])
def test_state_text_is_case_and_space_sensitive(spark, text):
    from hearth.operators.serving import state_filter

    df = spark.createDataFrame([("georgia",)], "state_name string")
    assert df.where(state_filter(text)).count() == 0
    assert df.where(state_filter(text, fold_case=True)).count() == 1
