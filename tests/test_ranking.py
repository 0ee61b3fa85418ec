"""The distributed average-tie percentile equals pandas' rank(pct=True)."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearth.operators.ranking import value_percentiles, with_percentile

values = st.lists(
    st.one_of(
        st.none(),
        st.sampled_from([0.0, -0.0, 1.0, 2.0, float("inf"), float("-inf")]),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    ),
    min_size=0,
    max_size=60,
)


def _expected(vals):
    s = pd.Series([math.nan if v is None else v for v in vals], dtype="float64")
    return [None if math.isnan(x) else x for x in s.rank(pct=True)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, buckets=st.integers(min_value=1, max_value=9))
def test_matches_pandas(spark, vals, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    ranked = value_percentiles(df, "v", "p", buckets=buckets)
    got = {r["id"]: r["p"] for r in df.join(ranked, "v", "left").collect()}
    exp = _expected(vals)
    for i, e in enumerate(exp):
        if e is None:
            assert got[i] is None
        else:
            assert got[i] == e or abs(got[i] - e) < 1e-12


def test_small_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "v double")
    got = sorted((r["v"] is None, r["v"], r["p"]) for r in with_percentile(df, "v", "p").collect())
    assert [g[2] for g in got] == [0.25, 0.625, 0.625, 1.0, None]
    one = spark.createDataFrame([(5.0,)], "v double")
    assert with_percentile(one, "v", "p").first()["p"] == 1.0


def test_grouped_rank_is_independent_per_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 10.0), ("b", 10.0), ("b", 20.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): r["p"] for r in value_percentiles(df, "v", "p", by=["g"], buckets=3).collect()}
    assert got == {("a", 1.0): 0.5, ("a", 2.0): 1.0, ("b", 10.0): 0.5, ("b", 20.0): 1.0}


def test_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert value_percentiles(df, "v", "p").count() == 0
