"""From hand-made raw rows to scores, tiers, lookups and rankings."""

import math

import pytest

from hearth.operators import quality, serving
from hearth.operators.ranking import value_percentiles
from hearth.plans.build import Build
from tests.fixtures import EXPECTED, example_inputs


@pytest.fixture(scope="module")
def build(spark):
    return Build(example_inputs(spark))


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is b
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_scores_percentiles_and_tiers(build):
    rows = {r["zip"]: r for r in build.metrics.collect()}
    assert set(rows) == set(EXPECTED)
    pct = {r["affordability_index"]: r["p"] for r in value_percentiles(build.metrics, "affordability_index", "p").collect()}
    for z, (pti, rti, rtv, idx, _p, tier) in EXPECTED.items():
        r = rows[z]
        assert _close(r["price_to_income_ratio"], pti), z
        assert _close(r["annual_rent_to_income_ratio"], rti), z
        assert _close(r["rent_to_home_value_ratio"], rtv), z
        assert _close(r["affordability_index"], idx), z
        assert r["affordability_tier"] == tier, z
        assert _close(pct[r["affordability_index"]], _p), z


def test_row_counts(build):
    t = build.tables
    assert t.state_info.count() == 3
    assert t.county_info.count() == 6
    assert t.zip_info.count() == 14
    assert t.hud_rent_info.count() == 9
    assert t.acs_income_info.count() == 6
    assert build.joined.count() == 14
    assert build.view.count() == 12


def test_match_stats_and_unmatched(build):
    stats = quality.fips_match_stats(build.home_rows).first()
    assert (stats["matched"], stats["unmatched"]) == (14, 1)
    pairs = [tuple(r) for r in quality.unmatched_counties(build.home_clean).collect()]
    assert pairs == [("al", "nowhere county")]


def test_orphans(build):
    tables = dict(build.tables.as_dict())
    tables["affordability_tiers"] = build.tiers
    tables["affordability_metrics"] = build.metrics
    got = {(r["reference"], r["value"]) for r in quality.foreign_key_orphans(tables).collect()}
    assert got == {("zip_info.fips", "00000"), ("hud_rent_info.fips", "00000")}


def test_top_n(build):
    view = build.view
    top = [r["zip"] for r in serving.top_affordable_zips(view, "georgia", 3).collect()]
    assert top == ["30008", "30001", "30005"]
    ma = serving.top_affordable_zips(view, "massachusetts", 5).collect()
    assert [r["zip"] for r in ma] == ["1001", "1001", "1001"]
    assert [r["rank"] for r in ma] == [1, 2, 3]
    assert serving.top_affordable_zips(view, "Georgia", 3).count() == 0
    assert serving.top_affordable_zips(view, "georgia", 0).count() == 0
    with pytest.raises(ValueError):
        serving.top_affordable_zips(view, "georgia", -1)


def test_lookup(build):
    rec = serving.lookup_zip(build.view, "1001").collect()
    assert len(rec) == 1 and rec[0]["fmr_2br"] == 1000.0
    assert rec[0]["tier_description"] == "Between 40th and 60th percentile affordability"
    assert serving.lookup_zip(build.view, "01001").count() == 0


def test_all_states_equals_single_state(build):
    every = serving.top_affordable_zips_all_states(build.view, 2).collect()
    for state in {r["state_name"] for r in every}:
        one = serving.top_affordable_zips(build.view, state, 2).collect()
        assert [tuple(r) for r in one] == [tuple(r) for r in every if r["state_name"] == state]
