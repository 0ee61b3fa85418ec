"""Rents in force, burden, index drivers and tier spells; all rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators import markets, matching, rents
from hearth.operators.history import monthly_zip_info
from hearth.operators.model import KeyViolation, Tables
from tests.fixtures import HOME_COLUMNS, example_inputs

COLUMNS = "stusps string, countyname string, hud_area_name string, fips string, fmr_1 string, fmr_2 string, fmr_3 string, effective_from date"


def made_up_rents(spark, chance, counties=4):
    rows = []
    for county in range(1, counties + 1):
        for year in range(2000, 2012):
            if chance.random() < 0.15:
                continue
            for month in {10, chance.choice([10, 3])}:
                for area in range(chance.randrange(1, 4)):
                    rent = chance.choice(["500", "600", "x", None])
                    row = ("GA", "A", f"area {area}", f"{county:05d}99999", "400", rent, "900", dt.date(year, month, 1))
                    rows += [row] * chance.choice([1, 1, 2])
    rows.append(("GA", "A", "lost", "bad", "1", "2", "3", dt.date(2001, 1, 1)))
    return spark.createDataFrame(rows, COLUMNS)


def test_periods_give_the_rents_in_force_on_any_day(spark):
    chance = random.Random(1)
    raw = made_up_rents(spark, chance)
    dated = rents.dated_rents(raw)
    rows = [tuple(r) for r in dated.collect()]
    periods = [tuple(r) for r in rents.rent_validity_periods(dated).collect()]
    assert all(p[6] is None or p[5] < p[6] for p in periods)
    # Periods of one row neither meet nor overlap, else they would be one.
    for p in periods:
        assert not any(q != p and q[:5] == p[:5] and q[5] == p[6] for q in periods)
    for _ in range(60):
        day = dt.date(1999, 12, 1) + dt.timedelta(days=chance.randrange(4800))
        expected = set()
        for fips in {r[0] for r in rows}:
            past = [r[1] for r in rows if r[0] == fips and r[1] <= day]
            expected |= {(r[0], *r[2:]) for r in rows if past and r[0] == fips and r[1] == max(past)}
        held = [p[:5] for p in periods if p[5] <= day and (p[6] is None or day < p[6])]
        assert len(held) == len(set(held)) and set(held) == expected
    assert [r.hud_area_name for r in rents.rents_without_county(raw).collect()] == ["lost"]


@pytest.fixture(scope="module")
def tables(spark):
    frame = spark.createDataFrame
    zips = [("1", "a", "m", 100000.0, "00001"), ("2", "a", "m", None, "00001"), ("3", "a", "m", 5.0, "00002"), ("4", "a", "m", 5.0, None)]
    return Tables(
        frame([("13", "georgia")], "state_fips string, state_name string"),
        frame([("00001", "a", "13"), ("00002", "b", "13")], "fips string, county_name string, state_fips string"),
        frame(zips, "zip string, city string, metro string, median_home_value double, fips string"),
        None,
        frame([("00001", 20000.0), ("00002", 0.0)], "fips string, median_household_income double"),
    )


def test_exactly_30_percent_of_income_is_no_burden(spark, tables):
    rent = lambda fips, rent, day: ("GA", "A", "area", f"{fips}99999", "1", rent, "1", day)
    rows = [rent("00001", "500", dt.date(2001, 1, 1)), rent("00001", "500.01", dt.date(2001, 3, 1)), rent("00002", "900", dt.date(2001, 1, 1))]
    rows.append(rent("00001", "N/A", dt.date(2001, 4, 2)))
    months = ["m2000_12_31", "m2001_01_31", "m2001_02_28", "m2001_03_31", "m2001_04_30"]
    trend = rents.state_rent_burden_trend(rents.dated_rents(spark.createDataFrame(rows, COLUMNS)), months, tables)
    assert sorted(map(tuple, trend.collect())) == [
        ("georgia", "m2001_01_31", 2, 0, 0.0),
        ("georgia", "m2001_02_28", 2, 0, 0.0),
        ("georgia", "m2001_03_31", 2, 2, 1.0),
    ]


def test_spells_cover_every_scored_month_once(spark, sf001):
    from hearth import jobs

    spells = jobs.affordability_tier_spells(spark, sf001).collect()
    months = lambda p: int(p[1:5]) * 12 + int(p[6:8])
    seen = set()
    for s in spells:
        assert months(s.last_period) - months(s.first_period) + 1 == s.months
        covered = {(s.zip, m) for m in range(months(s.first_period), months(s.last_period) + 1)}
        assert not covered & seen
        seen |= covered
    for s in spells:
        after = [t for t in spells if t.zip == s.zip and months(t.first_period) == months(s.last_period) + 1]
        assert all(t.affordability_tier != s.affordability_tier for t in after)
    drivers = jobs.affordability_change_drivers(spark, sf001).select("zip", "period").collect()
    assert {(r.zip, months(r.period)) for r in drivers} <= seen


def test_months_of_a_repeated_zip_must_agree(spark):
    i = example_inputs(spark)
    from hearth.operators.cleaning import rent_rows

    home = i.home_values.withColumnRenamed(HOME_COLUMNS[1], "regionname")
    latest = monthly_zip_info(home, rent_rows(i.fair_market_rents), periods=["m2024_02_29"])
    assert latest.where("zip = '30001'").count() == 1
    with pytest.raises(KeyViolation, match="m2024_01_31|30001"):
        monthly_zip_info(home, rent_rows(i.fair_market_rents))


def test_medians_of_one_value_held_by_a_third_and_of_even_groups(spark):
    chance = random.Random(3)
    rows = [(f"s{i % 3}", chance.choice(["m", "nan"]), "p", 7.0 if i % 3 == 0 else float(chance.randrange(50)), 1) for i in range(3001)]
    values = spark.createDataFrame(rows, "state string, metro string, period string, value double, single int")
    found = {(r.level, r.area): r["median"] for r in markets.exact_medians(values, [5.0, 6.0, 20.0]).collect()}
    groups = {("nation", "all"): rows, ("metro", "m"): [r for r in rows if r[1] == "m"]}
    groups |= {("state", s): [r for r in rows if r[0] == s] for s in ("s0", "s1", "s2")}
    import statistics

    assert found == {k: statistics.median(r[3] for r in g) for k, g in groups.items()}


def test_medians_are_the_same_for_small_large_and_repeated_metro_areas(spark, monkeypatch):
    import statistics

    chance = random.Random(5)
    months = ["m2000_01_31", "m2001_01_31"]
    text = lambda: chance.choice([None, "x", "0", str(chance.randrange(30))])
    rows = [(str(i), i, str(i), "zip", "GA", "GA", "c", chance.choice(["a", "b", None]), "k", text(), text()) for i in range(1, 60)]
    # ZIP 1 again, once unchanged and once with another value.
    rows += [("60", *rows[0][1:]), ("61", *rows[0][1:9], "77", rows[0][10])]
    columns = ["regionid", "sizerank", "regionname", "regiontype", "statename", "state", "city", "metro", "countyname", *months]
    home = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'sizerank' else 'string'}" for c in columns))
    expected = {}
    for i, month in enumerate(months):
        for zip_, metro, value in {(r[2], r[7], r[9 + i]) for r in rows if r[9 + i] not in (None, "x")}:
            for area in {"all", "ga", metro} - {None}:
                expected.setdefault((area, month), []).append((zip_, float(value)))
    expected = {k: (len({z for z, _ in v}), statistics.median(x for _, x in v)) for k, v in expected.items()}
    for most in (0, 10_000):
        monkeypatch.setattr(markets, "MOST_ZIPS", most)
        found = markets.home_value_market_trends(home).collect()
        assert {(r.area, r.period): (r.zips, r.median_home_value) for r in found} == expected and len(found) == len(expected)


def test_metro_areas_are_shuffled_by_zip_not_by_month(spark):
    rows = spark.createDataFrame([("a", [1.0, None, None]), ("a", [4.0, 2.0, None])], "metro string, values array<double>")
    medians = markets.metro_medians(rows, ["p", "q", "r"])
    assert sorted(map(tuple, medians.collect())) == [("metro", "a", "p", 2.5, 2), ("metro", "a", "q", 2.0, 1)]
    assert medians._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(metro") >= 1


def test_nearest_spelling_equals_comparing_all_names(spark):
    chance = random.Random(8)
    name = lambda: "".join(chance.choice("abcé ñ") for _ in range(chance.randrange(1, 12)))
    known = [(chance.choice("xy"), name(), f"{i:05d}") for i in range(150)] + [("z", "none", "00000"), ("x", "lost", "00000")]
    missing = [(s, name() + "q", str(i % 30), None) for i, s in enumerate("xyz" * 20)]
    home = spark.createDataFrame(missing + [("x", "found", "1", "00001")], "state string, county string, zip string, fips string")
    crosswalk = spark.createDataFrame(known, "state string, county string, fips string")
    plain = lambda s: s.replace("é", "e").replace("ñ", "n")

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rows = matching.suggest_county_matches(home, crosswalk).collect()
    assert {(r.state, r.county) for r in rows} == {m[:2] for m in missing}
    for r in rows:
        options = [(distance(plain(r.county), plain(c)), c, f) for s, c, f in known if s == r.state and f != "00000"]
        assert (r.distance, r.suggested_county, r.suggested_fips) == min(options, default=(None, None, None))
        assert r.zips == len({m[2] for m in missing if m[:2] == (r.state, r.county)})
