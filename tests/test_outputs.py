"""JSON records, printed cards and entries, repair flags, and column profiles
checked against direct computations on the same rows."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators import quality, serving
from hearth.options import RepairFlags, ScoringOptions
from hearth.plans.build import Build
from hearth.schemas import RECORD_COLUMNS
from tests.fixtures import example_inputs


@pytest.fixture(scope="module")
def build(spark):
    return Build(example_inputs(spark))


def test_json_records_round_trip(build):
    view = serving.records(build.view).collect()
    got = serving.zip_records_json(build.view).collect()
    assert len(got) == len(view)
    parsed = sorted((json.loads(r["record"]) for r in got), key=lambda d: json.dumps(d, sort_keys=True))
    expect = sorted(({c: r[c] for c in RECORD_COLUMNS} for r in view), key=lambda d: json.dumps(d, sort_keys=True))
    for a, b in zip(parsed, expect):
        assert list(a) == RECORD_COLUMNS
        for c in RECORD_COLUMNS:
            if isinstance(b[c], float):
                assert a[c] == b[c] or (math.isinf(b[c]) and a[c] == b[c])
            else:
                assert a[c] == b[c]


def test_zip_card(build):
    cards = {r["zip"]: r["card"] for r in serving.zip_cards(build.view).collect()}
    assert cards["1001"].split("\n") == [
        "City: Gtown",
        "State: massachusetts",
        "Median Home Value: $320000.00",
        "FMR 1BR: $800",
        "FMR 2BR: $1000",
        "FMR 3BR: $1200",
        "Median Household Income: $80000",
        "Affordability Index: 40.17",
        "Affordability Description: Between 40th and 60th percentile affordability",
    ]
    assert "City: nan" in cards["30006"]


def test_ranked_entries(build):
    lines = [r["line"] for r in serving.ranked_entries(serving.top_affordable_zips(build.view, "georgia", 2)).orderBy("rank").collect()]
    assert lines == [
        "Zip Code: 30008, City: Aville, Affordability Index: 1250.00",
        "Zip Code: 30001, City: Aville, Affordability Index: 100.00",
    ]


def test_repair_flags(spark):
    b = Build(example_inputs(spark), ScoringOptions(repairs=RepairFlags.all_on()))
    zips = {r["zip"] for r in b.metrics.collect()}
    assert "01001" in zips and "1001" not in zips
    # Zero and negative incomes and a zero home value no longer score.
    assert not {"35002", "35003", "30008"} & zips
    assert b.tables.zip_info.where(F.col("city").isNull()).count() == 1
    one = serving.one_record_per_zip(b.view)
    assert one.count() == one.select("zip").distinct().count()


def test_weights_and_edges_change_scores(spark):
    b = Build(example_inputs(spark), ScoringOptions(price_weight=1.0, rent_weight=0.0, tier_edges=(0.2, 0.4, 0.6, 0.8)))
    rows = {r["zip"]: r for r in b.metrics.collect()}
    assert rows["30001"]["affordability_index"] == pytest.approx(100 / 1.5333333333)
    with pytest.raises(ValueError):
        ScoringOptions(tier_edges=(0.5, 0.4, 0.6, 0.9))


def test_profile_matches_pandas(spark, sf001):
    from hearth.plans.build import build_from_dir

    b = build_from_dir(spark, sf001)
    got = {(r["table_name"], r["column_name"]): r for r in quality.input_quality_report(
        b.inputs.home_values, b.inputs.fair_market_rents, b.income_records).collect()}
    fm = pd.read_parquet(f"{sf001}/fair_market_rents.parquet")
    row = got[("fair_market_rents", "fmr_2")]
    assert row["rows"] == len(fm) and row["nulls"] == int(fm["fmr_2"].isna().sum())
    assert row["repeated_rows"] == len(fm) - len(fm.drop_duplicates())
    hv = pd.read_parquet(f"{sf001}/home_values.parquet")
    assert got[("home_values", "m2024_12_31")]["nulls"] == int(hv["m2024_12_31"].isna().sum())


def test_period_coverage_matches_pandas(spark, sf001):
    import re

    hv = pd.read_parquet(f"{sf001}/home_values.parquet")
    cov = {r["period"]: r for r in jobs.period_coverage(spark, sf001).collect()}
    plain = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    for name in ["m2024_12_31", "m2024_11_30", "m2000_01_31"]:
        usable = sum(1 for v in hv[name] if v is not None and plain.match(v.strip()))
        assert cov[name]["usable"] == usable and cov[name]["blank"] == len(hv) - usable
        assert cov[name]["position"] == list(hv.columns).index(name) + 1
    assert [p for p, r in cov.items() if r["is_latest"]] == ["m2024_12_31"]
