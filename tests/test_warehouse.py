"""Versioned rebuilds, restarts, CSV copies and all-or-nothing appends."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from hearth.operators.model import KeyViolation
from hearth.plans import incremental, warehouse
from hearth.plans.build import Build, build_from_dir
from hearth.schemas import TABLE_SCHEMAS, VIEW_NAME
from tests.fixtures import example_inputs


def _store(spark, scratch):
    return warehouse.WarehouseStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex[:8]}"))


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_rebuild_twice_gives_the_same_tables(spark, scratch):
    store = _store(spark, scratch)
    first = _counts(warehouse.rebuild(Build(example_inputs(spark)), store))
    assert first == {
        "state_info": 3, "county_info": 6, "zip_info": 14, "hud_rent_info": 9, "acs_income_info": 6,
        "affordability_tiers": 5, "affordability_metrics": 10, VIEW_NAME: 12,
    }
    second = _counts(warehouse.rebuild(Build(example_inputs(spark)), store))
    assert second == first
    assert spark.catalog.tableExists(VIEW_NAME)
    assert spark.table(VIEW_NAME).count() == 12


def test_stopped_rebuild_is_ignored_and_rerun_is_clean(spark, scratch):
    store = _store(spark, scratch)
    warehouse.rebuild(Build(example_inputs(spark)), store, export_csv=False)
    committed = store.current_run()
    partial = store.begin()
    b = Build(example_inputs(spark))
    store.write_table(partial, "state_info", b.table("state_info"))
    store.write_table(partial, "county_info", b.table("county_info"))
    assert store.current_run() == committed
    assert [r["run_id"] for r in store.abandoned_runs().collect()] == [partial]
    assert store.publish_view().count() == 12
    counts = _counts(warehouse.rebuild(Build(example_inputs(spark)), store))
    assert counts["state_info"] == 3 and counts[VIEW_NAME] == 12
    assert store.current_run() not in (committed, partial)


def test_csv_copies_round_trip(spark, scratch):
    store = _store(spark, scratch)
    b = Build(example_inputs(spark))
    warehouse.rebuild(b, store, export_csv=False)
    run = store.current_run()
    copies = {r["name"]: r["rows"] for r in warehouse.export_tables_csv(store, run, b.income_clean).collect()}
    assert copies["zip_info"] == 14 and copies["clean_income"] == 6 and copies["affordability_tiers"] == 5
    for t in ["zip_info", "affordability_metrics", "affordability_tiers"]:
        back = warehouse.read_csv(spark, store.csv_path(run, t), TABLE_SCHEMAS[t])
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, store.read_table(t, run).collect()), key=repr)


def test_append_twice_fails_and_changes_nothing(spark, scratch):
    store = _store(spark, scratch)
    b = Build(example_inputs(spark))
    run = store.begin()
    first = warehouse.append_with_key_check(store, run, "zip_info", b.table("zip_info")).first()
    assert first["row_count"] == 14
    with pytest.raises(KeyViolation):
        warehouse.append_with_key_check(store, run, "zip_info", b.table("zip_info"))
    assert store.read_table("zip_info", run).count() == 14
    # Columns are matched by name, not position.
    reordered = b.table("acs_income_info").select("median_household_income", "fips")
    assert warehouse.append_with_key_check(store, run, "acs_income_info", reordered).first()["row_count"] == 6


def test_export_top_csv(spark, scratch):
    view = Build(example_inputs(spark)).view
    out = os.path.join(scratch, f"top-{uuid.uuid4().hex[:8]}")
    row = warehouse.export_top_csv(view, "georgia", 3, out).first()
    assert row["rows"] == 3 and row["path"].endswith("top_3_affordable_zips_georgia.csv")
    back = spark.read.option("header", True).csv(row["path"]).collect()
    assert [r["zip"] for r in back] == ["30008", "30001", "30005"]
    assert warehouse.export_top_csv(view, "Georgia", 3, out).count() == 0
    assert warehouse.top_csv_name("new york/../x", 5) == "top_5_affordable_zips_new_york____x.csv"


def test_upsert_and_refresh_equal_a_full_rebuild(spark, scratch, sf001):
    store = _store(spark, scratch)
    warehouse.rebuild(build_from_dir(spark, sf001, period="m2024_11_30"), store, export_csv=False)
    old = store.read_table("zip_info")
    new = build_from_dir(spark, sf001).tables.zip_info
    merged = incremental.upsert_zip_info(old, new)
    changes = {r["change"] for r in merged.collect()}
    assert changes <= {"updated", "unchanged", "inserted", "kept"} and "updated" in changes
    assert incremental.upsert_zip_info(merged.drop("change"), new).where(F.col("change") == "updated").count() == 0
    incremental.apply_zip_release(store, new)
    refreshed = sorted(map(tuple, store.read_table("affordability_metrics").collect()), key=repr)
    full = sorted(map(tuple, build_from_dir(spark, sf001).metrics.collect()), key=repr)
    assert refreshed == full


def test_income_merge_is_idempotent(spark, sf001):
    from hearth.operators.cleaning import income_rows
    from hearth.sources.income import parse_income_payloads

    b = build_from_dir(spark, sf001)
    traced = income_rows(parse_income_payloads(b.inputs.income_responses, keep=("fetched_at",)))
    once = incremental.merge_income(traced)
    twice = incremental.merge_income(traced, existing=once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == once.select("fips").distinct().count()


def test_reset_creates_empty_tables(spark, scratch):
    store = _store(spark, scratch)
    run = store.begin()
    assert {r["status"] for r in store.table_report(run).collect()} == {"missing"}
    report = {r["table_name"]: r["status"] for r in store.reset(run).collect()}
    assert set(report.values()) == {"present"} and len(report) == 7
    assert store.read_table("zip_info", run).count() == 0
    assert store.read_table("zip_info", run).schema == TABLE_SCHEMAS["zip_info"]
