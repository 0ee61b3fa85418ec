"""Two releases side by side: what changed, and what stays readable."""

import math
import os
import uuid

from hearth import jobs
from hearth.plans.releases import table_changes
from hearth.plans.warehouse import WarehouseStore
from hearth.schemas import PRIMARY_KEYS, TABLE_ORDER, TABLE_SCHEMAS


def test_changes_of_one_table(spark):
    inf = float("inf")
    older = [("1", "Aville", None, 100.0, "01001"), ("2", "Bville", "M", 5.0, None), ("3", "C", "M", None, "x"), ("4", "D", "M", inf, "x")]
    newer = [("1", "Aville", None, 100.00000001, "01001"), ("2", "Cville", None, 5.0, None), ("4", "D", "M", 7.0, "x"), ("5", "E", "M", 1.0, "x")]
    schema = TABLE_SCHEMAS["zip_info"]
    found = table_changes("zip_info", spark.createDataFrame(older, schema), spark.createDataFrame(newer, schema))
    assert sorted((r.key_value, r.change, r.fields) for r in found.collect()) == [
        ("2", "changed", ["city", "metro"]),
        ("3", "removed", []),
        ("4", "changed", ["median_home_value"]),
        ("5", "added", []),
    ]


def _differ(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return not math.isclose(a, b, rel_tol=1e-9)
    return a != b


def test_release_changes_equal_a_comparison_of_the_stored_tables(spark, scratch, sf001):
    out = os.path.join(scratch, f"releases-{uuid.uuid4().hex[:8]}")
    found = {(r.table_name, r.key_value): (r.change, r.fields) for r in jobs.warehouse_release_changes(spark, sf001, out).collect()}
    store = WarehouseStore(spark, out)
    older, newer = sorted(os.listdir(f"{out}/runs"))
    assert store.current_run() == newer
    expected = {}
    for table in TABLE_ORDER:
        keys = PRIMARY_KEYS[table]
        old, new = (
            {"|".join(str(r[k]) for k in keys): r.asDict() for r in store.read_table(table, run).collect()} for run in (older, newer)
        )
        for key in old.keys() | new.keys():
            if key not in old or key not in new:
                expected[table, key] = ("added" if key in new else "removed", [])
            elif fields := sorted(c for c in new[key] if _differ(old[key][c], new[key][c])):
                expected[table, key] = ("changed", fields)
    assert found == expected
    assert {t for t, _ in found} >= {"zip_info", "hud_rent_info", "affordability_metrics"}
