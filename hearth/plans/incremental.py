"""Keeping the warehouse current without a full rebuild of every input.

Merges are expressed as joins and aggregations keyed by the table's primary key,
so re-applying the same change, in any order or split into any batches, gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators import model
from hearth.operators.scoring import compute_metrics
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.plans.warehouse import SOURCE_TABLES, WarehouseStore, check_all_keys, export_tables_csv
from hearth.schemas import TABLE_ORDER

ZIP_FIELDS = ["city", "metro", "median_home_value", "fips"]


def upsert_zip_info(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a newer ZIP release into an existing ZIP table by zip.

    New ZIPs are inserted, ZIPs in both take the new row ('updated' when any field
    differs, NULL differing from a value, else 'unchanged'), and ZIPs missing from
    the release are kept.  The merged table is key-checked by the caller.
    """
    o = old.select("zip", F.struct(*ZIP_FIELDS).alias("_o"))
    n = new.select("zip", F.struct(*ZIP_FIELDS).alias("_n"))
    j = o.join(n, "zip", "full")
    same = F.lit(True)
    for c in ZIP_FIELDS:
        same = same & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    change = (
        F.when(F.col("_o").isNull(), F.lit("inserted"))
        .when(F.col("_n").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    pick = F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("_o"))
    return j.select("zip", pick.alias("_r"), change.alias("change")).select(
        "zip", *[F.col(f"_r.{c}").alias(c) for c in ZIP_FIELDS], "change"
    )


_LAST = 2_147_483_647


def merge_income(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """County income from the latest usable response per county.

    ``records`` are cleaned income rows traced to their response (fips,
    median_household_income, response_id, fetched_at, position).  The winner per
    fips has the greatest (fetched_at, response_id, position); rows already in
    ``existing`` compete with their stored values, so merging is idempotent.
    """
    cols = ["fips", "median_household_income", "response_id", "fetched_at"]
    rows = records.select(*cols, F.col("position").cast("int").alias("position"))
    if existing is not None:
        rows = rows.unionByName(existing.select(*cols, F.lit(_LAST).alias("position")))
    winner = F.max_by(
        F.struct("median_household_income", "response_id", "fetched_at"),
        F.struct("fetched_at", "response_id", "position"),
    )
    return (
        rows.where(F.col("fips").isNotNull())
        .groupBy("fips")
        .agg(winner.alias("_w"))
        .select("fips", "_w.median_household_income", "_w.response_id", "_w.fetched_at")
    )


def apply_zip_release(
    store: WarehouseStore,
    new_zip_info: DataFrame,
    options: ScoringOptions = DEFAULT_OPTIONS,
    income_clean: DataFrame | None = None,
) -> str:
    """Merge a ZIP release into the current warehouse and refresh the scores.

    Writes a new run holding the merged ZIP table, the unchanged source tables and
    freshly computed metrics (percentiles are nationwide, so every tier may move),
    commits it and republishes the view only after every table is complete.
    Returns the new run id.
    """
    current = store.current_run()
    if current is None:
        raise LookupError("the warehouse has no committed run to refresh")
    old = store.tables(current)
    merged = upsert_zip_info(old["zip_info"], new_zip_info).drop("change")
    check_all_keys({"zip_info": merged})
    run_id = store.begin()
    store.write_table(run_id, "zip_info", merged)
    for t in TABLE_ORDER:
        if t not in ("zip_info", "affordability_metrics"):
            store.write_table(run_id, t, old[t])
    written = {t: store.read_table(t, run_id) for t in SOURCE_TABLES}
    metrics = compute_metrics(model.metrics_join(model.Tables(**written)), options)
    check_all_keys({"affordability_metrics": metrics})
    store.write_table(run_id, "affordability_metrics", metrics)
    if income_clean is not None:
        export_tables_csv(store, run_id, income_clean)
    store.commit(run_id)
    store.publish_view(run_id)
    return run_id
