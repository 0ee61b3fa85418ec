"""Answers from stored tables, answers of any length, and the copies that jobs write."""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators import serving
from hearth.options import RepairFlags
from hearth.plans import warehouse
from hearth.schemas import RECORD_COLUMNS


@pytest.fixture(scope="module")
def long_state(spark):
    """A made-up state of 1,200 ZIPs whose indexes fall from the first to the last."""
    rows = spark.range(1200).withColumn("affordability_index", 5000.0 - F.col("id"))
    named = {"zip": F.format_string("%05d", "id"), "state_name": F.lit("ohio"), "affordability_index": F.col("affordability_index")}
    text = ("city", "county_name", "tier_description", "description")
    view_columns = [c if c != "tier_description" else "description" for c in RECORD_COLUMNS]
    return rows.select(*(named.get(c, F.lit("x" if c in text else 1.0)).alias(c) for c in view_columns))


@pytest.mark.parametrize("limit", [999, 1000, 1001, 123456789012])
def test_answers_of_any_length(spark, long_state, limit):
    expected = [(i + 1, f"{i:05d}") for i in range(min(limit, 1200))]
    top = serving.top_affordable_zips(long_state, "ohio", limit)
    assert [(r["rank"], r["zip"]) for r in top.collect()] == expected
    asked = spark.createDataFrame(
        [("a", None, None, "ohio", str(limit), False)],
        "request_id string, requested_at timestamp, received_at timestamp, state_text string, limit_text string, write_csv boolean",
    )
    answer = serving.answer_ranking_requests(asked, long_state).collect()
    assert sorted((r["rank"], r["zip"]) for r in answer) == expected


def test_stored_warehouse_answers_like_the_raw_inputs(spark, sf001, scratch):
    store = f"{scratch}/served-warehouse"
    jobs.rebuild_affordability_warehouse(spark, sf001, store)
    stored = jobs.lookup_zip(spark, sf001, warehouse_dir=store)
    assert stored.collect() == jobs.lookup_zip(spark, sf001).collect() != []
    top = jobs.top_affordable_zips(spark, sf001, limit=5, out_dir=f"{scratch}/top", warehouse_dir=store).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and top
    again = jobs.top_affordable_zips(spark, sf001, top[0]["state_name"].upper(), 5, f"{scratch}/top", store, RepairFlags(fold_state_case=True))
    assert again.collect() == top
    copies = spark.read.option("header", True).csv(f"{scratch}/top/*/*.csv")
    assert copies.count() == 2 * len(top)


def test_a_csv_for_each_request_that_asks_for_one(spark, sf001, scratch):
    answers = jobs.answer_ranking_requests(spark, sf001, f"{scratch}/ranking-copies")
    wanted = spark.read.parquet(os.path.join(sf001, "ranking_requests.parquet")).where("write_csv").select("request_id").distinct()
    copies = spark.read.option("header", True).csv(f"{scratch}/ranking-copies")
    expected = answers.join(wanted, "request_id", "left_semi").groupBy("request_id").count()
    assert sorted(map(tuple, copies.groupBy("request_id").count().collect())) == sorted(map(tuple, expected.collect()))


def test_cleaned_income_has_a_csv_copy(spark, sf001, scratch):
    rows = jobs.clean_income(spark, sf001, f"{scratch}/income").count()
    assert spark.read.option("header", True).csv(f"{scratch}/income/*/clean_income.csv").count() == rows > 0


def _processes_started() -> int:
    """Processes and threads that the system has started so far."""
    with open("/proc/stat") as stat:
        return next(int(line.split()[1]) for line in stat if line.startswith("processes"))


def _copies(folder: str) -> list[tuple[str, bytes]]:
    files = glob.glob(f"{folder}/**/*.csv", recursive=True)
    return sorted((os.path.relpath(os.path.dirname(f), folder), open(f, "rb").read()) for f in files)


def test_many_copies_on_disk_start_no_process_each(spark, scratch):
    out = f"{scratch}/copies-{uuid.uuid4().hex[:8]}"
    # Made-up texts with every character that needs care in a CSV or in a folder's name.
    texts = ["plain", "a,b", 'q"uote', "line\nbreak", " spaces ", "", None, "#x", "é", "back\\slash", "a/b=c%:{}[]^?*'"]
    text = F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int"))
    rank = F.floor(F.col("id") / 300).cast("int").alias("rank")
    rows = spark.range(900).select((F.col("id") % 300).alias("request_id"), rank, text.alias("city"), (F.col("id") * 1.5e6).alias("value"))
    asked = F.concat(F.lit(texts[-1]), (F.col("id") % 4).cast("string")).alias("state")
    answers = spark.range(24).select(asked, (F.col("id") % 2).alias("limit"), F.col("id").alias("rank"), text.alias("city"))
    wanted = spark.range(300).select(F.col("id").alias("request_id"), F.lit(True).alias("write_csv"))
    before = _processes_started()
    warehouse.write_ranking_csvs(rows, wanted, f"file:{out}/requests")
    assert _processes_started() - before < 300
    warehouse.write_answer_csvs(answers, f"file:{out}/answers")
    assert len(_copies(f"{out}/requests")) == 300 and len(_copies(f"{out}/answers")) == 4
    # Spark's own writer, which a path without a scheme gets, writes the same bytes into the same folders.
    warehouse.write_ranking_csvs(rows, wanted, f"{out}/requests-by-spark")
    warehouse.write_answer_csvs(answers, f"{out}/answers-by-spark")
    for name in ("requests", "answers"):
        assert _copies(f"{out}/{name}") == _copies(f"{out}/{name}-by-spark")
    with pytest.raises(FileExistsError):
        warehouse.write_answer_csvs(answers, f"file:{out}/answers")
    assert sorted(os.listdir(out)) == ["answers", "answers-by-spark", "requests", "requests-by-spark"]
