"""What jobs write beside their results."""

import os
import uuid

from pyspark.sql import functions as F

from hearth import jobs


def test_scores_are_stored_with_a_csv_copy_and_their_count(spark, scratch, sf001):
    out = os.path.join(scratch, f"scores-{uuid.uuid4().hex[:8]}")
    rows = jobs.compute_affordability_metrics(spark, sf001, out).count()
    (folder,) = os.listdir(out)
    assert spark.read.option("header", True).csv(f"{out}/{folder}/affordability_metrics.csv").count() == rows
    assert spark.read.json(f"{out}/{folder}/row_count").first()["row_count"] == rows


def test_requests_served_from_the_stored_warehouse(spark, scratch, sf001):
    out = os.path.join(scratch, f"served-{uuid.uuid4().hex[:8]}")
    served = jobs.serve_requests_from_warehouse(spark, sf001, out)
    assert "home_values" not in served._jdf.queryExecution().toString()
    found = {(r.source, r.request_id): r for r in served.collect()}
    answers = jobs.answer_ranking_requests(spark, sf001).collect()
    for r in answers:
        summary = found["ranking_requests", r.request_id]
        assert r["rank"] <= summary.answer_rows
        if r["rank"] == 1:
            assert (summary.first_zip, summary.first_index) == (r.zip, r.affordability_index)
        if r["rank"] == summary.answer_rows:
            assert summary.last_zip == r.zip
    for r in jobs.answer_zip_lookup_requests(spark, sf001).collect():
        assert found["zip_lookups", r.request_id].answer_rows == int(r.found)
    (folder,) = os.listdir(f"{out}/served")
    copies = spark.read.option("header", True).csv(f"{out}/served/{folder}/csv")
    sizes = copies.groupBy("state", "limit").agg(F.count("*").alias("n"), F.max(F.col("rank").cast("int")).alias("last")).collect()
    assert sizes and all(r.n == r["last"] <= int(r["limit"]) for r in sizes)


def test_log_copy_of_several_files_comes_in_request_order(spark, scratch, sf001):
    folder = os.path.join(scratch, f"log-{uuid.uuid4().hex[:8]}")
    spark.read.parquet(f"{sf001}/zip_lookups.parquet").repartition(5).write.parquet(f"{folder}/zip_lookups.parquet")
    rows = [(r.requested_at, r.request_id) for r in jobs.dedupe_request_log(spark, folder).collect()]
    assert rows == sorted(set(rows))


def test_preview_shows_five_rows_of_each_table(spark, sf001):
    shown = jobs.preview_tables(spark, sf001).groupBy("table_name").count().collect()
    assert len(shown) == 7 and all(1 <= r["count"] <= 5 for r in shown)
