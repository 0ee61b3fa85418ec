"""Streaming answers equal the batch answers and survive restarts."""

import csv
import glob
import os
import uuid
from collections import Counter

import pytest

from hearth import jobs
from hearth.plans.build import build_from_dir


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ranking_stream_equals_batch(spark, sf001):
    assert _sorted(jobs.stream_ranking_answers(spark, sf001)) == _sorted(jobs.answer_ranking_requests(spark, sf001))


def test_each_streamed_copy_is_one_file_in_rank_order(spark, scratch, sf001):
    out = os.path.join(scratch, f"ranking-{uuid.uuid4().hex[:8]}")
    answers = jobs.stream_ranking_answers(spark, sf001, f"file:{out}").collect()
    log = spark.read.parquet(f"{sf001}/ranking_requests.parquet")
    wanted = {r.request_id for r in log.where("write_csv").collect()}
    ranks = {}
    for folder in glob.glob(f"{out}/csv/batch=*/attempt=*/request_id=*"):
        (name,) = os.listdir(folder)
        with open(f"{folder}/{name}", newline="") as file:
            ranks[int(folder.rsplit("=", 1)[1])] = [int(r["rank"]) for r in csv.DictReader(file)]
    sizes = Counter(a.request_id for a in answers if a.request_id in wanted)
    assert ranks == {request: list(range(1, n + 1)) for request, n in sizes.items()} != {}


def test_hourly_demand_counts_every_request(spark, sf001):
    from pyspark.sql import functions as F

    hourly = jobs.lookup_demand_hourly(spark, sf001)
    answers = jobs.answer_zip_lookup_requests(spark, sf001)
    expect = (
        answers.withColumn("window_start", F.date_trunc("hour", "requested_at"))
        .groupBy("window_start", "state_name")
        .agg(F.count("*").alias("requests"), F.sum(F.col("found").cast("int")).cast("bigint").alias("found"))
    )
    assert _sorted(hourly.select("window_start", "state_name", "requests", "found")) == _sorted(expect)
