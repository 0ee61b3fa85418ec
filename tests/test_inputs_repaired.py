"""Odd inputs that jobs must refuse, set aside or accept in full; all values are made up."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.functions.text import clean_zip
from hearth.operators.history import forecast_next_month
from hearth.operators.model import KeyViolation
from hearth.schemas import VIEW_NAME
from hearth.sources.income import income_quarantine
from hearth.sources.tables import read_raw_csv


@pytest.fixture
def copied(spark, scratch, sf001):
    """A folder with the raw tables, in which a test can replace some."""
    folder = os.path.join(scratch, f"raw-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)

    def replace(**tables):
        for file in os.listdir(sf001):
            name = file.removesuffix(".parquet")
            if name in tables:
                tables[name].write.parquet(f"{folder}/{file}")
            else:
                os.symlink(f"{sf001}/{file}", f"{folder}/{file}")
        return folder

    return replace


def test_text_after_the_json_and_null_elements_are_not_json(spark):
    header = '["NAME","B19013_001E","state","county"]'
    bodies = [f"[{header}]", f"[{header}]garbage", f"[{header}, null]", f"[{header}],[{header}]", "", None]
    rows = [(i, None, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, status int, body string")
    assert {r.response_id: r.reason for r in income_quarantine(df).collect()} == dict.fromkeys(range(1, 6), "not_json")


def test_padded_zips_keep_longer_codes(spark):
    df = spark.createDataFrame([("0012345",), ("501",), ("00501",)], "z string")
    assert [r[0] for r in df.select(clean_zip("z", pad_zip=True)).collect()] == ["0012345", "00501", "00501"]


def test_dated_csv_headers(spark, tmp_path):
    (tmp_path / "values.csv").write_text("RegionName,2024-11-30,2024-12-31\n1,2,3\n")
    assert read_raw_csv(spark, str(tmp_path / "values.csv")).columns == ["RegionName", "m2024_11_30", "m2024_12_31"]


def test_forecast_uses_a_last_value_of_years_ago(spark):
    months = [f"m{y}_{m:02d}_28" for y in (2021, 2022, 2023) for m in (2,)] + ["m2024_01_31"]
    df = spark.createDataFrame([("12345", "100", None, None, None)], ", ".join(f"{c} string" for c in ["regionname", *months]))
    row = forecast_next_month(df, window=2).first()
    assert (row.zip, row.last_period, row.forecast_value) == ("12345", "m2021_02_28", 100.0)


def test_a_zip_with_two_values_is_refused(spark, sf001, copied):
    homes = spark.read.parquet(f"{sf001}/home_values.parquet")
    twice = homes.where(F.col("m2024_12_31").rlike("^[1-9][0-9]+$")).limit(1)
    folder = copied(home_values=homes.unionByName(twice.withColumn("m2024_12_31", F.lit("1"))))
    for job in (jobs.load_zip_info, jobs.compute_affordability_metrics, jobs.affordability_view):
        with pytest.raises(KeyViolation, match="zip_info"):
            job(spark, folder)


def test_the_view_exists_after_publishing(spark, sf001):
    rows = jobs.affordability_view(spark, sf001).count()
    assert rows == spark.table(VIEW_NAME).count()


def test_logs_in_part_files_newest_first_lose_no_request(spark, sf001, copied):
    logs = {n: spark.read.parquet(f"{sf001}/{n}.parquet").orderBy(F.desc("received_at")).repartition(3) for n in ("zip_lookups", "ranking_requests")}
    folder = copied(**logs)
    for stream, batch in (
        (jobs.stream_zip_lookup_answers, jobs.answer_zip_lookup_requests),
        (jobs.stream_ranking_answers, jobs.answer_ranking_requests),
    ):
        assert sorted(map(repr, stream(spark, folder).collect())) == sorted(map(repr, batch(spark, sf001).collect()))
