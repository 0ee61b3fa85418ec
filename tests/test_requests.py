"""Request logs: answering, de-duplication, parsing of typed limits, sketches."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth import jobs
from hearth.operators import requests, serving
from hearth.plans.build import Build
from tests.fixtures import example_inputs

T0 = dt.datetime(2024, 12, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def view(spark):
    return Build(example_inputs(spark)).view


def _ranking_log(spark, rows):
    data = [(i, T0, T0 + dt.timedelta(seconds=i), s, l, w) for i, (s, l, w) in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id bigint, requested_at timestamp, received_at timestamp, state_text string, limit_text string, write_csv boolean"
    )


def test_limit_text_parsing(spark, view):
    # Made-up typed requests: padded limit, fractions, words, exponents, negatives.
    log = _ranking_log(spark, [
        ("georgia", " 7", False), ("georgia", "3.5", False), ("georgia", "ten", False), ("georgia", "1e2", False),
        ("georgia", "-1", False), ("georgia", "0", False), (" georgia ", "2", True), ("Georgia", "2", False),
        (None, "2", False), ("georgia", None, False), ("georgia", "99999999999999", False),
    ])
    parsed = {r["request_id"]: r for r in serving.parse_ranking_requests(log).collect()}
    assert parsed[0]["limit"] == 7 and parsed[0]["reason"] is None
    assert all(parsed[i]["reason"] is not None for i in (1, 2, 3, 4, 8, 9))
    answers = serving.answer_ranking_requests(log, view)
    per = {}
    for r in answers.collect():
        per.setdefault(r["request_id"], []).append(r["rank"])
    assert per[0] == list(range(1, 8))  # georgia has seven scored view rows
    assert per[6] == [1, 2]
    assert 5 not in per and 7 not in per and 10 in per and len(per[10]) == 7


def test_duplicates_are_answered_once(spark, view):
    rows = [(1, T0, T0, "30001", "web"), (1, T0, T0, "30001", "web"), (2, T0, T0, "01001", "cli"), (3, T0, T0, None, "web")]
    log = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, received_at timestamp, zip_text string, channel string")
    got = {r["request_id"]: r for r in serving.answer_zip_lookups(log, view).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["found"] and got[1]["city"] == "Aville"
    assert not got[2]["found"] and got[2]["city"] is None and not got[3]["found"]
    causes = {r["request_id"]: r["cause"] for r in requests.lookup_miss_analysis(serving.answer_zip_lookups(log, view), view).collect()}
    assert causes == {2: "leading_zeros", 3: "blank"}


def test_dedupe_is_idempotent(spark, sf01):
    log = spark.read.parquet(f"{sf01}/zip_lookups.parquet")
    once = requests.dedupe_request_log(log)
    twice = requests.dedupe_request_log(once)
    assert once.count() == log.select("request_id").distinct().count()
    assert once.collect() == twice.collect()


def test_approx_distinct_within_tolerance(spark, sf01):
    est = {r["day"]: r["approx_distinct_zips"] for r in jobs.approx_distinct_lookup_zips(spark, sf01).collect()}
    log = spark.read.parquet(f"{sf01}/zip_lookups.parquet").withColumn("day", F.to_date("requested_at"))
    exact = {r["day"]: r["n"] for r in log.groupBy("day").agg(F.count_distinct("zip_text").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.10 * exact[d] for d in exact)
    within5 = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within5 >= 0.95 * len(exact)


def test_popular_zips_rank_by_count_then_text(spark, sf01):
    got = jobs.popular_zips_daily(spark, sf01).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r["day"], []).append(r)
    for rows in by_day.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        keys = [(-r["requests"], r["zip_text"]) for r in rows]
        assert keys == sorted(keys)


def test_exact_rank_equals_the_sorted_order(spark, sf01):
    from hearth.plans.build import build_from_dir

    recs = serving.records(build_from_dir(spark, sf01).view)
    exact = serving.exact_rank_by_state(recs).collect()
    in_order = Window.partitionBy("state_name").orderBy(*serving.rank_order())
    plain = recs.withColumn("rank", F.row_number().over(in_order)).collect()
    key = lambda r: (r["state_name"], r["rank"])
    assert sorted(exact, key=key) == sorted(plain, key=key)
    for state in {r["state_name"] for r in exact}:
        rows = sorted((r for r in exact if r["state_name"] == state), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        idx = [r["affordability_index"] for r in rows]
        assert idx == sorted(idx, reverse=True)


def test_days_and_hours_are_utc_in_any_session_zone(spark):
    from hearth.functions.timeparts import utc_date, utc_hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2024-12-01T23:50:00Z",)], "t string").select(
            F.to_timestamp("t").alias("ts")
        )
        row = df.select(utc_date("ts").alias("d"), F.unix_timestamp(utc_hour_start("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(row["d"]) == "2024-12-01"
    assert row["h"] == int(dt.datetime(2024, 12, 1, 23, 0, tzinfo=dt.timezone.utc).timestamp())
