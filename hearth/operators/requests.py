"""Request-log analytics: exactly-once copies, lateness, popularity, distinct-ZIP
sketches and explanations of lookups that found nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.text import strip_ws
from hearth.functions.timeparts import utc_date
from hearth.operators.serving import dedupe_requests, one_record_per_zip

LOG_COLUMNS = ["request_id", "requested_at", "received_at", "zip_text", "channel"]


def dedupe_request_log(lookups: DataFrame) -> DataFrame:
    """One row per request (copies share the request_id), in request-time order."""
    return (
        dedupe_requests(lookups)
        .select(*LOG_COLUMNS)
        .orderBy(F.col("requested_at").asc_nulls_last(), F.col("request_id").asc())
    )


def _delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("requested_at")).cast("double") / F.lit(1e6)


def late_request_report(lookups: DataFrame, rankings: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Requests of both logs that reached the log more than ``threshold_seconds`` late."""
    def late(df: DataFrame, source: str) -> DataFrame:
        return (
            dedupe_requests(df.select("request_id", "requested_at", "received_at"))
            .withColumn("delay_seconds", _delay_seconds())
            .where(F.col("delay_seconds") > F.lit(threshold_seconds))
            .select(F.lit(source).alias("source"), "request_id", "requested_at", "received_at", "delay_seconds")
        )

    return late(lookups, "zip_lookups").unionByName(late(rankings, "ranking_requests"))


def popular_zips_daily(answers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most looked-up known ZIP texts of each UTC request day.

    Counts are aggregated per (day, zip_text) first, so a popular ZIP is one row per
    day before ranking; the ranking window then sees one row per looked-up ZIP.
    """
    counts = (
        answers.where(F.col("found"))
        .withColumn("day", utc_date("requested_at"))
        .groupBy("day", "zip_text")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("zip_text").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("day", F.col("rank").cast("int"), "zip_text", F.col("requests").cast("bigint"))
    )


def approx_distinct_lookup_zips(lookups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC request day: exact distinct requests and a HyperLogLog++ estimate of
    distinct non-NULL ZIP texts."""
    return (
        lookups.withColumn("day", utc_date("requested_at"))
        .groupBy("day")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.approx_count_distinct("zip_text", rsd).alias("approx_distinct_zips"),
        )
        .select("day", F.col("requests").cast("bigint"), F.col("approx_distinct_zips").cast("bigint"))
    )


def lookup_miss_analysis(answers: DataFrame, view: DataFrame) -> DataFrame:
    """Why each not-found lookup missed: blank, stray white space, dropped or extra
    leading zeros, a ZIP+4 suffix, non-digits, or a truly unknown ZIP.

    Each candidate repair is looked up with an equi-join against the known ZIPs.
    """
    known = one_record_per_zip(view).select(F.col("zip").alias("_k")).distinct()
    misses = answers.where(~F.col("found")).select("request_id", "zip_text")
    s = strip_ws("zip_text")
    unzero = F.regexp_replace(s, "^0+(?=.)", "")
    plus4 = F.regexp_replace(strip_ws(F.get(F.split(F.col("zip_text"), "-", 2), 0)), "^0+(?=.)", "")
    cand = misses.select(
        "request_id",
        "zip_text",
        s.alias("_s"),
        unzero.alias("_z"),
        F.when(F.col("zip_text").contains("-"), plus4).alias("_p"),
    )

    def flag(df: DataFrame, col: str, name: str) -> DataFrame:
        k = known.select(F.col("_k").alias(col), F.lit(True).alias(name))
        return df.join(k, col, "left")

    w = flag(flag(flag(cand, "_s", "_ks"), "_z", "_kz"), "_p", "_kp")
    cause = (
        F.when(F.col("zip_text").isNull() | (F.col("_s") == ""), F.lit("blank"))
        .when(F.col("_ks").isNotNull(), F.lit("white_space"))
        .when(F.col("_kz").isNotNull(), F.lit("leading_zeros"))
        .when(F.col("_kp").isNotNull(), F.lit("zip_plus4"))
        .when(~F.col("_s").rlike("^[0-9]+$"), F.lit("not_digits"))
        .otherwise(F.lit("unknown_zip"))
    )
    return w.select("request_id", "zip_text", cause.alias("cause"))
