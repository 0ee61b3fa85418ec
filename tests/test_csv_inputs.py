"""Raw inputs read from headed CSV files score like the Parquet tables, missing-value texts aside."""

import os
import uuid

from pyspark.sql import functions as F

from hearth import jobs
from hearth.plans.build import Build, Inputs
from hearth.sources.tables import MISSING_VALUES, read_raw_csv


def test_published_files_give_the_scores_of_tables_without_missing_texts(spark, scratch, sf001):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    tables = {}
    for name in ["home_values", "fair_market_rents"]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        headers = [f"{c[1:].replace('_', '-')}" if c[:2] == "m2" else f"{c.upper()} " for c in df.columns]
        df.toDF(*headers).coalesce(1).write.options(**options).csv(f"{folder}/{name}.csv")
        text = {f.name for f in df.schema if f.dataType.simpleString() == "string"}
        tables[name] = df.select(*[F.when(~F.col(c).isin(MISSING_VALUES), F.col(c)).alias(c) if c in text else c for c in df.columns])
    income = spark.read.parquet(f"{sf001}/income_responses.parquet")
    found = jobs.rebuild_from_published_csv(spark, f"{folder}/home_values.csv", f"{folder}/fair_market_rents.csv", income)
    expected = Build(Inputs(tables["home_values"], tables["fair_market_rents"], income)).metrics
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_fields_with_line_breaks_quotes_and_missing_texts(spark, scratch):
    path = os.path.join(scratch, f"odd-{uuid.uuid4().hex[:8]}.csv")
    with open(path, "w") as file:
        file.write('CITY ,2024-12-31,Note\n"a, ""b""\nc",NA,""\n NA ,None,nano\n,"n/a",0\n')
    table = read_raw_csv(spark, path)
    assert table.columns == ["CITY ", "m2024_12_31", "Note"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([('a, "b"\nc', None, None), (" NA ", None, "nano"), (None, None, "0")], key=str)
