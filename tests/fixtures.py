"""Small hand-made raw inputs with hand-derived answers.

All names, places, codes and amounts are made up for the tests.  The home-value
rows carry dirty keys, a repeated region, a blank latest value, a zero value and
a ZIP with a leading zero; the rent rows carry a town-based county with two rent
areas, a bad code and an unparseable rent; the income rows carry an unpadded
county code, a missing income, a zero income and a negative income.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from hearth.plans.build import Inputs

HOME_COLUMNS = ["RegionID", " RegionName ", "City", "State", "Metro", "CountyName", "m2024_02_29", "m2024_01_31"]
HOME_ROWS = [
    ("1", "30001", "Aville", "GA", "Alpha, GA", "Alpha County", "92000", "1"),
    ("2", "30002", "Aville", " ga ", "Alpha, GA", "  ALPHA   County", "192000", "1"),
    ("3", "30003", "Bville", "GA", "Alpha, GA", "Alpha County", "192000", "1"),
    ("4", "30004", "Bville", "GA", None, "Alpha County", "392000", "1"),
    ("5", "30005", "Cville", "GA", None, "Beta County", "93600", "1"),
    ("6", "30006", None, "GA", None, "Beta County", "393600", "1"),
    ("7", "30007", "Cville", "GA", None, "Beta County", None, "250000"),
    ("8", "30008", "Aville", "GA", None, "Alpha County", "0", "1"),
    ("9", "01001", "Gtown", "MA", None, "Gamma County", "320000", "1"),
    ("10", "35001", "Dtown", "AL", None, "Delta County", "100000", "1"),
    ("11", "35002", "Ztown", "AL", None, "Zero County", "100000", "1"),
    ("12", "35003", "Mtown", "AL", None, "Minus County", "95000", "1"),
    ("13", "35004", "Ltown", "AL", None, "Lost County", "100000", "1"),
    ("14", "35005", "Ntown", "AL", None, "Nowhere County", "100000", "1"),
    ("15", "30001", "Aville", "GA", "Alpha, GA", "Alpha County", "92000", "2"),
]

RENT_COLUMNS = ["stusps", "countyname", "hud_area_name", "fips", "fmr_1", "fmr_2", "fmr_3"]
RENT_ROWS = [
    ("GA", "Alpha County", "Alpha Metro", "1300199999", "800", "1000", "1300"),
    ("GA", "Beta County", "Beta Area", "1300399999", "600", "800", "1000"),
    ("MA", "Gamma County", "Gamma East", "2500500100", "1500", "2000", "2500"),
    ("MA", "Gamma County", "Gamma East", "2500500200", "1500", "2000", "2500"),
    ("MA", "Gamma County", "Gamma West", "2500500300", "800", "1000", "1200"),
    ("MA", "Gamma County", "Gamma North", "2500500400", "900", "x", "1400"),
    ("AL", "Delta County", "Delta Area", "100799999", "500", "600", "700"),
    ("AL", "Zero County", "Zero Area", "100999999", "500", "600", "700"),
    ("AL", "Minus County", "Minus Area", "101199999", "500", "625", "700"),
    ("AL", "Lost County", "Lost Area", "bad", "500", "600", "700"),
]

INCOME_BODY = [
    ["NAME", "B19013_001E", "state", "county"],
    ["Alpha County, Georgia", "60000", "13", "1"],
    ["Beta County, Georgia", "48000", "13", "003"],
    ["Gamma County, Massachusetts", "80000", "25", "005"],
    ["Delta County, Alabama", None, "01", "007"],
    ["Zero County, Alabama", "0", "01", "009"],
    ["Minus County, Alabama", "-50000", "01", "011"],
]

# zip -> (price to income, rent to income, rent to value, index, percentile, tier)
EXPECTED = {
    "30008": (0.0, 0.2, float("inf"), 1250.0, 1.0, 5),
    "30001": (1.533333, 0.2, 0.130435, 100.0, 0.9, 4),
    "30005": (1.95, 0.2, 0.102564, 80.0, 0.8, 4),
    "30002": (3.2, 0.2, 0.0625, 50.0, 0.65, 4),
    "30003": (3.2, 0.2, 0.0625, 50.0, 0.65, 4),
    "1001": (4.0, 0.225, 0.05625, 40.166473, 0.5, 3),
    "30004": (6.533333, 0.2, 0.030612, 25.0, 0.4, 2),
    "30006": (8.2, 0.2, 0.024390, 20.0, 0.3, 2),
    "35002": (float("inf"), float("inf"), 0.072, 0.0, 0.2, 2),
    "35003": (-1.9, -0.15, 0.078947, -83.333333, 0.1, 1),
}


def example_inputs(spark: SparkSession, responses_extra: list[tuple] | None = None) -> Inputs:
    home = spark.createDataFrame(HOME_ROWS, ", ".join(f"`{c}` string" for c in HOME_COLUMNS))
    rents = spark.createDataFrame(RENT_ROWS, ", ".join(f"{c} string" for c in RENT_COLUMNS))
    rows = [(1, "2024-11-20 10:00:00", "made-up request 1", 200, json.dumps(INCOME_BODY))]
    rows += responses_extra or []
    income = spark.createDataFrame(
        rows, "response_id bigint, fetched_at string, request_url string, status int, body string"
    ).selectExpr("response_id", "cast(fetched_at as timestamp) as fetched_at", "request_url", "status", "body")
    return Inputs(home, rents, income)
