"""Raw input tables: reading, header normalisation and column checks.

Raw tables are read as they are stored (Parquet by default, or headed CSV with every
column as text).  Header checks look only at the schema, so they run before any job.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import shuffle_partitions

HOME_VALUE_COLUMNS = ["regionname", "city", "state", "metro", "countyname"]
RENT_COLUMNS = ["stusps", "countyname", "hud_area_name", "fips", "fmr_1", "fmr_2", "fmr_3"]
INCOME_FIELDS = ["NAME", "B19013_001E", "state", "county"]

#: Texts that mean a missing value in published CSV files, as does an empty field, quoted or not.
MISSING_VALUES = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_PERIOD = re.compile(r"^m(\d{4})_(\d{2})_(\d{2})$")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``name`` stored under ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_raw_csv(spark, path)
    return spark.read.format(fmt).load(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with every column as nullable text.

    Quotes may be doubled inside quoted values; headers are matched to the data by
    name (not position) across files.  A month column headed by its date, such as
    ``2024-12-31``, gets the name it has in Parquet tables.  Fields that hold exactly one of
    ``MISSING_VALUES`` are NULL.

    Quoted line breaks make a file unsplittable, so a table of few files is dealt anew
    after reading, and later steps use all tasks.
    """
    table = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .csv(path)
    )
    if len(table.inputFiles()) < shuffle_partitions(spark):
        table = table.repartition(shuffle_partitions(spark))
    names = [f"_{i}" for i in range(len(table.columns))]
    fields = [F.when(~F.col(n).isin(MISSING_VALUES), F.col(n)) for n in names]
    return table.toDF(*names).select(*fields).toDF(*[re.sub(r"^\s*(\d{4})-(\d{2})-(\d{2})\s*$", r"m\1_\2_\3", c) for c in table.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def require_columns(df: DataFrame, names: Iterable[str], what: str) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all of ``names``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def is_period_column(name: str) -> bool:
    """True for month-end column names of the form mYYYY_MM_DD."""
    m = _PERIOD.match(name)
    if not m:
        return False
    year, month, day = (int(g) for g in m.groups())
    if not 1 <= month <= 12:
        return False
    return day == calendar.monthrange(year, month)[1]


def period_columns(df: DataFrame) -> list[str]:
    """Month columns in table order."""
    return [c for c in df.columns if is_period_column(c)]


def latest_period(df: DataFrame) -> str:
    """The greatest month column name compared as text (not the last by position)."""
    periods = period_columns(df)
    if not periods:
        raise ValueError("home values have no period column of the form mYYYY_MM_DD")
    return max(periods)


def period_a_year_before(period: str) -> str:
    """The month-end column name twelve months before ``period``."""
    m = _PERIOD.match(period)
    if not m:
        raise ValueError(f"not a period column: {period}")
    year, month = int(m.group(1)) - 1, int(m.group(2))
    return f"m{year:04d}_{month:02d}_{calendar.monthrange(year, month)[1]:02d}"


def home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide home-value table with normalised, checked headers."""
    df = normalize_headers(read_table(spark, data_dir, "home_values"))
    require_columns(df, HOME_VALUE_COLUMNS, "home values")
    latest_period(df)
    return df


def fair_market_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rent-area file with normalised, checked headers."""
    df = normalize_headers(read_table(spark, data_dir, "fair_market_rents"))
    return require_columns(df, RENT_COLUMNS, "fair market rents")


def income_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses of the county income request."""
    return read_table(spark, data_dir, "income_responses")
