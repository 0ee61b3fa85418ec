"""Suggestions for county names that no rent row has, by edit distance."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearth.functions.numbers import UNMATCHED_FIPS

#: Names that are compared at a time in one row.
NAMES_PER_ROW = 500
LETTERS = "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names in canonical decomposition without nonspacing marks."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return names.map(plain, na_action="ignore")


def _letters_in(name: str) -> Column:
    """A number with a bit for each letter that stands in the name."""
    bits = [F.when(F.contains(F.col(name), F.lit(c)), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(LETTERS)]
    return sum(bits[1:], bits[0])


def _nearest(compared: DataFrame, bound: Column) -> DataFrame:
    """The best candidate of each name among the ``names`` in its rows, none if all are further than ``bound``.

    One edit adds or removes one letter, or does both, so names whose letters differ in more
    than twice the bound can't be near enough and are not compared.
    """
    near = F.filter("names", lambda c: F.bit_count(c.letters.bitwiseXOR(F.col("letters"))) <= 2 * bound)
    scored = F.transform(near, lambda c: F.struct(F.levenshtein(F.col("plain"), c.plain).alias("distance"), c.county.alias("county"), c.fips.alias("fips")))
    return compared.select("state", "plain", F.array_min(scored).alias("best")).groupBy("state", "plain").agg(F.min("best").alias("best"))


def suggest_county_matches(home_clean: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The most similarly spelled rent county of the same state for each county without a code.

    Distance counts inserted, deleted and replaced characters; accents don't matter.  Ties go to the smaller
    county name, then the smaller code.  A state without rent counties gives no suggestion.

    A state's candidates are kept by length, hundreds to a row, so names meet rows and not each
    other.  Names are first compared with those of the nearest length.  The distance found there
    bounds the rest: no nearer name differs more than that in length.
    """
    missing = home_clean.where(F.col("fips").isNull()).select("state", "county", "zip").distinct()
    pairs = missing.groupBy("state", "county").agg(F.count("*").alias("zips")).withColumn("plain", without_accents("county"))
    wanted = pairs.select("state", "plain").distinct().withColumn("length", F.length("plain")).withColumn("letters", _letters_in("plain"))
    names = crosswalk.where(F.col("fips") != UNMATCHED_FIPS).select("state", "county", "fips", without_accents("county").alias("plain"))
    part = F.pmod(F.xxhash64("county"), F.ceil(F.col("of_length") / NAMES_PER_ROW))
    sizes = names.groupBy("state", F.length("plain").alias("of")).agg(F.count("*").alias("of_length"))
    rows = (
        names.withColumn("of", F.length("plain"))
        .withColumn("letters", _letters_in("plain"))
        .join(sizes, ["state", "of"])
        .groupBy("state", "of", part.alias("part"))
        .agg(F.collect_list(F.struct("plain", "letters", "county", "fips")).alias("names"))
    )
    gap = F.abs(F.col("of") - F.col("length"))
    lengths = wanted.join(sizes.select("state", "of"), "state").groupBy("state", "plain").agg(F.min(gap).alias("least_gap"))
    wanted = wanted.join(lengths, ["state", "plain"])
    first = _nearest(wanted.join(rows, "state").where(gap == F.col("least_gap")), F.lit(len(LETTERS)))
    bounded = wanted.join(first.select("state", "plain", F.col("best.distance").alias("bound")), ["state", "plain"])
    others = bounded.join(rows, "state").where((gap != F.col("least_gap")) & (gap <= F.col("bound")))
    best = first.unionByName(_nearest(others, F.col("bound"))).groupBy("state", "plain").agg(F.min("best").alias("best"))
    return pairs.join(best, ["state", "plain"], "left").select(
        "state",
        "county",
        "zips",
        F.col("best.county").alias("suggested_county"),
        F.col("best.fips").alias("suggested_fips"),
        F.col("best.distance").alias("distance"),
    )
