"""Input audits and load checks: header checks, parse audits, match rates, key
conflicts, orphans and fault counts.  Each returns a DataFrame report; counts are
plain aggregates with map-side partial aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import (
    compose_fips,
    is_plain_number,
    parse_number,
    repair_fips,
    split_county_state,
)
from hearth.functions.text import normalize_county
from hearth.operators.model import key_violations
from hearth.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from hearth.sources.tables import (
    HOME_VALUE_COLUMNS,
    RENT_COLUMNS,
    latest_period,
    normalize_headers,
    period_columns,
    require_columns,
)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def validate_home_values_header(home_values: DataFrame) -> DataFrame:
    """Check the header, then report the latest month, month count, rows and rows
    whose latest value is missing or unparseable."""
    hv = normalize_headers(home_values)
    require_columns(hv, HOME_VALUE_COLUMNS, "home values")
    latest = latest_period(hv)
    n_periods = len(period_columns(hv))
    return hv.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~F.coalesce(is_plain_number(F.col(f"`{latest}`")), F.lit(False))).alias("blank_latest"),
    ).select(
        F.lit(latest).alias("latest_period"),
        F.lit(n_periods).cast("int").alias("period_columns"),
        "rows",
        "blank_latest",
    )


def _bad_number(c: str) -> F.Column:
    return ~F.coalesce(is_plain_number(c), F.lit(False))


def _grouped_rows(df: DataFrame) -> DataFrame:
    """Whole-row groups with their multiplicity (partial aggregation before the shuffle)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))


def _weighted_count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_c")).otherwise(F.lit(0))).cast("bigint")


def validate_rent_header(rents: DataFrame) -> DataFrame:
    """Check the rent header, then count rows, unusable codes, unusable rents and repeats."""
    fm = normalize_headers(rents)
    require_columns(fm, RENT_COLUMNS, "fair market rents")
    bad_rent = _bad_number("fmr_1") | _bad_number("fmr_2") | _bad_number("fmr_3")
    return _grouped_rows(fm).agg(
        F.sum("_c").cast("bigint").alias("rows"),
        _weighted_count_if(_bad_number("fips")).alias("bad_fips"),
        _weighted_count_if(bad_rent).alias("bad_rent"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def period_coverage(home_values: DataFrame) -> DataFrame:
    """Usable and blank counts of every month column, in one pass over the table."""
    hv = normalize_headers(home_values)
    periods = period_columns(hv)
    if not periods:
        raise ValueError("home values have no period column of the form mYYYY_MM_DD")
    latest = max(periods)
    position = {c: i + 1 for i, c in enumerate(hv.columns)}
    usable = hv.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_count_if(is_plain_number(F.col(f"`{p}`"))).alias(p) for p in periods],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(p).alias("period"),
                F.lit(position[p]).cast("int").alias("position"),
                F.col(f"`{p}`").alias("usable"),
                F.lit(p == latest).alias("is_latest"),
            )
            for p in periods
        ]
    )
    return usable.select(F.explode(entries).alias("_p"), "_rows").select(
        "_p.period",
        "_p.position",
        F.col("_p.usable").cast("bigint").alias("usable"),
        (F.col("_rows") - F.col("_p.usable")).cast("bigint").alias("blank"),
        "_p.is_latest",
    )


def fips_match_stats(home_rows: DataFrame) -> DataFrame:
    """Rows with and without a county code, before duplicates are removed."""
    return home_rows.agg(
        F.count("fips").alias("matched"), _count_if(F.col("fips").isNull()).alias("unmatched")
    )


def county_match_rate_by_state(home_rows: DataFrame) -> DataFrame:
    return (
        home_rows.groupBy("state")
        .agg(F.count("fips").alias("matched"), _count_if(F.col("fips").isNull()).alias("unmatched"))
        .withColumn("match_rate", F.col("matched") / (F.col("matched") + F.col("unmatched")))
    )


def unmatched_counties(home_clean: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` smallest distinct (state, county) pairs that found no county code."""
    return (
        home_clean.where(F.col("fips").isNull())
        .select("state", "county")
        .distinct()
        .orderBy(F.col("state").asc_nulls_last(), F.col("county").asc_nulls_last())
        .limit(limit)
    )


def crosswalk_conflicts(crosswalk: DataFrame, home_rows_unmatched: DataFrame) -> DataFrame:
    """(state, county) pairs with two or more codes and the home-value rows they touch.

    ``home_rows_unmatched`` holds the cleaned home-value rows before the crosswalk join.
    """
    multi = (
        crosswalk.groupBy("state", "county")
        .agg(F.array_sort(F.collect_set("fips")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    touched = (
        home_rows_unmatched.join(multi.select("state", "county"), ["state", "county"], "left_semi")
        .groupBy("state", "county")
        .agg(F.count(F.lit(1)).alias("zip_rows"))
    )
    return multi.join(touched, ["state", "county"], "left").select(
        "state", "county", "codes", F.coalesce("zip_rows", F.lit(0)).cast("bigint").alias("zip_rows")
    )


def rent_key_conflicts(hud_rent_rows: DataFrame) -> DataFrame:
    """Rent-area keys carried by two or more different rent rows."""
    return key_violations(hud_rent_rows.distinct(), ["hud_area_name", "fips"]).withColumnRenamed(
        "rows", "variants"
    )


ZIP_FIELDS = ["city", "metro", "median_home_value", "fips"]


def zip_value_conflicts(zip_rows: DataFrame) -> DataFrame:
    """ZIPs entering the ZIP table with two or more different rows, and the fields
    whose values differ between them (NULL differs from any value)."""
    rows = zip_rows.distinct()
    aggs = [F.count(F.lit(1)).alias("variants")]
    for c in ZIP_FIELDS:
        aggs.append(
            (
                (F.count_distinct(F.col(c)) > 1)
                | ((F.count(F.col(c)) > 0) & (F.count(F.col(c)) < F.count(F.lit(1))))
            ).alias(f"_d_{c}")
        )
    grouped = rows.groupBy("zip").agg(*aggs).where(F.col("variants") > 1)
    fields = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in ZIP_FIELDS]), lambda x: x.isNotNull()
        )
    )
    return grouped.select("zip", F.col("variants").cast("bigint"), fields.alias("fields"))


def primary_key_violations(candidates: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL key value of the rows headed for each table."""
    parts = []
    for table, df in candidates.items():
        keys = PRIMARY_KEYS[table]
        v = key_violations(df.distinct(), keys)
        parts.append(
            v.select(
                F.lit(table).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL child values whose declared parent row is missing."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        c = tables[child].where(F.col(col).isNotNull()).select(F.col(col).alias("_v"))
        p = tables[parent].select(F.col(pcol).alias("_v")).distinct()
        orphans = c.join(p, "_v", "left_anti").groupBy("_v").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            orphans.select(
                F.lit(f"{child}.{col}").alias("reference"),
                F.col("_v").cast("string").alias("value"),
                F.col("rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def metrics_quality_counts(scored_rows: DataFrame) -> DataFrame:
    """Joined rows, rows without an index, ZIP repeats among scored rows, scored ZIPs."""
    has = F.col("affordability_index").isNotNull()
    per_zip = scored_rows.groupBy("zip").agg(
        F.count(F.lit(1)).alias("_rows"), _count_if(has).alias("_scored")
    )
    return per_zip.agg(
        F.sum("_rows").cast("bigint").alias("joined_rows"),
        (F.sum("_rows") - F.sum("_scored")).cast("bigint").alias("unscored_rows"),
        (F.sum("_scored") - _count_if(F.col("_scored") > 0)).cast("bigint").alias("repeated_zip_rows"),
        _count_if(F.col("_scored") > 0).alias("scored_zips"),
    )


def normalize_county_names(home_values: DataFrame, rents: DataFrame) -> DataFrame:
    """Every raw county spelling of both files with its join form and row count."""
    def one(df: DataFrame, source: str) -> DataFrame:
        return (
            normalize_headers(df)
            .groupBy(F.col("countyname").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "raw", normalize_county("raw").alias("normalized"), "rows")
        )

    return one(home_values, "home_values").unionByName(one(rents, "fair_market_rents"))


def repair_rent_fips(rents: DataFrame) -> DataFrame:
    """Every raw rent-file county code with its repaired five-digit code."""
    return (
        normalize_headers(rents)
        .groupBy(F.col("fips").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw", repair_fips("raw").alias("fips"), "rows")
    )


def compose_income_fips(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("state", "county")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("state", "county", compose_fips("state", "county").alias("fips"), "rows")
    )


def split_county_state_names(records: DataFrame) -> DataFrame:
    names = records.where(F.col("NAME").isNotNull()).select("NAME").distinct()
    county, state = split_county_state("NAME")
    return names.select("NAME", county.alias("county_name"), state.alias("state_name"))


def parse_value_text(home_values: DataFrame, rents: DataFrame, records: DataFrame) -> DataFrame:
    """Each distinct raw number text (latest home value, three rents, income) and its parse."""
    hv = normalize_headers(home_values)
    latest = latest_period(hv)
    fm = normalize_headers(rents)
    texts = (
        hv.select(F.col(f"`{latest}`").alias("raw"))
        .unionAll(fm.select(F.col("fmr_1").alias("raw")))
        .unionAll(fm.select(F.col("fmr_2").alias("raw")))
        .unionAll(fm.select(F.col("fmr_3").alias("raw")))
        .unionAll(records.select(F.col("B19013_001E").alias("raw")))
    )
    return (
        texts.groupBy("raw")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw", parse_number("raw").alias("value"), "rows")
    )


def input_quality_report(home_values: DataFrame, rents: DataFrame, records: DataFrame) -> DataFrame:
    """Per read column: rows, NULLs, unparseable numbers and repeated whole rows."""
    hv = normalize_headers(home_values)
    latest = latest_period(hv)
    fm = normalize_headers(rents)
    specs = [
        ("home_values", hv, [*HOME_VALUE_COLUMNS, latest], {latest}),
        ("fair_market_rents", fm, RENT_COLUMNS, {"fips", "fmr_1", "fmr_2", "fmr_3"}),
        ("parse_income_payloads", records, ["NAME", "B19013_001E", "state", "county"], {"B19013_001E"}),
    ]
    parts = []
    for table, df, cols, numeric in specs:
        grouped = _grouped_rows(df)
        aggs = [F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
        for c in cols:
            col = F.col(f"`{c}`")
            aggs.append(_weighted_count_if(col.isNull()).alias(f"n_{c}"))
            if c in numeric:
                aggs.append(_weighted_count_if(col.isNotNull() & ~is_plain_number(col)).alias(f"u_{c}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"u_{c}"))
        row = grouped.agg(*aggs)
        stacked = row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"n_{c}").alias("nulls"),
                            F.col(f"u_{c}").alias("unparseable"),
                        )
                        for c in cols
                    ]
                )
            ).alias("_c"),
            "_rows",
            "_distinct",
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col("_c.nulls").cast("bigint").alias("nulls"),
                F.col("_c.unparseable").cast("bigint").alias("unparseable"),
                (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, as one small union of per-table counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_tables(tables: dict[str, DataFrame], rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of each table by key (text order, NULL last), as JSON.

    Each preview is a per-partition top-k merged once, so no table is sorted whole.
    """
    parts = []
    for name, df in tables.items():
        order = [F.col(k).asc_nulls_last() for k in PRIMARY_KEYS[name]]
        order += [F.col(c).asc_nulls_last() for c in df.columns if c not in PRIMARY_KEYS[name]]
        top = df.orderBy(*order).limit(rows)
        body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                body.alias("row_json"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
