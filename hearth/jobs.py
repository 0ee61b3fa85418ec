"""Ready-to-run jobs over a folder of raw input tables.

Each job takes a SparkSession and the folder holding ``home_values``,
``fair_market_rents`` and ``income_responses`` (plus the request logs
``zip_lookups`` and ``ranking_requests`` for the serving jobs) and returns a
DataFrame.  Jobs that persist tables write below ``out_dir`` (by default a fresh
folder under the session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import history, learning, lineage, markets, matching, quality, rents, reports, requests, serving
from hearth.operators.cleaning import home_value_rows, income_rows
from hearth.operators.model import check_key
from hearth.session import materialize
from hearth.operators.scoring import with_ratios
from hearth.options import RepairFlags, ScoringOptions
from hearth.plans import incremental, releases, warehouse
from hearth.plans.build import Build, Inputs, build_from_dir
from hearth.schemas import RECORD_COLUMNS, TABLE_ORDER, VIEW_NAME
from hearth.session import shared_dir
from hearth.sources import tables as raw
from hearth.sources.income import parse_income_payloads as parse_payloads
from hearth.streaming import requests as streams


def output_dir(spark: SparkSession, out_dir: str | None, what: str) -> str:
    """``out_dir`` if given, else a fresh folder below the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/hearth-{what}-{uuid.uuid4().hex[:12]}"


def _store(rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write ``rows`` as a table into a fresh folder, with a CSV copy and the row count beside it, and
    read the table back."""
    spark = rows.sparkSession
    folder = f"{output_dir(spark, out_dir, 'table')}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/table")
    stored = spark.read.schema(rows.schema).parquet(f"{folder}/table")
    warehouse.write_csv(stored, f"{folder}/{name}.csv", mode="errorifexists")
    stored.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")).write.json(f"{folder}/row_count")
    return stored


def _view(spark: SparkSession, data_dir: str, warehouse_dir: str | None, repairs: RepairFlags | None = None) -> DataFrame:
    """The affordability view of a stored warehouse, or else scored from the raw inputs."""
    if warehouse_dir:
        return warehouse.WarehouseStore(spark, warehouse_dir).publish_view()
    return build_from_dir(spark, data_dir, ScoringOptions(repairs=repairs or RepairFlags())).view


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw.read_table(spark, data_dir, name)


# -- cleaning ---------------------------------------------------------------------------


def clean_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned ZIP records with the latest value and matched county code."""
    return build_from_dir(spark, data_dir).home_clean


def clean_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned rent rows with repaired five-digit county codes."""
    return build_from_dir(spark, data_dir).rents_clean


def county_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state, county, fips) triples of the cleaned rents."""
    return build_from_dir(spark, data_dir).crosswalk


def parse_income_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county record of the usable income responses."""
    return build_from_dir(spark, data_dir).income_records


def income_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable income responses with the reason they were set aside."""
    return build_from_dir(spark, data_dir).quarantine


def clean_income(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct cleaned county income rows, stored with a CSV copy."""
    return _store(build_from_dir(spark, data_dir).income_clean, "clean_income", out_dir)


# -- audits -------------------------------------------------------------------------------


def normalize_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw county spelling of both files with its join form."""
    i = Inputs.from_dir(spark, data_dir)
    return quality.normalize_county_names(i.home_values, i.fair_market_rents)


def repair_rent_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw rent-file county code with its repaired code."""
    return quality.repair_rent_fips(Inputs.from_dir(spark, data_dir).fair_market_rents)


def compose_income_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (state, county) code pair of the income records with its composed code."""
    return quality.compose_income_fips(build_from_dir(spark, data_dir).income_records)


def split_county_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct income-record name split into county and state."""
    return quality.split_county_state_names(build_from_dir(spark, data_dir).income_records)


def parse_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw number text parses."""
    b = build_from_dir(spark, data_dir)
    return quality.parse_value_text(b.inputs.home_values, b.inputs.fair_market_rents, b.income_records)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw inputs."""
    b = build_from_dir(spark, data_dir)
    return quality.input_quality_report(b.inputs.home_values, b.inputs.fair_market_rents, b.income_records)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and blank counts of every month column."""
    return quality.period_coverage(Inputs.from_dir(spark, data_dir).home_values)


def validate_home_values_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_home_values_header(Inputs.from_dir(spark, data_dir).home_values)


def validate_rent_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_rent_header(Inputs.from_dir(spark, data_dir).fair_market_rents)


def fips_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fips_match_stats(build_from_dir(spark, data_dir).home_rows)


def county_match_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.county_match_rate_by_state(build_from_dir(spark, data_dir).home_rows)


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_counties(build_from_dir(spark, data_dir).home_clean)


def suggest_county_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similarly spelled rent county for each home-value county without a code."""
    b = build_from_dir(spark, data_dir)
    return matching.suggest_county_matches(b.home_rows, b.crosswalk)


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return quality.crosswalk_conflicts(b.crosswalk, home_value_rows(b.inputs.home_values, b.options))


def rent_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return quality.rent_key_conflicts(
        b.rent_rows.select("hud_area_name", "fips", "fmr_1br", "fmr_2br", "fmr_3br")
    )


def zip_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zip_value_conflicts(build_from_dir(spark, data_dir).tables.zip_info)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    candidates = dict(b.tables.as_dict())
    candidates["affordability_metrics"] = b.metrics
    return quality.primary_key_violations(candidates)


def _all_tables(b: Build) -> dict[str, DataFrame]:
    t = dict(b.tables.as_dict())
    t["affordability_tiers"] = b.tiers
    t["affordability_metrics"] = b.metrics
    return t


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(_all_tables(build_from_dir(spark, data_dir)))


def metrics_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return quality.metrics_quality_counts(with_ratios(b.joined, b.options))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    t = _all_tables(b)
    return quality.table_row_counts({n: t[n] for n in TABLE_ORDER})


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    t = _all_tables(b)
    return quality.preview_tables({n: t[n] for n in TABLE_ORDER})


# -- tables and scoring ------------------------------------------------------------------------


def _load(spark: SparkSession, data_dir: str, table: str, out_dir: str | None) -> DataFrame:
    """Store one warehouse table; fails before anything is written if a key would repeat."""
    return _store(check_key(materialize(build_from_dir(spark, data_dir).table(table)), table), table, out_dir)


def load_state_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "state_info", out_dir)


def load_county_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "county_info", out_dir)


def load_zip_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "zip_info", out_dir)


def load_hud_rent_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "hud_rent_info", out_dir)


def load_acs_income_info(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, data_dir, "acs_income_info", out_dir)


def metrics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ZIP and rent area of its county."""
    return build_from_dir(spark, data_dir).joined


def score_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios, index and row-level percentile of every joined row."""
    return build_from_dir(spark, data_dir).scored_rows


def compute_affordability_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scored, nationally tiered row per ZIP, stored as a table; fails if a ZIP has two records."""
    b = build_from_dir(spark, data_dir)
    check_key(b.tables.zip_info, "zip_info")
    return _store(b.metrics, "affordability_metrics", out_dir)


def trace_scores_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records and figures that each scored ZIP rests on."""
    b = _checked(build_from_dir(spark, data_dir), *warehouse.SOURCE_TABLES)
    i = b.inputs
    return lineage.trace_scores(i.home_values, i.fair_market_rents, i.income_responses, b.joined, b.options)


def score_with_options(
    spark: SparkSession,
    data_dir: str,
    price_weight: float = 0.6,
    rent_weight: float = 0.4,
    tier_edges: tuple[float, float, float, float] = (0.1, 0.4, 0.6, 0.9),
) -> DataFrame:
    """Scores with chosen index weights and tier edges."""
    opts = ScoringOptions(price_weight, rent_weight, tier_edges)
    return build_from_dir(spark, data_dir, opts).metrics


def score_with_repair_flags(spark: SparkSession, data_dir: str, repairs: RepairFlags | None = None) -> DataFrame:
    """The view rebuilt with opt-in repairs (all of them by default): padded ZIPs,
    NULL kept as NULL, positive-only inputs and one row per ZIP."""
    flags = repairs or RepairFlags.all_on()
    b = build_from_dir(spark, data_dir, ScoringOptions(repairs=flags))
    view = b.view
    if flags.one_row_per_zip:
        recs = serving.one_record_per_zip(view)
    else:
        recs = serving.records(view)
    return recs.join(b.metrics.select("zip", "affordability_tier"), "zip", "inner").select(
        *RECORD_COLUMNS, "affordability_tier"
    )


def affordability_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the session's ten-column affordability view and return its rows."""
    b = build_from_dir(spark, data_dir)
    check_key(b.tables.zip_info, "zip_info")
    b.view.createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def top_overall_rows(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The joined rows with the highest index nationwide, before averaging."""
    b = build_from_dir(spark, data_dir)
    order = [
        F.col("affordability_index").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("zip", "fips", "fmr_2br", "fmr_1br", "fmr_3br")],
    ]
    top = with_ratios(b.joined, b.options).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "zip",
        "city",
        "state_name",
        "county_name",
        "fips",
        "price_to_income_ratio",
        "annual_rent_to_income_ratio",
        "rent_to_home_value_ratio",
        "affordability_index",
    )


# -- summaries -----------------------------------------------------------------------------------


def tier_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.tier_counts_by_state(b.metrics, b.tables)


def state_affordability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.state_affordability_summary(b.metrics, b.tables)


def county_affordability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.county_affordability_summary(b.metrics, b.tables)


def metro_affordability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.metro_affordability_summary(b.metrics, b.tables)


def unscored_zip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.unscored_zip_reasons(b.metrics, b.tables)


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_thresholds(build_from_dir(spark, data_dir).metrics)


def rent_burden_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rent_burden_by_bedrooms(build_from_dir(spark, data_dir).joined)


def rent_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rent area, the ZIPs it reaches and how many of them are scored."""
    b = build_from_dir(spark, data_dir)
    return reports.rent_area_coverage(b.metrics, b.tables)


def approx_state_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.approx_state_index_quantiles(b.metrics, b.tables)


def approx_zip_percentile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_zip_percentile_tiers(build_from_dir(spark, data_dir).metrics)


def state_name_folding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return reports.state_name_folding_report(_log(spark, data_dir, "ranking_requests"), b.tables.state_info)


def zip_clusters_by_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.zip_clusters_by_ratios(build_from_dir(spark, data_dir).metrics)


def impute_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.impute_missing_income(build_from_dir(spark, data_dir).tables)


# -- history -------------------------------------------------------------------------------------


def affordability_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return history.affordability_index_history(b.inputs.home_values, b.rent_rows, b.tables, None, b.options)


def tier_changes_year_over_year(spark: SparkSession, data_dir: str, base_period: str | None = None) -> DataFrame:
    b = build_from_dir(spark, data_dir)
    return history.tier_changes_year_over_year(
        b.inputs.home_values, b.rent_rows, b.tables, base_period, b.options
    )


def county_affordability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and month, mean ZIP index and tier shares over the whole history."""
    b = build_from_dir(spark, data_dir)
    periods = raw.period_columns(raw.normalize_headers(b.inputs.home_values))
    indexes = history.zip_indexes(b.inputs.home_values, b.rent_rows, b.tables, periods, b.options)
    return history.county_affordability_trend(history.zip_month_scores(indexes, periods, b.options), b.tables)


def forecast_home_value_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_next_month(Inputs.from_dir(spark, data_dir).home_values)


def home_value_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median home value and yearly change of the nation, states and metro areas in every month."""
    return markets.home_value_market_trends(Inputs.from_dir(spark, data_dir).home_values)


def _checked(b: Build, *tables: str) -> Build:
    """``b``, unless a primary key would repeat in one of its ``tables``."""
    warehouse.check_all_keys({t: b.table(t) for t in tables})
    return b


def _rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rents.dated_rents(raw.read_table(spark, data_dir, "rent_history")))


COUNTY_TABLES = ("state_info", "county_info", "acs_income_info")


def rent_validity_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From when until when each county's rents held; rows without a county code are stored apart."""
    aside = rents.rents_without_county(raw.read_table(spark, data_dir, "rent_history"))
    aside.write.parquet(f"{output_dir(spark, out_dir, 'rents')}/{uuid.uuid4().hex[:12]}/without_county")
    return rents.rent_validity_periods(_rent_history(spark, data_dir))


def state_rent_burden_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and month, the share of ZIPs whose yearly rent exceeds 30% of income."""
    b = _checked(build_from_dir(spark, data_dir), "zip_info", *COUNTY_TABLES)
    periods = raw.period_columns(raw.normalize_headers(b.inputs.home_values))
    return rents.state_rent_burden_trend(_rent_history(spark, data_dir), periods, b.tables)


def affordability_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether home values or rents moved each ZIP's index over the past year, for every month."""
    b = _checked(build_from_dir(spark, data_dir), *COUNTY_TABLES)
    return rents.affordability_change_drivers(b.inputs.home_values, b.rent_rows, _rent_history(spark, data_dir), b.tables, b.options)


def affordability_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when and for how long each ZIP has been in each tier."""
    b = _checked(build_from_dir(spark, data_dir), *COUNTY_TABLES)
    return rents.affordability_tier_spells(b.inputs.home_values, b.rent_rows, _rent_history(spark, data_dir), b.tables, b.options)


# -- serving -------------------------------------------------------------------------------------


def most_requested_zip(spark: SparkSession, data_dir: str, view: DataFrame) -> str | None:
    """The known ZIP text looked up most often (ties to the smallest text)."""
    known = view.select(F.col("zip").alias("zip_text")).distinct()
    row = (
        serving.dedupe_requests(_log(spark, data_dir, "zip_lookups"))
        .join(known, "zip_text", "left_semi")
        .groupBy("zip_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("zip_text"))
        .first()
    )
    return row["zip_text"] if row else None


def most_requested_state(spark: SparkSession, data_dir: str, view: DataFrame) -> str | None:
    """The stored state name asked for most often in the ranking log."""
    known = view.select("state_name").distinct()
    parsed = serving.parse_ranking_requests(_log(spark, data_dir, "ranking_requests"))
    row = (
        parsed.select(F.col("state").alias("state_name"))
        .join(known, "state_name", "left_semi")
        .groupBy("state_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("state_name"))
        .first()
    )
    return row["state_name"] if row else None


def lookup_zip(
    spark: SparkSession, data_dir: str, zip_text: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """The affordability record of one ZIP, or no rows; by default the ZIP the
    lookup log asks for most.  With ``warehouse_dir``, only stored tables are read."""
    view = _view(spark, data_dir, warehouse_dir)
    if zip_text is None:
        view = materialize(view)
        zip_text = most_requested_zip(spark, data_dir, view) or ""
    return serving.lookup_zip(view, zip_text)


def top_affordable_zips(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    limit: int = 10,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
    repairs: RepairFlags | None = None,
) -> DataFrame:
    """The first ``limit`` rows of one state by affordability index; by default the
    state the ranking log asks for most.

    An answer with rows is also written as a CSV, into a fresh folder below ``out_dir``.
    With ``warehouse_dir``, only stored tables are read.
    """
    view = _view(spark, data_dir, warehouse_dir, repairs)
    if state is None:
        view = materialize(view)
        state = most_requested_state(spark, data_dir, view) or ""
    fold_case = repairs is not None and repairs.fold_state_case
    top = materialize(serving.top_affordable_zips(view, state, limit, fold_case))
    warehouse.write_top_csv(top, state, limit, f"{output_dir(spark, out_dir, 'top-csv')}/{uuid.uuid4().hex[:12]}")
    return top


def top_affordable_zips_all_states(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """One ranked top-N list per state."""
    return serving.top_affordable_zips_all_states(build_from_dir(spark, data_dir).view, limit)


def zip_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.zip_records_json(build_from_dir(spark, data_dir).view)


def format_zip_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.zip_cards(build_from_dir(spark, data_dir).view)


def format_ranked_entries(
    spark: SparkSession, data_dir: str, state: str | None = None, limit: int = 10
) -> DataFrame:
    """Client lines of a top-N answer (by default for the most requested state)."""
    return serving.ranked_entries(top_affordable_zips(spark, data_dir, state, limit))


def export_top_csv(
    spark: SparkSession, data_dir: str, state: str | None = None, limit: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write a top-N answer as one headed CSV (by default for the most requested state)."""
    view = build_from_dir(spark, data_dir).view
    if state is None:
        view = materialize(view)
        state = most_requested_state(spark, data_dir, view) or ""
    return warehouse.export_top_csv(view, state, limit, output_dir(spark, out_dir, "top-csv"))


def answer_zip_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    view = build_from_dir(spark, data_dir).view
    return serving.answer_zip_lookups(_log(spark, data_dir, "zip_lookups"), view)


def answer_ranking_requests(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Ranked answers of every valid request, one CSV per request that asked for it, and a report of
    the invalid ones.

    The answers are computed once and stored; the CSVs are written from the same ranks.
    """
    view = build_from_dir(spark, data_dir).view
    reqs = _log(spark, data_dir, "ranking_requests")
    folder = output_dir(spark, None, "ranking-answers")
    ranked = serving.ranks_asked_for(reqs, view)
    serving.pick_ranks(serving.valid_requests(reqs), ranked).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    warehouse.write_ranking_csvs(answers, reqs, output_dir(spark, csv_dir, "ranking-csv"), warehouse.csv_blocks(ranked))
    serving.invalid_requests(reqs).write.json(f"{folder}/invalid")
    return answers


def serve_requests_from_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the warehouse once, then answer every logged lookup and top-N request from it.

    Ranks are stored with the tables, by state, so that a request reads the rows it asks for.
    One headed CSV is written per state and limit asked for.
    """
    out = output_dir(spark, out_dir, "warehouse")
    store = warehouse.WarehouseStore(spark, out)
    warehouse.rebuild(build_from_dir(spark, data_dir), store)
    view = store.publish_view()
    folder = f"{out}/served/{uuid.uuid4().hex[:12]}"
    serving.exact_rank_by_state(serving.records(view)).write.partitionBy("state_name").parquet(f"{folder}/ranks")
    ranked = spark.read.schema(f"{_ddl(view)}, rank int").parquet(f"{folder}/ranks")
    asked = serving.folded_requests(_log(spark, data_dir, "ranking_requests"))
    answers = serving.distinct_answers(asked, ranked)
    warehouse.write_answer_csvs(answers, f"{folder}/csv", asked, warehouse.csv_blocks(ranked))
    lookups = serving.summarised_lookups(_log(spark, data_dir, "zip_lookups"), view)
    return lookups.unionByName(serving.summarised_rankings(asked, ranked))


def _ddl(view: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in serving.records(view).schema)


def invalid_ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ranking requests that cannot be answered, with the reason."""
    return serving.invalid_requests(_log(spark, data_dir, "ranking_requests"))


def popular_zips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.popular_zips_daily(answer_zip_lookup_requests(spark, data_dir))


def lookup_miss_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    view = build_from_dir(spark, data_dir).view
    answers = serving.answer_zip_lookups(_log(spark, data_dir, "zip_lookups"), view)
    return requests.lookup_miss_analysis(answers, view)


def dedupe_request_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly-once copy of the ZIP lookup log, written as a table and read back."""
    out = output_dir(spark, out_dir, "lookup-log")
    requests.dedupe_request_log(_log(spark, data_dir, "zip_lookups")).write.mode("errorifexists").parquet(out)
    # Files are read back in any order.
    return spark.read.parquet(out).orderBy(F.col("requested_at").asc_nulls_last(), "request_id")


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.late_request_report(_log(spark, data_dir, "zip_lookups"), _log(spark, data_dir, "ranking_requests"))


def approx_distinct_lookup_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.approx_distinct_lookup_zips(_log(spark, data_dir, "zip_lookups"))


# -- streaming -----------------------------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A request log as a stream, whether it is stored as one file or as a folder of part files."""
    log = _log(spark, data_dir, name)
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if any(f"/{name}.parquet/" in file for file in log.inputFiles()):
        return streams.read_log_stream(spark, folder, log.schema)
    return streams.read_log_stream(spark, data_dir, log.schema, file_glob=f"{name}.parquet")


def stream_zip_lookup_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers written continuously to a table; runs until the log is drained."""
    out = output_dir(spark, out_dir, "lookup-answers")
    view = build_from_dir(spark, data_dir).view
    q = streams.run_to_table(
        streams.zip_lookup_answers(_stream(spark, data_dir, "zip_lookups"), view), f"{out}/table", f"{out}/_checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_ranking_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the ranking log as a stream, with CSV copies and a report of invalid requests."""
    out = output_dir(spark, out_dir, "ranking-answers")
    view = build_from_dir(spark, data_dir).view
    q = streams.run_ranking_answers(_stream(spark, data_dir, "ranking_requests"), view, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.finished(spark, out, "answers")


def lookup_demand_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, out_dir, "lookup-demand")
    view = build_from_dir(spark, data_dir).view
    answers = streams.zip_lookup_answers(_stream(spark, data_dir, "zip_lookups"), view)
    q = streams.hourly_demand_batches(answers, f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.latest_hourly_demand(spark, f"{out}/table")


# -- warehouse -----------------------------------------------------------------------------------


def rebuild_affordability_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full rebuild into a versioned warehouse folder; returns each table's row count."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    return warehouse.rebuild(build_from_dir(spark, data_dir), store)


def rebuild_from_published_csv(
    spark: SparkSession, home_values: str, fair_market_rents: str, income_responses: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Full rebuild from the home-value and rent files as their publishers ship them; returns the scored ZIPs."""
    inputs = Inputs(raw.read_raw_csv(spark, home_values), raw.read_raw_csv(spark, fair_market_rents), income_responses)
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    warehouse.rebuild(Build(inputs), store)
    return store.read_table("affordability_metrics")


def restart_rebuild_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rehearse a restart: a rebuild that stops after two tables, then a full one that readers see."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "restart"))
    warehouse.rebuild(build_from_dir(spark, data_dir), store, export_csv=False)
    b, stopped = build_from_dir(spark, data_dir), store.begin()
    for name in warehouse.SOURCE_TABLES[:2]:
        store.write_table(stopped, name, b.table(name))
    return warehouse.rebuild(build_from_dir(spark, data_dir), store)


def warehouse_release_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish last year's and the current release in one warehouse; return what changed between them."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "releases"))
    current = build_from_dir(spark, data_dir)
    runs = []
    for b in (releases.build_a_year_before(current.inputs, raw.read_table(spark, data_dir, "rent_history")), current):
        warehouse.rebuild(b, store, export_csv=False)
        runs.append(store.current_run())
    older, newer = (store.tables(run_id) for run_id in runs)
    return releases.release_changes(older, newer)


def load_source_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the five source-derived tables (checked and written) without scoring."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    return warehouse.load_source_tables(build_from_dir(spark, data_dir), store)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    b = build_from_dir(spark, data_dir)
    warehouse.rebuild(b, store, export_csv=False)
    return warehouse.export_tables_csv(store, store.current_run(), b.income_clean)


def append_with_key_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each source table's rows to empty warehouse tables with the key check."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    b = build_from_dir(spark, data_dir)
    run_id = store.begin()
    store.reset(run_id)
    parts = [warehouse.append_with_key_check(store, run_id, t, b.table(t)) for t in warehouse.SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def upsert_zip_info_from_release(
    spark: SparkSession, data_dir: str, old_period: str = "m2024_11_30", out_dir: str | None = None
) -> DataFrame:
    """Merge the latest release into a ZIP table built at ``old_period``, and store the result."""
    old = build_from_dir(spark, data_dir, period=old_period).tables.zip_info
    new = build_from_dir(spark, data_dir).tables.zip_info
    merged = materialize(incremental.upsert_zip_info(old, new))
    return _store(check_key(merged, "zip_info"), "zip_info", out_dir)


def merge_income_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest income of each county over all saved responses, stored as a table; unusable
    responses are stored apart."""
    b = build_from_dir(spark, data_dir)
    b.quarantine.write.parquet(f"{output_dir(spark, out_dir, 'table')}/income_quarantine-{uuid.uuid4().hex[:12]}")
    traced = income_rows(parse_payloads(b.inputs.income_responses, keep=("fetched_at",)), b.options)
    return _store(incremental.merge_income(traced), "acs_income_info", out_dir)


def incremental_metrics_refresh(
    spark: SparkSession, data_dir: str, old_period: str = "m2024_11_30", out_dir: str | None = None
) -> DataFrame:
    """Warehouse built at ``old_period``, refreshed with the latest ZIP release."""
    store = warehouse.WarehouseStore(spark, output_dir(spark, out_dir, "warehouse"))
    warehouse.rebuild(build_from_dir(spark, data_dir, period=old_period), store, export_csv=False)
    new = build_from_dir(spark, data_dir).tables.zip_info
    incremental.apply_zip_release(store, new)
    return store.read_table("affordability_metrics")
