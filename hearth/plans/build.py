"""The build graph from the three raw inputs to the scored view.

``Build`` holds lazily defined DataFrames; nothing runs until a job acts on one,
and Catalyst prunes every input to the columns the acting job needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import cleaning, model, scoring
from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.schemas import tier_table
from hearth.sources import income as income_source
from hearth.sources import tables as raw


@dataclass(frozen=True)
class Inputs:
    """The raw inputs: wide home values, the rent-area file and saved income responses."""

    home_values: DataFrame
    fair_market_rents: DataFrame
    income_responses: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "Inputs":
        """Read the three raw inputs stored under ``data_dir`` as ``<name>.<fmt>``
        (Parquet, or headed CSV read entirely as text)."""
        return cls(
            raw.read_table(spark, data_dir, "home_values", fmt),
            raw.read_table(spark, data_dir, "fair_market_rents", fmt),
            raw.read_table(spark, data_dir, "income_responses", fmt),
        )


@dataclass
class Build:
    """Every intermediate of a rebuild, defined lazily on first use."""

    inputs: Inputs
    options: ScoringOptions = DEFAULT_OPTIONS
    period: str | None = None
    _overrides: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.home_values.sparkSession

    @cached_property
    def latest_period(self) -> str:
        return raw.latest_period(raw.normalize_headers(self.inputs.home_values))

    # Distinct tables are taken straight from the un-deduplicated cleaned rows: the
    # distinct rows of a projection of distinct rows are the distinct rows of the
    # projection, and each table then costs one shuffle instead of two.

    @cached_property
    def rent_rows(self) -> DataFrame:
        return cleaning.rent_rows(self.inputs.fair_market_rents, self.options)

    @cached_property
    def rents_clean(self) -> DataFrame:
        return self.rent_rows.distinct()

    @cached_property
    def crosswalk(self) -> DataFrame:
        return cleaning.county_crosswalk(self.rent_rows)

    @cached_property
    def home_rows(self) -> DataFrame:
        """Home-value rows with county codes, before the distinct step."""
        rows = cleaning.home_value_rows(self.inputs.home_values, self.options, self.period)
        return cleaning.attach_fips(rows, self.crosswalk)

    @cached_property
    def home_clean(self) -> DataFrame:
        return self.home_rows.distinct()

    @cached_property
    def income_records(self) -> DataFrame:
        return income_source.parse_income_payloads(self.inputs.income_responses)

    @cached_property
    def quarantine(self) -> DataFrame:
        return income_source.income_quarantine(self.inputs.income_responses)

    @cached_property
    def income_rows(self) -> DataFrame:
        return cleaning.income_rows(self.income_records, self.options)

    @cached_property
    def income_clean(self) -> DataFrame:
        return self.income_rows.select(*cleaning.INCOME_COLUMNS).distinct()

    @cached_property
    def tables(self) -> model.Tables:
        o = self._overrides

        def pick(name: str, default):
            return o[name] if name in o else default()

        return model.Tables(
            state_info=pick("state_info", lambda: model.state_info(self.income_rows)),
            county_info=pick("county_info", lambda: model.county_info(self.income_rows)),
            zip_info=pick("zip_info", lambda: model.zip_info(self.home_rows)),
            hud_rent_info=pick("hud_rent_info", lambda: model.hud_rent_info(self.rent_rows)),
            acs_income_info=pick("acs_income_info", lambda: model.acs_income_info(self.income_rows)),
        )

    @cached_property
    def tiers(self) -> DataFrame:
        return tier_table(self.spark)

    @cached_property
    def joined(self) -> DataFrame:
        return model.metrics_join(self.tables)

    @cached_property
    def scored_rows(self) -> DataFrame:
        return scoring.score_joined_rows(self.joined, self.options)

    @cached_property
    def metrics(self) -> DataFrame:
        return scoring.compute_metrics(self.joined, self.options)

    @cached_property
    def view(self) -> DataFrame:
        return model.affordability_view(self.metrics, self.tables, self.tiers)

    def table(self, name: str) -> DataFrame:
        if name == "affordability_tiers":
            return self.tiers
        if name == "affordability_metrics":
            return self.metrics
        return self.tables.as_dict()[name]

    @classmethod
    def from_tables(
        cls, inputs: Inputs, tables: dict[str, DataFrame], options: ScoringOptions = DEFAULT_OPTIONS
    ) -> "Build":
        """A build whose warehouse tables are given (for instance read back from storage)."""
        return cls(inputs, options, None, dict(tables))


def build_from_dir(
    spark: SparkSession,
    data_dir: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
    period: str | None = None,
    fmt: str = "parquet",
) -> Build:
    return Build(Inputs.from_dir(spark, data_dir, fmt), options, period)
