"""Comparing releases of the warehouse, and building one as of a year earlier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hearth.options import DEFAULT_OPTIONS, ScoringOptions
from hearth.plans.build import Build, Inputs
from hearth.schemas import PRIMARY_KEYS, TABLE_ORDER, TABLE_SCHEMAS
from hearth.sources.tables import latest_period, normalize_headers, period_a_year_before


def build_a_year_before(inputs: Inputs, rent_history: DataFrame, options: ScoringOptions = DEFAULT_OPTIONS) -> Build:
    """The build of last year's release: home values of the month a year before the latest, the
    rents that last year's file first listed, and the same incomes."""
    history = normalize_headers(rent_history)
    year = history.agg((F.max("fiscal_year") - 1).alias("fiscal_year"))
    of_year = history.join(F.broadcast(year), "fiscal_year", "left_semi")
    first = of_year.agg(F.min("effective_from").alias("effective_from"))
    rents = of_year.join(F.broadcast(first), "effective_from", "left_semi")
    period = period_a_year_before(latest_period(normalize_headers(inputs.home_values)))
    return Build(Inputs(inputs.home_values, rents, inputs.income_responses), options, period)


def _differs(name: str, is_number: bool) -> Column:
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    same = new.eqNullSafe(old)
    if is_number:
        finite = (F.abs(new) < float("inf")) & (F.abs(old) < float("inf"))
        close = F.abs(new - old) <= F.greatest(F.abs(new), F.abs(old)) * 1e-9
        same = same | F.coalesce(finite & close, F.lit(False))
    return ~same


def table_changes(table: str, older: DataFrame, newer: DataFrame) -> DataFrame:
    """The keys of ``table`` that are only in one of two releases or have other values there.

    Columns: ``table_name``, ``key_value`` (the key's parts joined by '|', NULL as nothing),
    ``change`` ('added', 'removed' or 'changed') and ``fields``, the sorted names of the columns
    that differ.  NULL equals NULL, and numbers within one part in a billion are equal.
    """
    keys = PRIMARY_KEYS[table]
    new, old = (df.withColumn("held", F.lit(True)).alias(name) for df, name in ((newer, "new"), (older, "old")))
    same_key = reduce(Column.__and__, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys])
    values = sorted((f.name, f.dataType == DoubleType()) for f in TABLE_SCHEMAS[table] if f.name not in keys)
    changed = F.array_compact(F.array(*[F.when(_differs(n, number), F.lit(n)) for n, number in values]))
    change = (
        F.when(F.col("old.held").isNull(), F.lit("added"))
        .when(F.col("new.held").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    held = F.when(F.col("new.held"), F.struct(*[F.col(f"new.{k}") for k in keys]))
    key = F.coalesce(held, F.struct(*[F.col(f"old.{k}") for k in keys]))
    parts = [F.coalesce(key[k].cast("string"), F.lit("")) for k in keys]
    fields = F.when(change == "changed", changed).otherwise(F.array().cast("array<string>"))
    return (
        new.join(old, same_key, "full_outer")
        .where(change.isNotNull())
        .select(F.lit(table).alias("table_name"), F.concat_ws("|", *parts).alias("key_value"), change.alias("change"), fields.alias("fields"))
    )


def release_changes(older: dict[str, DataFrame], newer: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_changes` of all warehouse tables of two releases."""
    return reduce(DataFrame.unionByName, [table_changes(t, older[t], newer[t]) for t in TABLE_ORDER])
