"""Persisting the warehouse: versioned runs, key checks, CSV copies and the view.

Layout below a root folder (on any filesystem Spark can write):

    runs/<run_id>/<table>/      Parquet tables of one rebuild
    csv/<run_id>/<name>/        headed CSV copies of that rebuild
    started/<run_id>/           one-row record written when a rebuild begins
    commits/<run_id>/           one-row record written after every table is complete

A rebuild writes into a fresh run folder and commits last, so a rebuild that
stops part-way leaves a started-but-uncommitted run that readers never see and
the next rebuild ignores.  The published view always points at the newest
committed run.  All bookkeeping records are written and read with Spark.
"""

from __future__ import annotations

import itertools
import os
import re
import shutil
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import model
from hearth.operators.model import KeyViolation
from hearth.session import materialize, materialize_all, run_concurrently
from hearth.operators.quality import (
    fips_match_stats,
    primary_key_violations,
    unmatched_counties,
)
from hearth.operators.scoring import compute_metrics
from hearth.operators.serving import (
    RANKED_COLUMNS,
    RECORD_COLUMNS,
    distinct_questions,
    line_blocks,
    pick_lines,
    top_affordable_zips,
    valid_requests,
)
from hearth.plans.build import Build
from hearth.schemas import PRIMARY_KEYS, TABLE_ORDER, TABLE_SCHEMAS, VIEW_NAME, conform, tier_table

SOURCE_TABLES = ["state_info", "county_info", "zip_info", "hud_rent_info", "acs_income_info"]
CSV_COPIES = ["clean_income"] + TABLE_ORDER


#: Doubled quotes inside quoted values, and strings exactly as they are (no trimming).
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV with doubled quotes inside quoted values and NULL as empty; strings
    are written exactly (no trimming)."""
    df.write.mode(mode).option("header", True).options(**CSV_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def _record(spark: SparkSession, run_id: str, **extra) -> DataFrame:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(run_id, now, str(extra))], "run_id string, at timestamp, note string")


class WarehouseStore:
    """A root folder holding versioned warehouse runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------------
    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def csv_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/csv/{run_id}/{name}"

    # -- bookkeeping -----------------------------------------------------------
    def new_run_id(self) -> str:
        return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def begin(self) -> str:
        run_id = self.new_run_id()
        _record(self.spark, run_id).coalesce(1).write.mode("overwrite").json(f"{self.root}/started/{run_id}")
        return run_id

    def commit(self, run_id: str) -> None:
        _record(self.spark, run_id).coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{run_id}")

    def _log(self, kind: str) -> DataFrame | None:
        try:
            return self.spark.read.schema("run_id string, at timestamp, note string").json(
                f"{self.root}/{kind}/*"
            )
        except Exception as err:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current_run(self) -> str | None:
        """The newest committed run, or None before the first commit."""
        log = self._log("commits")
        if log is None:
            return None
        row = log.agg(F.max_by("run_id", F.struct("at", "run_id")).alias("r")).first()
        return row["r"] if row else None

    def abandoned_runs(self) -> DataFrame:
        """Runs that started but never committed: their partial tables are never read."""
        started = self._log("started")
        if started is None:
            return self.spark.createDataFrame([], "run_id string, at timestamp")
        commits = self._log("commits")
        partial = started if commits is None else started.join(commits.select("run_id"), "run_id", "left_anti")
        return partial.select("run_id", "at")

    # -- tables ----------------------------------------------------------------
    def write_table(self, run_id: str, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        sort_keys = PRIMARY_KEYS.get(table, [])
        out = conform(df, table)
        if sort_keys:
            # Sorted files let Parquet min/max statistics skip row groups on key lookups.
            out = out.sortWithinPartitions(*sort_keys)
        out.write.mode(mode).parquet(self.table_path(run_id, table))

    def reset(self, run_id: str) -> DataFrame:
        """Create the seven tables of a run empty, with their fixed schemas, and
        report which of them exist afterwards."""
        run_concurrently(
            [
                lambda t=t: self.spark.createDataFrame([], TABLE_SCHEMAS[t]).write.mode("overwrite").parquet(
                    self.table_path(run_id, t)
                )
                for t in TABLE_ORDER
            ]
        )
        return self.table_report(run_id)

    def table_report(self, run_id: str) -> DataFrame:
        """table_name and whether the table exists in the run ('present' or 'missing')."""
        rows = []
        for t in TABLE_ORDER:
            try:
                self.spark.read.schema(TABLE_SCHEMAS[t]).parquet(self.table_path(run_id, t)).limit(0).collect()
                rows.append((t, "present"))
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows.append((t, "missing"))
        return self.spark.createDataFrame(rows, "table_name string, status string")

    def read_table(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run()
        if run_id is None:
            raise LookupError("the warehouse has no committed run")
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.table_path(run_id, table))

    def tables(self, run_id: str | None = None) -> dict[str, DataFrame]:
        return {t: self.read_table(t, run_id) for t in TABLE_ORDER}

    def publish_view(self, run_id: str | None = None) -> DataFrame:
        """Point the session view at a committed run and confirm it exists."""
        t = self.tables(run_id)
        view = model.affordability_view(
            t["affordability_metrics"], _tables(t), t["affordability_tiers"]
        )
        view.createOrReplaceTempView(VIEW_NAME)
        if not self.spark.catalog.tableExists(VIEW_NAME):
            raise RuntimeError(f"view {VIEW_NAME} was not created")
        return self.spark.table(VIEW_NAME)

    def row_counts(self, run_id: str | None = None, with_view: bool = True) -> DataFrame:
        t = self.tables(run_id)
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in t.items()
        ]
        if with_view:
            view = model.affordability_view(t["affordability_metrics"], _tables(t), t["affordability_tiers"])
            parts.append(
                view.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(VIEW_NAME).alias("table_name"), "row_count"
                )
            )
        return reduce(DataFrame.unionByName, parts)


def _tables(t: dict[str, DataFrame]) -> model.Tables:
    return model.Tables(**{k: t[k] for k in SOURCE_TABLES})


def check_all_keys(candidates: dict[str, DataFrame]) -> None:
    """One job over every table's candidate rows; fail naming each table whose key repeats."""
    violations = primary_key_violations(candidates)
    tables = sorted(r["table_name"] for r in violations.select("table_name").distinct().collect())
    if tables:
        found = violations.limit(10).collect()
        sample = "; ".join(f"{r['table_name']}: {r['key_value']} x{r['rows']}" for r in found)
        raise KeyViolation(f"primary key would repeat in {', '.join(tables)}: {sample}")


def _report_writes(build: Build, store: WarehouseStore, run_id: str) -> list:
    """Writes of the income quarantine, the match statistics and the unmatched counties."""
    return [
        lambda: build.quarantine.write.mode("overwrite").parquet(store.table_path(run_id, "_income_quarantine")),
        lambda: fips_match_stats(build.home_rows).write.mode("overwrite").parquet(
            store.table_path(run_id, "_match_stats")
        ),
        lambda: unmatched_counties(build.home_clean).write.mode("overwrite").parquet(
            store.table_path(run_id, "_unmatched_counties")
        ),
    ]


def rebuild(build: Build, store: WarehouseStore, export_csv: bool = True) -> DataFrame:
    """Full rebuild into a new run; commit and publish only when everything is complete.

    Returns the row count of each table and of the view.  Match statistics, the
    unmatched counties and the income quarantine are written beside the tables.
    """
    spark = store.spark
    # Each source table is computed once into the checkpoint folder; the key check
    # and the write both read that copy, and nothing enters the warehouse until every
    # key has passed.
    sources = materialize_all({t: build.table(t) for t in SOURCE_TABLES})
    check_all_keys(sources)
    run_id = store.begin()
    run_concurrently(
        _report_writes(build, store, run_id)
        + [lambda n=name: store.write_table(run_id, n, sources[n]) for name in SOURCE_TABLES]
        + [lambda: store.write_table(run_id, "affordability_tiers", tier_table(spark))]
    )
    written = {t: store.read_table(t, run_id) for t in SOURCE_TABLES}
    metrics = compute_metrics(model.metrics_join(_tables(written)), build.options)
    check_all_keys({"affordability_metrics": metrics})
    store.write_table(run_id, "affordability_metrics", metrics)
    if export_csv:
        export_tables_csv(store, run_id, build.income_clean)
    store.commit(run_id)
    store.publish_view(run_id)
    return store.row_counts(run_id)


def export_tables_csv(store: WarehouseStore, run_id: str, income_clean: DataFrame) -> DataFrame:
    """Headed CSV copies of cleaned income and the seven tables; returns name, rows
    counted by reading each copy back."""
    spark = store.spark
    run_concurrently(
        [lambda: write_csv(income_clean, store.csv_path(run_id, "clean_income"))]
        + [lambda t=t: write_csv(store.read_table(t, run_id), store.csv_path(run_id, t)) for t in TABLE_ORDER]
    )
    income_schema = income_clean.schema
    parts = []
    for name in CSV_COPIES:
        schema = income_schema if name == "clean_income" else TABLE_SCHEMAS[name]
        back = read_csv(spark, store.csv_path(run_id, name), schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def append_with_key_check(store: WarehouseStore, run_id: str, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to a table by column name, all or nothing.

    The key is checked over existing and new rows together; on a repeat nothing is
    written.  Returns the table's row count afterwards.
    """
    path = store.table_path(run_id, table)
    new = conform(batch, table)
    try:
        existing = store.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        existing.limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        existing = None
    combined = new if existing is None else existing.unionByName(new)
    model.check_key(combined, table)
    new.write.mode("append").parquet(path)
    after = store.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return after.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")


_UNSAFE = re.compile(r"[^A-Za-z0-9_-]")


def top_csv_name(state: str, limit: int) -> str:
    """File name of a top-N copy, with the state reduced to letters, digits, '_' and '-'."""
    return f"top_{limit}_affordable_zips_{_UNSAFE.sub('_', state)}.csv"


def export_top_csv(view: DataFrame, state: str, limit: int, out_dir: str) -> DataFrame:
    """Answer a top-N request and write the answer with :func:`write_top_csv`."""
    return write_top_csv(materialize(top_affordable_zips(view, state, limit)), state, limit, out_dir)


def write_top_csv(top: DataFrame, state: str, limit: int, out_dir: str) -> DataFrame:
    """Write one non-empty top-N answer as a headed CSV in rank order.

    An existing copy of the same name is not replaced; the write fails instead.  The
    answer has at most ``limit`` rows, so it is written as a single part file; returns (path, rows), or no rows (and no file) for an empty answer.
    """
    spark = top.sparkSession
    rows = top.count()
    if rows == 0:
        return spark.createDataFrame([], "path string, rows bigint")
    path = f"{out_dir.rstrip('/')}/{top_csv_name(state, limit)}"
    write_csv(top.coalesce(1).sortWithinPartitions("rank").select(*RECORD_COLUMNS), path, mode="errorifexists")
    return spark.createDataFrame([(path, rows)], "path string, rows bigint")


def csv_blocks(ranked: DataFrame) -> DataFrame:
    """The CSV lines of ranked rows by state and block of ranks, from which copies are put together."""
    return line_blocks(ranked, _csv_line(RANKED_COLUMNS))


def _csv_line(columns: list[str]) -> Column:
    return F.to_csv(F.struct(*columns), CSV_TEXT)


def write_ranking_csvs(answers: DataFrame, requests: DataFrame, out_dir: str, blocks: DataFrame | None = None) -> None:
    """One headed CSV per request that asked for a copy and got rows, in rank order.

    ``out_dir`` must not exist yet; nothing already there is replaced.  With the :func:`csv_blocks` of the
    ranks that were asked for, a line that many requests get is made only once."""
    wanted = requests.where(F.col("write_csv")).select("request_id").distinct()
    lines = None if blocks is None else pick_lines(valid_requests(requests).join(wanted, "request_id", "left_semi"), blocks)
    _write_csv_per_key(answers.join(wanted, "request_id", "left_semi"), ["request_id"], out_dir, lines)


def write_answer_csvs(
    answers: DataFrame, out_dir: str, asked: DataFrame | None = None, blocks: DataFrame | None = None
) -> None:
    """One headed CSV in rank order per state and limit, into a new folder.

    With the requests and the :func:`csv_blocks` of the ranks, a line that many answers hold is made only once."""
    lines = None if blocks is None else pick_lines(distinct_questions(asked), blocks).select("request_id.*", "rank", "lines")
    _write_csv_per_key(answers, ["state", "limit"], out_dir, lines)


def _write_csv_per_key(rows: DataFrame, keys: list[str], out_dir: str, lines: DataFrame | None = None) -> None:
    """One headed CSV in rank order per value of ``keys``, in a folder named after it.

    On a disk (``file:``), Spark's writer may start several system processes for each file, to set its mode.
    As there may be a file per request, the tasks write the files there themselves, from ``lines`` if given:
    the same rows as text, of which one may hold the lines of several ranks.
    """
    if out_dir.startswith("file:/"):
        columns = [c for c in rows.columns if c not in keys]
        if lines is None:
            lines = rows.select(*keys, "rank", _csv_line(columns).alias("lines"))
        _write_disk_csvs(lines, keys, ",".join(columns), "/" + out_dir.removeprefix("file:").strip("/"))
    else:
        dealt = rows.repartition(*keys).sortWithinPartitions(*keys, "rank")
        dealt.write.mode("errorifexists").partitionBy(*keys).option("header", True).options(**CSV_TEXT).csv(out_dir)


def _write_disk_csvs(lines: DataFrame, keys: list[str], header: str, out_dir: str) -> None:
    """Write ``lines`` into a folder on a disk that all tasks share; it gets its name once all files are complete."""
    if os.path.exists(out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    unfinished = f"{os.path.dirname(out_dir)}/.{uuid.uuid4().hex}"
    os.makedirs(unfinished)
    dealt = lines.repartition(*keys).sortWithinPartitions(*keys, "rank")
    texts = dealt.select(*(F.col(k).cast("string") for k in keys), F.col("lines").cast("binary"))
    written = texts.mapInArrow(_file_writer(unfinished, keys, header), texts.schema)
    try:
        written.write.format("noop").mode("overwrite").save()
        open(f"{unfinished}/_SUCCESS", "w").close()
        os.rename(unfinished, out_dir)
    except BaseException:
        shutil.rmtree(unfinished, ignore_errors=True)
        raise


def _file_writer(root: str, keys: list[str], header: str):
    """A function that writes the lines of each key, which come together, to a file in the key's folder."""
    # Characters that have a meaning in folder names, as Spark's readers expect them.
    special = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

    def folder(key: tuple) -> str:
        names = (special.sub(lambda m: f"%{ord(m[0]):02X}", k) if k else "__HIVE_DEFAULT_PARTITION__" for k in key)
        return "/".join([root, *map("=".join, zip(keys, names))])

    def write(batches):
        attempt = uuid.uuid4().hex
        # One by one, as the texts of a whole batch may be long.
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        for key, found in itertools.groupby(rows, key=lambda row: row[:-1]):
            path = folder(key)
            os.makedirs(path, exist_ok=True)
            # Readers pass over hidden files, so a task that is stopped and repeated leaves no half copy.
            with open(f"{path}/.{attempt}", "wb") as file:
                file.write(header.encode() + b"\n")
                file.writelines(row[-1] + b"\n" for row in found)
            os.replace(f"{path}/.{attempt}", f"{path}/part.csv")
        yield from ()

    return write


def load_source_tables(build: Build, store: WarehouseStore) -> DataFrame:
    """Load the five source-derived tables, parents first, without scoring.

    Headers are validated and every key checked before anything is written; the
    run is committed only after all five tables and their CSV copies exist.
    Returns table_name and row_count of the five tables.
    """
    sources = materialize_all({t: build.table(t) for t in SOURCE_TABLES})
    check_all_keys(sources)
    run_id = store.begin()
    run_concurrently(
        _report_writes(build, store, run_id)
        + [lambda n=name: store.write_table(run_id, n, sources[n]) for name in SOURCE_TABLES]
    )
    run_concurrently(
        [lambda: write_csv(build.income_clean, store.csv_path(run_id, "clean_income"))]
        + [lambda n=name: write_csv(store.read_table(n, run_id), store.csv_path(run_id, n)) for name in SOURCE_TABLES]
    )
    store.commit(run_id)
    parts = [
        store.read_table(t, run_id)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
