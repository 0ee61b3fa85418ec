"""ZIP lookups, top-N rankings, request answering and record rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.formatting import ranked_entry, zip_card
from hearth.functions.text import strip_ws
from hearth.operators.ranking import value_counts_below
from hearth.session import materialize
from hearth.schemas import RECORD_COLUMNS

RANKED_COLUMNS = ["rank"] + RECORD_COLUMNS
#: Ranks that a ranking request is joined with at a time.
RANK_BLOCK = 50


def records(view: DataFrame) -> DataFrame:
    """View rows as served: ``description`` renamed ``tier_description``."""
    return view.withColumnRenamed("description", "tier_description").select(*RECORD_COLUMNS)


def _rent_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("fmr_2br", "fmr_1br", "fmr_3br")]


def rank_order() -> list[Column]:
    """Highest index first, then zip and the three rents ascending, NULLs last."""
    return [F.col("affordability_index").desc_nulls_last(), F.col("zip").asc_nulls_last()] + _rent_order()


def one_record_per_zip(view: DataFrame) -> DataFrame:
    """The row a lookup returns for each ZIP: smallest two-, one-, then three-bedroom
    rent, NULLs last.  ``min_by`` aggregates partially before the shuffle."""
    recs = records(view)
    key = F.struct(
        *[x for c in ("fmr_2br", "fmr_1br", "fmr_3br") for x in (F.col(c).isNull(), F.col(c))]
    )
    body = F.struct(*[F.col(c) for c in RECORD_COLUMNS if c != "zip"])
    return recs.groupBy("zip").agg(F.min_by(body, key).alias("_r")).select("zip", "_r.*")


def lookup_zip(view: DataFrame, zip_text: str) -> DataFrame:
    """The record of one ZIP, compared exactly as typed, or no rows."""
    return one_record_per_zip(view.where(F.col("zip") == F.lit(zip_text)))


def check_limit(limit: int) -> int:
    if limit is None or int(limit) != limit:
        raise ValueError(f"limit must be a whole number, got {limit!r}")
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return int(limit)


def state_filter(state: str, fold_case: bool = False) -> Column:
    if fold_case:
        return F.lower(F.col("state_name")) == F.lit(state.strip().lower())
    return F.col("state_name") == F.lit(state)


def top_affordable_zips(
    view: DataFrame, state: str, limit: int, fold_case: bool = False
) -> DataFrame:
    """The first ``limit`` view rows of one state, highest index first, with rank 1..N.

    Any limit is answered alike: ranks are computed over all partitions, so a long
    answer never passes through a single task.
    """
    n = check_limit(limit)
    rows = records(view).where(state_filter(state, fold_case))
    if n == 0:
        return rows.limit(0).select(F.lit(1).alias("rank"), *RECORD_COLUMNS)
    return ranked_by_state(rows, n).select(*RANKED_COLUMNS).orderBy("rank")


def exact_rank_by_state(view_records: DataFrame) -> DataFrame:
    """Rank every row of every state (1..n) without putting a state in one task.

    rank = rows of the state with a higher index + the row's position among rows
    with the same index, ordered by zip and the three rents.  The first term comes
    from per-value counts turned into offsets over balanced value buckets; the
    second needs a window only over rows sharing one state and one index.
    """
    rows = materialize(view_records.withColumn("_neg", -F.col("affordability_index")))
    above = value_counts_below(rows, "_neg", by=["state_name"]).select("state_name", "_neg", "_smaller")
    scored = rows.where(F.col("_neg").isNotNull()).join(above, ["state_name", "_neg"], "inner")
    tie = Window.partitionBy("state_name", "_neg").orderBy(F.col("zip").asc_nulls_last(), *_rent_order())
    ranked = scored.withColumn("rank", (F.col("_smaller") + F.row_number().over(tie)).cast("int"))
    # Rows without an index (not produced by scoring) follow all others.
    counted = rows.groupBy("state_name").agg(F.count("_neg").alias("_scored"))
    unscored = rows.where(F.col("_neg").isNull()).join(counted, "state_name", "inner")
    last = Window.partitionBy("state_name").orderBy(F.col("zip").asc_nulls_last(), *_rent_order())
    tail = unscored.withColumn("rank", (F.col("_scored") + F.row_number().over(last)).cast("int"))
    cols = [c for c in view_records.columns] + ["rank"]
    return ranked.select(*cols).unionByName(tail.select(*cols))


def ranked_by_state(view_records: DataFrame, limit: Column | int) -> DataFrame:
    """Each state's rows with ranks up to ``limit`` (a number or a column)."""
    return exact_rank_by_state(view_records).where(F.col("rank") <= (F.lit(limit) if isinstance(limit, int) else limit))


def rank_block() -> Column:
    """The number of the block that a ranked row is in."""
    return F.floor((F.col("rank") - 1) / RANK_BLOCK)


def _meet_blocks(valid: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each valid request with the rows of ``ranked`` in the blocks that it reads.

    Requests and rows meet on (state, block of ranks), so a request reads no more of
    its state than it asks for, and a popular state is spread over its blocks.
    """
    last_blocks = ranked.groupBy("state_name").agg(F.max("block").alias("last_block"))
    asked = valid.select("request_id", F.col("state").alias("state_name"), "limit").join(last_blocks, "state_name")
    last = F.least("last_block", F.floor((F.col("limit") - 1) / RANK_BLOCK))
    blocks = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).drop("last_block")
    return blocks.join(ranked, ["state_name", "block"], "inner")


def pick_ranks(valid: DataFrame, ranked: DataFrame) -> DataFrame:
    """The ranked rows that each valid request asks for."""
    answered = _meet_blocks(valid, ranked.withColumn("block", rank_block()))
    return answered.where(F.col("rank") <= F.col("limit")).select("request_id", *RANKED_COLUMNS)


def line_blocks(ranked: DataFrame, line: Column) -> DataFrame:
    """``line`` of every ranked row, as one array per state and block of ranks."""
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))
    return ranked.groupBy("state_name", rank_block().alias("block")).agg(lines.alias("lines"))


def pick_lines(valid: DataFrame, blocks: DataFrame) -> DataFrame:
    """The lines that each valid request asks for: a row per block, with its first ``rank`` and its joined ``lines``."""
    asked = F.filter("lines", lambda row: row["rank"] <= F.col("limit"))
    text = F.array_join(F.transform(asked, lambda row: row["line"]), "\n")
    return _meet_blocks(valid, blocks).select("request_id", F.col("lines")[0]["rank"].alias("rank"), text.alias("lines"))


def top_affordable_zips_all_states(view: DataFrame, limit: int = 10) -> DataFrame:
    """``top_affordable_zips`` for every state at once, rank 1..N within each state."""
    n = check_limit(limit)
    return ranked_by_state(records(view), n).select(*RANKED_COLUMNS)


def dedupe_requests(log: DataFrame) -> DataFrame:
    """One row per request: rows sharing a request_id are identical copies."""
    return log.dropDuplicates(["request_id"])


def answer_zip_lookups(lookups: DataFrame, view: DataFrame) -> DataFrame:
    """Each distinct lookup request with its ZIP record, found or all NULL."""
    recs = one_record_per_zip(view).withColumn("found", F.lit(True))
    req = dedupe_requests(lookups).select("request_id", "requested_at", "zip_text")
    answered = req.join(recs, req["zip_text"] == recs["zip"], "left")
    return answered.select(
        "request_id",
        "requested_at",
        "zip_text",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        *[c for c in RECORD_COLUMNS if c != "zip"],
    )


DIGITS = r"^[0-9]+$"


def parse_ranking_requests(requests: DataFrame) -> DataFrame:
    """Distinct top-N requests with their parsed state and limit and a validity reason.

    state is the text stripped of white space with case kept; the limit is valid
    only when the stripped text is ASCII digits.  reason is NULL for a valid request.
    """
    req = dedupe_requests(requests)
    limit_txt = strip_ws("limit_text")
    digits = limit_txt.rlike(DIGITS)
    # A number too long for a bigint asks for more rows than any table holds.
    limit_value = F.when(digits, F.coalesce(limit_txt.try_cast("bigint"), F.lit(2**63 - 1)))
    reason = (
        F.when(F.col("limit_text").isNull(), F.lit("limit_missing"))
        .when(~digits, F.lit("limit_not_a_whole_number"))
        .when(F.col("state_text").isNull(), F.lit("state_missing"))
    )
    return req.select(
        "request_id",
        "requested_at",
        "received_at",
        "state_text",
        "limit_text",
        "write_csv",
        strip_ws("state_text").alias("state"),
        limit_value.alias("limit"),
        reason.alias("reason"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct ranking requests that ask for at least one row, with their ``state`` and ``limit``."""
    return parse_ranking_requests(requests).where(F.col("reason").isNull() & (F.col("limit") > 0))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Distinct ranking requests that cannot be answered, with the reason."""
    parsed = parse_ranking_requests(requests)
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "state_text", "limit_text", "reason")


def folded_requests(requests: DataFrame) -> DataFrame:
    """Distinct ranking requests with their ``limit``, 0 if it is invalid, and their state in lower case."""
    limit = F.when(F.col("reason").isNull(), F.col("limit")).otherwise(F.lit(0)).alias("limit")
    return parse_ranking_requests(requests).select("request_id", F.lower("state").alias("state"), limit)


def distinct_questions(asked: DataFrame) -> DataFrame:
    """Each ``state`` and ``limit`` that some request asks for, once; both together are its ``request_id``."""
    pairs = asked.where(F.col("limit") > 0).select("state", "limit").distinct()
    return pairs.withColumn("request_id", F.struct("state", "limit"))


def distinct_answers(asked: DataFrame, ranked: DataFrame) -> DataFrame:
    """The ranked rows of each state and limit that some request asks for, once: ``state``, ``limit``, rows."""
    return pick_ranks(distinct_questions(asked), ranked).select("request_id.*", *RANKED_COLUMNS)


def _summary(source: str, rows: Column, first: str, index: Column, last: str) -> list[Column | str]:
    return [
        F.lit(source).alias("source"),
        "request_id",
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("answer_rows"),
        F.col(first).alias("first_zip"),
        index.alias("first_index"),
        F.col(last).alias("last_zip"),
    ]


def summarised_lookups(lookups: DataFrame, view: DataFrame) -> DataFrame:
    """Per distinct lookup its number of rows (0 or 1) and its ZIP and index."""
    known = one_record_per_zip(view).select("zip", "affordability_index")
    answered = dedupe_requests(lookups).select("request_id", "zip_text").join(known, F.col("zip_text") == F.col("zip"), "left")
    return answered.select(*_summary("zip_lookups", F.when(F.col("zip").isNotNull(), 1), "zip", F.col("affordability_index"), "zip"))


def summarised_rankings(asked: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per distinct ranking request its number of rows, its first row's ZIP and index, and its last ZIP.

    Requests that want the same of a state are answered once, from the first and the last row alone.
    """
    sizes = ranked.groupBy(F.col("state_name").alias("state")).agg(F.max("rank").alias("most"))
    wanted = asked.where(F.col("limit") > 0).select("state", "limit").distinct().join(sizes, "state")
    wanted = wanted.withColumn("rows", F.least("limit", "most"))
    rows = ranked.select(F.col("state_name").alias("state"), "rank", "zip", "affordability_index")
    first = rows.where("rank = 1").select("state", F.col("zip").alias("first_zip"), "affordability_index")
    last = rows.select("state", F.col("rank").cast("bigint").alias("rows"), F.col("zip").alias("last_zip"))
    answers = wanted.join(first, "state").join(last, ["state", "rows"])
    return asked.join(answers, ["state", "limit"], "left").select(
        *_summary("ranking_requests", F.col("rows"), "first_zip", F.col("affordability_index"), "last_zip")
    )


def ranks_asked_for(requests: DataFrame, view: DataFrame) -> DataFrame:
    """The ranked rows of each state, up to the largest limit asked of it."""
    wanted = valid_requests(requests).groupBy(F.col("state").alias("state_name")).agg(F.max("limit").alias("_max"))
    recs = records(view).join(wanted, "state_name", "inner")
    return materialize(ranked_by_state(recs, F.col("_max")).drop("_max"))


def answer_ranking_requests(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Ranked rows for every valid distinct request; invalid or empty answers give none."""
    return pick_ranks(valid_requests(requests), ranks_asked_for(requests, view))


def zip_records_json(view: DataFrame) -> DataFrame:
    """Each view row with its record as a JSON object of the ten named keys."""
    recs = records(view)
    body = F.to_json(F.struct(*[F.col(c) for c in RECORD_COLUMNS]), {"ignoreNullFields": "false"})
    return recs.select("zip", body.alias("record"))


def zip_cards(view: DataFrame) -> DataFrame:
    """The printable nine-line card of each ZIP, from the row a lookup returns."""
    return one_record_per_zip(view).select("zip", zip_card().alias("card"))


def ranked_entries(ranked: DataFrame) -> DataFrame:
    """The one-line client entry of each row of a top-N answer."""
    return ranked.select("rank", ranked_entry().alias("line"))
