"""Header-first JSON income responses -> one row per county record.

Each saved response body is a JSON array of arrays: the first holds the field names,
the rest one county each.  Bodies are decoded in parallel with ``from_json`` and
exploded; unusable responses are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sources.tables import INCOME_FIELDS

_BODY_TYPE = "array<array<array<string>>>"


def _decoded(responses: DataFrame) -> DataFrame:
    # Responses read from text files carry the status as text.
    responses = responses.withColumn("status", F.col("status").try_cast("int"))
    # Read as the only element of an outer array: text after the body's end is then an error.
    outer = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _BODY_TYPE)
    body = F.get(outer, 0)
    doc = F.when((F.size(outer) == 1) & ~F.exists(body, lambda row: row.isNull()), body)
    header = F.get(F.col("_doc"), 0)
    has_fields = F.lit(True)
    for name in INCOME_FIELDS:
        has_fields = has_fields & (F.coalesce(F.array_position(header, name), F.lit(0)) > 0)
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(header.isNull() | ~has_fields, F.lit("header"))
    )
    return (
        responses.withColumn("_doc", F.when(F.col("status") == 200, doc))
        .withColumn("reason", F.when(F.col("status").isNull(), F.lit("status")).otherwise(reason))
    )


def income_quarantine(responses: DataFrame) -> DataFrame:
    """Unusable responses: response_id, fetched_at, status and reason.

    'status' for a non-200 status, 'not_json' for a body that is not a JSON array of
    arrays, 'header' when the first array lacks one of the required field names.
    """
    return (
        _decoded(responses)
        .where(F.col("reason").isNotNull())
        .select(
            F.col("response_id").cast("bigint").alias("response_id"),
            F.col("fetched_at").cast("timestamp").alias("fetched_at"),
            "status",
            "reason",
        )
    )


def _field(row: Column, header: Column, name: str) -> Column:
    return F.get(row, F.array_position(header, name).cast("int") - 1)


def parse_income_payloads(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """County records of the usable responses.

    Columns: response_id, position (1 for the first record after the header) and the
    four fields taken by header name; JSON null or a short record gives NULL.  Extra
    response columns listed in ``keep`` (such as fetched_at) are carried along.
    """
    usable = _decoded(responses).where(F.col("reason").isNull())
    exploded = usable.select(
        "response_id",
        *keep,
        F.get(F.col("_doc"), 0).alias("_header"),
        F.posexplode(F.col("_doc")).alias("position", "_row"),
    ).where(F.col("position") > 0)
    header, row = F.col("_header"), F.col("_row")
    return exploded.select(
        F.col("response_id").cast("bigint").alias("response_id"),
        F.col("position").cast("int").alias("position"),
        *[_field(row, header, n).alias(n) for n in INCOME_FIELDS],
        *keep,
    )
