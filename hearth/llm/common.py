"""Shared steps of the corpus operators: lineage cuts, skew-proof joins, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import shuffle_partitions

#: Rows that a driver-side list or a broadcast table may have; larger ones are shuffled.
BROADCAST_ROWS = 200_000
#: Bytes of longer columns that a broadcast table may have.
BROADCAST_BYTES = 32 << 20
#: Text bytes that a task turns into words at a time.
SLICE_BYTES = 4 << 20


def cut(df: DataFrame) -> DataFrame:
    """``df`` as read back from the session's reliable checkpoint folder.

    The folder is the one named in ``spark.checkpoint.dir``; only where none is set does
    a folder below the warehouse take its place.  Later jobs read the files again
    after the loss of an executor instead of repeating the work.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(
            named or df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        )
    return df.checkpoint()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row per key in ``groups``, whatever the skew.

    ``size`` is the column of ``groups`` that counts a key's rows and ``total`` their
    sum.  A key with more than an even share of the rows is joined by broadcast: there are
    fewer such keys than shuffle partitions, for any data.  The other keys are
    shuffled, and none of them can fill a task.  ``keys`` hold no nulls.
    """
    share = max(total // (2 * shuffle_partitions(rows.sparkSession)), 500)
    hot = F.broadcast(groups.filter(F.col(size) > share))
    rest = groups.filter(F.col(size) <= share)
    return rows.join(hot, keys).unionByName(
        rows.join(hot.select(keys), keys, "left_anti").join(rest, keys)
    )


def small_or_shuffled(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are within the bound."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of a few MB of text, so that memory stays bounded
    by the slice, or by one document where that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker lives on between tasks


def split_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text between ASCII white space: a code per word, where each text's
    words begin and end among the codes, and the distinct words by code."""
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    begins = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.dictionary_encode()
    codes = coded.indices.to_numpy()
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        real = codes != empty
        begins = np.concatenate([[0], np.cumsum(real)])[begins]
        codes = codes[real]
    return codes, begins, coded.dictionary


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows``, as :func:`cut` returns them, with their ``number`` from 1 among those with equal ``keys``.

    Rows are numbered within the part that each task holds, and the parts' sizes are added up, so a
    key with very many rows does not meet in one task.
    """
    placed = rows.withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    sizes = placed.groupBy(*keys, "task").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy(*keys).orderBy("task")) - F.col("held")
    offsets = sizes.select(*keys, "task", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys, "task").orderBy("place"))
    counted = placed.withColumn("number", within).join(offsets, [*keys, "task"])
    return counted.withColumn("number", F.col("number") + F.col("before")).drop("task", "place", "before")


def _is_row(docs: DataFrame, decisions: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(decisions["decided_id"]) & (F.xxhash64(docs["text"]) == decisions["decided_hash"])


def decided(decisions: DataFrame, *more: str | Column) -> DataFrame:
    """The keys of decided rows, under names that documents do not have."""
    return decisions.select(F.col("doc_id").alias("decided_id"), F.col("text_hash").alias("decided_hash"), *more)


def keep_rows(docs: DataFrame, decisions: DataFrame, condition: Column, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose decision meets ``condition``, with all their columns.

    ``decisions`` has a row per row of ``docs`` with its ``doc_id`` and ``text_hash`` (XXH64 of
    the text).  With ``once``, one of several kept rows with the same ``doc_id`` and text
    stays.  Only keys of rejected rows are matched with the documents: by broadcast up
    to a counted bound, else by a shuffle.
    """
    decisions = cut(decisions.select("doc_id", "text_hash", F.coalesce(condition, F.lit(False)).alias("stays")))
    rejected = decided(decisions.filter("not stays")).distinct()
    rejected = small_or_shuffled(rejected, decisions.filter("not stays").count())
    kept = docs.join(rejected, _is_row(docs, rejected), "left_anti")
    if not once:
        return kept
    again = cut(decided(decisions.filter("stays")).groupBy("decided_id", "decided_hash").count().filter("count > 1"))
    found = again.count()
    if not found:
        return kept
    again = small_or_shuffled(again, found)
    single = kept.join(again, _is_row(kept, again), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, _is_row(kept, again), "left_anti").unionByName(single)


def with_decision(docs: DataFrame, decisions: DataFrame, also: Column | None = None, payload: str | None = None) -> DataFrame:
    """``docs`` left-joined with the few or many ``decisions``, keyed as :func:`decided` names
    them; ``also`` is a further condition.  ``payload`` names a column of unbounded length."""
    bytes_held = F.octet_length(payload) if payload else F.lit(0)
    rows, size = decisions.agg(F.count("*"), F.coalesce(F.sum(bytes_held), F.lit(0))).first()
    if size <= BROADCAST_BYTES:
        decisions = small_or_shuffled(decisions, rows)
    same = _is_row(docs, decisions)
    return docs.join(decisions, same if also is None else same & also, "left")
