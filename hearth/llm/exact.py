"""Exact duplicates: repeated texts are found with a Bloom filter before any row moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, join_groups, text_or_empty

#: Filter bits per document and bits set by each; about 1 in 100 unique texts looks repeated.
BITS_PER_ROW, PROBES = 16, 2
#: Bits in one row of the filter table (a 4 KB bitmap), and rows that are broadcast at most.
BLOCK, MOST_BLOCKS = 32_768, 16_384


def _block(blocks: int) -> Column:
    """The filter row that belongs to a digest."""
    return F.pmod(F.xxhash64("digest"), F.lit(blocks))


def _slots() -> list[Column]:
    """The positions of a digest in its filter row."""
    return [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(BLOCK)).cast("int") for i in range(PROBES)]


def _is_set(slot: Column) -> Column:
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(slot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, slot % 8) == 1, F.lit(False))


def duplicates(docs: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Groups of documents with the same text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and a null text counts
    as empty.  Returns a row per input row: ``doc_id``, ``keep_id`` (the group's largest
    ``doc_id``), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the text).  One row of
    each group is kept; of rows that repeat its ``doc_id`` too, any one.  A null ``doc_id``
    comes before all others.

    The first pass marks the filter bits that two or more rows set, and shuffles only these bits'
    positions, combined within each task.  The second tests every row against them.  Only rows that
    pass, all true repeats and a few others, are shuffled and grouped by digest; the rest are
    unique for certain and go straight to the result.  A filter of up to ``most_blocks`` rows
    (64 MB) is sent to all executors.  A larger one is not: then each row's digest is shuffled once, to
    the one filter row with all its bits.
    """
    rows = cut(
        docs.select("doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    total = rows.count()
    blocks = max(-(-total * BITS_PER_ROW // BLOCK), 1)
    placed = rows.withColumn("block", _block(blocks))
    slots = placed.select("block", F.explode(F.array(*_slots())).alias("slot"))
    bitmaps = cut(
        slots.groupBy("block", "slot")
        .count()
        .filter("count > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg(F.col("slot").cast("long")).alias("bitmap"))
    )
    if blocks <= most_blocks:
        tested = placed.join(F.broadcast(bitmaps), "block", "left")
    else:
        sizes = placed.groupBy("block").agg(F.count("*").alias("uses"))
        tested = join_groups(placed, cut(sizes.join(bitmaps, "block", "left")), ["block"], "uses", total)
    suspect = _is_set(_slots()[0])
    for slot in _slots()[1:]:
        suspect = suspect & _is_set(slot)
    flagged = cut(tested.select("doc_id", "digest", "row", suspect.alias("suspect")))
    maybe = flagged.filter("suspect")
    groups = cut(
        maybe.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    )
    grouped = join_groups(maybe, groups, ["digest"], "group_size", total)
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    unique = flagged.filter("not suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    return unique.select(columns).unionByName(
        grouped.withColumn("keep_id", F.col("keep.doc_id")).withColumn("kept", F.col("row") == F.col("keep.row")).select(columns)
    )
