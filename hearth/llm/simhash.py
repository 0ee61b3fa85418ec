"""Near-duplicate groups by SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, join_groups, text_slices
from hearth.llm.components import connected
from hearth.session import shuffle_partitions

#: Fingerprints that share one fixed part and are compared in one task at most; larger
#: sets are divided by further fixed parts.
GROUP_ROWS = 20_000
#: Node pairs that the trie walk holds at a time.
PAIRS = 1 << 18
LAST_ID = (1 << 63) - 1


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text``: bit b is set if over half of its word shingles
    (repeats count) have bit b set in their XXH64 with seed 42; 0 without any word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    votes = np.zeros(64, np.int64)
    total = len(words) - shingle + 1
    for start in range(0, total, 1 << 15):
        part = words[start : start + (1 << 15) + shingle - 1]
        hashes = np.array(
            [digest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(shingle)))], "<u8"
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "print"]
        )


def _parts(free: int, pieces: int) -> list[int]:
    """The set bits of ``free`` dealt into ``pieces`` runs, each as a signed 64-bit mask."""
    bits = [b for b in range(64) if free >> b & 1]
    runs = [bits[i * len(bits) // pieces : (i + 1) * len(bits) // pieces] for i in range(pieces)]
    return [int(np.uint64(sum(1 << b for b in run)).view(np.int64)) for run in runs if run]


def _fixed_parts(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once under every fixed part (``mask``, ``value``) it can share
    with a partner.

    Two fingerprints within ``distance`` bits agree on all of at least one of
    ``distance + 1`` parts, so pairs need only be sought among equal parts.  Where too
    many fingerprints share one, the same holds for the bits that are still free: these
    sets are divided by a further part, until none is too large or no bits are free.
    """
    pieces = distance + 1
    masks, done = _parts((1 << 64) - 1, pieces), None
    level = prints.select("*", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    while True:
        level = level.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        crowded = cut(level.groupBy("mask", "value").count().filter(F.col("count") > GROUP_ROWS).drop("count"))
        finer = {
            m: [p | m for p in _parts(~m & ((1 << 64) - 1), pieces)]
            for m in (r.mask for r in crowded.select("mask").distinct().collect())
        }
        finer = {m: parts for m, parts in finer.items() if parts}
        if not finer:
            return level if done is None else done.unionByName(level)
        rest = level.join(crowded, ["mask", "value"], "left_anti")
        done = rest if done is None else done.unionByName(rest)
        further = F.create_map(*(x for m, p in finer.items() for x in (F.lit(m), F.array(*map(F.lit, p)))))
        level = level.join(crowded, ["mask", "value"], "left_semi").withColumn("mask", F.explode(further[F.col("mask")]))
        level = level.dropDuplicates(["mask", "print"])  # parts taken in another order can add up to the same mask


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the sets of ``a[i]`` and ``b[i]``; a set's root is its first member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, up := root[root]):
            root = up


def trie_links(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first member of its set, where sets join all fingerprints
    of one ``group`` within ``distance`` bits, directly or over others.

    Rows are sorted by group and unsigned fingerprint, so every node of a group's binary
    trie is a range of rows.  Pairs of nodes are walked down together, a bit at a time.
    A pair that differs in more than ``distance`` bits so far is dropped; so is one whose
    rows are all in the same set already, which keeps dense groups cheap.
    """
    n = len(prints)
    root = np.arange(n)
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    ends = np.append(starts[1:], n)
    ones: dict[int, np.ndarray] = {}
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack += [(bit, pairs[:, PAIRS:]), (bit, pairs[:, :PAIRS])]
            continue
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        lo, hi, lo2, hi2, _ = pairs
        one_set = (changes[lo] == changes[hi - 1]) & (changes[lo2] == changes[hi2 - 1]) & (root[lo] == root[lo2])
        pairs = pairs[:, ~one_set]
        lo, hi, lo2, hi2, wrong = pairs
        leaves = (hi - lo == 1) & (hi2 - lo2 == 1)
        a, b = lo[leaves], lo2[leaves]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        root = _merge(root, a[near], b[near])
        lo, hi, lo2, hi2, wrong = pairs[:, ~leaves]
        if bit < 0 or not len(lo):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        mid, mid2 = hi - (count[hi] - count[lo]), hi2 - (count[hi2] - count[lo2])
        own = lo == lo2
        below = np.concatenate(
            [
                np.stack([lo, mid, mid2, hi2, wrong + 1]),
                np.stack([mid, hi, lo2, mid2, wrong + 1])[:, ~own],
                np.stack([lo, mid, lo2, mid2, wrong]),
                np.stack([mid, hi, mid2, hi2, wrong]),
            ],
            axis=1,
        )
        stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]))
    return root


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links from each fingerprint to the first of its set, for sorted rows of whole groups."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        mask, value, first = (rows[c].to_numpy() for c in ("mask", "value", "first"))
        prints = rows["print"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, value, mask))
        again = (mask[order][1:] == mask[order][:-1]) & (prints[order][1:] == prints[order][:-1])
        order = order[np.concatenate([[True], ~again])]  # a trie holds each fingerprint once
        mask, value, first, prints = mask[order], value[order], first[order], prints[order]
        group = np.concatenate([[0], np.cumsum((mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))])
        root = trie_links(group, prints, distance)
        moved = np.flatnonzero(root != np.arange(len(root)))
        columns = (first[moved], prints[moved].view(np.int64), first[root[moved]], prints[root[moved]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "print", "first2", "print2"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < GROUP_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
        others = np.flatnonzero((mask != mask[-1]) | (value != value[-1]))
        if len(others):
            yield linked(rows.slice(0, others[-1] + 1))
            held = rows.slice(others[-1] + 1).to_batches()
    if held:
        yield linked(pa.Table.from_batches(held))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in ``distance`` bits or fewer.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    input row: ``doc_id``, ``text_hash`` (XXH64 of the text), ``print`` (the fingerprint as
    a signed long), ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is the one document of its group that stays, which has that ``doc_id``).  A null text counts as empty; texts
    without words have fingerprint 0 and are linked like any other.  A null ``doc_id`` is
    grouped, but names a group only where all its members are null.  Repeated rows get
    equal results.
    """
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = cut(text.mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, text_hash long, print long"))
    prints = cut(
        rows.groupBy("print")
        .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_hash")).alias("least"), F.count("*").alias("copies"))
        .select("print", F.col("least.id").alias("first"), F.col("least.text_hash").alias("first_hash"), "copies")
    )
    parts = _fixed_parts(prints.select("print", "first"), distance)
    links = (
        parts.repartition(shuffle_partitions(docs.sparkSession), "mask", "value")
        .sortWithinPartitions("mask", "value")
        .mapInArrow(partial(_links, distance=distance), "first long, print long, first2 long, print2 long")
        .select(F.struct("first", "print").alias("a"), F.struct(F.col("first2").alias("first"), F.col("print2").alias("print")).alias("b"))
    )
    roots = connected(links).select(F.col("node.print").alias("print"), F.col("root.first").alias("root"))
    # The root of a group is its least fingerprint by smallest doc_id; the first document with it stays.
    groups = prints.join(roots, "print", "left").select(
        "print", "copies", F.coalesce("root", "first").alias("component_id"), F.when(F.col("root").isNull(), F.col("first_hash")).alias("kept_hash")
    )
    groups = cut(groups)
    return join_groups(rows, groups, ["print"], "copies", rows.count()).select(
        "doc_id",
        "text_hash",
        "print",
        F.when(F.col("component_id") != LAST_ID, F.col("component_id")).alias("component_id"),
        (F.coalesce("doc_id", F.lit(LAST_ID)).eqNullSafe(F.col("component_id")) & F.col("text_hash").eqNullSafe(F.col("kept_hash"))).alias("kept"),
    )
