"""Passages that recur across documents, found with sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut, join_groups, split_words, text_slices
from hearth.session import shuffle_partitions

#: An odd number whose powers weigh the words of a suffix.
BASE = 0x9E3779B97F4A7C15
#: The order of suffixes: those that begin alike and go on alike are neighbours.
SORTED = ("key", "left", "context", "row", "at")
EXTENDED = "row long, at int, left boolean, more int, mark long, key long, context binary"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-case word of all texts, and where each text's words begin."""
    codes, begins, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    known = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)
    return (known[codes] if len(codes) else np.zeros(0, np.uint64)), begins


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _least_of(values: np.ndarray, width: int, least=np.minimum) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = least(values[:-reach], values[reach:]), 2 * reach
    return least(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * _powers(BASE, len(words)))])
    hashes = (sums[size:] - sums[:-size]) * _powers(pow(BASE, -1, 1 << 64), count)
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(BASE)
    return hashes ^ hashes >> np.uint64(29)


def minimisers(words: np.ndarray, seed: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes start that are kept, and a hash of the first ``seed`` words of each.

    Of any ``window`` suffixes in a row the one with the least hash is kept, so equal passages
    of ``seed + window - 1`` words keep an equal suffix, wherever they stand.  In a stretch
    that repeats a few words over and over, the first, the last and one in ``window`` are enough.
    """
    hashes = stretch_hashes(words, seed)
    count = len(hashes)
    if not count:
        return np.zeros(0, int), hashes
    if count <= window:
        kept = hashes == hashes.min()
    else:
        least = _least_of(hashes, window)
        padded = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
        kept = _least_of(padded, window, np.maximum) == hashes
    for period in range(1, min(5, (count + 1) // 2)):
        again = hashes[period:] == hashes[:-period]
        kept[period:-period] &= ~(again[:-period] & again[period:]) | (np.arange(period, count - period) % window == 0)
    at = np.flatnonzero(kept)
    return at, hashes[at]


def _suffixes(batches: Iterator[pa.RecordBatch], seed: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, begins = _word_hashes(batch["text"])
        found = [minimisers(words[a:b], seed, window) for a, b in zip(begins[:-1], begins[1:])]
        times = [len(at) for at, _ in found]
        rows = pa.array(np.repeat(np.arange(batch.num_rows), times))
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"].take(rows),
                batch["doc_id"].take(rows),
                pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                pa.array(np.concatenate([key for _, key in found]).view(np.int64)),
            ],
            ["row", "doc_id", "at", "key"],
        )


def _contexts(batches: Iterator[pa.RecordBatch], seed: int, reach: int) -> Iterator[pa.RecordBatch]:
    """For each suffix asked for, the hashes of the words before it (nearest first) or of those
    after its first ``seed`` words, four bytes a word."""
    names = ["key", "left", "row", "at", "context"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()]
    for batch in text_slices(batches):
        words, begins = _word_hashes(batch["text"])
        words = words.astype(np.uint32)
        found = []
        for row, begin, end, asks in zip(batch["row"].to_pylist(), begins[:-1], begins[1:], batch["asks"].to_pylist()):
            own = words[begin:end]
            for a in asks:
                at, key = a["at"], a["key"]
                if a["left"]:
                    found.append((key, True, row, at, own[max(at - reach, 0) : at][::-1].tobytes()))
                if a["right"]:
                    found.append((key, False, row, at, own[at + seed : at + seed + reach].tobytes()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)


def _extended(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """How many words each sorted suffix shares with the nearer of its neighbours, and a ``mark``
    of those words, equal where they are.

    The first and the last suffix come with their ``key`` and ``context``, since they have
    another neighbour in the task before or after.
    """

    def edge(batch: pa.RecordBatch, at: int) -> pa.RecordBatch:
        own = batch.slice(at, 1)
        nothing = [pa.array([0], pa.int32()), pa.array([0], pa.int64())]
        columns = [own["row"], own["at"], own["left"], *nothing, own["key"], own["context"]]
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "at", "left", "more", "mark", "key", "context"]
    powers = _powers(BASE, reach)
    last: tuple | None = None
    before: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if before is None:
            yield edge(batch, 0)
        before = batch
        texts = batch["context"].to_pylist()
        lengths = np.array([len(t) // 4 for t in texts])
        words = np.frombuffer(b"".join(t.ljust(4 * reach, b"\0") for t in texts), np.uint32).reshape(-1, reach)
        keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("key", "left", "row", "at")], axis=1)
        if last is not None:
            keys, words, lengths = (np.concatenate([a, b]) for a, b in zip(last, (keys, words, lengths)))
        same = (keys[1:, :2] == keys[:-1, :2]).all(axis=1)
        shared = np.minimum(np.cumprod(words[1:] == words[:-1], axis=1).sum(axis=1), np.minimum(lengths[1:], lengths[:-1]))
        shared = np.where(same, shared, 0)
        more = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
        sums = np.add.accumulate(words * powers, axis=1)
        marks = np.where(more > 0, sums[np.arange(len(more)), more - 1], np.uint64(0))
        columns = [pa.array(keys[:, 2]), pa.array(keys[:, 3].astype(np.int32)), pa.array(keys[:, 1] > 0)]
        columns += [pa.array(more.astype(np.int32)), pa.array(marks.view(np.int64))]
        columns += [pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)
        last = keys[-1:], words[-1:], lengths[-1:]
    if before is not None:
        yield edge(before, before.num_rows - 1)


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The hash of each ``size`` words in a row of the stretches asked for."""
    names = ["window", "row", "at", "unsure", "first_id"]
    for batch in text_slices(batches):
        words, begins = _word_hashes(batch["text"])
        for row, begin, end, asks in zip(batch["row"].to_pylist(), begins[:-1], begins[1:], batch["asks"].to_pylist()):
            own = words[begin:end]
            for a in asks:
                hashes = stretch_hashes(own[a["start"] : a["start"] + a["words"]], size)
                count = len(hashes)
                columns = [
                    pa.array(hashes.view(np.int64)),
                    pa.array(np.full(count, row)),
                    pa.array(np.arange(a["start"], a["start"] + count)),
                    pa.array(np.full(count, a["unsure"])),
                    pa.array([a["first_id"]] * count, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)


def _common_stretches(texts: DataFrame, asked: DataFrame, least_words: int) -> DataFrame:
    """The parts of ``unsure`` stretches of which each ``least_words`` words in a row stand in another
    row's stretch too: ``row``, ``start``, ``words`` and ``first_id``."""
    asks = asked.groupBy("row").agg(F.collect_set(F.struct("start", "words", "unsure", "first_id")).alias("asks"))
    windows = cut(
        texts.select("row", "text")
        .join(asks, "row")
        .mapInArrow(
            partial(_windows, size=least_words), "window long, row long, at long, unsure boolean, first_id long"
        )
    )
    held = windows.groupBy("window").agg(
        F.min("row").alias("low"),
        F.max("row").alias("high"),
        F.min("first_id").alias("first_id"),
        F.count_if("unsure").alias("uses"),
    )
    held = cut(held.filter("low < high and uses > 0").drop("low", "high"))
    unsure = windows.filter("unsure").select("window", "row", "at")
    found = join_groups(unsure, held, ["window"], "uses", unsure.count()).dropDuplicates(["row", "at"])
    order = Window.partitionBy("row").orderBy("at")
    found = found.withColumn("stretch", F.col("at") - F.row_number().over(order))
    return found.groupBy("row", "stretch").agg(
        F.min("at").alias("start"), (F.count("*") + least_words - 1).alias("words"), F.min_by("first_id", "at").alias("first_id")
    )


def repeated(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` words or more that stand in more than one document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    passage of a document: ``doc_id``, ``start`` and ``words`` (in words between ASCII white
    space, from 0, without regard to A-Z or a-z) and ``first_id``, the smallest ``doc_id``
    found with the same passage.  Where passages shared with different documents overlap by
    ``least_words - 1`` words or more, they are one passage, and ``first_id`` has its
    first ``least_words`` words.  So each ``least_words`` words in a row of a passage stand in
    another document too.  Documents without one, and null or short texts, have no row.
    Rows that repeat a ``doc_id`` and text count as one document; a null ``doc_id`` stays null.

    Only suffixes at content-selected places are kept.  Those with a beginning found in
    one document alone are dropped at once; of the rest, neighbours in a document form
    a run.  Near the ends of runs, the suffixes are sorted with all others that begin
    alike and compared with their neighbours, to the right and to the left, which gives
    the passage its exact ends.  A passage that another document has with the same ends is
    sure.  Others may be put together from matches with several documents, so their
    words are looked up, ``least_words`` at a time, in one copy of every passage.
    """
    seed = least_words // 2 + 1  # not below the window, so that the suffixes of a run cover its words
    window = least_words - seed + 1
    reach = seed + window
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(row, "doc_id", "text")
    suffixes = cut(
        texts.mapInArrow(partial(_suffixes, seed=seed, window=window), "row long, doc_id long, at int, key long")
    )
    begun = suffixes.groupBy("key").agg(F.count("*").alias("uses"), F.min("row").alias("low"), F.max("row").alias("high"))
    begun = cut(begun.filter("low < high").drop("low", "high"))
    shared = join_groups(suffixes, begun, ["key"], "uses", suffixes.count())
    order = Window.partitionBy("row").orderBy("at")
    gap = F.col("at") - F.lag("at").over(order)
    run = F.last(F.when(F.col("starts"), F.col("at")), ignorenulls=True).over(order)
    last = F.first(F.when(F.col("ends"), F.col("at")), ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    # A match that reaches beyond the first or last suffix of a run keeps a suffix within a window of it.
    shared = cut(
        shared.drop("uses")
        .withColumn("gap", gap)
        .filter("gap is null or gap > 0")  # a repeated row has every suffix twice
        .withColumn("starts", F.col("gap").isNull() | (F.col("gap") > window))
        .withColumn("ends", F.coalesce(F.lead("starts").over(order), F.lit(True)))
        .withColumn("run", run)
        .withColumn("last", last)
        .select("*", (F.col("at") - F.col("run") < window).alias("left"), (F.col("last") - F.col("at") < window).alias("right"))
        .drop("gap", "starts", "ends")
    )
    sides = shared.groupBy("key").agg(F.max("left").alias("left"), F.max("right").alias("right"), F.count("*").alias("uses_here"))
    sides = cut(sides.filter(F.col("left") | F.col("right")))
    asked = join_groups(shared.select("row", "at", "key"), sides, ["key"], "uses_here", shared.count())
    asks = asked.groupBy("row").agg(F.collect_list(F.struct("at", "key", "left", "right")).alias("asks"))
    extend = partial(_extended, reach=reach)
    # Dealt by ranges of the order itself, so that a frequent beginning fills many tasks.
    inside = cut(
        texts.select("row", "text")
        .join(asks, "row")
        .mapInArrow(partial(_contexts, seed=seed, reach=reach), "key long, left boolean, row long, at int, context binary")
        .repartitionByRange(shuffle_partitions(docs.sparkSession), *SORTED)
        .sortWithinPartitions(*SORTED)
        .mapInArrow(extend, EXTENDED)
    )
    # Neighbours in two tasks: the first and last suffixes of all tasks, two a task, in the same order.
    edges = inside.filter(F.col("context").isNotNull()).select("key", "left", "row", "at", "context")
    across = edges.repartition(1).sortWithinPartitions(*SORTED).mapInArrow(extend, EXTENDED)
    longest = F.struct("more", "mark")
    more = (
        inside.unionByName(across)
        .groupBy("row", "at")
        .agg(F.max(F.when(F.col("left"), longest)).alias("before"), F.max(F.when(~F.col("left"), longest)).alias("after"))
    )
    # How far a suffix takes its run to the left or right, from which place, and a mark of the words.
    before = F.struct((F.col("run") - F.col("at") + F.col("before.more")).alias("more"), F.col("at") - F.col("run"), "before.mark")
    after = F.struct((F.col("at") - F.col("last") + F.col("after.more")).alias("more"), F.col("last") - F.col("at"), "after.mark")
    runs = (
        shared.join(more, ["row", "at"], "left")
        .groupBy("row", "run", "last")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max(F.when(F.col("left"), before)).alias("before"),
            F.max(F.when(F.col("right"), after)).alias("after"),
            F.bit_xor(F.xxhash64("key", F.col("at") - F.col("run"))).alias("inner"),
        )
    )
    start = (F.col("run") - F.col("before.more")).cast("long")
    stop = F.col("last") + seed + F.col("after.more")
    passage = F.xxhash64("inner", "before", "after", F.col("last") - F.col("run"))
    found = cut(
        runs.select("row", "doc_id", start.alias("start"), (stop - start).cast("long").alias("words"), passage.alias("passage"))
        .filter(F.col("words") >= least_words)
    )
    copies = found.groupBy("passage").agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("first_id"), F.min("row").alias("low"), F.max("row").alias("high")
    )
    copies = cut(copies.select("passage", "uses", "first_id", "low", (F.col("low") == F.col("high")).alias("unsure")))
    found = cut(join_groups(found, copies, ["passage"], "uses", found.count()))
    sure = found.filter("not unsure").select("doc_id", "start", "words", "first_id")
    if not found.filter("unsure").limit(1).count():
        return sure
    mended = _common_stretches(texts, found.filter("row = low"), least_words)
    owners = found.filter("unsure").select("row", "doc_id").distinct()
    return sure.unionByName(mended.join(owners, "row").select("doc_id", "start", "words", "first_id"))
