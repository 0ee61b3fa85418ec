"""Periodic runs: stretches of text that repeat the same words over and over."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import split_words, text_slices
from hearth.llm.suffixes import common_prefixes, suffix_array

RUN = "struct<start:long,length:long,period:long>"


class Positions:
    """Classes of positions, each an ordered list, that are united step by step."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.members: dict[int, list[int]] = {}

    def find(self, position: int) -> int:
        parent = self.parent
        root = parent.setdefault(position, position)
        while parent[root] != root:
            root = parent[root]
        while parent[position] != root:
            parent[position], position = root, parent[position]
        return root

    def unite(self, a: int, b: int) -> Iterator[tuple[int, int]]:
        """Makes one class of those of ``a`` and ``b``; yields the neighbours that were not in one before."""
        a, b = self.find(a), self.find(b)
        large, small = self.members.pop(a, [a]), self.members.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        self.parent[b] = a
        if 16 * len(small) < len(large):
            for position in small:
                at = bisect(large, position)
                if at:
                    yield large[at - 1], position
                if at < len(large):
                    yield position, large[at]
                large.insert(at, position)
        else:
            moved = set(small)
            large = sorted(large + small)
            yield from ((x, y) for x, y in zip(large, large[1:]) if (x in moved) != (y in moved))
        self.members[a] = large


def find_runs(words: np.ndarray, least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of each run in ``words`` (codes), in order.

    Classes hold the positions whose suffixes begin with the same words.  They are united
    from the longest common prefix down.  Two positions that become neighbours in a
    class, no further apart than the words they share, start a run with that distance as its
    period.
    """
    order = suffix_array(words)
    shared = common_prefixes(words, order)
    # A run shares its length less one period, so shorter prefixes cannot give one.
    least = -(-least_words * (least_times - 1) // least_times)
    steps = np.flatnonzero(shared >= least)
    steps = steps[np.argsort(-shared[steps], kind="stable")]
    text, positions, found = words.tolist(), Positions(), {}
    for a, b, words_shared in zip(order[steps - 1].tolist(), order[steps].tolist(), shared[steps].tolist()):
        for x, y in positions.unite(a, b):
            period = y - x
            length = words_shared + period
            if length < least_words or length < least_times * period or x and text[x - 1] == text[y - 1]:
                continue
            # Positions between the two can join at the same step; the smallest distance is the period.
            found[x, length] = min(period, found.get((x, length), period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _with_repeats(codes: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """The texts in which some ``words`` words in a row stand twice; only these can hold a run."""
    if len(codes) <= words:
        return np.zeros(0, np.int64)
    hashes = np.random.default_rng(7).integers(0, 1 << 63, int(codes.max()) + 1, np.uint64)[codes]
    rolled, reach = hashes, 1
    while reach < words:
        step = min(reach, words - reach)
        rolled = rolled[: len(rolled) - step] * np.uint64(0x9E3779B97F4A7C15) + (rolled[step:] ^ rolled[step:] >> np.uint64(31))
        reach += step
    whole = np.flatnonzero(owner[: len(rolled)] == owner[words - 1 :])
    own = rolled[whole] + owner[whole].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(own)
    again = order[1:][own[order[1:]] == own[order[:-1]]]
    return np.unique(owner[whole[again]])


def collapse(docs: DataFrame, least_words: int = 24, least_times: int = 3) -> DataFrame:
    """Documents with each periodic run cut down to its first period.

    A run is a stretch of at least ``least_words`` words that repeats its first ``period`` words at
    least ``least_times`` times, the last time perhaps in part, and that goes on as far as the
    text does so.  Words stand between ASCII white space.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Returns a row per input row: ``doc_id``, ``n_words``, ``runs`` (``start`` from
    0, ``length`` and ``period`` in words, in order) and ``text``: the words that stay, one blank
    between them.  A null text counts as empty.
    """
    seed = -(-least_words * (least_times - 1) // least_times)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in text_slices(batches):
            codes, begins, vocabulary = split_words(batch["text"])
            owner = np.repeat(np.arange(batch.num_rows), np.diff(begins))
            runs: list[list[dict[str, int]]] = [[]] * batch.num_rows
            stays = np.ones(len(codes), bool)
            for d in _with_repeats(codes, owner, seed).tolist():
                own = np.unique(codes[begins[d] : begins[d + 1]], return_inverse=True)[1]
                found = find_runs(own, least_words, least_times)
                runs[d] = [{"start": s, "length": n, "period": p} for s, n, p in found]
                for start, length, period in found:
                    stays[begins[d] + start + period : begins[d] + start + length] = False
            bounds = np.concatenate([[0], np.cumsum(stays)])[begins]
            words = pa.LargeListArray.from_arrays(pa.array(bounds), vocabulary.take(pa.array(codes[stays])))
            columns = [batch["doc_id"], pa.array(np.diff(begins)), pa.array(runs, pa.list_(run)), pc.binary_join(words, " ")]
            yield pa.RecordBatch.from_arrays(
                [*columns[:3], columns[3].cast(pa.string())], ["doc_id", "n_words", "runs", "text"]
            )

    return docs.select("doc_id", "text").mapInArrow(collapsed, f"doc_id long, n_words long, runs array<{RUN}>, text string")


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per row of :func:`collapse`: its number of runs, the run with the most repetitions, and checksums.

    The run has the greatest ``length`` by ``period``; of equal ones the first to start, then the
    one with the smallest period.  ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(r.length / r.period, -r.start, -r.period, r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (
        documents.withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("most.col2")).alias("start"),
            F.col("most.length").alias("length"),
            (-F.col("most.col3")).alias("period"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
        .withColumn("exponent_milli", F.expr("1000 * length div period"))
        .select("doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
    )
