"""Benchmark items that stand word for word in documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, keep_rows, split_words, text_slices
from hearth.llm.suffixes import narrow, suffix_array

#: Bytes of benchmark text that are sent to all executors and searched for at a time.
BLOCK_BYTES = 32 << 20
#: Digits, lower-case letters and bytes of other scripts stay; all else ends a word.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
STRETCHES = "array<struct<start:long,words:long>>"
LONGEST = "array<struct<item_id:string,words:long,start:long>>"
FOUND = f"doc_id long, text_hash long, n_words long, hits {STRETCHES}, items array<string>, longest {LONGEST}"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes, bounds and distinct words of ``texts``, as :func:`split_words` gives them, in lower
    case and without punctuation."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(WORD_BYTES))
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset))


@dataclass
class Block:
    """Items as their words' places in ``vocabulary``, one after another with -1 behind each.

    ``wanted`` is the length of the window that starts at each word, or 0 where none does.
    """

    names: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    owner: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Block:
        codes, begins, vocabulary = plain_words(items["text"].combine_chunks())
        lengths = np.diff(begins)
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        words = np.insert(codes.astype(np.int64), begins[1:], -1)
        left = np.concatenate([np.arange(n, -1, -1) for n in lengths]) if len(lengths) else np.zeros(0, int)
        size = np.minimum(lengths, window)[owner]
        return cls(np.array(items["item_id"].to_pylist(), object), vocabulary, words, owner, np.where(left >= size, size, 0))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class Shard:
    """The words of some documents, a 0 behind each document, and their suffix array."""

    words: np.ndarray
    begins: np.ndarray
    vocabulary: pa.Array
    order: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Shard:
        codes, begins, vocabulary = plain_words(texts)
        words = np.insert(codes.astype(np.int64) + 1, begins[1:], 0)
        return cls(words, begins + np.arange(len(begins)), vocabulary, suffix_array(words))

    def search(self, block: Block) -> tuple[np.ndarray, ...]:
        """For each suffix of the block's items, its longest match here (``length`` and ``place``),
        and the range of the suffix array that begins with its whole window."""
        known = pc.fill_null(pc.index_in(block.vocabulary, self.vocabulary), -2).to_numpy().astype(np.int64) + 1
        tests = np.append(known, -1)[block.words]
        length, place, first, last = np.zeros((4, len(tests)), np.int64)
        open_ = np.flatnonzero(tests > 0)
        low, high, depth = np.zeros(len(open_), np.int64), np.full(len(open_), len(self.order)), 0
        while len(open_):
            low, high = narrow(self.words, self.order, low, high, depth, tests[open_ + depth])
            found = low < high
            open_, low, high, depth = open_[found], low[found], high[found], depth + 1
            length[open_], place[open_] = depth, self.order[low]
            whole = block.wanted[open_] == depth
            first[open_[whole]], last[open_[whole]] = low[whole], high[whole]
        return length, place, first, last

    def found(self, block: Block) -> list[tuple]:
        """Per document the stretches of words in windows, the items they belong to, and the items
        whose longest match in all the documents here stands in this one."""
        length, place, first, last = self.search(block)
        documents = len(self.begins) - 1
        tests = np.flatnonzero(first < last)
        if not len(tests):
            return [([], [], [])] * documents
        # Equal windows of several items share a range, so no place is looked at once per item.
        keys, which = np.unique(np.stack([first[tests], last[tests], block.wanted[tests]]), axis=1, return_inverse=True)
        which = which.ravel()
        places = self.order[_spread(keys[0], keys[1] - keys[0])]
        window = np.repeat(np.arange(keys.shape[1]), keys[1] - keys[0])
        change = np.bincount(places, minlength=len(self.words) + 1) - np.bincount(
            places + keys[2][window], minlength=len(self.words) + 1
        )
        edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        hit_in = np.searchsorted(self.begins, starts, side="right") - 1
        starts, sizes = starts - self.begins[hit_in], ends - starts
        by_document = np.unique(np.stack([np.searchsorted(self.begins, places, side="right") - 1, window]), axis=1)
        by_window = np.argsort(which, kind="stable")
        items, bounds = block.owner[tests][by_window], np.searchsorted(which[by_window], np.arange(keys.shape[1] + 1))
        by_length = tests[np.lexsort([-length[tests], block.owner[tests]])]
        longest = by_length[np.unique(block.owner[by_length], return_index=True)[1]]
        longest_in = np.searchsorted(self.begins, place[longest], side="right") - 1
        best: dict[int, list[tuple]] = {}
        for d, name, words, at in zip(longest_in.tolist(), block.names[block.owner[longest]], length[longest], place[longest]):
            best.setdefault(d, []).append((name, int(words), int(at - self.begins[d])))
        result: list[tuple] = [([], [], [])] * documents
        cuts = np.searchsorted(by_document[0], np.arange(documents + 1))
        hits = np.searchsorted(hit_in, np.arange(documents + 1))
        for d in np.unique(by_document[0]).tolist():
            own = np.unique(np.concatenate([items[bounds[w] : bounds[w + 1]] for w in by_document[1][cuts[d] : cuts[d + 1]]]))
            part = slice(hits[d], hits[d + 1])
            names = sorted({n for n in block.names[own] if n is not None})
            result[d] = list(zip(starts[part].tolist(), sizes[part].tolist())), names, best.get(d, [])
        return result


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Block]:
    """The items in blocks of about ``block_bytes``, each of which is read when it is needed."""
    items = cut(benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text").distinct())
    count = max(-(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes), 1)
    for number in range(count):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield Block.of(part.toArrow(), window)


def _scan(rows: DataFrame, block: Block, only_hits: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
        longest = pa.list_(pa.struct([("item_id", pa.string()), ("words", pa.int64()), ("start", pa.int64())]))
        for batch in text_slices(batches):
            shard = Shard.of(batch["text"])
            hits, items, best = zip(*shard.found(shared.value))
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                pa.array(np.diff(shard.begins) - 1),
                pa.array([[{"start": a, "words": n} for a, n in own] for own in hits], stretch),
                pa.array(items, pa.list_(pa.string())),
                pa.array([[{"item_id": i, "words": n, "start": a} for i, n, a in own] for own in best], longest),
            ]
            found = pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "hits", "items", "longest"])
            yield found.filter(pc.greater(pc.list_value_length(found["hits"]), 0)) if only_hits else found

    return rows.mapInArrow(scanned, FOUND)


def matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where the words of ``benchmark`` items stand in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  An item matches where ``window`` of its words stand in a row, or all
    of them if it has fewer; case and ASCII punctuation don't count.  Returns a row per input row:
    ``doc_id``, ``text_hash`` (XXH64 of the text), ``n_words``, ``n_hit`` (words inside a match),
    ``hits`` (their stretches: ``start`` from 0 and ``words``), ``items`` (the matching items' ids as
    sorted strings, each once) and ``longest`` (for :func:`longest_matches`).  A null text
    has no words; an item with a null id matches but is not listed.

    Each task sorts the suffixes of its documents, some MB of text at a time, and looks
    every suffix of every item up in them by binary search.  A benchmark of more than
    ``block_bytes`` is searched for in blocks, each with a pass over the documents, so
    that no executor holds more than one.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    blocks = _blocks(benchmark, window, block_bytes)
    found = _scan(rows, next(blocks), False)
    more = [cut(_scan(rows, block, True).dropDuplicates(["doc_id", "text_hash"])) for block in blocks]
    if more:
        every = reduce(DataFrame.unionByName, more).groupBy(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"))
        others = every.agg(
            F.flatten(F.collect_list("hits")).alias("other_hits"),
            F.flatten(F.collect_list("items")).alias("other_items"),
            F.flatten(F.collect_list("longest")).alias("other_longest"),
        )
        same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash"))
        both = lambda own, other: F.when(F.col(other).isNull(), F.col(own)).otherwise(F.concat(own, other))
        found = found.join(others, same, "left").select(
            "doc_id",
            "text_hash",
            "n_words",
            _merged(both("hits", "other_hits")).alias("hits"),
            F.array_sort(F.array_distinct(both("items", "other_items"))).alias("items"),
            both("longest", "other_longest").alias("longest"),
        )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit.words)
    return found.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "hits", "items", "longest")


def _merged(hits):
    """Stretches of several searches as one sorted list without overlaps."""
    end = lambda hit: hit.start + hit.words

    def joined(done, hit):
        last = F.element_at(done, -1)
        overlaps = (F.size(done) > 0) & (F.coalesce(end(F.try_element_at(done, F.lit(-1))), F.lit(-1)) >= hit.start)
        wider = F.struct(last.start.alias("start"), (F.greatest(end(last), end(hit)) - last.start).alias("words"))
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.array().cast(STRETCHES), joined)


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a match of a benchmark item; see :func:`matches`."""
    return keep_rows(docs, matches(docs, benchmark, window), F.col("n_hit") == 0)


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The longest verbatim match of each item that :func:`matches` finds: ``item_id``, ``words``,
    ``doc_id`` and ``start``; of equally long ones, that in the smallest ``doc_id``."""
    found = matches(docs, benchmark, window).select("doc_id", F.explode("longest").alias("match"))
    best = F.min(F.struct((-F.col("match.words")).alias("less"), "doc_id", "match.start"))
    return found.groupBy("match.item_id").agg(best.alias("best")).select(
        "item_id", (-F.col("best.less")).alias("words"), "best.doc_id", "best.start"
    )
