"""Spelling variants: rare words that are one letter away from a much more common one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, text_slices
from hearth.session import shuffle_partitions

#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Filter bits per word, in blocks of 64 bits, and blocks that are broadcast at a time (32 MB).
BITS_PER_WORD, MOST_BLOCKS = 24, 1 << 22
#: Edited words that are looked up at a time.
PROBES = 1 << 17
FACTOR = 0x9E3779B97F4A7C15


def vocabulary(docs: DataFrame, least_letters: int = 7, least_uses: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of uses in ``docs.text``, of all words that are long and common enough.

    Words are runs of A-Z, a-z and the Latin letters from U+00C0 to U+00FF, with A-Z in lower case.
    """
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % max(least_letters, 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in text_slices(batches):
            counts.update(pattern.findall("\n".join(pc.ascii_lower(batch["text"].drop_null()).to_pylist())))
            if len(counts) > COUNTED:
                yield flush()
        yield flush()

    words = docs.select("text").mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_uses)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each word length, in parts of a bounded number of letters, and their code points."""
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        step = max(PROBES // length, 1)
        for at in range(0, len(own), step):
            part = batch.take(pa.array(own[at : at + step]))
            yield part, _letters(part["word"].to_pylist())


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, FACTOR, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass(frozen=True)
class Filters:
    """Where each word length has its filter among all blocks: its first block and how many it has."""

    first: dict[int, int]
    size: dict[int, int]

    def slots(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, known by its weighed sum of letters, and its bits there."""
        mixed = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(FACTOR)
        blocks = ((mixed >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)).astype(np.int64) + self.first[length]
        one, low = np.uint64(1), np.uint64(63)
        bits = one << (mixed & low)
        for shift in (6, 12, 18):
            bits |= one << (mixed >> np.uint64(shift) & low)
        return blocks, bits


def _bits_of_words(batches: Iterator[pa.RecordBatch], filters: Filters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, letters in _by_length(batch):
            length = letters.shape[1]
            blocks, bits = filters.slots(letters @ _powers(length), length)
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(bits.view(np.int64))], ["block", "bits"])


def _positives(
    batches: Iterator[pa.RecordBatch], filters: Filters, begin: int, table: np.ndarray, alphabet: list[int]
) -> Iterator[pa.RecordBatch]:
    """Edited words that the part of the filters from block ``begin`` on may hold.

    A word is edited by leaving out one letter, or by replacing one with a later letter of
    the alphabet; so each two words with one difference meet once.
    """

    def held(sums: np.ndarray, length: int) -> np.ndarray:
        blocks, bits = filters.slots(sums, length)
        blocks -= begin
        inside = (blocks >= 0) & (blocks < len(table))
        return inside & (table[np.where(inside, blocks, 0)] & bits == bits)

    def touched(length: int) -> bool:
        return length in filters.first and filters.first[length] < begin + len(table) and filters.first[length] + filters.size[length] > begin

    for batch in batches:
        for part, letters in _by_length(batch):
            length = letters.shape[1]
            words, powers, found = part["word"].to_pylist(), _powers(length), []
            weighed = letters * powers
            total = weighed.sum(axis=1, dtype=np.uint64)[:, None]
            if touched(length - 1):
                until = np.cumsum(weighed, axis=1, dtype=np.uint64)
                shorter = until - weighed + (total - until) * np.uint64(pow(FACTOR, -1, 1 << 64))
                # Of equal letters in a row, leaving out the last one is enough.
                once = np.concatenate([letters[:, 1:] != letters[:, :-1], np.ones((len(words), 1), bool)], axis=1)
                for row, at in zip(*np.nonzero(held(shorter, length - 1) & once)):
                    found.append((row, words[row][:at] + words[row][at + 1 :]))
            if touched(length):
                for letter in alphabet:
                    rows, places = np.nonzero(letters < letter)
                    changed = total[rows, 0] + (np.uint64(letter) - letters[rows, places]) * powers[places]
                    hits = np.flatnonzero(held(changed, length))
                    for row, at in zip(rows[hits], places[hits]):
                        found.append((row, words[row][:at] + chr(letter) + words[row][at + 1 :]))
            if found:
                rows, near = zip(*found)
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([part["word"], part["n"], pa.array(near)], ["word", "n", "near"])


def near_words(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Pairs of ``words`` (distinct ``word``, with ``n``) that one inserted, deleted or replaced letter
    tells apart: ``word``, ``n``, ``near`` and ``near_n``, each pair once.

    Each word length has a blocked Bloom filter of its words.  The edits of every word are looked up
    there, and only those that a filter may hold are shuffled to be matched with the words themselves,
    which removes false positives.  Filters of more than ``most_blocks`` blocks together are
    broadcast and looked up in parts, one after another, so executors hold a bounded part.
    """
    spark = words.sparkSession
    sizes = {r.length: -(-r["count"] * BITS_PER_WORD // 64) for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    first, total = {}, 0
    for length in sorted(sizes):
        first[length], total = total, total + sizes[length]
    filters = Filters(first, sizes)
    alphabet = sorted(ord(r.letter) for r in words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect())
    bits = words.select("word").mapInArrow(lambda batches: _bits_of_words(batches, filters), "block long, bits long")
    bits = cut(bits.groupBy("block").agg(F.bit_or("bits").alias("bits")))
    found = None
    for begin in range(0, max(total, 1), most_blocks):
        part = bits.filter(F.col("block").between(begin, begin + most_blocks - 1)).toArrow()
        table = np.zeros(min(most_blocks, max(total - begin, 1)), np.uint64)
        table[part["block"].to_numpy() - begin] = part["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(table)
        look_up = lambda batches, begin=begin, shared=shared: _positives(batches, filters, begin, shared.value, alphabet)
        maybe = words.select("word", "n").mapInArrow(look_up, "word string, n long, near string")
        found = maybe if found is None else found.unionByName(maybe)
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def variants(
    docs: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10, most_blocks: int = MOST_BLOCKS
) -> DataFrame:
    """The usual form of each word in ``docs`` that looks like a slip of a more common one.

    ``docs`` has ``text``; other columns are ignored, and null texts have no words.  Returns a row per word
    of :func:`vocabulary`: ``word``, its uses ``n``, ``n_near`` (words that differ in one letter),
    ``form`` (of these the most common one, the first in code-point order among equals, if it has
    ``times`` times as many uses or more, else null), its uses ``form_n``, and ``root``: the last word
    that one gets to from form to form, or the word itself.
    """
    words = cut(vocabulary(docs, least_letters, least_uses).repartition(shuffle_partitions(docs.sparkSession), "word"))
    pairs = cut(near_words(words, most_blocks))
    both = pairs.unionByName(
        pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    known = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    usual = form_n >= times * F.col("n")
    rows = cut(
        words.join(known, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, form_n).alias("form_n"),
        )
    )
    # Uses grow tenfold from form to form, and each round doubles the steps, so few rounds are needed.
    steps = cut(rows.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return rows.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
