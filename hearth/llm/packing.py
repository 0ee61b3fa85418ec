"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hearth.llm.common import split_words, text_slices

#: Distinct words whose tokens a worker remembers.
WORDS = 300_000
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _ends_in_letter_or_digit(word: bytes) -> bool:
    """Whether punctuation after ``word`` is a token run of its own; after any other sign it is not."""
    return word[-1:].isalnum() or word[-1:] >= b"\x80" and unicodedata.category(word.decode()[-1])[0] in "LN"


class WordTokens(dict):
    """Token ids, packed as little-endian 32-bit numbers, by lower-case word in UTF-8.

    For vocabularies that drop white space and join no tokens across it, so that a
    text's ids are those of its words one after another; most words recur, and a lookup
    costs far less than tokenising again.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and _ends_in_letter_or_digit(stem):
            ids = self[stem] + self[word[len(stem) :]]
        elif (plain := self.tokenizer.normalizer.normalize_str(word.decode())).isalpha():
            letters = plain.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        else:
            ids = self.whole(word.decode())
        if len(self) >= WORDS:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text; a text that spells a special token is encoded whole."""
        codes, begins, words = split_words(pc.ascii_lower(texts))
        known = pa.array([self[w.encode()] for w in words.to_pylist()], pa.large_binary())
        ids = known.take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset :][: len(codes) + 1][begins] if len(codes) else begins
        data = memoryview(ids.buffers()[2] or b"")
        packed = [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)):
            packed[i] = self.whole(texts[int(i)].as_py())
        return packed


@cache
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


class OpenSequences:
    """Best-fit over a fixed number of open sequences.

    ``free`` is a set of bits: bit f is set while an open sequence has f free tokens.  A
    piece goes where the least room is left over; with no room anywhere it opens a new
    sequence, and if all are in use, the fullest closes first.
    """

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.free, self.by_free, self.open = 0, {}, 0

    def _take(self, room: int) -> int:
        found = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece of ``length`` tokens, and its offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.next
            self.next += 1
            if self.open >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        left = room - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def pack(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, open_sequences: int = 1024
) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens, as rows of the pieces they hold.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is its
    token ids and then ``end_id``; a null or empty text is ``end_id`` alone.  Only longer
    documents are cut, into pieces of ``capacity`` tokens and a rest.  Every piece keeps
    its ``ids`` (32-bit little-endian), its place in its document (``piece``, ``start``,
    ``length``) and in its sequence (``sequence_id``, ``offset``).  A repeated row is packed
    again.  Each task fills its own sequences as its documents come by, without a
    shuffle, so only the last few of a task stay part-filled.

    ``tokenizer`` is a file of the ``tokenizers`` library whose vocabulary ends words
    at white space; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = array("I", [end_id]).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), word_tokens(path).of(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part, *bins.place(len(part) // 4)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in SCHEMA.split(", ")]
            )

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
