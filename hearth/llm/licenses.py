"""License notices in documents, found in spite of small edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hearth.llm.common import text_slices

#: Lower-case letters, digits and bytes of other scripts stay; all else ends a word.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A short notice in lower-case words, its label, and the letter edits it allows.

    The word ``telling``, if any, must stand as it is, since an edit there turns the name of
    one license into that of another.
    """

    label: str
    phrase: str
    edits: int
    telling: str = ""

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """Pieces of the phrase with their places; of a text with ``edits`` changes, one is intact."""
        text, pieces = self.phrase.encode(), self.edits + 1
        bounds = [i * len(text) // pieces for i in range(pieces + 1)]
        return [(a, text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        """The phrase as whole words with at most ``edits`` insertions, deletions and changes."""
        return regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(self.phrase.encode()), self.edits))


NOTICES = (
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("apache-2", "apache license version 2", 2, "2"),
    Notice("apache-2", "licensed under the apache license version 2", 3),
    Notice("cc-by-nc", "cc by nc", 1, "nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("mpl-2", "mozilla public license version 2", 2),
    Notice("reserved", "all rights reserved", 1),
    Notice("mit", "license identifier mit", 2, "mit"),
    Notice("apache-2", "license identifier apache 2 0", 2, "apache"),
    Notice("bsd", "license identifier bsd", 2, "bsd"),
    Notice("gpl", "license identifier gpl", 2, "gpl"),
    Notice("lgpl", "license identifier lgpl", 2, "lgpl"),
    Notice("mpl-2", "license identifier mpl 2 0", 2, "mpl"),
    Notice("isc", "license identifier isc", 2, "isc"),
    Notice("bsd", "bsd 2 clause license", 1, "bsd"),
    Notice("bsd", "bsd 3 clause license", 1, "bsd"),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "gnu lgpl", 0),
    Notice("isc", "isc license", 1, "isc"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 5),
)


def find_notices(text: str | None, notices: tuple[Notice, ...]) -> tuple[int, list[tuple[str, int, int, int, float, str]]]:
    """The number of words in ``text`` and the places of ``notices`` in it.

    A place has the notice's label, its number, its first word, its edits, its similarity
    (1 without edits) and the words that stand there.  Places of one notice do not overlap
    unless both are exact.
    """
    words = (text or "").encode().translate(WORD_BYTES).split()
    plain = b" %b " % b" ".join(words)
    found = []
    for number, notice in enumerate(notices):
        phrase, edits = notice.phrase.encode(), notice.edits
        starts = set()
        for offset, seed in notice.seeds:
            at = plain.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = plain.find(seed, at + 1)
        covered = counted = blanks = 0
        exact = {s for s in starts if s > 0 and plain[s - 1 : s + len(phrase) + 1] == b" %b " % phrase}
        for start in sorted(starts):
            if start in exact:
                span = (start, start + len(phrase), 0)
            elif not edits or start < covered - edits or any(s in exact for s in range(start - edits, start + edits + 1)):
                continue
            else:
                window = max(start - edits - 1, 0), start + len(phrase) + 2 * edits + 2
                match = notice.pattern.search(plain, max(window[0], covered - 1, 0), window[1])
                if not match or notice.telling and notice.telling.encode() not in match.group().split():
                    continue
                span = (*match.span(), sum(match.fuzzy_counts))
            covered = max(covered, span[1])
            # Counted on from the last place, which can lie a few letters further on.
            blanks += plain.count(b" ", counted, span[0]) - plain.count(b" ", span[0], counted)
            counted = span[0]
            place = blanks - 1
            quoted = plain[span[0] : span[1]].decode(errors="replace")
            found.append((notice.label, number, place, span[2], 1 - span[2] / len(phrase), quoted))
    return len(words), found


PLACE = "struct<label:string,notice:int,word:long,edits:int,similarity:double,quoted:string>"


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """License notices in each document: ``doc_id``, ``n_words`` and ``places``, an array of places.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A row per input row,
    with no places where there are none; a null text counts as empty.  ``notice`` is the
    number of the notice in ``notices`` and ``word`` its first word, counted from 0.
    """
    kinds = [("label", pa.string()), ("notice", pa.int32()), ("word", pa.int64()), ("edits", pa.int32())]
    kinds += [("similarity", pa.float64()), ("quoted", pa.string())]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [find_notices(t, notices) for t in batch["text"].to_pylist()]
            places = [[dict(zip([k for k, _ in kinds], p)) for p in places] for _, places in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array(places, pa.list_(pa.struct(kinds)))],
                ["doc_id", "n_words", "places"],
            )

    return docs.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, n_words long, places array<{PLACE}>")
