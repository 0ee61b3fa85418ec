"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import text_slices

#: Components of a profile; random profiles have cosines of about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 512
#: Letters of one n-gram.
ORDER = 3
#: n-gram vectors that a worker remembers.
GRAMS = 50_000


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, or 0 for other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


@cache
def _letter_vector(code: int) -> np.ndarray:
    """A random vector of +1 and -1 that belongs to a letter, or to the gap between words."""
    return np.random.default_rng([code, 11]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


class Grams:
    """The n-gram vectors met so far: letter vectors bound by product, after a rotation of
    each by its place, which keeps their order."""

    def __init__(self) -> None:
        self.codes, self.vectors = np.zeros(0, np.int64), np.zeros((0, DIMENSIONS), np.int8)

    def of(self, grams: np.ndarray) -> np.ndarray:
        """The vectors of sorted, distinct ``grams``."""
        at = np.searchsorted(self.codes, grams)
        new = grams[np.append(self.codes, -1)[at] != grams]
        if len(new):
            if len(self.codes) + len(new) > GRAMS:
                self.codes, self.vectors, new = self.codes[:0], self.vectors[:0], grams
            bound = np.ones((len(new), DIMENSIONS), np.int8)
            for place in range(ORDER):
                letters, which = np.unique(new >> 21 * place & 0x1FFFFF, return_inverse=True)
                bound *= np.stack([np.roll(_letter_vector(int(c)), place) for c in letters])[which]
            order = np.argsort(codes := np.concatenate([self.codes, new]))
            self.codes, self.vectors = codes[order], np.concatenate([self.vectors, bound])[order]
            at = np.searchsorted(self.codes, grams)
        return self.vectors[at]


_grams = Grams()


def _letters_of(text: str | None) -> np.ndarray:
    """The lower-case letter, or 0, at each place of ``text``."""
    return _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]


def profile(text: str | None) -> np.ndarray | None:
    """The bundled n-gram vectors of the whole ``text`` at unit length; None without letters."""
    codes = _letters_of(text)
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes, [0]]).astype(np.int64)
    codes = codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])]  # a gap counts once
    grams = codes[: len(codes) - ORDER + 1].copy()
    for place in range(1, ORDER):
        grams |= codes[place : len(codes) - ORDER + 1 + place] << 21 * place
    grams, counts = np.unique(grams, return_counts=True)
    bundle = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(grams), GRAMS // 10):
        part = slice(at, at + GRAMS // 10)
        bundle += counts[part].astype(np.float32) @ _grams.of(grams[part]).astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def learn(docs: DataFrame, usable: Column, documents: int = 4000) -> dict[str, np.ndarray]:
    """A profile per value of ``lang``: the bundled profiles of its documents.

    Only ``usable`` rows with a ``lang`` count.  Of each language about ``documents`` rows at
    most are read, chosen by a hash of ``doc_id`` and text length; this bound keeps
    learning as fast on a large corpus as on a small one.
    """
    known = docs.filter(F.coalesce(usable, F.lit(False)) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    chance = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 << 30)) / (1 << 30)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                if (own := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + own
        for lang, total in sums.items():
            places = pa.array(np.arange(DIMENSIONS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), places, pa.array(total.astype(float))], ["lang", "place", "value"]
            )

    sample = known.join(F.broadcast(counts), "lang").filter(chance < F.lit(float(documents)) / F.col("rows"))
    parts = sample.select("text", "lang").mapInArrow(bundled, "lang string, place int, value double")
    found: dict[str, np.ndarray] = {}
    for lang, place, value in parts.groupBy("lang", "place").agg(F.sum("value")).collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(found.items())}


def identify(docs: DataFrame, usable: Column | None = None, documents: int = 4000) -> DataFrame:
    """The language of each document: the learned profile nearest by cosine.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; profiles come from :func:`learn`, and
    ``lang`` plays no part in a prediction.  Returns a row per input row: ``doc_id``,
    ``text_hash`` (XXH64 of the text), ``lang_pred``, ``score`` (the cosine, 0 at least) and
    ``has_letters``, which tells texts without a language from those of an unknown one.  A
    text that is null or has no letter is ``und``, with score 0; so is every text if no
    document has a language.  Equal cosines go to the first language in order.
    """
    learned = learn(docs, F.lit(True) if usable is None else usable, documents)
    names, profiles = list(learned), np.array([*learned.values()]).reshape(len(learned), DIMENSIONS)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs, scores, lettered = [], [], []
            for text in batch["text"].to_pylist():
                own = profile(text) if names else None
                cosines = None if own is None else profiles @ own
                langs.append("und" if own is None else names[int(np.argmax(cosines))])
                scores.append(0.0 if own is None else float(np.clip(cosines.max(), 0, 1)))
                lettered.append(own is not None if names else bool(_letters_of(text).any()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(lettered, pa.bool_())],
                ["doc_id", "text_hash", "lang_pred", "score", "has_letters"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(predicted, "doc_id long, text_hash long, lang_pred string, score double, has_letters boolean")
