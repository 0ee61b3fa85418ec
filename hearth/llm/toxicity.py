"""Toxicity scores from a sparse linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, split_words, text_slices

#: Letters in lower case and bytes of other scripts stay; all else ends a word.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Odd factors that tell a word's places in an n-gram apart.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class Settings:
    """``documents``: labelled rows to learn from at most; ``bits``: of a feature's hash;
    ``alpha``, ``beta``: learning rate of a coordinate; ``l1``, ``l2``: penalties, the first of
    which leaves most weights at zero."""

    documents: int = 20_000
    passes: int = 3
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, word pair and pair around one skipped word."""
    plain = pa.array([(t or "").encode().translate(LETTERS) for t in texts.to_pylist()], pa.binary()).cast(pa.string())
    codes, begins, words = split_words(plain)
    lengths = np.diff(begins)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    known = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)
    hashes = known[codes] if len(codes) else np.zeros(0, np.uint64)
    found, owners = [hashes * PLACES[0]], [owner]
    for gap in (1, 2):
        within = owner[gap:] == owner[:-gap]
        found.append((hashes[:-gap] * PLACES[1] + hashes[gap:] * PLACES[2] + np.uint64(gap))[within])
        owners.append(owner[gap:][within])
    mixed = np.concatenate(found)
    mixed = (mixed ^ mixed >> np.uint64(29)) * PLACES[0]
    return np.concatenate(owners), (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _once(owner: np.ndarray, feature: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features without repeats."""
    both = np.unique(owner << bits | feature)
    return both >> bits, both & ((1 << bits) - 1)


def follow_the_leader(rows: list[np.ndarray], labels: list[int], settings: Settings) -> np.ndarray:
    """Weights of a logistic regression, learned a document at a time (FTRL-proximal).

    Feature 0 is the bias.  Each coordinate has a learning rate that falls with the
    gradients it has seen, and a weight of zero until these outweigh ``l1``.
    """
    s = settings
    z, n = np.zeros((2, 1 << s.bits))
    weight = lambda i: np.where(
        np.abs(z[i]) <= np.where(i == 0, 0, s.l1),
        0.0,
        -(z[i] - np.sign(z[i]) * np.where(i == 0, 0, s.l1)) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2),
    )
    for _ in range(s.passes):
        for row, label in zip(rows, labels):
            w = weight(row)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[row] += slope - (np.sqrt(n[row] + slope * slope) - np.sqrt(n[row])) / s.alpha * w
            n[row] += slope * slope
    return weight(np.arange(1 << s.bits))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights that are not zero, of a model of ``labels.toxic``.

    Learns from ``usable`` rows of ``labels`` only, ``settings.documents`` of them at most, chosen
    by a hash of ``doc_id``.  A document with several labels is toxic if one says so.
    """
    known = labels.filter(F.coalesce(usable, F.lit(False)) & F.col("toxic").isNotNull()).groupBy("doc_id")
    chosen = known.agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.documents)
    chosen = cut(chosen)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in text_slices(batches):
            owner, feature = _once(*features(batch["text"], settings.bits), settings.bits)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            rows += [np.union1d(feature[a:b], [0]).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:])]
            marks += [int(t > 0) for t in batch["toxic"].to_pylist()]
        if rows:
            weights = follow_the_leader(rows, marks, settings)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    # The learner reads its bounded sample in one task, in an order that each run repeats.
    order = [F.xxhash64("text"), "text", "toxic"]
    weights = texts.repartition(1).sortWithinPartitions(*order).mapInArrow(learned, "feature long, weight double").collect()
    return np.array([r.feature for r in weights], np.int64), np.array([r.weight for r in weights], np.float64)


def score(docs: DataFrame, labels: DataFrame, usable: Column | None = None, settings: Settings = Settings()) -> DataFrame:
    """How likely each document is to be labelled toxic, from its words alone.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; see :func:`learn`.
    Returns a row per input row: ``doc_id`` and ``score`` from 0 to 1.  A null or empty text
    gets the score of a text without known words; without any label all scores are 0.5.
    """
    used, weights = learn(docs, labels, F.lit(True) if usable is None else usable, settings)
    bias = float(weights[used == 0].sum())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << settings.bits, np.float32)
        table[used] = weights
        table[0] = 0
        for batch in text_slices(batches):
            owner, feature = features(batch["text"], settings.bits)
            weighed = np.flatnonzero(table[feature])
            owner, feature = _once(owner[weighed], feature[weighed], settings.bits)
            sums = np.bincount(owner, table[feature], batch.num_rows) + bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
