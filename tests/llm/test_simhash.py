import random
import re

import numpy as np
import xxhash

from hearth.llm import simhash
from tests.llm.helpers import documents, with_clashes


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(prints, distance):
    root = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            for j, q in enumerate(prints):
                if (p ^ q).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_match_a_comparison_of_all_pairs(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(50)] + ["É", "ß x"]
    base = [[chance.choice(words) for _ in range(n)] for n in (400, 400, 300, 40, 3, 2, 1)]
    texts = [None, "", " \n ", "A b", "a B", "a b c", "X " * 50_000]
    for text in base:
        for _ in range(6):
            copy = list(text)
            copy[chance.randrange(len(copy))] = "edited"
            texts += [" ".join(copy), "\n".join(text)]
    rows = sorted(simhash.near_duplicates(with_clashes(documents(spark, texts))).collect(), key=lambda r: r.doc_id)
    prints = [slow_fingerprint(t) for t in texts]
    assert [r.print % (1 << 64) for r in rows] == prints
    assert [r.component_id for r in rows] == slow_components(prints, 3)
    assert [r.kept for r in rows] == [r.doc_id == r.component_id for r in rows]


def test_trie_walk_finds_every_link():
    chance = np.random.default_rng(3)
    seeds = chance.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (40, 12, 2), dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds, (seeds[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()]))
    root = simhash.trie_links(np.zeros(len(prints), int), prints, 3)
    assert root.tolist() == slow_components_of_sorted(prints)


def slow_components_of_sorted(prints):
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    root = np.arange(len(prints))
    while True:
        lower = np.where(near, root[None], len(prints)).min(1)
        if (lower == root).all():
            return root.tolist()
        root = lower


def test_crowded_parts_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 10)
    texts = [" ".join(f"w{j}" if j != 5 * i else "edited" for j in range(300)) for i in range(40)]
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.component_id for r in rows] == slow_components([slow_fingerprint(t) for t in texts], 3)


def test_parts_reached_on_two_ways_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 10)
    chance = random.Random(8)
    # All agree on bits 0-31; the partners differ in one bit of each other part of the third division.
    prints = [chance.getrandbits(31) << 32 | 0x1234567 for _ in range(60)]
    prints += [p ^ (1 << 38 | 1 << 47 | 1 << 55) for p in prints]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "first long, print long")
    parts = simhash._fixed_parts(df, 3)
    linked = parts.repartition(4, "mask", "value").sortWithinPartitions("mask", "value").mapInArrow(
        lambda batches: simhash._links(batches, 3), "first long, print long, first2 long, print2 long"
    )
    assert {(i, i + 60) for i in range(60)} <= {tuple(sorted((r.first, r.first2))) for r in linked.collect()}


def test_one_document_of_a_group_is_kept_whatever_its_id(spark):
    text = [f"w{i}" for i in range(400)]
    texts = [" ".join(text[:i] + ["edited"] + text[i + 1 :]) for i in (0, 399)] + [" ".join(text)]
    for ids in ([None] * 3, [7] * 3):
        rows = simhash.near_duplicates(documents(spark, texts, doc_id=ids), distance=20).collect()
        assert len({r.component_id for r in rows}) == 1 and sum(r.kept for r in rows) == 1


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = documents(spark, ["a b c", "a b c", "q r s"], doc_id=[3, 3, None])
    assert sorted((r.component_id or -1, r.kept) for r in simhash.near_duplicates(df).collect()) == [(-1, True), (3, True), (3, True)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0
