import random
import re

import pytest

from hearth.llm import contamination
from tests.llm.helpers import documents, with_clashes


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text, items, window=10):
    """Words in a match and ids of matching items, by looking at every place."""
    words, hit, found = plain(text), set(), set()
    for item_id, item in items:
        own = plain(item)
        size = min(len(own), window)
        for t in range(len(own) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == own[t : t + size]:
                    hit |= set(range(p, p + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus():
    chance = random.Random(5)
    word = lambda: chance.choice(["la", "Élan", "x1", "B", "c", "dé", "e-f"])
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(chance.randrange(1, 30))) for i in range(3, 25)]
    items += [(1, "one, TWO; three"), (2, None), (25, ""), (26, "?!"), (7, items[4][1]), (100, items[0][1])]
    texts = []
    for i in range(150):
        part = items[chance.randrange(22)][1].split()
        at = chance.randrange(len(part))
        texts.append(f"{text(chance.randrange(20))} {' '.join(part[at : at + chance.randrange(25)])}, {text(chance.randrange(9))}")
    return texts + [None, "", "zero one two\nTHREE four", "one two", texts[0], "la " * 3000], items


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_equals_a_search_at_every_place(spark, corpus, block_bytes):
    texts, items = corpus
    benchmark = with_clashes(spark.createDataFrame(items, "item_id long, text string"))
    df = with_clashes(documents(spark, texts)).repartition(3)
    rows = contamination.matches(df, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], items), texts[r.doc_id]
        assert all(a.start + a.words < b.start for a, b in zip(r.hits, r.hits[1:]))


def test_longest_match_of_each_item(spark):
    chance = random.Random(6)
    item = [f"w{i}" for i in range(60)]
    texts = [" ".join([f"v{chance.randrange(99)}"] * 5 + item[a:b]) for a, b in [(0, 20), (10, 45), (12, 47), (50, 60), (1, 9)]]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "not found at all")], "item_id long, text string")
    found = contamination.longest_matches(documents(spark, texts).coalesce(1), benchmark).collect()
    assert [(r.item_id, r.words, r.start) for r in found] == [("9", 35, 5)] and found[0].doc_id in (1, 2)


def test_removes_affected_documents_only(spark, corpus):
    texts, items = corpus
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = {r.doc_id for r in contamination.decontaminated(documents(spark, texts), benchmark).collect()}
    assert kept == {i for i, t in enumerate(texts) if not expected(t, items)[1]}
    assert contamination.matches(documents(spark, texts), benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert contamination.matches(documents(spark, texts).limit(0), benchmark).count() == 0
