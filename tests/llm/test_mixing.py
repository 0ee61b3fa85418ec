import re

import pytest

from hearth.llm import mixing
from tests.llm.helpers import documents, with_clashes


def targets(sizes, weights, budget, ceiling):
    """Shares the budget again and again until no source is above its ceiling."""
    fixed: dict = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = budget * sum(sizes.values()) - sum(fixed.values())
        shares = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s: ceiling * sizes[s] for s in free if shares[s] > ceiling * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= over


def test_each_source_comes_near_its_target(spark):
    names = ["a", "Z", "é", None, "b"]
    share = {"a": 900, "Z": 60, "é": 250, None: 500, "b": 40}
    texts, sources = [], []
    for s in names:
        texts += ["w " * (i % 7 + 1) for i in range(share[s])]
        sources += [s] * share[s]
    texts += [None, " \t\n", "a\x0bb c  "]
    sources += ["a", "a", "a"]
    df = with_clashes(documents(spark, texts, source=sources))
    rows = mixing.mix(df).collect()
    assert len(rows) == len(texts)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows)
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in names}
    ordered = [*sorted((s for s in names if s), key=lambda s: s.encode()), None]
    expected = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}, 1.5, 2)
    for s in names:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(expected[s])
        assert abs(sum(r.size * r.copies for r in own) - expected[s]) <= 7
    assert all(0 <= r.copies <= 2 for r in rows)
    again = {r.doc_id: r.copies for r in mixing.mix(df.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_larger_budgets_take_all_that_smaller_ones_took(spark):
    df = documents(spark, ["w " * (i % 9) for i in range(400)], source=["a", "b"] * 200)
    small, large = ({r.doc_id: r.copies for r in mixing.mix(df, budget=b).collect()} for b in (0.4, 0.9))
    assert all(small[i] <= large[i] for i in small)


def test_no_words_and_no_rows(spark):
    assert {r.copies for r in mixing.mix(documents(spark, [None, ""])).collect()} == {1}
    assert mixing.mix(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_are_taken_as_often_as_needed(spark):
    texts = ["one two three four"] * 300 + [f"w{i} w" for i in range(40)] + ["x y"] * 7
    ids, sources = [5] * 300 + list(range(100, 140)) + [None] * 7, ["a"] * 300 + ["b"] * 40 + [None] * 7
    df = with_clashes(documents(spark, texts, doc_id=ids, source=sources)).repartition(6)
    rows = mixing.mix(df).collect()
    assert len(rows) == len(texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 4
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    for source in ("a", "b", None):
        assert sum(r.text_count for r in mixed.groupBy("source").agg({"*": "count"}).toDF("source", "text_count").collect() if r.source == source) == sum(
            r.copies for r in rows if r.source == source
        )
