import random

from hearth.llm import passages
from tests.llm.helpers import documents, with_clashes


def words(chance, count):
    return [f"w{chance.randrange(10**6)}" for _ in range(count)]


def longest_shared(a, b):
    """Start in ``a`` and length of the longest run of words that ``b`` has too."""
    best, row = (0, 0), {}
    for i, x in enumerate(a):
        row = {j: row.get(j - 1, 0) + 1 for j, y in enumerate(b) if x == y}
        for length in row.values():
            if length > best[1]:
                best = (i - length + 1, length)
    return best


def test_finds_each_shared_passage_with_its_exact_ends(spark):
    chance = random.Random(2)
    texts = []
    for size in (49, 50, 51, 80, 200):
        shared = words(chance, size)
        for _ in range(3):
            texts.append(words(chance, chance.randrange(90)) + shared + words(chance, chance.randrange(90)))
    lone = [words(chance, 300) for _ in range(5)]
    df = with_clashes(documents(spark, [" \n".join(t).upper() if i % 2 else " ".join(t) for i, t in enumerate(texts + lone)]))
    found = {r.doc_id: r for r in passages.repeated(df).collect()}
    for i, text in enumerate(texts):
        group = i - i % 3
        start, length = longest_shared(text, texts[group + (i + 1) % 3])
        if length < 50:
            assert i not in found
        else:
            assert (found[i].start, found[i].words, found[i].first_id) == (start, length, group)
    assert not set(found) & set(range(len(texts), len(texts) + 5))


def test_copies_repeated_words_and_short_texts(spark):
    chance = random.Random(3)
    copy = " ".join(words(chance, 120))
    texts = [copy] * 40 + ["la " * 20_000, "x y " + "la " * 300, None, "", "one two"]
    found = {}
    for r in passages.repeated(documents(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.words))
    assert all(found[i] == [(0, 120)] for i in range(40))
    assert 40 in found and 41 in found and not {42, 43, 44} & set(found)


def test_repeats_inside_one_document_or_row_do_not_count(spark):
    chance = random.Random(4)
    part = " ".join(words(chance, 60))
    df = documents(spark, [f"{part} and {part}", "z " * 70, "z " * 70], doc_id=[1, 2, 2])
    assert passages.repeated(df).count() == 0
    assert passages.repeated(df.limit(0)).count() == 0


def test_passages_around_a_very_frequent_beginning(spark):
    chance = random.Random(6)
    notice = words(chance, 26)
    alone = [" ".join(notice + words(chance, 3)) for _ in range(45_000)]
    pairs = [" ".join(notice + words(chance, 30)) for _ in range(30)]
    df = documents(spark, alone + pairs + [f"{p} {i}" for i, p in enumerate(pairs)])
    found = {r.doc_id: (r.start, r.words) for r in passages.repeated(df).collect()}
    assert found == {45_000 + i: (0, 56) for i in range(60)}


def shared_windows(texts, size=50):
    """Where ``size`` words begin, in each text, that stand in another text too; by plain counting."""
    holders = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            holders.setdefault(tuple(text[at : at + size]), set()).add(i)
    return {(i, a) for i, t in enumerate(texts) for a in range(len(t) - size + 1) if len(holders[tuple(t[a : a + size])]) > 1}


def test_reports_exactly_the_words_that_another_document_has(spark):
    """Texts put together from overlapping parts of others, with words said over and over."""
    chance = random.Random(8)
    texts = []
    for _ in range(60):
        whole = words(chance, 150)
        first, second = chance.randrange(40, 70), chance.randrange(20, 60)
        texts += [whole, whole[:first] + words(chance, 30), words(chance, 30) + whole[second : second + chance.randrange(40, 70)]]
    texts += [words(chance, 5) + ["la"] * chance.randrange(40, 90) + [chance.choice("xyz")] + words(chance, 30) for _ in range(30)]
    expected = shared_windows(texts)
    found = passages.repeated(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, at) for r in found for at in range(r.start, r.start + r.words - 49)} == expected
    assert 0 < len({r.doc_id for r in found}) < len(texts)


def test_parts_shared_with_two_documents_are_no_passage_if_each_is_short(spark):
    chance = random.Random(9)
    whole = words(chance, 70)
    texts = [whole, whole[:45], whole[25:]] + [words(chance, 80)]
    assert passages.repeated(documents(spark, [" ".join(t) for t in texts])).count() == 0
