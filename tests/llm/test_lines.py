import random
import re
from collections import defaultdict

from hearth.llm import lines
from tests.llm.helpers import documents, with_clashes


def test_recurring_templates_stay_in_their_first_document_only(spark):
    names = ["anna", "bert", "carl", "dora", "emil", "fred", "gina", "hugo", "ines", "jara", "karl", "lena"]
    texts = [f"own words number {chr(97 + i) * 3} {n}\nposted on day {i} by {n} in the news section\n\nall rights reserved" for i, n in enumerate(names)]
    texts += [None, "", "all rights reserved", "ok\nok", "all rights reserved\n" * 30_000 + "end"]
    rows = lines.without_recurring(with_clashes(documents(spark, texts))).collect()
    found = {r.doc_id: r.text for r in rows}
    assert len(rows) == len(texts) and found[0] == texts[0]
    for i in range(1, len(names)):
        assert found[i] == texts[i].split("\n")[0] + "\n"
    assert [found[12 + i] for i in range(5)] == [None, "", "", "ok\nok", "end"]
    assert rows[0].source == "web" and len(rows[0]) == len(with_clashes(documents(spark, [])).columns)


def test_lines_that_only_begin_alike_stay(spark):
    texts = [" ".join(["the very same", *(f"{chr(97 + i)}{chr(97 + k)}" for k in range(7))]) for i in range(25)]
    assert {r.text for r in lines.without_recurring(documents(spark, texts)).collect()} == set(texts)


def test_templates_that_share_a_leaf_with_others_and_with_prose(spark):
    names = ["anna", "bert", "carl", "dora", "emil", "fred", "gina", "hugo", "ines", "jara", "karl", "lena"]
    recurring = [f"posted in the news by {n} at noon" for n in names] + [f"posted in the forum for {n} last night" for n in names]
    recurring += [f"written by user {n}" for n in names]
    prose = [" ".join(["posted in the", *(f"{chr(97 + i)}{chr(97 + k)}" for k in range(5))]) for i in range(26)] * 2
    prose = [f"{line}{'xy'[i // 26]}" for i, line in enumerate(prose)]
    found = {r.doc_id: r.text for r in lines.without_recurring(documents(spark, recurring + prose)).collect()}
    assert [i for i in range(len(recurring)) if found[i]] == [0, 12, 24]
    assert [found[len(recurring) + i] for i in range(len(prose))] == prose


def test_short_lines_go_only_where_they_recur_word_for_word(spark):
    texts = [f"Menu\n\n  Log   in \nPage 7\nitem {i}\n{i}" for i in range(12)]
    found = {r.doc_id: r.text for r in lines.without_recurring(documents(spark, texts)).collect()}
    assert found == {i: texts[0] if i == 0 else f"\nitem {i}\n{i}" for i in range(12)}


def test_empty_table(spark):
    assert lines.without_recurring(documents(spark, ["a"]).limit(0)).count() == 0


def test_drops_what_recurs_word_for_word_and_keeps_what_nothing_resembles(spark):
    chance = random.Random(7)
    pool = [" ".join(chance.choice(["a", "b", "7", "cd"]) for _ in range(chance.randrange(1, 9))) for _ in range(60)]
    texts = ["\n".join(pool[int(chance.random() ** 2 * 60)] for _ in range(chance.randrange(1, 6))) for _ in range(300)]
    ids = [None if i % 50 == 0 else i for i in range(300)]
    rows = [(i, t) for i, t in zip(ids, texts)] + [(7, texts[7])] * 20  # rows that repeat one document
    df = documents(spark, [t for _, t in rows], doc_id=[i for i, _ in rows])
    plain = lambda line: re.sub("[0-9]+", "0", line) if len(line.split()) >= 3 else line
    leaf = lambda line: (len(line.split()), *plain(line).split()[: 3 if len(line.split()) >= 3 else None])
    held, leaves = defaultdict(set), defaultdict(set)
    for row in set(rows):
        for line in row[1].split("\n"):
            held[plain(line)].add(row)
            leaves[leaf(line)].add(row)
    gone = {(r.doc_id, r.at) for r in lines.recurring(df, 10, 3, 3, 0.8).collect()}
    stay = defaultdict(set)
    for i, text in set(rows):
        for at, line in enumerate(text.split("\n")):
            if i is None:  # several documents have no id
                continue
            if len(leaves[leaf(line)]) < 10:
                assert (i, at) not in gone
            elif (i, at) not in gone:
                stay[plain(line)].add(i)
    # The first document of a template keeps its lines.
    assert all(len(stay[line]) <= 1 for line, found in held.items() if len(found) >= 10)
    assert any(len(found) >= 10 for found in held.values())
