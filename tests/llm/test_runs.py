import hashlib
import random

import numpy as np

from hearth.llm import runs
from tests.llm.helpers import documents, with_clashes


def runs_by_every_period(words, least_words=24, least_times=3):
    """All maximal stretches of each period, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(least_words, least_times * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up(chance):
    words = []
    for _ in range(chance.randrange(1, 6)):
        part = [chance.randrange(chance.choice([1, 2, 3, 50])) for _ in range(chance.randrange(1, 25))]
        words += (part * chance.randrange(1, 9))[: chance.randrange(1, 120)]
    return words


def test_equals_a_search_by_every_period():
    chance = random.Random(1)
    for _ in range(1500):
        words = made_up(chance)
        assert runs.find_runs(np.array(words), 24, 3) == runs_by_every_period(words), words
        assert runs.find_runs(np.array(words), 7, 2) == runs_by_every_period(words, 7, 2), words


def test_documents_keep_the_first_period(spark):
    chance = random.Random(2)
    texts = [" \t".join(f"w{i}" for i in made_up(chance)) + "\n" for _ in range(200)]
    texts += [None, "", " \n", "la " * 200_000, "one two three", " ".join(map(str, range(5000)))]
    rows = runs.collapse(with_clashes(documents(spark, texts)).repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        expected = [(0, 200_000, 1)] if r.doc_id == 203 else runs_by_every_period(words)
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == expected
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_names_the_run_with_most_repetitions(spark):
    twice = "a b c " * 10 + "x " + "d e " * 20 + "y " + "f g " * 20
    rows = runs.run_summary(runs.collapse(documents(spark, [twice, "none here"], doc_id=[1, 1]))).orderBy("n_runs").collect()
    assert rows[0][1:6] == (0, None, None, None, None) and rows[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[1][1:6] == (3, 31, 40, 2, 20_000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,30,3\n31,40,2\n72,40,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c x d e y f g").hexdigest()
    assert runs.collapse(documents(spark, ["a"]).limit(0)).count() == 0
