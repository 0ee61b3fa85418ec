import random
import re
from collections import Counter

import pytest

from hearth.llm import spelling
from tests.llm.helpers import documents, with_clashes


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == (b[at + 1 :] if len(a) == len(b) else b[at:])


def expected(texts):
    """Every word compared with every other one."""
    words = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 7)
    words = {w: n for w, n in words.items() if n > 1}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    stems = ["aaaaaaaa", "abababab", "straßeÿ×", "Éclairs", "éclairs", "housesàa"] + [
        "".join(chance.choice("abcé") for _ in range(chance.randrange(6, 12))) for _ in range(60)
    ]
    texts = []
    for _ in range(500):
        words = []
        for _ in range(40):
            word = stems[int(chance.random() ** 3 * len(stems))]
            for _ in range(chance.choice([0, 0, 0, 0, 0, 0, 1, 2])):
                at = chance.randrange(len(word))
                word = word[:at] + chance.choice(["", "a", "é", "zB"]) + word[at + chance.randrange(2) :]
            words.append(word)
        texts.append(chance.choice([" ", "-", "1\n"]).join(words))
    return texts + [None, "", "x" * 30_000, "x" * 30_000 + " " + "x" * 29_999 + " " + "x" * 29_999]


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 50])
def test_equals_comparing_all_words(spark, texts, most_blocks):
    found = spelling.variants(with_clashes(documents(spark, texts)), most_blocks=most_blocks).collect()
    want = expected(texts)
    assert len(found) == len(want)
    assert {r.word: tuple(r)[1:] for r in found} == want
    assert any(r.form and r.root != r.form for r in found)


def test_no_words(spark):
    df = documents(spark, [None, "", "short words only", "singular"])
    assert spelling.variants(df).count() == 0
    assert spelling.variants(df.limit(0)).count() == 0
