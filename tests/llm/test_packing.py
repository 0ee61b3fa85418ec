import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearth.llm import packing
from tests.llm.helpers import documents, with_clashes


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ODD = [
    None,
    "",
    "  \n\t ",
    "Don't stop; it's 12.5% OFF!! ÀÉ ΑΣ Σ́ İstanbul étude",
    "ends <|endoftext|> here <|startoftext|>",
    "word joined by wide spaces 漢字かな交じり文 ... %%% a### b$$$",
    "it 's 'tis y'all'd've",
]


def test_pieces_hold_the_tokenizer_s_ids_in_gapless_sequences(spark, tokenizer):
    texts = ODD + [f"number {i} " * (i % 900) for i in range(150)] + ["long text. " * 9_000]
    rows = packing.pack(with_clashes(documents(spark, texts)), capacity=4096).collect()
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.length for r in own[:-1]] == [4096] * (len(own) - 1)
        assert [r.start for r in own] == [4096 * k for k in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert sum(r.length for r in own) <= 4096


def test_ids_of_mixed_signs_equal_the_tokenizer_s(spark, tokenizer):
    chance = random.Random(9)
    signs = [*"aBé9Σ²ⅷ漢ı", *".,;:!?()'\"-_/%", *"…“”’€°§–«»\u0301\u0308\u00a0\u200b😀", " ", " ", "\n", "'s", "'LL"]
    texts = ["".join(chance.choice(signs) for _ in range(chance.randrange(1, 60))) for _ in range(6000)]
    texts += ["waited…, “Go!”, 5€. 100°. (see §) e\u0301. x²."]
    for row in packing.pack(documents(spark, texts)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1], texts[row.doc_id]


def test_best_fit_uses_the_least_room_and_closes_the_fullest():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 9)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    assert bins.place(8) == (4, 0)
    assert bins.place(1) == (2, 9)
    assert bins.place(2) == (4, 8)


def test_real_documents_fill_nearly_all_room(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for parts, least in ((1, 0.97), (4, 0.93)):
        rows = packing.pack(docs.repartition(parts)).drop("ids").toPandas()
        assert rows.length.sum() > least * 4096 * rows.sequence_id.nunique()


def test_empty_table(spark):
    assert packing.pack(documents(spark, ["a"]).limit(0)).count() == 0
