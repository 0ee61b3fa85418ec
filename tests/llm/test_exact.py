import hashlib

import pytest

from hearth.llm import exact
from tests.llm.helpers import documents, with_clashes


@pytest.mark.parametrize("most_blocks", [exact.MOST_BLOCKS, 0])
def test_groups_equal_texts_and_keeps_the_largest_id(spark, most_blocks):
    texts = [f"text {i}" for i in range(300)] + ["same"] * 200 + ["Same", "same ", None, "", "text 7", "x" * 200_000]
    rows = exact.duplicates(with_clashes(documents(spark, texts)), most_blocks).collect()
    assert len(rows) == len(texts)
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.keep_id == max(groups[text]) and r.group_size == len(groups[text])
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.digest == hashlib.sha256(text.encode()).digest()


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = exact.duplicates(documents(spark, ["a", "a", "a", "b", "b"], doc_id=[4, 4, None, None, None])).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in rows if r.kept) == [(0, 2), (4, 3)]


def test_empty_table(spark):
    assert exact.duplicates(documents(spark, ["a"]).limit(0)).count() == 0
