import re
import time

from hearth.llm import licenses, queries
from tests.llm.helpers import documents, with_clashes

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def slow_places(text):
    words = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        found += [(i, label) for i in range(len(words)) if words[i : i + size] == phrase.split()]
    return len(words), sorted(found)


TEXTS = [
    "Released under the MIT License. Under-the-mit license!",
    "Apache License, Version 2.0 and apache license version 20",
    "CC BY-NC 4.0 cc by ncx xcc by nc cc by nc cc by nc",
    "éunder the mit license; under the mit licenseé",
    "Licenced under the Apache Licence, Version 2",
    "the gnu generel public licence",
    None,
    "",
    "... \n",
    "under the mit license " * 3000,
]


def test_exact_places_match_a_word_by_word_search(spark, tmp_path):
    with_clashes(documents(spark, TEXTS)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.license_notices(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    for r, text in zip(rows, TEXTS):
        count, places = slow_places(text)
        assert (r.n_words, r.n_base) == (count, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_edited_notices_are_found_with_their_spans():
    notice = licenses.Notice("gpl", "gnu general public license", 2)
    count, places = licenses.find_notices("see the GNU generel public licence, or the gnu gaming public domain", (notice,))
    assert count == 12 and places == [("gpl", 0, 2, 2, 1 - 2 / 26, "gnu generel public licence")]
    assert licenses.find_notices(TEXTS[4], licenses.NOTICES)[1][0][0] == "apache-2"


def test_short_notices_allow_edits_but_not_in_the_telling_word():
    labels = lambda text: {p[0] for p in licenses.find_notices(text, licenses.NOTICES)[1]}
    assert labels("Released under the MIT Licence") == labels("undr the MIT license") == {"mit"}
    assert labels("Apache Licence, Version 2.0") == {"apache-2"} and labels("CC-BJ-NC") == {"cc-by-nc"}
    for other in ("under the BIT license", "under the MTI licence", "Apache License, Version 1.1", "Apache License version 12", "CC BY-ND", "CC BY-SA"):
        assert not labels(other)


def test_empty_table(spark):
    assert licenses.scan(documents(spark, ["a"]).limit(0)).count() == 0


def test_common_short_names_and_long_texts(spark):
    names = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "BSD 3-Clause License": "bsd",
        "GNU GPL v3": "gpl",
        "ISC License": "isc",
        "ISC Licence": "isc",
    }
    for text, label in names.items():
        assert {p[0] for p in licenses.find_notices(f"# {text}\n", licenses.NOTICES)[1]} == {label}, text
    notice = "released under the mit license and the apache license version 2 "
    begun = time.monotonic()
    words, found = licenses.find_notices(notice * 30_000, licenses.NOTICES)
    assert time.monotonic() - begun < 60 and words == 11 * 30_000
    assert [p[2] for p in found if p[1] == 0] == [1 + 11 * i for i in range(30_000)]
