import re
import time

import pytest

from forgecat.llm.licenses import NOTICES, Searcher, license_notices
from forgecat.llm.queries import license_scan
from tests.llm.rows import SCHEMA, documents, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, p in PHRASES.items() for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return len(words), sorted(found)


@pytest.mark.parametrize("text,label,edits", [
    ("Released under the MIT License.", "mit", 0),
    ("released undr the MIT-License", "mit", 1),
    ("under the mpl license", None, None),
    ("Apache Licence, Version 2.0", "apache-2", 1),
    ("Apache License, Version 1.1", None, None),
    ("Apache License version 20", None, None),
    ("GNU General Publik Licens, version 3", "gpl-3", 2),
    ("CC-BY-NC", "cc-by-nc", 0),
    ("cc by nd", None, None),
])
def test_notices(text, label, edits):
    _, found = Searcher(NOTICES).find(text)
    assert [(f[0], f[3]) for f in found] == ([(label, edits)] if label else [])


def test_spans_and_repeats():
    n, found = Searcher(NOTICES).find("x CC BY NC y cc/by/nc — under the mit license, under the mit license")
    assert n == 17
    assert [(f[0], f[1], f[2]) for f in found] == [("mit", 9, 13), ("mit", 13, 17), ("cc-by-nc", 1, 4), ("cc-by-nc", 5, 8)]


@pytest.mark.parametrize("text", ["under the mit license undr the mit license", "undr the mit license under the mit license",
                                  "under the mit license undr the mit license under the mit license"])
def test_misspelt_notices_beside_others(text):
    _, found = Searcher(NOTICES).find(text)
    assert sorted(f[1:4] for f in found) == [(i, i + 4, int(w == "undr")) for i, w in enumerate(text.split()) if i % 4 == 0]


def test_time_grows_with_the_text_not_with_its_square():
    searcher = Searcher(NOTICES)
    phrases = ["under the mit license", "undr the mit license", "apache license version 2", "cc by nc"]

    def seconds(n):
        start = time.process_time()
        assert len(searcher.find(" so ".join(phrases * n))[1]) == 4 * n
        return time.process_time() - start

    seconds(50)
    assert seconds(8000) < 40 * seconds(800)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", " ", "w " * 100_000 + "cc by nc"])
    got = {r.doc_id: (r.n_words, len(r.notices)) for r in license_notices(docs).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (100_003, 1)}
    assert license_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_documents(spark, sf001, odd):
    for root in (sf001, odd):
        got = {r.doc_id: r for r in license_scan(spark, root).collect()}
        for row in stored(spark, root)[1]:
            n, found = places(row["text"])
            r, at = got[row["doc_id"]], [i for i, _ in found]
            assert (r.n_words, r.n_base) == (n, len(found))
            assert (r.first_word, r.last_word) == ((min(at), max(at)) if at else (None, None))
            assert r.base_labels == ",".join(sorted({x for _, x in found}))
            assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
