"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from forgecat.llm import collocations as C
from tests.llm.rows import SCHEMA, stored


def brute_force(rows, least=10, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for r in rows:
        lang = r["lang"] or "und" if r["lang"] is None else r["lang"]
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for k in (1, 2, 3):
                counts[lang].update(tuple(own[i:i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 50 * a:
                cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_documents(spark, sf001, odd):
    for root in (sf001, odd):
        df, rows = stored(spark, root)
        assert result(C.collocations(spark, df)) == brute_force(rows)


@pytest.mark.parametrize("counted,part_words,heavy", [(1 << 20, 20_000, 16), (50, 40, 2), (7, 5, 3)])
def test_hot_words_odd_rows_and_long_texts(spark, monkeypatch, counted, part_words, heavy):
    monkeypatch.setattr(C, "COUNTED", counted)
    monkeypatch.setattr(C, "PART_WORDS", part_words)
    monkeypatch.setattr(C, "HEAVY_PARTS", heavy)
    rng = random.Random(6)
    texts = ["".join(rng.choice(["of the ", "Of THE ", "a ", "b\t", "É ", "é ", "x.", "\n", ", ", "\x1c ", "\xa0 ", "the "])
                     for _ in range(rng.choice([0, 3, 40, 900]))) for _ in range(60)]
    rows = [(i % 50, t, rng.choice(["en", "en", "en", "fr", "und", None, ""]), None, None) for i, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = brute_force([dict(text=r[1], lang=r[2]) for r in rows], top=40)
    assert result(C.collocations(spark, docs, top=40)) == expected and len(expected) > 60


def test_no_rows(spark):
    assert C.collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, "en", None, None), (2, " ,. ", "en", None, None)], SCHEMA)
    assert C.collocations(spark, blank).count() == 0
