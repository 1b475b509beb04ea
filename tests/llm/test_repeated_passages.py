"""Passage removal against a plain look-up of every window."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgecat.llm import repeated_passages as R
from forgecat.llm.queries import deduplicated_passages
from tests.llm.rows import SCHEMA, documents, stored


def brute_force(rows, window=50):
    words = [(r["doc_id"], re.findall("[^\x20\x09-\x0d]+", r["text"] or "")) for r in rows]
    first = {}
    for i, own in words:
        for at in range(len(own) - window + 1 if i is not None else 0):
            key = tuple(own[at:at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, own in words:
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - window + 1 if i is not None else 0):
            if first[tuple(own[at:at + window])] < i:
                gone[at:at + window] = True
        out.append((i, len(own), int(gone.sum()), " ".join(w for w, g in zip(own, gone) if not g)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.first for s in r.removed), r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("taken,buckets,window", [(1 << 19, 64, 50), (300, 3, 50), (300, 64, 7), (2000, 1, 6)])
def test_against_every_window(spark, monkeypatch, taken, buckets, window):
    monkeypatch.setattr(R, "TAKEN", taken)
    monkeypatch.setattr(R, "BUCKETS", buckets)
    rng = random.Random(buckets)
    shared = [[f"s{k}w{rng.randrange(9)}" for _ in range(n)] for k, n in enumerate([window - 1, window, window + 1, 3 * window, 200])]
    texts = []
    for i in range(90):
        own = []
        for _ in range(rng.randint(0, 5)):
            own += [f"{i}.{rng.randrange(99)}" for _ in range(rng.choice([0, 1, 30]))]
            passage = rng.choice(shared)
            own += passage[rng.choice([0, 0, 3]):len(passage) - rng.choice([0, 0, 2])]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    texts += [texts[5], texts[5], None, "", " \n", "é𝄞 " * 60, "é𝄞\f" * 130, "x " * 5000, "y x " + "x " * 700]
    rng.shuffle(texts)
    rows = [(rng.choice([i, i, i, 7, None]), t, None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("starts", F.lit(1)).repartition(4)
    expected = brute_force([dict(doc_id=r[0], text=r[1]) for r in rows], window)
    assert result(R.without_repeated_passages(docs, window)) == expected and any(r[2] for r in expected)


def test_stored_documents(spark, sf001, odd):
    for root in (sf001, odd):
        got = sorted((tuple(r) for r in deduplicated_passages(spark, root).collect()), key=str)
        expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in brute_force(stored(spark, root)[1])]
        assert got == expected and any(r[2] for r in got)


def test_no_rows(spark):
    assert R.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert result(R.without_repeated_passages(documents(spark, ["one"]))) == [(0, 1, 0, "one")]
