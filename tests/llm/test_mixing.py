import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from forgecat.llm.mixing import fit_budget, mix, mixed_documents
from tests.llm.rows import SCHEMA, documents, stored


def shared(sizes):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = {s: weight[s] for s in names if s not in capped}
        left = total - sum(capped.values())
        target = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s in target if target[s] > 3 * sizes[s]}
        if not over:
            return capped | target
        capped |= over


def check(df, rows, exact=True):
    got = {r.doc_id: r for r in df.collect()}
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    sources, taken = Counter(), Counter()
    for r in rows:
        sources[r["source"]] += size[r["doc_id"]]
        taken[r["source"]] += got[r["doc_id"]].taken
    target = shared(sources)
    for r in rows:
        g = got[r["doc_id"]]
        assert (g.size, g.source_size) == (size[r["doc_id"]], sources[r["source"]])
        assert abs(g.target - target[r["source"]]) < 1e-6 * max(1, g.target)
        assert g.taken in [k * g.size for k in range(4)]
    for s in sources:
        assert abs(taken[s] - target[s]) <= (1 + 0.001 * target[s] if exact else max(size.values()))


def test_stored_documents(spark, sf001, odd):
    for root in (sf001, odd):
        df, rows = stored(spark, root)
        check(mix(df), rows)
        assert sorted(mix(df).collect(), key=str) == sorted(mix(df.repartition(5)).collect(), key=str)


def test_small_sources_and_odd_rows(spark):
    texts = ["a b", "c", "w " * 5000, None, "", "x y z", "x y z", "x"]
    docs = documents(spark, texts, ["b", "b", "a", None, None, "é", "é", None])
    check(mix(docs), [r.asDict() for r in docs.collect()], exact=False)
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.taken for r in mix(documents(spark, [None, ""])).collect()} == {0}


def test_repeats_reach_the_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    times = {r.doc_id: r.taken // r.size for r in mix(docs).collect() if r.taken}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == times


def test_repeated_ids_do_not_multiply(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a b"), (2, "c"), (2, "d e f")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in mixed_documents(docs).collect()) == rows


def test_documents_without_id_are_drawn_like_others(spark):
    texts = [f"text {i}" for i in range(60)]
    docs = documents(spark, texts, ["a", "b", "b"] * 20).withColumn("doc_id", F.expr("if(doc_id < 45, null, doc_id)"))
    for some in (docs, docs.where("source = 'a'")):
        times = Counter(r.text for r in mixed_documents(some).collect())
        assert sum(times.values()) == some.count()
    assert set(times) == set(texts[::3])


def test_every_budget_is_met_as_nearly_as_sizes_allow():
    rng = np.random.default_rng(5)
    cases = [([50, 60], [2, 2]), ([7], [9]), ([0, 3, 5], [4, 1, 1]), ([60_000, 70_001], [3, 2])]
    cases += [(np.unique(rng.integers(1, 40, 8)).tolist(), rng.integers(1, 5, 8).tolist()) for _ in range(12)]
    for sizes, counts in cases:
        sizes, counts = np.array(sizes), np.array(counts[:len(sizes)])
        reach = {0}
        for s, c in zip(sizes, counts):
            reach = {r + k * int(s) for r in reach for k in range(c + 1)}
        total = int((sizes * counts).sum())
        for budget in range(0, total + 2, max(1, total // 150)):
            take = fit_budget(sizes, counts, budget)
            assert (take >= 0).all() and (take <= counts).all()
            assert (sizes * take).sum() == max(r for r in reach if r <= budget), (sizes, counts, budget)
    assert (fit_budget(np.array([50, 60]), np.array([2, 2]), 120) == [0, 2]).all()


def test_short_documents_fill_what_long_ones_leave():
    for sizes, counts, budget in [([100, 1_000_000], [10_000, 1], 1_000_000), ([100, 70_000, 3_000_000], [50_000, 9, 2], 4_000_000),
                                  ([7, 90_000, 400_000, 900_000], [200_000, 3, 1, 1], 1_300_001)]:
        sizes, counts = np.array(sizes), np.array(counts)
        take = fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert budget - 7 < (sizes * take).sum() <= budget
