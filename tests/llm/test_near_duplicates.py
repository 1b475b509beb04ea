import random

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_dissimilar_texts
from forgecat.llm.cap_filters import near_duplicate_vectors
from forgecat.llm.components import connected_components
from forgecat.llm.shingle_join import KEY_HASHES, drop_near_duplicates, key_count, near_duplicate_texts
from tests.llm.rows import SCHEMA, documents


def components(ids, linked):
    """Smallest id reachable from each, by brute force."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 100), (7, 7), (60, 61), (61, 62), (62, 60)]
    got = connected_components(spark, spark.createDataFrame(links + [(None, 3)], "a long, b long"))
    ids = {i for link in links for i in link}
    assert {r.id: r.component for r in got.collect()} == components(ids, links)
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(rng.choice([9, 60, 64, 130, 700]))] for _ in range(30)]
    texts = [" ".join(b) for b in base]
    for words in base * 6:
        copy = list(words)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "new"
        texts.append("\n".join(copy).upper() if rng.random() < 0.2 else " ".join(copy[:rng.randint(len(copy) - 3, len(copy))]))
    texts += [None, "", " \t", "one two", "One\ntwo", "one two three", "é ß", "É ß"]
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_texts(spark, docs).collect()}
    expected = components(range(len(sets)), linked)
    assert got == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_texts_are_told_apart_by_content_not_by_id(spark):
    a, b, c = ([f"{x}{i}" for i in range(300)] for x in "abc")
    rows = [(1, a), (5, a[1:]), (5, b), (9, b[2:]), (None, c), (None, c[1:]), (None, c[1:]), (None, a[3:]), (7, []), (7, None), (3, ["x"]), (3, ["x"])]
    docs = spark.createDataFrame([(i, None if w is None else " ".join(w), None, "s", None) for i, w in rows], SCHEMA)
    docs = docs.withColumn("gone", F.lit(1)).withColumn("place", F.lit("z"))
    got = near_duplicate_texts(spark, docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == sorted(
        [(1, 297, 1), (5, 296, 1), (5, 297, 5), (9, 295, 5), (None, 297, None), (None, 296, None), (None, 296, None), (None, 294, 1),
         (7, 0, 7), (7, 0, 7), (3, 1, 3), (3, 1, 3)], key=str)
    kept = keep_dissimilar_texts(spark, docs, "")
    texts = sorted(((r.doc_id, len((r.text or "").split())) for r in kept.collect()), key=str)
    assert texts[:-1] in ([(1, 300), (3, 1), (3, 1), (5, 300), (7, 0), (7, 0)],) and texts[-1][0] is None and kept.columns == docs.columns


def test_corpus_drops_copies_with_a_sixth_appended(spark):
    words = [f"w{i}" for i in range(1250)]
    texts = [" ".join(words[:n]) for n in (1000, 1200)] + [" ".join(f"x{w}" for w in words[:n]) for n in (900, 1150)]
    docs = documents(spark, texts)
    assert {r.doc_id for r in keep_dissimilar_texts(spark, docs, "").collect()} == {0, 2, 3}


def test_keys_suffice_at_every_threshold():
    for percent in (50, 80, 85, 99):
        assert (1 - (percent / 100) ** KEY_HASHES) ** key_count(percent) < 1e-9
    assert key_count(100) == 1


def test_no_rows(spark):
    assert near_duplicate_texts(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors, labels = [], []
    for _ in range(12):
        centre = rng.normal(size=48)
        for _ in range(15):
            vectors.append((centre + rng.normal(size=48) * rng.choice([0.05, 0.25, 0.4])).tolist())
            labels.append(int(rng.integers(2)))
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    labels += [labels[0], 1 - labels[0], labels[0]]
    odd = [None, [], [0.0] * 48, [1.0, None], [float("nan")] * 48, [float("inf")] + [1.0] * 47, [1e-200] * 48, [1e200] * 48]
    usable = [True] * len(vectors) + [False] * 6 + [True] * 2
    vectors, labels = vectors + odd + [vectors[0]], labels + [1] * len(odd) + [None]
    usable.append(False)
    linked = []
    for i in range(len(vectors)):
        for j in range(i):
            if usable[i] and usable[j] and labels[i] == labels[j]:
                a, b = (np.array(vectors[k]) / np.abs(vectors[k]).max() for k in (i, j))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    linked.append((i, j))
    df = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, df.withColumn("weight", F.lit("x"))).collect()}
    assert len(got) == len(vectors)
    true = np.bincount(np.array(linked).ravel(), minlength=len(vectors))
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum()
    assert [got[i].n_links for i, u in enumerate(usable) if not u] == [0] * usable.count(False)
    expected = components(range(len(vectors)), linked)
    assert {i: (r.component_id, r.kept) for i, r in got.items()} == {i: (c, c == i) for i, c in expected.items()}
