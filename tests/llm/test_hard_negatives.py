"""Hard negatives against a plain comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgecat.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchor):
    usable = {}
    for i, vector, label in rows:
        if i is None or label is None or not vector or any(x is None or not abs(x) < 262144 for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    out = []
    for a, (label, vector) in usable.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, (lab, v) in usable.items()
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(near)]
    return sorted(out)


def clusters(n, size, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    return [(i, (centres[i % 6] * 0.3 + rng.normal(size=size) * 0.05).tolist(), int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("leaf,tree_rows", [(64, 8192), (4, 50)])
def test_against_all_pairs(spark, monkeypatch, leaf, tree_rows):
    monkeypatch.setattr(H, "LEAF_ROWS", leaf)
    rows = clusters(400, 16)
    rows += [(400 + i, rows[0][1], i % 3) for i in range(60)]  # equal vectors
    rows += [(500 + i, [0.5, -0.25 * i], i % 2) for i in range(20)]  # of another length
    rows += [(600, None, 1), (601, [], 1), (602, [0.1] * 16, None), (603, [None] * 16, 1), (604, [float("nan")] * 16, 1), (None, [0.1] * 16, 1),
             (605, [float("inf")] * 16, 1), (606, [1e300] * 16, 0), (607, [2e5] * 16, 0), (608, [-2e5] * 16, 1), (609, [1.9e5] * 16, 1),
             (610, [0.0] * 16, 0), (7, rows[3][1], 0), (7, rows[7][1], 2)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("x"))
    got = H.hard_negatives(spark, df, F.col("vec_id") % 5 == 0, tree_rows=tree_rows)
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 500


def test_no_rows(spark):
    assert H.hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_boxes_hold_their_rows():
    rng = np.random.default_rng(1)
    tree = H.Tree(np.arange(1000), np.zeros(1000, int), rng.integers(-99, 99, (1000, 5)))
    assert sorted(tree.ids) == list(range(1000)) and max(np.diff(tree.starts)) <= H.LEAF_ROWS
    anchors = rng.integers(-99, 99, (7, 5))
    scores = tree.vectors @ anchors.T
    low, high = tree.bounds(anchors)[0]
    for i, (a, b) in enumerate(zip(tree.starts, tree.starts[1:])):
        assert (low[:, i] <= scores[a:b].min(axis=0)).all() and (scores[a:b].max(axis=0) <= high[:, i]).all()
