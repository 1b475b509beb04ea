"""Hard negatives: rows of other labels that score almost like a positive."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgecat.llm.common import staged

#: Vectors per tree, vectors per leaf and boxes per inner node.
TREE_ROWS, LEAF_ROWS, FAN_OUT = 8192, 64, 8
#: Components count in steps of 1 / SCALE. Larger ones than MOST (after scaling)
#: could make inner products that no 64-bit number holds.
SCALE, MOST = 256, 1 << 26
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of usable rows."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * SCALE < MOST))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(usable)
    steps = F.transform(x, lambda v: F.floor(v * SCALE).cast("int"))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", steps.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


class Tree:
    """An R-tree over vectors, packed by sort-tile-recursive: slabs along the
    widest coordinate, cut again along the next, until a slab is a leaf."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        wide = np.argsort(-(vectors.max(axis=0) - vectors.min(axis=0)), kind="stable")
        order, slabs = np.arange(len(ids)), [(0, len(ids), 0)]
        starts = []
        while slabs:
            low, high, depth = slabs.pop()
            leaves = -(-(high - low) // LEAF_ROWS)
            if leaves <= 1:
                starts.append(low)
                continue
            own = order[low:high]
            order[low:high] = own[np.argsort(vectors[own, wide[depth % len(wide)]], kind="stable")]
            middle = low + leaves // 2 * LEAF_ROWS
            slabs += [(middle, high, depth + 1), (low, middle, depth + 1)]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.append(sorted(starts), len(ids))
        self.levels = [(np.minimum.reduceat(self.vectors, self.starts[:-1]), np.maximum.reduceat(self.vectors, self.starts[:-1]))]
        while len(self.levels[-1][0]) > FAN_OUT:
            low, high = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest inner product that each box of each level allows
        with each anchor: every coordinate adds its own interval."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def best(self, anchor: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]], usable: np.ndarray,
             windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """The first ``k`` (-score, id) of the usable rows in each window of
        scores. Boxes come from a queue, the highest possible score first; one
        is left out if it misses all windows or lies strictly below the k-th
        score of those it meets. Equal scores may have smaller ids."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floor = [low for low, _ in windows]
        top = len(self.levels) - 1
        queue = [(-high, top, i) for i, high in enumerate(bounds[top][1].tolist())]
        heapify(queue)
        while queue:
            high, level, i = heappop(queue)
            if -high < min(floor):
                break
            low = bounds[level][0][i]
            meets = [w for w, (_, most) in enumerate(windows) if floor[w] <= -high and low <= most]
            if not meets:
                continue
            if level:
                below = bounds[level - 1][1]
                for j in range(i * FAN_OUT, min((i + 1) * FAN_OUT, len(below))):
                    heappush(queue, (-below[j], level - 1, j))
                continue
            rows = slice(self.starts[i], self.starts[i + 1])
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            for w in meets:
                fits = usable[rows] & (scores >= floor[w]) & (scores <= windows[w][1])
                if fits.any():
                    found[w] = sorted([*found[w], *zip((-scores[fits]).tolist(), ids[fits].tolist())])[:k]
                    if len(found[w]) == k:
                        floor[w] = -found[w][-1][0]
        return found


def _searched(trees: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """First ``k`` rows for each window of each anchor.

    ``anchors`` has ``tree``, ``vec_id``, ``label``, ``vector`` and ``windows``
    (``key``, ``low``, ``high``). A task reads a tree's vectors, packs them and
    then takes its anchors as a stream, so it never holds more than a tree."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tree, own = [], None, None
        for batch in batches:
            keys = np.stack([batch["tree"].to_numpy(), batch["size"].to_numpy(), batch["windows"].is_valid().to_numpy(False)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]) if batch.num_rows else ():
                *key, asks = keys[:, start].tolist()
                part = batch.slice(start, end - start)
                if key != own:
                    waiting, tree, own = [], None, key
                if not asks:
                    waiting.append(part)
                elif waiting:
                    tree = tree or Tree(*(np.concatenate(c) for c in zip(*map(_columns, waiting))))
                    yield answers(tree, part)

    def answers(tree: Tree, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, vectors = _columns(part)
        # Doubles are exact and fast up to 2 ** 53; beyond, whole numbers are used.
        largest = float(np.abs(tree.vectors).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
        kind = np.float64 if largest < 1 << 52 else np.int64
        if tree.vectors.dtype != kind:
            tree.vectors = tree.vectors.astype(kind)
            tree.levels = [(low.astype(kind), high.astype(kind)) for low, high in tree.levels]
        vectors, out = vectors.astype(kind), []
        bounds = tree.bounds(vectors)
        for i, windows in enumerate(part["windows"].to_pylist()):
            usable = ((tree.labels == labels[i]) == same_label) & (tree.ids != ids[i])
            found = tree.best(vectors[i], [(low[i], high[i]) for low, high in bounds], usable,
                              [(w["low"], w["high"]) for w in windows], k)
            out += [(ids[i], w["key"], j, -int(s)) for w, own in zip(windows, found) for s, j in own]
        columns = zip(*out) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "key", "id", "score"])

    rows = trees.select("tree", "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    rows = rows.unionByName(anchors.select(*rows.columns)).withColumn("size", F.size("vector"))
    found = (rows.repartition("tree").sortWithinPartitions("tree", "size", F.col("windows").isNotNull())
             .mapInArrow(search, "anchor long, key long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _columns(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = part["vector"].flatten().to_numpy().astype(np.int64)
    return part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors.reshape(part.num_rows, -1)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, tree_rows: int = TREE_ROWS) -> DataFrame:
    """For anchors and their positives, the rows of other labels that score
    best without beating the positive.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``anchors`` is a condition on ``vec_id``. Scores are inner products of
    components in steps of 1 / 256, rounded down. An anchor's positives are the
    ``positives`` best other rows of its label; negatives score from ``percent``
    percent of the positive up to the positive itself. Equal scores rank by
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, an empty vector, or a component that
    is null, not finite or beyond 262,144 take no part. Only vectors of equal
    length are compared. Of rows that repeat a ``vec_id`` the one with the
    smallest label, then vector, counts. Other columns are ignored.

    Vectors are dealt by label and place to trees of about ``tree_rows``.
    Positives are looked up in trees that hold the anchor's label, then
    negatives in those that hold others; each tree returns a few rows."""
    rows = staged(spark, quantised(vectors), "vectors")
    n_trees = -(-max(rows.count(), 1) // tree_rows)
    dealt = rows.repartitionByRange(n_trees, "label", F.col("vector")[0], "vec_id").withColumn("tree", F.spark_partition_id().cast("long"))
    trees = staged(spark, dealt, "trees")
    asked = trees.where(anchors).drop("tree")
    labels = staged(spark, trees.groupBy("tree").agg(F.min("label").alias("label"), F.max("label").alias("most")), "tree-labels")
    last = labels.agg(F.max("tree")).first()[0] or 0

    every = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    of_label = trees.select("tree", "label").distinct()
    found = _searched(trees, asked.withColumn("windows", every).join(of_label, "label"), True, positives)
    pairs = staged(spark, found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least = F.expr(f"(positive_score * {percent} + pmod(-positive_score * {percent}, 100)) div 100")
    window = F.struct(F.col("positive_id").alias("key"), least.alias("low"), F.col("positive_score").alias("high"))
    asking = asked.join(pairs.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list(window).alias("windows")), "vec_id")
    only = labels.where("label = most").select("tree", "label")
    asking = asking.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(only, ["tree", "label"], "left_anti")
    found = _searched(trees, asking, False, negatives)
    return (found.withColumnRenamed("key", "positive_id").join(pairs, ["anchor", "positive_id"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
