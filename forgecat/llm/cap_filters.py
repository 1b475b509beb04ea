"""Near-duplicate vectors by spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.common import bucket_tiles, by_tile, staged
from forgecat.llm.components import connected_components

#: Independent codes, codewords in each half of one, and the height of the caps
#: in standard deviations of a random vector's projection. A vector of 64
#: numbers lies in some 75 caps of the 4 * 1000 ** 2, and two with a cosine of
#: 0.93 share about 30. Higher caps suit many more vectors per label: less
#: work in a bucket, for more codewords or missed links.
CODES, CODEWORDS, HEIGHT = 4, 1000, 3.9


class ProductCode:
    """Filter directions made of one random codeword for each half of a
    randomly rotated space. Their number is the square of the codewords', yet
    a vector's filters are found without visiting them: one half's sorted
    projections tell how many can complete each of the other's."""

    def __init__(self, dimensions: int, seed: int, codewords: int = CODEWORDS, height: float = HEIGHT):
        rng = np.random.default_rng([seed, dimensions])
        self.rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        self.least = min(height / math.sqrt(dimensions), 0.6)
        # In few dimensions caps are wide and fewer of them do.
        trial = rng.normal(size=(4096, dimensions))
        share = max(np.mean(trial[:, 0] >= self.least * np.linalg.norm(trial, axis=1)), 1e-9)
        codewords = max(2, min(codewords, math.ceil(math.sqrt(20 / share))))
        self.cut, self.codes = (dimensions + 1) // 2, []
        for width in (self.cut, max(1, dimensions - self.cut)):
            code = rng.normal(size=(codewords, width))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / math.sqrt(2))

    def filters(self, unit: np.ndarray) -> list[np.ndarray]:
        """Ids of all filters that each row of ``unit`` exceeds."""
        turned = unit @ self.rotation
        first = turned[:, :self.cut] @ self.codes[0].T
        rest = turned[:, self.cut:] if turned.shape[1] > self.cut else np.zeros((len(turned), 1))
        return [self._decode(a, b) for a, b in zip(first, rest @ self.codes[1].T)]

    def _decode(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left = np.flatnonzero(a + b.max() >= self.least)
        right = np.flatnonzero(b + a.max() >= self.least)
        right = right[np.argsort(-b[right])]
        counts = np.searchsorted(-b[right], a[left] - self.least, side="right")
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(left, counts) * len(b) + right[place]


def cap_ids(unit: np.ndarray, codes: list[ProductCode]) -> list[np.ndarray]:
    """Sorted ids of the caps of all codes that each row lies in."""
    found = [[f + (i << 40) for f in code.filters(unit)] for i, code in enumerate(codes)]
    return [np.sort(np.concatenate(own)) for own in zip(*found)]


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.93,
                           seed: int = 23) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    One row per row: ``vec_id``, ``n_links`` (other vectors of the same label
    and length with a cosine of at least ``least_cosine``, in double
    precision), ``component_id`` (smallest ``vec_id`` reachable by links,
    itself included) and ``kept`` (it is that one). Null labels and vectors
    that are null, empty or zero or hold null or non-finite numbers link with
    nothing. Links found are exact; a link at the very threshold is missed
    with a chance below 1 in 100, closer ones less. Other columns are
    ignored. Rows that repeat a ``vec_id`` count as vectors of their own that
    share an id; a null one is its own component.

    Equal vectors are joined first and stand for one with a weight, so their
    pairs are never formed. The others meet in the buckets of the caps they
    lie in; a pair counts only in the first cap it shares, so nothing has to
    be remembered over buckets, and a bucket reports one number per vector."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.expr(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(embedding, x -> x <> 0)"))
    classes = staged(spark, usable.groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")), "vector-classes")

    def caps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            for size, group in batch.groupby(batch["embedding"].map(len)):
                if size not in codes:
                    codes[size] = [ProductCode(size, seed + i) for i in range(CODES)]
                yield pd.DataFrame({"id": group["id"], "filters": cap_ids(_unit(group["embedding"]), codes[size])})

    found = staged(spark, classes.select("id", "embedding").mapInPandas(caps, "id long, filters array<long>"), "caps")
    bucket = F.xxhash64("label", F.size("embedding"), "filter")
    members = (found.select("id", F.explode("filters").alias("filter"))
               .join(classes, "id").select(bucket.alias("bucket"), "filter", "id"))
    tiles = (bucket_tiles(members, "bucket", "id").join(classes, "id").join(found, "id")
             .select("tile", "block", "other", "filter", "id", "weight", "embedding", "filters"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame | None:
        unit, here = _unit(tile["embedding"]), tile["filter"].iloc[0]
        near = unit @ unit.T >= least_cosine
        np.fill_diagonal(near, False)
        block = tile["block"].to_numpy()
        if (block != tile["other"].to_numpy()).any():
            near &= block[:, None] != block[None, :]
        if near.any():
            near &= ~_met_before(tile["filters"], here)
        a, b = np.nonzero(near)
        if not len(a):
            return None
        ids, weight = tile["id"].to_numpy(), tile["weight"].to_numpy()
        links = np.bincount(a, weights=weight[b], minlength=len(ids)).astype(np.int64)
        root = _lowest(ids, a, b)
        return pd.DataFrame({"id": ids, "links": links, "root": root})[links > 0]

    links = staged(spark, by_tile(tiles, compare, "id long, links long, root long"), "vector-links")
    components = connected_components(spark, links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(components, "id", "left")
                 .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component")))
    return (rows.join(per_class, ["label", "embedding"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; scaled first, so that squares neither vanish nor overflow."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _met_before(filters: pd.Series, here: int) -> np.ndarray:
    """Which rows share a filter that comes before ``here``."""
    earlier = [f[f < here] for f in filters]
    values, column, count = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(earlier)), list(map(len, earlier)))
    shared = count[column] > 1
    names, column = np.unique(column[shared], return_inverse=True)
    has = np.zeros((len(earlier), len(names)), np.float32)
    has[row[shared], column] = 1
    return has @ has.T > 0


def _lowest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each id reaches by the links (a, b), given both ways."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if (root == before).all():
            return root
