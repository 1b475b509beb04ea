"""Near-duplicate texts: an exact Jaccard join on word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.common import WordHashes, bucket_tiles, by_tile, mixed, staged, unused
from forgecat.llm.components import connected_components

#: Minimum hashes per bucket key, and the highest chance that two sets just
#: similar enough to link share no key.
KEY_HASHES, MISS = 5, 1e-9
#: Signature bits per shingle at least, and most bits of a signature.
SPARSE, MOST_BITS = 2, 1 << 15


def key_count(percent: int) -> int:
    """Keys per set for links from ``percent`` on. Two sets of similarity s
    share none of n keys with a chance of (1 - s ** KEY_HASHES) ** n."""
    if percent >= 100:
        return 1
    return math.ceil(math.log(MISS) / math.log1p(-(percent / 100) ** KEY_HASHES))


@cache
def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Flips and odd factors of ``count`` hash functions."""
    rng = np.random.default_rng(2024)
    flips = rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]
    return flips, rng.integers(0, 1 << 31, count, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingle_hashes(text: str | None, words: WordHashes, size: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words. Words are
    runs of anything but ASCII white space, A-Z in lower case; a text of fewer
    words is one shingle, one without words none."""
    own = words.of((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not len(own):
        return own
    count = max(1, len(own) - size + 1)
    mix = np.full(count, min(len(own), size), np.uint64)
    for i in range(min(len(own), size)):
        mix = mixed(mix * np.uint64(0x9E3779B97F4A7C15) + own[i:i + count])
    return np.unique(mix)


def band_of(size: int) -> int:
    """Size band: sets of 2 ** n to 2 ** (n + 1) - 1 shingles are band n."""
    return int(size).bit_length() - 1


def signature(hashes: np.ndarray, band: int) -> np.ndarray:
    """Bitmap with one hashed bit per shingle, as long as its band asks."""
    bits = min(max(64, SPARSE << (band + 1)), MOST_BITS)
    out = np.zeros(bits, np.uint8)
    out[(hashes & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(out).view(np.uint64)


def bucket_keys(hashes: np.ndarray, count: int) -> np.ndarray:
    """``count`` keys, each of KEY_HASHES minimum hashes."""
    flips, factors = _hash_family(count * KEY_HASHES)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(count * KEY_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        part = (short[start:start + 4096][None, :] ^ flips) * factors
        np.minimum(lowest, part.min(axis=1), out=lowest)
    keys = np.arange(count, dtype=np.uint64)
    for column in lowest.reshape(count, KEY_HASHES).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def overlap_bound(bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Upper bound of every two sets' intersection size.

    Each differing bit needs a shingle that only one set has, so the number
    of differing bits never exceeds the size of the symmetric difference."""
    n = len(sizes)
    differ = np.empty((n, n), np.int64)
    step = max(1, (1 << 21) // max(1, bits.size))
    for i in range(0, n, step):
        differ[i:i + step] = np.bitwise_count(bits[i:i + step, None, :] ^ bits[None, :, :]).sum(axis=2, dtype=np.int64)
    return np.minimum((sizes[:, None] + sizes[None, :] - differ) // 2, np.minimum(sizes[:, None], sizes[None, :]))


def passing(tile: pd.DataFrame, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The bound on overlaps, and which pairs of a tile may link by it."""
    sizes = tile["n_shingles"].to_numpy(np.int64)
    both = overlap_bound(bits, sizes)
    may = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(may, False)
    block = tile["block"].to_numpy()
    if (block != tile["other"].to_numpy()).any():
        may &= block[:, None] != block[None, :]
    return both, may


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) whose shingle sets overlap.

    One row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links, itself included. Two rows link
    when 100 * intersection >= ``percent`` * union of their sets of
    ``size``-word shingles. Null and blank texts have no shingles and link
    with nothing. Texts are told apart by content, not by id: rows that repeat
    a ``doc_id`` are linked each by its own text, and rows without one link
    like all others (a group without any id has a null ``component_id``).
    Other columns are ignored.

    Equal sets are joined first and stand for one. The others meet in tiles:
    a bucket of sets with a key of minimum hashes in common, within a band of
    sizes (a set near the lower end of its band is also dealt to the band
    below, so sets that could link always share one). There bit counts of
    hashed signatures bound every overlap from above, and only sets with a
    possible partner, in the first bucket they share with it, go on to the
    exact intersection of sorted hashes. Each tile returns a spanning forest
    of its links, never all pairs. The keys miss a link at the threshold with
    a chance below 1e-9."""
    return _grouped(spark, docs, percent, size).select("doc_id", "n_shingles", "component_id")


def _place() -> Column:
    """Finds a row of ``docs`` again."""
    return F.xxhash64("doc_id", "text")


def _grouped(spark: SparkSession, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """What ``near_duplicate_texts`` returns, with ``place`` and ``stays``,
    which is true for one row of each group: that of the smallest ``doc_id``."""
    n_keys = key_count(percent)

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingle_hashes(text, words, size)
                n = len(hashes)
                if not n:
                    rows.append((0, None, None, None, None))
                    continue
                digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                keys = bucket_keys(hashes, n_keys)
                rows.append((n, digest, keys, keys.astype(np.uint32).tobytes(),
                             signature(hashes, band_of(n)).tobytes()))
            yield (pd.DataFrame(rows, columns=["n_shingles", "set", "keys", "marks", "bits"])
                   .assign(doc_id=batch["doc_id"].astype("Int64"), place=batch["place"]))

    # Rows are numbered as they are written; from then on the number stands for the row.
    sets = staged(spark, docs.select("doc_id", "text", _place().alias("place")).mapInPandas(
        summaries, "doc_id long, place long, n_shingles long, set binary, keys array<long>, marks binary, bits binary")
        .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "id")).alias("first")
    classes = staged(spark, sets.where("set is not null").groupBy("set").agg(first)
                     .select("set", "first.id", "first.doc_id"), "set-classes")
    # Sets of fewer shingles than this can only link with equal ones.
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
    linkable = sets.where(F.col("n_shingles") >= least)
    chosen = staged(spark, linkable.select("id", "n_shingles", "keys").join(classes.select("id"), "id", "left_semi"),
                    "set-keys")
    band = F.floor(F.log2(F.col("n_shingles") + 0.5)).cast("int")
    lower = F.floor(F.log2(F.ceil(F.col("n_shingles") * percent / 100) + 0.5)).cast("int")
    members = (chosen.withColumn("band", F.explode(F.array_distinct(F.array(band, lower))))
               .select("id", "band", F.posexplode("keys").alias("place", "key"))
               .select("id", (F.col("band") * n_keys + F.col("place")).alias("slot"), F.xxhash64("band", "key").alias("bucket")))
    tiles = staged(spark, bucket_tiles(members, "bucket", "id").select("tile", "block", "other", "id", "slot"), "tiles")
    # Most texts share no bucket; their signatures stay where they are.
    met = staged(spark, tiles.select("id").distinct(), "tile-ids")
    signatures = linkable.select("id", "n_shingles", "marks", "bits").join(met, "id", "left_semi")
    # Only marks of buckets that come before a tile's own are compared there.
    earlier = F.substring("marks", F.lit(1), F.col("slot") % n_keys * 4)

    def candidates(tile: pd.DataFrame) -> pd.DataFrame | None:
        slots = tile["slot"].to_numpy()
        if (slots != slots[0]).any():  # buckets whose hashes collide
            parts = [part for _, own in tile.groupby("slot") if (part := candidates(own)) is not None]
            return pd.concat(parts) if parts else None
        band, place = divmod(int(slots[0]), n_keys)
        _, may = passing(tile, _aligned(tile["bits"], band), percent)
        a, b = np.nonzero(may)
        if place and len(a):
            keys = np.stack([np.frombuffer(m, np.uint32) for m in tile["marks"]])
            first = np.concatenate([~(keys[a[i:i + 65536]] == keys[b[i:i + 65536]]).any(axis=1)
                                    for i in range(0, len(a), 65536)])
            a = a[first]
        rows = np.unique(a)
        return tile.iloc[rows][["tile", "block", "other", "id"]] if len(rows) else None

    found = staged(spark, by_tile(tiles.join(signatures, "id").withColumn("marks", earlier), candidates,
                                  "tile long, block int, other int, id long"), "possible-links")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            own = [shingle_hashes(text, words, size) for text in batch["text"]]
            yield pd.DataFrame({"set": [hashlib.blake2b(h.tobytes(), digest_size=16).digest() for h in own],
                                "n_shingles": list(map(len, own)), "hashes": [h.tobytes() for h in own]})

    needed = staged(spark, sets.select("id", "place", "set").join(found.select("id").distinct(), "id"), "possible-rows")
    exact = (docs.select("text", _place().alias("place")).join(needed, "place", "left_semi")
             .mapInPandas(hashed, "set binary, n_shingles long, hashes binary").dropDuplicates(["set"])
             .join(needed.select("id", "set"), "set").drop("set"))

    def forest(tile: pd.DataFrame) -> pd.DataFrame | None:
        sets = [np.frombuffer(h, np.uint64) for h in tile["hashes"]]
        band = band_of(min(map(len, sets)))
        both, may = passing(tile, np.stack([signature(s, band) for s in sets]), percent)
        a, b = np.nonzero(np.triu(may))
        order = np.argsort(-both[a, b] / (tile["n_shingles"].to_numpy()[a] + tile["n_shingles"].to_numpy()[b]),
                           kind="stable")
        ids, root, links = tile["id"].to_numpy(), list(range(len(sets))), []

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in zip(a[order].tolist(), b[order].tolist()):
            if (x := top(i)) != (y := top(j)):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    root[x] = y
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"]) if links else None

    links = by_tile(found.join(exact, "id"), forest, "a long, b long")
    linked = classes.join(connected_components(spark, links), "id")
    roots = linked.groupBy("component").agg(first).select("component", F.col("first.id").alias("root"),
                                                          F.col("first.doc_id").alias("component_id"))
    named = (classes.select("set", "id", "doc_id").join(linked.select("id", "component").join(roots, "component"), "id", "left")
             .select("set", F.coalesce("root", "id").alias("root"),
                     F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
    return (sets.select("doc_id", "place", "n_shingles", "id", "set").join(named, "set", "left")
            .select("doc_id", "place", "n_shingles",
                    F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    (F.col("set").isNull() | (F.col("id") == F.col("root"))).alias("stays")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """``docs`` with one text of each near-duplicate group, that of the smallest
    ``doc_id`` (a row without id stays only if its group has no other). Blank
    texts stay. Rows that repeat both ``doc_id`` and text go or stay together."""
    groups = _grouped(spark, docs, percent, size)
    gone, = unused(docs, "gone")
    others = groups.groupBy("place").agg(F.max("stays").alias("stays")).where("not stays").select(F.col("place").alias(gone))
    return docs.join(others, _place() == F.col(gone), "left_anti")


def _aligned(bits: pd.Series, band: int) -> np.ndarray:
    """Signatures at the length of ``band``: those of the band above are
    folded once, which keeps every shingle's bit at its place."""
    length = len(signature(np.empty(0, np.uint64), band))
    own = [np.frombuffer(b, np.uint64) for b in bits]
    return np.stack([b if len(b) == length else b.reshape(-1, length)[0] | b.reshape(-1, length)[1] for b in own])
