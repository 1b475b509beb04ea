"""Helpers the training-data operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.session import run_folder

#: Members of one bucket that are compared in one piece; larger buckets are
#: dealt out as pairs of blocks of about this size.
TILE_ROWS = 1024


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage in a way that survives lost executors and keeps column
    pruning for what reads it."""
    path = f"{run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until ``df`` has no column of that name."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def bucket_tiles(members: DataFrame, key: str, member: str, rows: int = TILE_ROWS) -> DataFrame:
    """``members`` of every bucket that has at least two, dealt into tiles.

    A bucket of up to ``rows`` members is one tile. A larger one is cut into
    blocks by a hash of ``member``, and every pair of blocks is a tile of its
    own, so that no task holds a whole hot bucket and yet any two members
    meet in some tile. Adds ``tile`` (a group key) and ``block`` and
    ``other`` (the two blocks that the tile compares, equal for one block)."""
    counts = (members.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select(key, F.ceil(F.col("_n") / rows).cast("int").alias("_blocks")))
    dealt = (members.join(counts, key)
             .withColumn("block", F.pmod(F.xxhash64(member, F.lit(11)), F.col("_blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.withColumn("tile", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
            .drop("_blocks"))


def by_tile(rows: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each ``tile``.

    Rows are sorted by tile and read as a stream of Arrow batches, so a task
    holds one tile at a time. Cheaper than one Arrow batch per group when
    most tiles have two or three rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            keys = batch["tile"].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = batch.iloc[last:]
            yield from whole(batch, [0, *cuts.tolist()])
        if rest is not None and len(rest):
            yield from whole(rest, [0, len(rest)])

    def whole(batch: pd.DataFrame, cuts: list[int]) -> Iterator[pd.DataFrame]:
        out = []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1 and (found := fn(batch.iloc[start:end])) is not None:
                out.append(found)
        if out:
            yield pd.concat(out, ignore_index=True)

    return rows.repartition("tile").sortWithinPartitions("tile").mapInPandas(run, schema)


class WordHashes(dict):
    """Stable 64-bit hashes of byte strings, kept up to a bounded number."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
