"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.common import staged


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (``a``, ``b`` bigint).

    Returns ``id`` and ``component``, the smallest id reachable. Repeated
    links, both directions and self links are allowed; links with a null end
    are ignored; without links the result is empty. Alternates large-star and
    small-star steps: each is one grouped minimum (combined before the
    shuffle) and one join that adaptive execution can split on a hot id, the
    number of links never grows, and a logarithmic number of rounds suffices.
    Each round is written to the shared folder."""
    edges = staged(spark, links.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        edges = staged(spark, small, "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed),
                           F.sum(F.pmod(hashed, F.lit(1 << 31)))).first())
