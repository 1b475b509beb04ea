"""Ordering helpers: bounded top-k with a rank column, a distributed
position for unbounded results, and fixed-size count tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgecat.session import run_folder, written


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank. The sort and
    the limit plan as one TakeOrderedAndProject, so each partition keeps at
    most ``k`` rows; the rank window then runs over those ``k`` rows only."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_position(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in a strict total ``order`` without
    moving all rows to one task: range-partition by the order, number rows
    within each partition, and add the row counts of the partitions before
    it (one small row per partition).

    The numbered rows are written before they are counted: two runs of the
    same range partitioning need not cut the rows alike."""
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = written(parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))),
        run_folder(df.sparkSession, "positions"))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_part", "_local", "_offset")


def least_stars_of_top(star_counts: DataFrame, k: int) -> int | None:
    """The star count down to which there are at least ``k`` repos, from the
    ``repos`` of each ``stars`` value; None if fewer have one at all. A scan for
    the first ``k`` by stars needs no row below it.

    The power of two in which the ``k``-th repo lies is found first, then the
    value: at most 32 and ``k`` small rows reach the driver."""
    counts = star_counts.where(F.col("stars").isNotNull())
    octave = F.length(F.bin(F.greatest("stars", F.lit(0)).cast("long")))
    left = k
    for o in counts.groupBy(octave.alias("o")).agg(F.sum("repos").alias("repos")).orderBy(F.col("o").desc()).collect():
        if o.repos >= left:
            for row in counts.where(octave == o.o).orderBy(F.col("stars").desc()).limit(left).collect():
                left -= row.repos
                if left <= 0:
                    return row.stars
        left -= o.repos
    return None


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row aggregates side by side."""
    return left.withColumn("_one", F.lit(1)).join(
        F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one")


def counts_by_index(df: DataFrame, index: Column, n: int, value_name: str = "repos",
                    index_name: str = "index") -> DataFrame:
    """Row counts for every index 0..n-1, zeros included, in one aggregate
    (one partial count per partition, no join to a key table)."""
    sums = df.agg(*[F.count_if(index == i).alias(f"c{i}") for i in range(n)])
    entries = F.array(*[F.struct(F.lit(i).alias(index_name), F.col(f"c{i}").alias(value_name))
                        for i in range(n)])
    return sums.select(F.inline(entries))
