"""Approximate summaries for very large catalogs.

Heavy-hitter topics use Misra-Gries summaries: each partition keeps at
most ``k`` counters, and the partition summaries are summed per topic. A
topic's summed estimate undercounts its true count by at most N / (k + 1)
over all partitions together (N = topic occurrences), so with k = 2000
every estimate is within 0.0005 N. Reporting estimates of at least
0.0075 N then includes every topic with at least 0.01 N occurrences and
excludes every topic below 0.005 N. The shuffle carries at most k rows per
partition instead of one row per distinct topic.

Distinct topics use HyperLogLog++ (``approx_count_distinct``) and star
quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
both partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgecat.operators.ranking import one_row_join
from forgecat.operators.summaries import topic_occurrences

HEAVY_K = 2000
REPORT_SHARE = 0.0075
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def misra_gries(k: int):
    """mapInPandas function: one partition's topics to at most ``k``
    (topic, count) counters, each undercounting by at most n / (k + 1).

    After every batch the count of the first topic beyond ``k`` is taken off
    all counters. That removes it from more than ``k`` of them at a time, which
    bounds the sum of all such cuts, and no more than ``k`` stay in memory."""
    def summarize(batches):
        import pandas as pd
        counts = pd.Series(dtype="int64")
        for b in batches:
            counts = counts.add(b["topic"].value_counts(), fill_value=0).astype("int64").sort_values(ascending=False)
            if len(counts) > k:
                cut = counts.iloc[k]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"topic": counts.index.astype(str), "estimate": counts.values})
    return summarize


def approx_topic_counts(repos: DataFrame, k: int = HEAVY_K, share: float = REPORT_SHARE) -> DataFrame:
    """Heavy-hitter topics with estimates within N / (k + 1) of the truth."""
    occ = topic_occurrences(repos).select("topic")
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("estimate", T.LongType())])
    summaries = occ.mapInPandas(misra_gries(k), schema)
    merged = summaries.groupBy("topic").agg(F.sum("estimate").alias("estimate"))
    total = occ.agg(F.count(F.lit(1)).alias("n"))
    out = one_row_join(merged, total)
    return out.where(F.col("estimate") >= F.col("n") * F.lit(share)).select(
        "topic", F.col("estimate").cast("long").alias("repos_estimate"))


def approx_distinct_topics(repos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-empty topics (relative standard
    deviation ``rsd``)."""
    return topic_occurrences(repos).agg(
        F.approx_count_distinct("topic", rsd).cast("long").alias("distinct_topics"))


def approx_star_quantiles(repos: DataFrame, quantiles=tuple(QUANTILES), accuracy: int = 10_000) -> DataFrame:
    """A stored star value per quantile whose rank is within n / accuracy
    of p n."""
    qs = list(quantiles)
    est = repos.where(F.col("stars").isNotNull()).agg(
        F.percentile_approx("stars", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("p"), F.col("v").alias("stars"))
    return est.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("stars").cast("int"))
