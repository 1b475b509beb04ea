"""Project-health metrics over enriched repos: the developer distribution
score histogram, governance-file adoption and the security scorecard.

"Found" rows are those with ``eco_subscribers`` set; pending and not-found
rows carry no health data. Every result comes from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgecat.functions import duck as D
from forgecat.functions.values import round_scaled
from forgecat.operators.summaries import share_of_max

# Inclusive-exclusive bounds of the five score buckets, as labelled.
DDS_BUCKETS = [(0.0, 0.2), (0.2, 0.4), (0.4, 0.6), (0.6, 0.8), (0.8, 1.0)]


def is_found() -> Column:
    return F.col("eco_subscribers").isNotNull()


def dds_bucket(x: Column) -> Column:
    """int(x / 0.2) in binary doubles, clamped to 0..4 (so 0.6 is in bucket
    2 and 1.0 in bucket 4). The input is clamped to [-1, 2] first, which
    changes no bucket and keeps the floor within range."""
    safe = F.least(F.greatest(x, F.lit(-1.0)), F.lit(2.0))
    return F.least(F.lit(4), F.greatest(F.lit(0), F.floor(safe / F.lit(0.2)).cast("int")))


def _bucket_table(counts: list[Column]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("bucket"), F.lit(lo).alias("lo"),
                              F.lit(hi).alias("hi"), c.alias("repos"))
                     for i, ((lo, hi), c) in enumerate(zip(DDS_BUCKETS, counts))])


def _health_measures() -> list[Column]:
    """enriched_stats, the five bucket counts, the file-adoption denominator
    and the scorecard count and mean."""
    found = is_found()
    scored = found & F.col("eco_dds").isNotNull()
    b = dds_bucket(F.col("eco_dds"))
    return [
        F.count_if(found).alias("enriched_stats"),
        *[F.count_if(scored & (b == i)).alias(f"b{i}") for i in range(len(DDS_BUCKETS))],
        F.count_if(found & (F.size("eco_files") > 0)).alias("files_denominator"),
        F.count("eco_scorecard_score").alias("scorecard_count"),
        F.avg("eco_scorecard_score").alias("scorecard_mean")]


def _health_counts(repos: DataFrame) -> DataFrame:
    return repos.agg(*_health_measures())


def dds_histogram(repos: DataFrame) -> DataFrame:
    """bucket, lo, hi, repos for all five buckets."""
    counts = _health_counts(repos)
    return counts.select(F.inline(_bucket_table(
        [F.col(f"b{i}") for i in range(len(DDS_BUCKETS))])))


def dds_bucket_shares(repos: DataFrame) -> DataFrame:
    return share_of_max(dds_histogram(repos), "repos", "share").select("bucket", "repos", "share")


def _health_row(repos: DataFrame) -> DataFrame:
    """One row from one scan: ``m``, the figures of ``_health_counts``, and
    ``files``, the adoption of every kind in its order.

    Each catalog row counts once for itself and once for every governance file
    it has, so one grouping gives both. There are few kinds of files."""
    kinds = F.filter(F.when(is_found(), F.col("eco_files")), lambda k: k != "")
    tags = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(kinds, F.array().cast("array<string>")))
    tagged = repos.select("eco_subscribers", "eco_dds", "eco_scorecard_score", "eco_files", F.explode(tags).alias("kind"))
    measures = _health_measures()
    names = ["enriched_stats", *[f"b{i}" for i in range(len(DDS_BUCKETS))], "files_denominator", "scorecard_count", "scorecard_mean"]
    grouped = tagged.groupBy("kind").agg(F.count(F.lit(1)).alias("present"), *measures)
    row = grouped.agg(
        F.max(F.when(F.col("kind").isNull(), F.struct(*names))).alias("m"),
        F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct((-F.col("present")).alias("order"), "kind")))).alias("kinds"))
    count = lambda name: F.coalesce(F.col(f"m.{name}"), F.lit(0)).alias(name)
    share = lambda k: round_scaled(-k["order"] / F.col("m.files_denominator").cast("double"), 3)
    return row.select(
        F.struct(*map(count, names[:-1]), F.col("m.scorecard_mean")).alias("m"),
        F.transform("kinds", lambda k: F.struct(k["kind"].alias("kind"), (-k["order"]).alias("present"), share(k).alias("rate"))).alias("files"))


def file_adoption(repos: DataFrame) -> DataFrame:
    """rank, kind, present, rate (present / found rows with any file,
    rounded to 3 places); present descending, kind ascending."""
    return (_health_row(repos).select(F.posexplode("files").alias("place", "f"))
            .select((F.col("place") + 1).cast("int").alias("rank"), "f.*"))


def scorecard_summary(repos: DataFrame) -> DataFrame:
    """Count and mean (2 places; 0.0 when none) of non-NULL scores."""
    return _health_counts(repos).select(
        "scorecard_count",
        F.coalesce(round_scaled(F.col("scorecard_mean"), 2), F.lit(0.0)).alias("scorecard_avg"))


def health_summary(repos: DataFrame) -> DataFrame:
    """The health document as one row."""
    buckets = F.transform(_bucket_table([F.col(f"m.b{i}") for i in range(len(DDS_BUCKETS))]),
                          lambda s: F.struct(s["lo"].alias("lo"), s["hi"].alias("hi"), s["repos"].alias("repos")))
    return _health_row(repos).select(
        "m.enriched_stats", buckets.alias("dds_buckets"), "files", "m.scorecard_count",
        F.coalesce(round_scaled(F.col("m.scorecard_mean"), 2), F.lit(0.0)).alias("scorecard_avg"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

DDS_HISTOGRAM_SQL = """
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(b.lo AS DOUBLE) AS lo, CAST(b.hi AS DOUBLE) AS hi,
       count(r.bucket) AS repos
FROM (VALUES (0, 0.0, 0.2), (1, 0.2, 0.4), (2, 0.4, 0.6), (3, 0.6, 0.8), (4, 0.8, 1.0)) b(bucket, lo, hi)
LEFT JOIN (SELECT least(4, greatest(0, CAST(floor(eco_dds / 0.2) AS INTEGER))) AS bucket
           FROM repos WHERE eco_subscribers IS NOT NULL AND eco_dds IS NOT NULL) r
  ON r.bucket = b.bucket
GROUP BY ALL
"""

FILE_ADOPTION_SQL = f"""
WITH f AS (SELECT {D.string_list('eco_files')} AS files FROM repos WHERE eco_subscribers IS NOT NULL),
d AS (SELECT count(*) FILTER (WHERE len(files) > 0) AS denom FROM f),
k AS (SELECT kind, count(*) AS present FROM (SELECT unnest(files) AS kind FROM f) u
      WHERE kind <> '' GROUP BY kind)
SELECT CAST(row_number() OVER (ORDER BY present DESC, kind) AS INTEGER) AS rank, kind, present,
       CASE WHEN denom = 0 THEN 0.0 ELSE {D.round_scaled('present / denom', 3)} END AS rate
FROM k, d
"""

SCORECARD_SUMMARY_SQL = f"""
SELECT count(eco_scorecard_score) AS scorecard_count,
       coalesce({D.round_scaled('avg(eco_scorecard_score)', 2)}, 0.0) AS scorecard_avg
FROM repos
"""

DDS_BUCKET_SHARES_SQL = f"""
WITH h AS ({DDS_HISTOGRAM_SQL})
SELECT bucket, repos, repos / greatest(1, max(repos) OVER ()) AS share FROM h
"""

HEALTH_SUMMARY_SQL = f"""
WITH h AS ({DDS_HISTOGRAM_SQL}), fa AS ({FILE_ADOPTION_SQL}), sc AS ({SCORECARD_SUMMARY_SQL})
SELECT (SELECT count(*) FROM repos WHERE eco_subscribers IS NOT NULL) AS enriched_stats,
       (SELECT list({{'lo': lo, 'hi': hi, 'repos': repos}} ORDER BY bucket) FROM h) AS dds_buckets,
       (SELECT coalesce(list({{'kind': kind, 'present': present, 'rate': rate}} ORDER BY rank),
               []) FROM fa) AS files,
       sc.scorecard_count, sc.scorecard_avg
FROM sc
"""
