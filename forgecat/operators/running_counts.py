"""Report figures as counts that can be added and taken away.

Every figure of the report but the rankings is a sum over catalog rows. So a
new snapshot needs no new scan: the counts of the rows that were replaced are
subtracted, those of the new rows are added, and the summaries are read from
the few rows that result. Extremes such as the highest star count are read
from one count per value, which stays right when rows leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgecat.functions import duck as D
from forgecat.functions.bands import BANDS, band_of
from forgecat.functions.values import as_ntz, month_label, round_scaled
from forgecat.operators.health import DDS_BUCKETS, dds_bucket, is_found
from forgecat.operators.ranking import top_k

COUNTS = "figure string, value string, repos long, stars long"


def _figures() -> Column:
    """The (figure, value) pairs that one catalog row counts for."""
    def one(figure: str, when: Column, value: Column) -> Column:
        return F.when(when, F.struct(F.lit(figure).alias("figure"), value.cast("string").alias("value")))

    def each(figure: str, values: Column) -> Column:
        pairs = F.transform(F.filter(values, lambda v: v != ""),
                            lambda v: F.struct(F.lit(figure).alias("figure"), v.alias("value")))
        return F.coalesce(pairs, F.array().cast("array<struct<figure:string,value:string>>"))

    created, band = F.col("created_at"), band_of(F.col("stars"))
    single = F.array(
        one("repo", F.lit(True), F.lit("")),
        one("stamped", F.col("eco_synced_at").isNotNull(), F.lit("")),
        one("stars", F.col("stars").isNotNull(), F.col("stars")),
        one("language", F.col("language") != "", F.col("language")),
        one("year", created.isNotNull(), F.year(created)),
        one("month", created.isNotNull(), month_label(created)),
        one("cell", created.isNotNull() & band.isNotNull(), F.concat_ws("|", band, month_label(created))),
        one("found", is_found(), F.lit("")),
        one("score bucket", is_found() & F.col("eco_dds").isNotNull(), dds_bucket(F.col("eco_dds"))),
        one("any file", is_found() & (F.size("eco_files") > 0), F.lit("")),
        one("scorecard", F.col("eco_scorecard_score").isNotNull(), F.col("eco_scorecard_score")))
    return F.concat(F.array_compact(single), each("topic", F.col("topics")),
                    each("file", F.when(is_found(), F.col("eco_files"))))


def catalog_counts(repos: DataFrame, sign: int = 1) -> DataFrame:
    """``figure``, ``value``, and the ``repos`` and summed ``stars`` of the
    rows that count for it, from one scan. With ``sign`` -1 they are negative,
    to be taken away."""
    rows = repos.select(F.coalesce("stars", F.lit(0)).cast("long").alias("_stars"), F.inline(_figures()))
    return rows.groupBy("figure", "value").agg(
        (F.count(F.lit(1)) * sign).alias("repos"), (F.sum("_stars") * sign).alias("stars"))


def updated_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``counts`` once the catalog rows ``before`` were replaced by ``after``.
    Rows that are in both cancel out, so whole parts of a table may be given."""
    signed = counts.unionByName(catalog_counts(before, -1)).unionByName(catalog_counts(after))
    return (signed.groupBy("figure", "value").agg(F.sum("repos").alias("repos"), F.sum("stars").alias("stars"))
            .where("repos <> 0"))


# Summaries read from the counts, each equal to the one over the catalog -----

def _of(counts: DataFrame, figure: str) -> DataFrame:
    return counts.where(F.col("figure") == figure)


def _ranked(counts: DataFrame, figure: str, limit: int) -> DataFrame:
    found = _of(counts, figure).select(F.col("value").alias(figure), "repos", "stars")
    return top_k(found, [F.col("repos").desc(), F.col(figure).asc()], limit).select("rank", figure, "repos", "stars")


def languages(counts: DataFrame, limit: int = 40) -> DataFrame:
    return _ranked(counts, "language", limit)


def topics(counts: DataFrame, limit: int = 100) -> DataFrame:
    return _ranked(counts, "topic", limit)


def years(counts: DataFrame) -> DataFrame:
    return _of(counts, "year").select(F.col("value").cast("int").alias("year"), "repos", "stars").orderBy("year")


def _total(figure: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("figure") == figure, F.col("repos"))), F.lit(0))


def meta(counts: DataFrame, as_of) -> DataFrame:
    stars = F.when(F.col("figure") == "stars", F.col("value")).cast("int")
    return counts.agg(
        F.date_format(as_ntz(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
        _total("repo").alias("total_repos"), _total("stamped").alias("enriched"),
        F.coalesce(F.min(stars), F.lit(0)).alias("min_stars"), F.coalesce(F.max(stars), F.lit(0)).alias("max_stars"))


def health(counts: DataFrame) -> DataFrame:
    """The health document as one row."""
    bucket = lambda i: F.coalesce(F.sum(F.when((F.col("figure") == "score bucket") & (F.col("value") == str(i)),
                                               F.col("repos"))), F.lit(0))
    score = F.when(F.col("figure") == "scorecard", F.col("value")).cast("double")
    row = counts.agg(
        _total("found").alias("enriched_stats"), _total("any file").alias("_any"), _total("scorecard").alias("scorecard_count"),
        F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), bucket(i).alias("repos"))
                  for i, (lo, hi) in enumerate(DDS_BUCKETS)]).alias("dds_buckets"),
        F.sum(score * F.col("repos")).alias("_scores"),
        F.array_sort(F.collect_list(F.when(F.col("figure") == "file", F.struct((-F.col("repos")).alias("order"),
                                                                               F.col("value").alias("kind"))))).alias("_kinds"))
    files = F.transform("_kinds", lambda k: F.struct(
        k["kind"].alias("kind"), (-k["order"]).alias("present"),
        round_scaled(-k["order"] / F.col("_any").cast("double"), 3).alias("rate")))
    mean = F.when(F.col("scorecard_count") > 0, F.col("_scores") / F.nullif("scorecard_count", F.lit(0)))
    return row.select("enriched_stats", "dds_buckets", files.alias("files"), "scorecard_count",
                      F.coalesce(round_scaled(mean, 2), F.lit(0.0)).alias("scorecard_avg"))


def density(counts: DataFrame) -> DataFrame:
    """Repos per star band and creation month, from 2007 on."""
    parts = F.split("value", r"\|")
    return (_of(counts, "cell").select(parts[0].cast("int").alias("band_index"), parts[1].alias("month"), "repos")
            .where("month >= '2007-01'"))


def newest_month(counts: DataFrame) -> DataFrame:
    """One row with ``created_at``, the first day of the newest repo's month
    (null without dated repos): all that the month axis needs to know."""
    return _of(counts, "month").agg(F.to_timestamp_ntz(F.concat(F.max("value"), F.lit("-01 00:00:00"))).alias("created_at"))


def star_counts(counts: DataFrame) -> DataFrame:
    """``stars`` and the number of ``repos`` that have so many."""
    return _of(counts, "stars").select(F.col("value").cast("int").alias("stars"), "repos")


# Reference SQL (DuckDB, over the stored tables) --------------------------

def counts_sql(repos: str) -> str:
    """``catalog_counts`` over the relation ``repos``, with decoded lists."""
    single = {
        "repo": ("true", "''"), "stamped": ("eco_synced_at IS NOT NULL", "''"), "stars": ("stars IS NOT NULL", "stars"),
        "language": ("language <> ''", "language"), "year": ("created_at IS NOT NULL", "year(created_at)"),
        "month": ("created_at IS NOT NULL", "strftime(created_at, '%Y-%m')"),
        "cell": ("created_at IS NOT NULL AND stars >= 10", f"{D.band_of('stars')} || '|' || strftime(created_at, '%Y-%m')"),
        "found": ("eco_subscribers IS NOT NULL", "''"),
        "score bucket": ("eco_subscribers IS NOT NULL AND eco_dds IS NOT NULL",
                         "least(4, greatest(0, CAST(floor(eco_dds / 0.2) AS INTEGER)))"),
        "any file": ("eco_subscribers IS NOT NULL AND len(eco_files) > 0", "''"),
        "scorecard": ("eco_scorecard_score IS NOT NULL", "eco_scorecard_score")}
    rows = [f"SELECT '{name}' AS figure, CAST({value} AS VARCHAR) AS value, stars FROM r WHERE {when}"
            for name, (when, value) in single.items()]
    rows += ["SELECT 'topic', unnest(topics), stars FROM r",
             "SELECT 'file', unnest(eco_files), stars FROM r WHERE eco_subscribers IS NOT NULL"]
    return f"""
WITH r AS ({repos}), f AS ({' UNION ALL '.join(rows)})
SELECT figure, value, count(*) AS repos, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
FROM f WHERE value <> '' OR figure NOT IN ('topic', 'file') GROUP BY figure, value
"""
