"""Report summaries: metadata, rankings, languages, growth, topics, bands.

All are hash aggregates with a partial stage before the shuffle, so a hot
key (a language holding an eighth of the catalog, ten-star repos holding a
tenth) is combined on the map side and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgecat.functions.bands import BANDS, band_label, band_of, band_table
from forgecat.functions.values import as_ntz
from forgecat.functions import duck as _D
from forgecat.operators.ranking import counts_by_index, one_row_join, top_k
from forgecat.schemas import INGEST_COLUMNS

COMPARED_COLUMNS = [c for c in INGEST_COLUMNS if c != "source_synced_at"]



def stars_order():
    """Stars descending (NULL last), then full_name, then repo_id."""
    return [F.col("stars").desc_nulls_last(), F.col("full_name").asc(), F.col("repo_id").asc()]


def ranking_view(repos: DataFrame) -> DataFrame:
    """Seven display columns: NULL text becomes ''; lists are already
    arrays in the working form."""
    return repos.select(
        "full_name", "stars", "forks",
        F.coalesce("language", F.lit("")).alias("language"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("html_url", F.lit("")).alias("html_url"),
        "topics")


def top_repos(repos: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` most-starred rows in display form with rank and id.
    Ties break by full_name, then repo_id."""
    view = repos.select(
        "repo_id", "full_name", "stars", "forks",
        F.coalesce("language", F.lit("")).alias("language"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("html_url", F.lit("")).alias("html_url"),
        "topics")
    top = top_k(view, stars_order(), limit)
    return top.select("rank", "repo_id", "full_name", "stars", "forks", "language",
                      "description", "html_url", "topics")


def repo_stats(repos: DataFrame) -> DataFrame:
    """total, enriched (stamped), pending, forks, max and min stars; zeros
    when the catalog is empty."""
    return repos.agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.count("eco_synced_at").alias("enriched"),
        F.count_if(F.col("eco_synced_at").isNull()).alias("pending"),
        F.count_if(F.col("is_fork")).alias("forks"),
        F.coalesce(F.max("stars"), F.lit(0)).alias("max_stars"),
        F.coalesce(F.min("stars"), F.lit(0)).alias("min_stars"))


def meta_summary(repos: DataFrame, as_of) -> DataFrame:
    """generated_at (RFC 3339, UTC), total_repos, enriched, min and max stars."""
    stats = repo_stats(repos)
    return stats.select(
        F.date_format(as_ntz(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
        "total_repos", "enriched", "min_stars", "max_stars")


def leaf_filter():
    return F.col("done_at").isNotNull() & ~F.col("interior").eqNullSafe(True)


def catalog_stats(repos: DataFrame, windows: DataFrame) -> DataFrame:
    """One row: catalog totals, enrichment progress, forks, star range and
    the number of finished leaf windows."""
    done = windows.agg(F.count_if(leaf_filter()).alias("windows_done"))
    return one_row_join(repo_stats(repos), done).select(
        "total_repos", "enriched", "pending", "forks", "max_stars", "min_stars", "windows_done")


ENRICHMENT_STATES = ["pending", "not_found", "found"]


def enrichment_state_counts(repos: DataFrame) -> DataFrame:
    """Rows per enrichment state, all three even when empty."""
    state = (F.when(F.col("eco_synced_at").isNull(), 0)
             .when(F.col("eco_subscribers").isNotNull(), 2).otherwise(1))
    counts = counts_by_index(repos, state, 3)
    names = F.array(*[F.lit(s) for s in ENRICHMENT_STATES])
    return counts.select(F.element_at(names, F.col("index") + 1).alias("state"), "repos")


def language_counts(repos: DataFrame, limit: int = 40) -> DataFrame:
    """Top primary languages by repo count (ties by language, binary order),
    with summed stars. NULL and '' languages are skipped."""
    agg = (repos.where(F.col("language").isNotNull() & (F.col("language") != ""))
           .groupBy("language")
           .agg(F.count(F.lit(1)).alias("repos"),
                F.coalesce(F.sum("stars"), F.lit(0)).cast("long").alias("stars")))
    top = top_k(agg, [F.col("repos").desc(), F.col("language").asc()], limit)
    return top.select("rank", "language", "repos", "stars")


def yearly_trends(repos: DataFrame) -> DataFrame:
    """Repos and summed stars per creation year, ascending; undated rows
    are skipped, no gap filling."""
    return (repos.where(F.col("created_at").isNotNull())
            .groupBy(F.year("created_at").alias("year"))
            .agg(F.count(F.lit(1)).alias("repos"),
                 F.coalesce(F.sum("stars"), F.lit(0)).cast("long").alias("stars"))
            .orderBy("year"))


def topic_occurrences(repos: DataFrame) -> DataFrame:
    """One row per non-empty topic occurrence: topic, stars."""
    return (repos.select(F.explode("topics").alias("topic"), "stars")
            .where(F.col("topic") != ""))


def topic_counts(repos: DataFrame, limit: int = 100) -> DataFrame:
    """Top topics by occurrences (a repeat within a row counts again), with
    the stars of the rows carrying them."""
    agg = (topic_occurrences(repos).groupBy("topic")
           .agg(F.count(F.lit(1)).alias("repos"),
                F.coalesce(F.sum("stars"), F.lit(0)).cast("long").alias("stars")))
    top = top_k(agg, [F.col("repos").desc(), F.col("topic").asc()], limit)
    return top.select("rank", "topic", "repos", "stars")


def band_counts(repos: DataFrame) -> DataFrame:
    """Repos per coverage star band, all eight bands, with labels."""
    counts = counts_by_index(repos, band_of(F.col("stars")), len(BANDS), index_name="band_index")
    lo = F.element_at(F.array(*[F.lit(b[0]) for b in BANDS]), F.col("band_index") + 1)
    hi = F.element_at(F.array(*[F.lit(b[1]) for b in BANDS]), F.col("band_index") + 1)
    return counts.select(F.col("band_index").cast("int"), lo.alias("lo"), hi.alias("hi"),
                         band_label(F.col("band_index")).alias("label"), "repos")


def enrichment_freshness(repos: DataFrame, as_of) -> DataFrame:
    """Stamped rows per star band and the least, greatest and mean number of
    whole days since their stamp; all eight bands, NULL days where none is
    stamped."""
    at = F.lit(str(as_of)).cast("timestamp_ntz")
    days = F.floor(F.timestamp_diff("MICROSECOND", "eco_synced_at", at) / 86_400_000_000).cast("int")
    ages = (repos.where(F.col("eco_synced_at").isNotNull())
            .select(band_of(F.col("stars")).alias("band_index"), days.alias("days")).groupBy("band_index")
            .agg(F.count(F.lit(1)).alias("stamped"), F.min("days").alias("newest_days"),
                 F.max("days").alias("oldest_days"), F.avg("days").alias("avg_days")))
    return (band_table(repos.sparkSession).join(F.broadcast(ages), "band_index", "left")
            .select("band_index", "label", F.coalesce("stamped", F.lit(0)).alias("stamped"), "newest_days",
                    "oldest_days", "avg_days"))


def rising_repos(earlier: DataFrame, current: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` repos that gained the most stars between two catalog
    snapshots, matched by id."""
    before = earlier.select("repo_id", F.col("stars").alias("previous_stars"))
    gained = (current.select("repo_id", "full_name", "stars").join(before, "repo_id")
              .withColumn("gained", F.col("stars").cast("long") - F.col("previous_stars")).where("gained > 0"))
    order = [F.col("gained").desc(), F.col("full_name").asc(), F.col("repo_id").asc()]
    return top_k(gained, order, limit).select("rank", "repo_id", "full_name", "stars", "previous_stars", "gained")


def catalog_diff(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Repos that two catalog snapshots do not hold alike, matched by id:
    added, removed or changed, with the ingest columns that differ. The sync
    stamp and enrichment are not compared."""
    values = F.struct(*COMPARED_COLUMNS)
    both = (earlier.select("repo_id", values.alias("old"))
            .join(current.select("repo_id", values.alias("new")), "repo_id", "full"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                          for c in COMPARED_COLUMNS]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (both.select("repo_id", change.alias("change"), differing.alias("changed_columns"))
            .where(F.col("change").isNotNull())
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise(F.array().cast("array<string>"))))


def share_of_max(df: DataFrame, value: str, share: str) -> DataFrame:
    """value / max(1, largest value) over a bounded summary."""
    largest = F.max(value).over(Window.partitionBy())
    return df.withColumn(share, F.col(value) / F.greatest(F.lit(1), largest).cast("double"))


def language_shares(repos: DataFrame, limit: int = 18) -> DataFrame:
    """The first ``limit`` languages scaled against the largest."""
    top = language_counts(repos, limit)
    return share_of_max(top, "repos", "share").select("rank", "language", "repos", "stars", "share")


def trend_shares(repos: DataFrame, first_year: int = 2007, last_year: int = 2100) -> DataFrame:
    """Yearly repos and stars within [first_year, last_year], each scaled
    against its maximum over those years."""
    years = yearly_trends(repos).where(F.col("year").between(first_year, last_year))
    out = share_of_max(share_of_max(years, "repos", "repos_share"), "stars", "stars_share")
    return out.select("year", "repos", "stars", "repos_share", "stars_share")


def pending_enrichment(repos: DataFrame, limit: int = 500) -> DataFrame:
    """Next pending rows (no enrichment stamp), highest stars first."""
    pending = repos.where(F.col("eco_synced_at").isNull()).select("repo_id", "full_name", "stars")
    return top_k(pending, stars_order(), limit).select("rank", "repo_id", "full_name", "stars")


# Reference SQL (DuckDB, over the stored tables) --------------------------



_TOPICS = _D.string_list("topics")

LANGUAGE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY repos DESC, language) AS INTEGER) AS rank,
       language, repos, stars
FROM (SELECT language, count(*) AS repos, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
      FROM repos WHERE language IS NOT NULL AND language <> '' GROUP BY language) g
ORDER BY repos DESC, language LIMIT 40
"""

YEARLY_TRENDS_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year, count(*) AS repos,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
FROM repos WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOPIC_COUNTS_SQL = f"""
WITH occ AS (SELECT unnest({_TOPICS}) AS topic, stars FROM repos)
SELECT CAST(row_number() OVER (ORDER BY repos DESC, topic) AS INTEGER) AS rank, topic, repos, stars
FROM (SELECT topic, count(*) AS repos, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
      FROM occ WHERE topic <> '' GROUP BY topic) g
ORDER BY repos DESC, topic LIMIT 100
"""

TOP_REPOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS INTEGER) AS rank,
       repo_id, full_name, stars, forks, coalesce(language, '') AS language,
       coalesce(description, '') AS description, coalesce(html_url, '') AS html_url,
       {_TOPICS} AS topics
FROM repos ORDER BY stars DESC NULLS LAST, full_name, repo_id LIMIT 1000
"""

META_SUMMARY_SQL = """
SELECT '2026-07-06T00:00:00Z' AS generated_at, count(*) AS total_repos,
       count(eco_synced_at) AS enriched, CAST(coalesce(min(stars), 0) AS INTEGER) AS min_stars,
       CAST(coalesce(max(stars), 0) AS INTEGER) AS max_stars
FROM repos
"""

CATALOG_STATS_SQL = """
SELECT count(*) AS total_repos, count(eco_synced_at) AS enriched,
       count(*) - count(eco_synced_at) AS pending, count(*) FILTER (WHERE is_fork) AS forks,
       CAST(coalesce(max(stars), 0) AS INTEGER) AS max_stars,
       CAST(coalesce(min(stars), 0) AS INTEGER) AS min_stars,
       (SELECT count(*) FROM crawl_windows WHERE done_at IS NOT NULL AND interior IS NOT TRUE)
         AS windows_done
FROM repos
"""

ENRICHMENT_STATE_COUNTS_SQL = """
SELECT s.state, count(r.state) AS repos
FROM (VALUES ('pending'), ('not_found'), ('found')) s(state)
LEFT JOIN (SELECT CASE WHEN eco_synced_at IS NULL THEN 'pending'
                       WHEN eco_subscribers IS NOT NULL THEN 'found' ELSE 'not_found' END AS state
           FROM repos) r ON r.state = s.state
GROUP BY s.state
"""

BAND_COUNTS_SQL = f"""
SELECT CAST(b.band_index AS INTEGER) AS band_index, CAST(b.lo AS INTEGER) AS lo,
       CAST(b.hi AS INTEGER) AS hi, b.label, count(r.bi) AS repos
FROM {_D.BANDS_VALUES}
LEFT JOIN (SELECT {_D.band_of('stars')} AS bi FROM repos) r ON r.bi = b.band_index
GROUP BY ALL
"""

LANGUAGE_SHARES_SQL = f"""
WITH top AS ({LANGUAGE_COUNTS_SQL.replace('LIMIT 40', 'LIMIT 18')})
SELECT rank, language, repos, stars, repos / greatest(1, max(repos) OVER ()) AS share FROM top
"""

TREND_SHARES_SQL = f"""
WITH y AS ({YEARLY_TRENDS_SQL.replace('ORDER BY 1', '')})
SELECT year, repos, stars, repos / greatest(1, max(repos) OVER ()) AS repos_share,
       stars / greatest(1, max(stars) OVER ()) AS stars_share
FROM y WHERE year BETWEEN 2007 AND 2100
"""

PENDING_ENRICHMENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS INTEGER) AS rank,
       repo_id, full_name, stars
FROM repos WHERE eco_synced_at IS NULL
ORDER BY stars DESC NULLS LAST, full_name, repo_id LIMIT 500
"""

RISING_REPOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.stars - e.stars DESC, r.full_name, r.repo_id) AS INTEGER) AS rank, r.repo_id,
       r.full_name, r.stars, e.stars AS previous_stars, CAST(r.stars - e.stars AS BIGINT) AS gained
FROM repos r JOIN repos_legacy e USING (repo_id) WHERE r.stars > e.stars ORDER BY rank LIMIT 1000
"""

_DIFFERING = ", ".join(
    f"CASE WHEN {_D.string_list('e.topics')} <> {_D.string_list('r.topics')} THEN 'topics' END" if c == "topics"
    else f"CASE WHEN e.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in COMPARED_COLUMNS)

CATALOG_DIFF_SQL = f"""
WITH d AS (SELECT coalesce(e.repo_id, r.repo_id) AS repo_id,
                  CASE WHEN e.repo_id IS NULL THEN 'added' WHEN r.repo_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
                  CASE WHEN e.repo_id IS NULL OR r.repo_id IS NULL THEN []::VARCHAR[]
                       ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns
           FROM repos_legacy e FULL JOIN repos r ON e.repo_id = r.repo_id)
SELECT * FROM d WHERE change <> 'changed' OR len(changed_columns) > 0
"""

ENRICHMENT_FRESHNESS_SQL = f"""
WITH a AS (SELECT {_D.band_of('stars')} AS bi,
                  CAST(floor((epoch_us(TIMESTAMP '2026-07-06') - epoch_us(eco_synced_at)) / 86400000000.0) AS INTEGER) AS d
           FROM repos WHERE eco_synced_at IS NOT NULL)
SELECT CAST(b.band_index AS INTEGER) AS band_index, b.label, count(a.d) AS stamped, min(a.d) AS newest_days,
       max(a.d) AS oldest_days, avg(a.d) AS avg_days
FROM {_D.BANDS_VALUES} LEFT JOIN a ON a.bi = b.band_index GROUP BY ALL
"""
