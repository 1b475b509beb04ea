"""Star counts over time, from every place that recorded one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgecat.sources.search_pages import PARSE_SEARCH_PAGES_SQL


def star_history(copies: list[DataFrame], items: DataFrame) -> DataFrame:
    """Periods of equal star count per repo: repo_id, valid_from, valid_to
    (NULL: still open) and stars.

    ``copies`` are catalog snapshots, the more trusted last, and ``items`` the
    output of ``parse_search_pages``, trusted most: they decide where several
    recorded the same moment. Time alone orders the counts, so a page that
    landed late takes its place in the past."""
    seen = [c.select("repo_id", F.col("source_synced_at").alias("at"), "stars",
                     F.struct(F.lit(i).alias("origin"), F.lit(0).cast("long").alias("page_id"), F.lit(0).alias("position")).alias("by"))
            for i, c in enumerate(copies)]
    rows = items.select(F.col("item_id").alias("repo_id"), F.col("fetched_at").alias("at"), F.col("item_stars").cast("int").alias("stars"),
                        F.struct(F.lit(len(copies)).alias("origin"), "page_id", "position").alias("by"))
    for own in seen:
        rows = rows.unionByName(own)
    counts = (rows.where("repo_id IS NOT NULL AND at IS NOT NULL AND stars IS NOT NULL")
              .groupBy("repo_id", "at").agg(F.max_by("stars", "by").alias("stars")))
    in_time = Window.partitionBy("repo_id").orderBy("at")
    starts = counts.withColumn("_before", F.lag("stars").over(in_time)).where("_before IS NULL OR _before <> stars")
    return starts.select("repo_id", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), "stars")


# Reference SQL (DuckDB, over the stored tables) --------------------------

STAR_HISTORY_SQL = f"""
WITH seen AS (
  SELECT repo_id, source_synced_at AS seen_at, stars, 0 AS origin, 0 AS page_id, 0 AS position FROM repos_legacy
  UNION ALL SELECT repo_id, source_synced_at, stars, 1, 0, 0 FROM repos
  UNION ALL SELECT item_id, fetched_at, item_stars, 2, page_id, position FROM ({PARSE_SEARCH_PAGES_SQL}) i),
one AS (SELECT * FROM seen WHERE repo_id IS NOT NULL AND seen_at IS NOT NULL AND stars IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY repo_id, seen_at ORDER BY origin DESC, page_id DESC, position DESC) = 1),
starts AS (SELECT * FROM one QUALIFY lag(stars) OVER (PARTITION BY repo_id ORDER BY seen_at) IS DISTINCT FROM stars)
SELECT repo_id, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY repo_id ORDER BY seen_at) AS valid_to, CAST(stars AS INTEGER) AS stars
FROM starts
"""
