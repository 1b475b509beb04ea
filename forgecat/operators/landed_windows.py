"""Search windows whose pages have all landed.

The landed pages alone tell which windows a crawl has drained: a page's query
names its window, page 1 reports how many repos the window holds, and that
count says how many pages there must be. Two jobs follow from it: marking those
windows in the crawl checkpoint, so that a resumed crawl skips them, and finding
catalog repos that a complete recrawl no longer returned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat.functions.values import as_ntz
from forgecat.operators.keyspace import DEFAULT_CAP, window_query
from forgecat.operators.rectangles import join_points
from forgecat.schemas import WINDOW_KEY
from forgecat.sources.search_pages import PAGE_RESULTS_SQL, PARSE_SEARCH_PAGES_SQL

PAGE_SIZE = 100
_QUERY = r"^stars:(-?\d+)\.\.(-?\d+) fork:false created:(\d{4}-\d\d-\d\d)\.\.(\d{4}-\d\d-\d\d)$"


def with_window(results: DataFrame) -> DataFrame:
    """``results`` whose query names a window, with the window's bounds."""
    for group, (name, kind) in enumerate(zip(WINDOW_KEY, ["int", "int", "date", "date"]), 1):
        results = results.withColumn(name, F.regexp_extract("query", _QUERY, group).try_cast(kind))
    return results.where(F.col("query") == window_query(*[F.col(c) for c in WINDOW_KEY]))


def landed_windows(results: DataFrame, cap: int = DEFAULT_CAP, page_size: int = PAGE_SIZE, per: tuple[str, ...] = ()) -> DataFrame:
    """Drained windows among ``results`` (the written ``page_results``): the
    four bounds, total_count, fetched (items on the needed pages, repeats
    included) and incomplete (a needed page reported incomplete results).

    Of repeated pages the last landed one counts. An empty page after the first
    ends its window. No window needs more than ``cap / page_size`` pages, so the
    list that a window gathers is short. Rows that differ in the columns ``per``
    are judged apart."""
    key = [*per, *WINDOW_KEY]
    page = F.struct("page_id", "total_count", "incomplete_results", F.size("ids").alias("items"))
    pages = (with_window(results.where("decodes")).where(F.col("page").between(1, -(-cap // page_size)))
             .groupBy(*key, "page").agg(F.max(page).alias("p")).select(*key, "page", "p.*"))
    wins = pages.groupBy(*key).agg(
        F.max(F.when(F.col("page") == 1, F.col("total_count"))).alias("total_count"),
        F.min(F.when((F.col("page") > 1) & (F.col("items") == 0), F.col("page"))).alias("_end"),
        F.collect_list(F.struct("page", "items", "incomplete_results")).alias("_pages"))
    full = F.ceil(F.least("total_count", F.lit(cap)) / F.lit(page_size)).cast("int")
    wins = wins.where("total_count IS NOT NULL").withColumn("_need", F.greatest(F.lit(1), F.least(full, "_end")))
    wins = wins.withColumn("_pages", F.filter("_pages", lambda p: p["page"] <= F.col("_need")))
    items = F.aggregate("_pages", F.lit(0), lambda total, p: total + p["items"])
    return wins.where(F.size("_pages") == F.col("_need")).select(
        *key, "total_count", F.when(F.col("total_count") == 0, 0).otherwise(items).alias("fetched"),
        F.exists("_pages", lambda p: p["incomplete_results"]).alias("incomplete"))


def mark_landed_windows(windows: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """The checkpoint with every drained window as a finished leaf, in place
    of the row with its bounds. Other rows stay as they are."""
    marks = landed_windows(results).select(*WINDOW_KEY, "total_count", "fetched", as_ntz(as_of).alias("done_at"),
                                           F.lit(False).alias("interior"))
    return windows.join(marks, WINDOW_KEY, "left_anti").select(*marks.columns).unionByName(marks)


def vanished_repos(repos: DataFrame, results: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Non-forks inside a window that was returned whole, whose id no landed
    page returned: deleted, hidden or no longer in scope."""
    whole = landed_windows(results, cap).where((F.col("total_count") <= cap) & ~F.col("incomplete"))
    points = (repos.where(~F.col("is_fork") & F.col("stars").isNotNull() & F.col("created_at").isNotNull())
              .select("repo_id", "full_name", "stars", F.to_date("created_at").alias("created_day")))
    returned = results.where("decodes").select(F.explode("ids").alias("repo_id"))
    return join_points(points, whole.select(*WINDOW_KEY), "left_semi").join(returned, "repo_id", "left_anti")


# Reference SQL (DuckDB, over the stored tables) --------------------------

_KEY = ", ".join(WINDOW_KEY)

LANDED_WINDOWS_SQL = f"""
WITH q AS (SELECT *, regexp_extract(query, '{_QUERY}', ['a', 'b', 'c', 'd']) AS w FROM ({PAGE_RESULTS_SQL}) r
           WHERE regexp_matches(query, '{_QUERY}')),
p AS (SELECT TRY_CAST(w.a AS INTEGER) AS star_min, TRY_CAST(w.b AS INTEGER) AS star_max,
             TRY_CAST(w.c AS DATE) AS date_min, TRY_CAST(w.d AS DATE) AS date_max,
             page, total_count, incomplete_results, items
      FROM q QUALIFY row_number() OVER (PARTITION BY query, page ORDER BY page_id DESC) = 1),
n AS (SELECT {_KEY}, max(total_count) FILTER (page = 1) AS n, min(page) FILTER (page > 1 AND items = 0) AS ending
      FROM p GROUP BY ALL),
m AS (SELECT {_KEY}, n, greatest(1, least(CAST(ceil(least(n, 1000) / 100.0) AS INTEGER), ending)) AS need
      FROM n WHERE n IS NOT NULL)
SELECT {_KEY}, n AS total_count, CAST(CASE WHEN n = 0 THEN 0 ELSE sum(items) END AS INTEGER) AS fetched,
       bool_or(incomplete_results) AS incomplete
FROM m JOIN p USING ({_KEY}) WHERE page BETWEEN 1 AND need GROUP BY {_KEY}, n, need HAVING count(*) = need
"""

CHECKPOINT_LANDED_WINDOWS_SQL = f"""
WITH l AS ({LANDED_WINDOWS_SQL})
SELECT {_KEY}, total_count, fetched, TIMESTAMP '2026-07-06 00:00:00' AS done_at, false AS interior FROM l
UNION ALL
SELECT {_KEY}, total_count, fetched, done_at, interior FROM crawl_windows c
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.star_min = c.star_min AND l.star_max = c.star_max
                  AND l.date_min = c.date_min AND l.date_max = c.date_max)
"""

VANISHED_REPOS_SQL = f"""
WITH l AS ({LANDED_WINDOWS_SQL}), seen AS (SELECT item_id FROM ({PARSE_SEARCH_PAGES_SQL}) i WHERE item_id IS NOT NULL)
SELECT repo_id, full_name, stars, CAST(created_at AS DATE) AS created_day FROM repos r
WHERE is_fork = false AND repo_id NOT IN (SELECT item_id FROM seen)
  AND EXISTS (SELECT 1 FROM l WHERE total_count <= 1000 AND NOT incomplete AND r.stars BETWEEN star_min AND star_max
              AND CAST(r.created_at AS DATE) BETWEEN date_min AND date_max)
"""
