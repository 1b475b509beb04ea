"""Resumable enumeration of the keyspace against the crawl checkpoint.

The bisection tree is computed from the catalog in one pass
(``bisect_keyspace``). A node whose four bounds exactly equal a finished
checkpoint row (leaf or interior) is skipped together with its subtree;
containment does not count. Every other node is recorded: leaves with
their count and ``min(n, cap)`` fetched rows, split nodes as interior with
their count and the fetched value they already had. All marks are written
in one new checkpoint snapshot, so a split node is never recorded before
its whole subtree. Running the job again with the same bounds visits
nothing and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions.bands import STAR_CEILING
from forgecat.functions.values import as_ntz
from forgecat.operators.keyspace import DEFAULT_CAP, DEFAULT_DATE_FROM, ancestors, bisect_keyspace
from forgecat.sources import snapshots

KEY = S.WINDOW_KEY


def visited_nodes(repos: DataFrame, windows: DataFrame, cap: int = DEFAULT_CAP, min_stars: int = 10,
                  max_stars: int = STAR_CEILING, date_from: str = DEFAULT_DATE_FROM,
                  date_to: str = "2026-06-30") -> DataFrame:
    """Tree nodes not inside a finished subtree: bounds, n, kind, depth."""
    tree = bisect_keyspace(repos, cap, min_stars, max_stars, date_from, date_to)
    done = windows.where(F.col("done_at").isNotNull()).select(
        *[F.col(c).alias(f"a_{c}") for c in KEY]).distinct()
    anc = ancestors(tree.select(*KEY, "depth", "band_index"), min_stars, max_stars, date_from, date_to)
    pruned = anc.join(done, [f"a_{c}" for c in KEY], "left_semi").select(*KEY).distinct()
    return tree.join(pruned, KEY, "left_anti")


def mark_windows(windows: DataFrame, visited: DataFrame, as_of, cap: int = DEFAULT_CAP) -> DataFrame:
    """Checkpoint after recording ``visited`` nodes: leaves and truncated
    leaves with interior false and fetched min(n, cap); split nodes with
    interior true, keeping an existing fetched (NULL when new)."""
    marks = visited.select(*KEY, F.col("n").cast("int").alias("_n"),
                           (F.col("kind") == "interior").alias("_interior"), F.lit(True).alias("_hit"))
    j = windows.join(marks, KEY, "full_outer")
    hit = F.col("_hit").isNotNull()
    fetched = F.when(F.col("_interior"), F.col("fetched")).otherwise(F.least(F.col("_n"), F.lit(cap)))
    return j.select(
        *KEY,
        F.when(hit, F.col("_n")).otherwise(F.col("total_count")).alias("total_count"),
        F.when(hit, fetched).otherwise(F.col("fetched")).alias("fetched"),
        F.when(hit, as_ntz(as_of)).otherwise(F.col("done_at")).alias("done_at"),
        F.when(hit, F.col("_interior")).otherwise(F.col("interior")).alias("interior"))


def enumerate_catalog(repos: DataFrame, windows: DataFrame, out_dir: str, as_of, version: int = 1,
                      cap: int = DEFAULT_CAP, min_stars: int = 10, max_stars: int = STAR_CEILING,
                      date_from: str = DEFAULT_DATE_FROM, date_to: str = "2026-06-30"):
    """Run one resumable enumeration. Commits the new checkpoint as
    snapshot ``version`` of ``<out_dir>/crawl_windows`` and writes the
    truncated leaves visited by this run to ``<out_dir>/truncated``.
    Returns (checkpoint, truncated) read back."""
    spark = repos.sparkSession
    visited = visited_nodes(repos, windows, cap, min_stars, max_stars, date_from, date_to).checkpoint()
    truncated = visited.where(F.col("kind") == "truncated").select(
        *KEY, F.col("n").alias("total_count"), (F.col("n") - F.lit(cap)).alias("lost"))
    truncated.write.mode("append").parquet(f"{out_dir}/truncated/v{version}")
    marked = mark_windows(windows, visited, as_of, cap)
    path = snapshots.commit(marked, f"{out_dir}/crawl_windows", version, note="enumerate")
    return (snapshots.read_snapshot(spark, path),
            spark.read.parquet(f"{out_dir}/truncated/v{version}"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

ENUMERATE_CATALOG_SQL = """
WITH RECURSIVE pts AS (
  SELECT stars, CAST(created_at AS DATE) AS d FROM repos
  WHERE is_fork = false AND stars BETWEEN 10 AND 10000000
    AND CAST(created_at AS DATE) BETWEEN DATE '2007-01-01' AND DATE '2026-06-30'),
done AS (SELECT DISTINCT star_min, star_max, date_min, date_max FROM crawl_windows WHERE done_at IS NOT NULL),
tree(star_min, star_max, date_min, date_max, n) AS (
  SELECT lo, hi, DATE '2007-01-01', DATE '2026-06-30',
         (SELECT count(*) FROM pts WHERE stars BETWEEN lo AND hi)
  FROM (VALUES (10, 19), (20, 49), (50, 99), (100, 199), (200, 499), (500, 999), (1000, 4999),
               (5000, 10000000)) b(lo, hi)
  WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.star_min = lo AND done.star_max = hi
                    AND done.date_min = DATE '2007-01-01' AND done.date_max = DATE '2026-06-30')
  UNION ALL
  SELECT c.star_min, c.star_max, c.date_min, c.date_max,
         (SELECT count(*) FROM pts WHERE pts.stars BETWEEN c.star_min AND c.star_max
            AND pts.d BETWEEN c.date_min AND c.date_max)
  FROM (SELECT CASE WHEN t.star_min < t.star_max
                    THEN CASE WHEN k.side = 1 THEN t.star_min
                              ELSE t.star_min + (t.star_max - t.star_min) // 2 + 1 END
                    ELSE t.star_min END AS star_min,
               CASE WHEN t.star_min < t.star_max
                    THEN CASE WHEN k.side = 1 THEN t.star_min + (t.star_max - t.star_min) // 2
                              ELSE t.star_max END
                    ELSE t.star_max END AS star_max,
               CASE WHEN t.star_min < t.star_max OR k.side = 1 THEN t.date_min
                    ELSE t.date_min + CAST((t.date_max - t.date_min) // 2 + 1 AS INTEGER) END AS date_min,
               CASE WHEN t.star_min < t.star_max OR k.side = 2 THEN t.date_max
                    ELSE t.date_min + CAST((t.date_max - t.date_min) // 2 AS INTEGER) END AS date_max
        FROM tree t CROSS JOIN (VALUES (1), (2)) k(side)
        WHERE t.n > 1000 AND (t.star_min < t.star_max OR t.date_min < t.date_max)) c
  WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.star_min = c.star_min AND done.star_max = c.star_max
                    AND done.date_min = c.date_min AND done.date_max = c.date_max)
),
m AS (SELECT star_min, star_max, date_min, date_max, CAST(n AS INTEGER) AS n,
             n > 1000 AND (star_min < star_max OR date_min < date_max) AS is_interior FROM tree)
SELECT CAST(coalesce(m.star_min, w.star_min) AS INTEGER) AS star_min,
       CAST(coalesce(m.star_max, w.star_max) AS INTEGER) AS star_max,
       coalesce(m.date_min, w.date_min) AS date_min, coalesce(m.date_max, w.date_max) AS date_max,
       CASE WHEN m.n IS NOT NULL THEN m.n ELSE w.total_count END AS total_count,
       CASE WHEN m.n IS NULL THEN w.fetched WHEN m.is_interior THEN w.fetched ELSE least(m.n, 1000) END
         AS fetched,
       CASE WHEN m.n IS NOT NULL THEN TIMESTAMP '2026-07-06 00:00:00' ELSE w.done_at END AS done_at,
       CASE WHEN m.n IS NOT NULL THEN m.is_interior ELSE w.interior END AS interior
FROM crawl_windows w FULL OUTER JOIN m
  ON w.star_min = m.star_min AND w.star_max = m.star_max AND w.date_min = m.date_min AND w.date_max = m.date_max
"""
