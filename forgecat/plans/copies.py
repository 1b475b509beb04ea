"""Keeping a catalog whole: joining copies and removing what left its scope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.operators.landed_windows import VANISHED_REPOS_SQL, vanished_repos
from forgecat.plans.ingest import INGEST_SEARCH_PAGES_SQL, ingest_search_pages
from forgecat.sources import snapshots
from forgecat.sources.tables import CONFORM_CATALOG_SQL, CONFORM_LEGACY_REPOS_SQL

#: The two groups of columns that are kept together, with the time each has.
GROUPS = {"source_synced_at": S.INGEST_COLUMNS, "eco_synced_at": S.ECO_COLUMNS}


def merge_catalog_copies(first: DataFrame, second: DataFrame, out_dir: str, version: int = 1) -> DataFrame:
    """One catalog from two copies that were crawled separately, committed as
    a snapshot below ``out_dir``.

    A repo in both takes its ingest columns from the copy that synced them
    last and, independently, its enrichment columns likewise; NULLs are taken
    too. A missing time is the earliest, and ``first`` wins a tie."""
    def grouped(copy: DataFrame, side: str) -> DataFrame:
        return copy.select("repo_id", *[F.struct(*columns).alias(f"{side}_{time}") for time, columns in GROUPS.items()])

    def newer(time: str) -> Column:
        a, b = F.col(f"a_{time}"), F.col(f"b_{time}")
        later = b[time].isNotNull() & (a[time].isNull() | (b[time] > a[time]))
        return F.when(a.isNull() | (b.isNotNull() & later), b).otherwise(a)

    both = grouped(first, "a").join(grouped(second, "b"), "repo_id", "full_outer")
    merged = both.select("repo_id", *[newer(time).alias(time) for time in GROUPS])
    merged = merged.select("repo_id", *[F.col(f"{time}.{c}").alias(c) for time, columns in GROUPS.items() for c in columns])
    return snapshots.read_snapshot(first.sparkSession, snapshots.commit(merged, f"{out_dir}/repos", version, note="merged copies"))


def prune_catalog(pages: DataFrame, results: DataFrame, repos: DataFrame, out_dir: str, synced_at, least_stars: int = 10) -> DataFrame:
    """Ingest ``pages`` and drop repos that a complete recrawl no longer
    returned, forks, and repos that fell below ``least_stars``.

    ``results`` are the written ``page_results`` of ``pages``. Unknown values
    are no reason to drop a row. The remaining catalog is committed as a
    snapshot below ``out_dir``; dropped rows are set aside with the reason."""
    spark = repos.sparkSession
    ingested = ingest_search_pages(pages, repos, f"{out_dir}/ingested", synced_at)
    gone = vanished_repos(repos, results).select("repo_id", F.lit(True).alias("_gone"))
    reason = (F.when(F.col("_gone"), "vanished").when(F.col("is_fork"), "fork").when(F.col("stars") < least_stars, "few_stars"))
    judged = ingested.join(gone, "repo_id", "left").withColumn("reason", reason).drop("_gone")
    judged.where("reason IS NOT NULL").write.parquet(f"{out_dir}/removed")
    return snapshots.read_snapshot(spark, snapshots.commit(
        judged.where("reason IS NULL").drop("reason"), f"{out_dir}/repos", 1, note="pruned"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

def _merge_sql() -> str:
    def pick(c: str, time: str) -> str:
        return (f"CASE WHEN a.repo_id IS NULL OR (b.repo_id IS NOT NULL AND b.{time} IS NOT NULL "
                f"AND (a.{time} IS NULL OR b.{time} > a.{time})) THEN b.{c} ELSE a.{c} END AS {c}")

    columns = [pick(c, time) for time, group in GROUPS.items() for c in group]
    return f"""WITH a AS ({CONFORM_CATALOG_SQL}), b AS ({CONFORM_LEGACY_REPOS_SQL})
SELECT coalesce(a.repo_id, b.repo_id) AS repo_id, {', '.join(columns)} FROM a FULL OUTER JOIN b ON a.repo_id = b.repo_id"""


MERGE_CATALOG_COPIES_SQL = _merge_sql()

PRUNE_CATALOG_SQL = f"""
WITH i AS ({INGEST_SEARCH_PAGES_SQL}), v AS ({VANISHED_REPOS_SQL})
SELECT * FROM i WHERE repo_id NOT IN (SELECT repo_id FROM v) AND is_fork IS NOT TRUE AND coalesce(stars, 10) >= 10
"""
