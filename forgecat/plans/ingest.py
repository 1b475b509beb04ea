"""Batch ingest of landed search pages into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgecat.operators.items import winning_items
from forgecat.operators.merge import upsert_repos
from forgecat.sources import snapshots
from forgecat import schemas as S
from forgecat.sources.search_pages import (NORMALIZE_SEARCH_ITEMS_SQL, decoded_pages, invalid_search_pages,
                                           normalize_items, search_items)
from forgecat.sources.tables import CONFORM_CATALOG_SQL


def ingest_search_pages(pages: DataFrame, repos: DataFrame, out_dir: str, synced_at,
                        version: int = 1) -> DataFrame:
    """Decode, normalize and upsert ``pages`` into ``repos``. Failed and
    undecodable rows go to ``<out_dir>/quarantine``; the new catalog is
    committed as snapshot ``version`` of ``<out_dir>/repos`` and returned
    read back. The input is never written over."""
    spark = pages.sparkSession
    decoded = decoded_pages(pages).drop("body").persist()
    invalid_search_pages(decoded).write.mode("append").parquet(f"{out_dir}/quarantine/v{version}")
    winners = winning_items(normalize_items(search_items(decoded), synced_at))
    merged = upsert_repos(repos, winners)
    path = snapshots.commit(merged, f"{out_dir}/repos", version, note="ingest")
    decoded.unpersist()
    return snapshots.read_snapshot(spark, path)


# Reference SQL (DuckDB, over the stored tables) --------------------------

def _winners_sql() -> str:
    return f"""SELECT * FROM ({NORMALIZE_SEARCH_ITEMS_SQL}) n WHERE repo_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY page_id DESC, position DESC) = 1"""


def _ingest_sql() -> str:
    cols = ["coalesce(w.repo_id, r.repo_id) AS repo_id"]
    cols += [f"CASE WHEN w.repo_id IS NOT NULL THEN w.{c} ELSE r.{c} END AS {c}" for c in S.INGEST_COLUMNS]
    cols += [f"r.{c}" for c in S.ECO_COLUMNS]
    return f"""
WITH w AS ({_winners_sql()}), r AS ({CONFORM_CATALOG_SQL})
SELECT {', '.join(cols)} FROM r FULL OUTER JOIN w ON r.repo_id = w.repo_id
"""


INGEST_SEARCH_PAGES_SQL = _ingest_sql()

UPSERT_CHANGE_COUNTS_SQL = f"""
WITH w AS ({_winners_sql()}), r AS ({CONFORM_CATALOG_SQL}),
j AS (SELECT w.repo_id AS wid, r.repo_id AS rid,
             {' AND '.join(f'w.{c} IS NOT DISTINCT FROM r.{c}' for c in S.INGEST_COLUMNS
                           if c != 'source_synced_at')} AS same
      FROM w FULL OUTER JOIN r ON w.repo_id = r.repo_id)
SELECT count(*) FILTER (WHERE rid IS NULL) AS inserted,
       count(*) FILTER (WHERE wid IS NOT NULL AND rid IS NOT NULL AND NOT same) AS updated,
       count(*) FILTER (WHERE wid IS NOT NULL AND rid IS NOT NULL AND same) AS unchanged,
       count(*) FILTER (WHERE wid IS NULL) AS untouched
FROM j
"""
