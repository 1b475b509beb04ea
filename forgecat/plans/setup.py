"""Table set-up: make sure the catalog and the crawl checkpoint exist in
the current layout, without touching their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.sources import snapshots
from forgecat.sources.tables import read_repos_stored, read_windows

_RESULT = "table_name string, n_columns int, n_rows long"


def _current(spark: SparkSession, table_dir: str, expected: list[str]):
    got = snapshots.latest(spark, table_dir)
    if got is None:
        return None
    df = snapshots.read_snapshot(spark, got[1])
    return df if df.columns == expected else None


def with_missing_columns(repos: DataFrame) -> DataFrame:
    """``repos`` with every column of the current layout: stored ones as they
    are (lists stay JSON text), new ones NULL."""
    return repos.select(*[F.col(f.name) if f.name in repos.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in S.REPOS_STORED.fields])


def init_catalog(spark: SparkSession, repos_path: str, windows_path: str, catalog_dir: str) -> DataFrame:
    """Ensure ``<catalog_dir>/repos`` and ``<catalog_dir>/crawl_windows``
    hold a snapshot in the current layout. A table already current is left
    alone; otherwise the stored table at ``repos_path`` / ``windows_path``
    (missing: empty; older: upgraded, new columns NULL, ``interior`` FALSE)
    is committed as the next snapshot. Returns one row per table:
    table_name, n_columns, n_rows."""
    out = []
    for name, source, expected in [
        ("repos", lambda: read_repos_stored(spark, repos_path), S.REPOS_COLUMNS),
        ("crawl_windows", lambda: read_windows(spark, windows_path), S.CRAWL_WINDOWS.fieldNames()),
    ]:
        table_dir = f"{catalog_dir}/{name}"
        df = _current(spark, table_dir, expected)
        if df is None:
            prev = snapshots.latest(spark, table_dir)
            version = 1 if prev is None else prev[0] + 1
            base = source() if prev is None else snapshots.read_snapshot(spark, prev[1])
            if name == "repos":
                base = with_missing_columns(base)
            elif "interior" not in base.columns:
                base = base.withColumn("interior", F.lit(False))
            path = snapshots.commit(base.select(*expected), table_dir, version, note="init")
            df = snapshots.read_snapshot(spark, path)
        out.append((name, len(df.columns), df.count()))
    return spark.createDataFrame(out, _RESULT)


# Reference SQL (DuckDB, over the stored tables) --------------------------

INIT_CATALOG_SQL = """
SELECT 'repos' AS table_name, 34 AS n_columns, count(*) AS n_rows FROM repos
UNION ALL SELECT 'crawl_windows', 8, count(*) FROM crawl_windows
"""
