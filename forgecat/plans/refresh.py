"""The scheduled cycle: bring catalog and checkpoint up to date from the
landed feeds, then publish the report from the refreshed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.operators.health import HEALTH_SUMMARY_SQL
from forgecat.operators.ranking import one_row_join
from forgecat.operators.summaries import META_SUMMARY_SQL
from forgecat.plans.enrich import CRAWL_CATALOG_SQL
from forgecat.plans.report import build_report
from forgecat.streaming.crawl import follow

_META = "total_repos long, enriched long, min_stars int, max_stars int"
_HEALTH = ("enriched_stats long, dds_buckets array<struct<lo:double,hi:double,repos:bigint>>, "
           "files array<struct<kind:string,present:bigint,rate:double>>, scorecard_count long, scorecard_avg double")


def published_headline(spark: SparkSession, report_dir: str) -> DataFrame:
    """The figures of a published report's meta and health outputs, one row."""
    def document(name: str, schema: str) -> DataFrame:
        return spark.read.text(f"{report_dir}/{name}.json").select(F.from_json("value", schema).alias("d")).select("d.*")

    return one_row_join(document("meta", _META), document("health", _HEALTH))


def refresh_site(spark: SparkSession, pages_path: str, repos: DataFrame, windows: DataFrame, attempts_path: str,
                 work_dir: str, as_of) -> DataFrame:
    """Run one cycle below ``work_dir`` and return the published headline. A
    later cycle there takes only what landed since and replaces the report."""
    catalog, checkpoint = follow(spark, pages_path, repos, windows, attempts_path, work_dir, as_of, lambda: False)
    build_report(catalog, checkpoint, f"{work_dir}/report", as_of)
    return published_headline(spark, f"{work_dir}/report")


# Reference SQL (DuckDB, over the stored tables) --------------------------

REFRESH_SITE_SQL = f"""
WITH crawled AS ({CRAWL_CATALOG_SQL}),
site AS (WITH repos AS (SELECT * REPLACE (CAST(to_json(eco_files) AS VARCHAR) AS eco_files) FROM crawled)
         SELECT m.*, h.* FROM ({META_SUMMARY_SQL}) m, ({HEALTH_SUMMARY_SQL}) h)
SELECT total_repos, enriched, min_stars, max_stars, enriched_stats, dds_buckets, files, scorecard_count, scorecard_avg
FROM site
"""
