import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.operators import attempts as AT
from forgecat.plans import enrich as PE
from forgecat.plans import ingest as PI
from forgecat.schemas import SEARCH_PAGES
from forgecat.session import run_folder
from forgecat.sources.search_pages import parse_search_pages
from forgecat.sources.tables import TableSet
from forgecat.streaming import retry_stats as ST_R
from tests.compare import assert_same

CASES = [
    (jobs.stream_ingest_pages_job, PI.INGEST_SEARCH_PAGES_SQL),
    (jobs.resume_stream_ingest_job, PI.INGEST_SEARCH_PAGES_SQL),
    (jobs.stream_enrichment_job, PE.ENRICH_CATALOG_SQL),
    (jobs.stream_retry_stats_job, AT.RETRY_STATS_SQL),
    (jobs.crawl_catalog_job, PE.CRAWL_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def _split(df, folder, parts, order):
    """Land ``df`` as ``parts`` files, in a shuffled arrival order."""
    (df.withColumn("_part", F.abs(F.hash(*order)) % parts).repartition(parts, "_part").drop("_part")
     .write.parquet(folder))
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_retry_totals_end_at_batch_totals(spark, sf001):
    t = TableSet(spark, sf001)
    work = run_folder(spark, "stream-retry-test")
    log = _split(t.eco_attempts(), f"{work}/landing", 4, ["full_name", "attempt"])
    final = ST_R.stream_retry_stats(spark, log, f"{work}/s", max_files_per_trigger=1)
    assert _same(final, AT.retry_stats(t.eco_attempts()))
    landed = len([f for f in spark.read.parquet(log).inputFiles()])
    assert ST_R.running_totals(spark, f"{work}/s").count() == landed


def _page(page_id, name):
    """A landed page with one item, made up for the tests."""
    body = json.dumps({"total_count": 1, "items": [{"id": 77, "full_name": name, "stargazers_count": 12}]})
    return (page_id, "q", 1, 1, 200, None, None, dt.datetime(2026, 6, 23), body)


def test_retry_totals_go_on_after_a_restart_without_the_log(spark, sf001):
    t = TableSet(spark, sf001)
    work = run_folder(spark, "retry-restart-test")
    log = t.eco_attempts().withColumn("late", F.abs(F.hash("full_name", "attempt")) % 3)
    for part in range(3):
        (log.where(F.col("late") == part).drop("late").union(t.eco_attempts().limit(20 * part))
         .write.mode("append").parquet(f"{work}/log"))
        final = ST_R.stream_retry_stats(spark, f"{work}/log", f"{work}/s")
    assert _same(final, AT.retry_stats(t.eco_attempts()))
    running = ST_R.running_totals(spark, f"{work}/s").orderBy("batch_id").collect()
    assert [r.retries for r in running] == sorted(r.retries for r in running) and len(running) >= 3
    assert "body" not in spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/s/names").columns
