import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.plans import enrich as PE
from forgecat.plans import enumerate as PN
from forgecat.plans import ingest as PI
from forgecat.plans import report as PR
from forgecat.plans import setup as PS
from forgecat.session import run_folder
from forgecat.sources.tables import TableSet
from tests.compare import assert_same

CASES = [
    (jobs.upsert_change_counts_job, PI.UPSERT_CHANGE_COUNTS_SQL),
    (jobs.ingest_search_pages_job, PI.INGEST_SEARCH_PAGES_SQL),
    (jobs.enrich_catalog_job, PE.ENRICH_CATALOG_SQL),
    (jobs.next_enrichment_batch_job, PE.NEXT_ENRICHMENT_BATCH_SQL),
    (jobs.enrich_until_drained_job, PE.ENRICH_UNTIL_DRAINED_SQL),
    (jobs.init_catalog_job, PS.INIT_CATALOG_SQL),
    (jobs.enumerate_catalog_job, PN.ENUMERATE_CATALOG_SQL),
    (jobs.export_ranking_extract_job, PR.EXPORT_RANKING_EXTRACT_SQL),
    (jobs.aggregate_report_job, PR.AGGREGATE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_enumeration_rerun_changes_nothing(spark, sf001):
    t = TableSet(spark, sf001)
    out = run_folder(spark, "enumerate-test")
    first, _ = PN.enumerate_catalog(t.repos(), t.windows(), out, "2026-07-06 00:00:00", version=1)
    second, _ = PN.enumerate_catalog(t.repos(), first, out, "2026-07-07 00:00:00", version=2)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_reingest_keeps_enrichment_and_replay_changes_nothing(spark, sf001):
    t = TableSet(spark, sf001)
    out = run_folder(spark, "ingest-test")
    once = PI.ingest_search_pages(t.search_pages(), t.repos(), out, "2026-07-06 00:00:00", 1)
    twice = PI.ingest_search_pages(t.search_pages(), once, out, "2026-07-06 00:00:00", 2)
    assert once.exceptAll(twice).count() == 0
    eco = ["repo_id", "eco_synced_at", "eco_subscribers", "eco_dds"]
    before = t.repos().select(*eco)
    assert before.exceptAll(once.select(*eco)).count() == 0


def test_failures_stay_pending(spark, sf001):
    t = TableSet(spark, sf001)
    out = run_folder(spark, "enrich-test")
    enriched = PE.enrich_catalog(t.repos(), t.eco_attempts(), out, "2026-07-06 00:00:00")
    res = PE.resolve_pending(t.repos(), t.eco_attempts())
    failed = res.where(F.col("outcome") == "failed").select("full_name")
    still = enriched.join(failed, "full_name", "left_semi").where(F.col("eco_synced_at").isNotNull())
    pending_before = t.repos().where(F.col("eco_synced_at").isNull()).join(failed, "full_name", "left_semi")
    assert still.join(pending_before.select("repo_id"), "repo_id", "left_semi").count() == 0


def test_every_batch_of_a_drained_run_can_be_read(spark, sf001):
    """Batch after batch equals a pass with a limit, then one with a larger limit."""
    t = TableSet(spark, sf001)
    out = run_folder(spark, "drain-test")
    PE.enrich_until_drained(t.repos(), t.eco_attempts(), out, "2026-07-06 00:00:00", batch=400)
    for batch in (0, 1):
        expected, _ = PE.enrich_pass(t.repos(), t.eco_attempts(), "2026-07-06 00:00:00", limit=400 * (batch + 1))
        got = PE.catalog_after_batch(t.repos(), out, batch)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
