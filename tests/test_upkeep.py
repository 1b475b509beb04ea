import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.operators import audit as AU
from forgecat.operators import star_history as SH
from forgecat.operators import text_index as TI
from forgecat.plans import copies as PC
from forgecat.plans import enrich as PE
from forgecat.session import run_folder
from forgecat.sources.tables import TableSet, conform_repos
from tests.compare import assert_same

CASES = [
    (jobs.star_history_job, SH.STAR_HISTORY_SQL),
    (jobs.validate_catalog_job, AU.VALIDATE_CATALOG_SQL),
    (jobs.enrichment_schedule_job, PE.ENRICHMENT_SCHEDULE_SQL),
    (jobs.merge_catalog_copies_job, PC.MERGE_CATALOG_COPIES_SQL),
    (jobs.prune_catalog_job, PC.PRUNE_CATALOG_SQL),
    (jobs.build_search_index_job, TI.BUILD_SEARCH_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_a_late_page_takes_its_place_in_the_past(spark):
    day = lambda n: dt.datetime(2026, 6, n)
    repos = spark.createDataFrame([(1, day(1), 20), (1, None, 5), (2, day(1), 9)], "repo_id long, source_synced_at timestamp_ntz, stars int")
    items = spark.createDataFrame([(1, day(5), 30, 1, 1), (1, day(3), 25, 9, 1), (1, day(4), 25, 2, 1), (1, day(5), 31, 1, 2), (2, day(1), 10, 1, 1)],
                                  "item_id long, fetched_at timestamp_ntz, item_stars int, page_id long, position int")
    got = SH.star_history([repos], items).orderBy("repo_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [(1, day(1), day(3), 20), (1, day(3), day(5), 25), (1, day(5), None, 31), (2, day(1), None, 10)]


def test_merging_again_changes_nothing(spark, sf001):
    t = TableSet(spark, sf001)
    old = conform_repos(t.repos_legacy_stored())
    once = PC.merge_catalog_copies(t.repos(), old, run_folder(spark, "merge-test"))
    for copy in (old, once):
        again = PC.merge_catalog_copies(once, copy, run_folder(spark, "merge-test"))
        assert once.exceptAll(again).count() == 0 and again.count() == once.count()


def test_index_finds_what_a_scan_finds(spark, sf001):
    repos = TableSet(spark, sf001).repos()
    index = TI.text_index(repos).cache()
    for text in ("Web", "data", "é", "%", "a b", "zzzz", ""):
        found = {r.repo_id for r in TI.search_by_index(index, repos, text).select("repo_id").collect()}
        everywhere = repos.select("repo_id", F.concat(F.array("full_name", F.coalesce("description", F.lit(""))), "topics").alias("texts"))
        fold = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
        assert found == {r.repo_id for r in everywhere.collect() if any(fold(text) in fold(s) for s in r.texts)}, text
