import pytest

from forgecat import jobs
from forgecat.operators import health as HE
from forgecat.operators import search as SE
from tests.compare import assert_same

CASES = [
    (jobs.dds_histogram_job, HE.DDS_HISTOGRAM_SQL),
    (jobs.file_adoption_job, HE.FILE_ADOPTION_SQL),
    (jobs.scorecard_summary_job, HE.SCORECARD_SUMMARY_SQL),
    (jobs.health_summary_job, HE.HEALTH_SUMMARY_SQL),
    (jobs.dds_bucket_shares_job, HE.DDS_BUCKET_SHARES_SQL),
    (jobs.search_catalog_job, SE.SEARCH_CATALOG_SQL),
    (jobs.search_total_job, SE.SEARCH_TOTAL_SQL),
    (jobs.search_top_job, SE.SEARCH_TOP_SQL),
    (jobs.language_facets_job, SE.LANGUAGE_FACETS_SQL),
    (jobs.topic_facets_job, SE.TOPIC_FACETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)
