import pytest

from forgecat import jobs
from forgecat.operators import summaries as SU
from tests.compare import assert_same

CASES = [
    (jobs.language_counts_job, SU.LANGUAGE_COUNTS_SQL),
    (jobs.yearly_trends_job, SU.YEARLY_TRENDS_SQL),
    (jobs.topic_counts_job, SU.TOPIC_COUNTS_SQL),
    (jobs.top_repos_job, SU.TOP_REPOS_SQL),
    (jobs.meta_summary_job, SU.META_SUMMARY_SQL),
    (jobs.catalog_stats_job, SU.CATALOG_STATS_SQL),
    (jobs.enrichment_state_counts_job, SU.ENRICHMENT_STATE_COUNTS_SQL),
    (jobs.band_counts_job, SU.BAND_COUNTS_SQL),
    (jobs.language_shares_job, SU.LANGUAGE_SHARES_SQL),
    (jobs.trend_shares_job, SU.TREND_SHARES_SQL),
    (jobs.pending_enrichment_job, SU.PENDING_ENRICHMENT_SQL),
    (jobs.catalog_diff_job, SU.CATALOG_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_summary_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_summary_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
