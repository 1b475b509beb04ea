import datetime as dt

import pytest

from forgecat import jobs
from forgecat.operators import attempts as AT
from tests.compare import assert_same

CASES = [
    (jobs.attempt_outcomes_job, AT.ATTEMPT_OUTCOMES_SQL),
    (jobs.resolve_attempts_job, AT.RESOLVE_ATTEMPTS_SQL),
    (jobs.retry_waits_job, AT.RETRY_WAITS_SQL),
    (jobs.retry_stats_job, AT.RETRY_STATS_SQL),
    (jobs.enrichment_run_counts_job, AT.ENRICHMENT_RUN_COUNTS_SQL),
    (jobs.resolve_search_attempts_job, AT.RESOLVE_SEARCH_ATTEMPTS_SQL),
    (jobs.search_retry_waits_job, AT.SEARCH_RETRY_WAITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


SCHEMA = ("full_name string, attempt int, status int, body string, retry_after_s int, "
          "reset_epoch_s bigint, attempted_at timestamp_ntz")
T0 = dt.datetime(2026, 7, 1)


def _log(spark, statuses, body='{"subscribers_count": 1}'):
    rows = [("o/r", i + 1, s, body if s == 200 else None, None, None, T0)
            for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("statuses,outcome,used,errors,retries,wait", [
    ([None, 502, 404], "not_found", 3, 1, 2, 3.0),
    ([504, 200, 200], "found", 2, 1, 1, 1.0),
    ([None, None, 500, None, 200], "failed", 4, 1, 3, 7.0),
    ([410, 200], "failed", 1, 0, 0, 0.0),
])
def test_outcomes_and_waits(spark, statuses, outcome, used, errors, retries, wait):
    log = _log(spark, statuses)
    r, s = AT.resolve_attempts(log).first(), AT.retry_stats(log).first()
    assert (r["outcome"], r["attempts_used"]) == (outcome, used)
    assert (s["server_errors"], s["retries"], s["total_wait_s"]) == (errors, retries, wait)


def test_bodies_are_not_shuffled(spark, sf001):
    for job in (jobs.attempt_outcomes_job, jobs.retry_waits_job, jobs.flatten_enrichment_job,
                jobs.resolve_search_attempts_job):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        above = plan[:plan.rindex("Exchange")]
        assert "body#" not in above


def test_rate_limit_waits_do_not_double_backoff(spark):
    rows = [("o/r", 1, 503, None, None, None, T0), ("o/r", 2, 429, None, 7, None, T0),
            ("o/r", 3, None, None, None, None, T0), ("o/r", 4, 200, "{}", None, None, T0)]
    waits = {r["attempt"]: r["wait_s"] for r in AT.retry_waits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert waits == {1: 1.0, 2: 8.0, 3: 2.0}
