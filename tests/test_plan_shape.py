"""The physical plans keep the properties the jobs rely on at scale."""

import pytest

from forgecat import jobs

PYTHON_STAGES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.in_scope_repos_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_fork), IsNotNull(stars), IsNotNull(created_at)" in plan
    assert "ReadSchema: struct<repo_id:bigint,stars:int,is_fork:boolean,created_at:timestamp_ntz>" in plan


def test_language_counts_aggregate_partially_and_prune(spark, sf001):
    plan = _plan(jobs.language_counts_job(spark, sf001))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<stars:int,language:string>" in plan


def test_drain_limits_each_leaf_before_the_shuffle(spark, sf001):
    """Small tables are joined by broadcast and need no shuffle, so that is off."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = _plan(jobs.drain_windows_job(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", [
    "language_counts", "topic_counts", "top_repos", "health_summary", "search_catalog", "bisect_keyspace",
    "recount_windows", "coverage_matrix", "resolve_attempts", "retry_waits", "parse_search_pages",
    "upsert_change_counts"])
def test_no_python_stage(spark, sf001, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf001))
    assert not any(s in plan for s in PYTHON_STAGES)


@pytest.mark.parametrize("name", ["health_summary", "file_adoption", "dds_histogram", "scorecard_summary"])
def test_health_reads_the_catalog_once(spark, sf001, name):
    assert _plan(getattr(jobs, f"{name}_job")(spark, sf001)).count("FileScan") == 1
