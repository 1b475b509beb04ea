import os

import pytest

from forgecat import jobs
from forgecat.operators import running_counts as RC
from forgecat.operators import summaries as SU
from forgecat.operators.ranking import least_stars_of_top
from forgecat.plans import running_report as PU
from forgecat.sources.tables import TableSet
from tests.compare import assert_same, rows_of

AS_OF = "2026-07-06 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.report_counts_job(spark, root), root, PU.REPORT_COUNTS_SQL)


def _documents(spark, folder):
    names = ["meta", "top_repos", "trends", "topics", "languages", "coverage", "health"]
    return {n: spark.read.text(f"{folder}/{n}.json").first()[0] for n in names}


def test_counts_of_an_empty_catalog(spark, sf001):
    repos = TableSet(spark, sf001).repos().limit(0)
    counts = RC.catalog_counts(repos)
    assert counts.count() == 0 and least_stars_of_top(RC.star_counts(counts), 5) is None
    assert rows_of(RC.meta(counts, AS_OF)) == rows_of(SU.meta_summary(repos, AS_OF))
