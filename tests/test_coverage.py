import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.operators import coverage as CO
from tests.compare import assert_same

CASES = [
    (jobs.coverage_months_job, CO.COVERAGE_MONTHS_SQL),
    (jobs.coverage_density_job, CO.COVERAGE_DENSITY_SQL),
    (jobs.window_cell_overlap_job, CO.WINDOW_CELL_OVERLAP_SQL),
    (jobs.coverage_ratio_job, CO.COVERAGE_RATIO_SQL),
    (jobs.coverage_matrix_job, CO.COVERAGE_MATRIX_SQL),
    (jobs.coverage_levels_job, CO.COVERAGE_LEVELS_SQL),
    (jobs.coverage_gaps_job, CO.COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_part_of_a_cell_counts_by_area(spark):
    repos = spark.createDataFrame([(1, 30, dt.datetime(2019, 4, 9))], "repo_id bigint, stars int, created_at timestamp_ntz")
    done = dt.datetime(2019, 5, 3)
    # 12 of 30 days and 15 of 30 star values: a fifth of the cell.
    windows = spark.createDataFrame([
        (20, 34, dt.date(2019, 4, 4), dt.date(2019, 4, 15), 1, 1, done, False),
        (20, 49, dt.date(2019, 4, 1), dt.date(2019, 4, 30), 1, None, done, True),
        (35, 49, dt.date(2019, 4, 1), dt.date(2019, 4, 30), 1, 1, None, False),
    ], "star_min int, star_max int, date_min date, date_max date, total_count int, fetched int, "
       "done_at timestamp_ntz, interior boolean")
    cell = CO.coverage_ratio(windows, repos, "2019-05-04 00:00:00").where(
        (F.col("band_index") == 1) & (F.col("month") == "2019-04")).first()
    assert cell["cov"] == 0.2


def test_finished_enumeration_covers_every_crawled_cell(spark, sf001):
    from forgecat.plans.enumerate import enumerate_catalog
    from forgecat.session import run_folder
    from forgecat.sources.tables import TableSet
    t = TableSet(spark, sf001)
    empty = spark.createDataFrame([], t.windows().schema)
    windows, _ = enumerate_catalog(t.repos(), empty, run_folder(spark, "cover-test"), "2026-07-06 00:00:00",
                                   date_to="2026-06-30")
    cov = CO.coverage_ratio(windows, t.repos(), "2026-07-06 00:00:00")
    crawled = cov.where(F.col("month") <= "2026-05")
    assert crawled.where(F.col("cov") != 1.0).count() == 0
    june = cov.where(F.col("month") == "2026-06").select("cov").distinct().collect()
    assert [r[0] for r in june] == [1.0]
