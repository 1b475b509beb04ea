import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.operators import keyspace as KS
from forgecat.operators.rectangles import count_inside
from tests.compare import assert_same

CASES = [
    (jobs.in_scope_repos_job, KS.IN_SCOPE_REPOS_SQL),
    (jobs.bisect_keyspace_job, KS.BISECT_KEYSPACE_SQL),
    (jobs.leaf_windows_job, KS.LEAF_WINDOWS_SQL),
    (jobs.truncated_windows_job, KS.TRUNCATED_WINDOWS_SQL),
    (jobs.window_queries_job, KS.WINDOW_QUERIES_SQL),
    (jobs.recount_windows_job, KS.RECOUNT_WINDOWS_SQL),
    (jobs.drain_windows_job, KS.DRAIN_WINDOWS_SQL),
    (jobs.overlapping_leaf_windows_job, KS.OVERLAPPING_LEAF_WINDOWS_SQL),
    (jobs.repos_outside_leaves_job, KS.REPOS_OUTSIDE_LEAVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def _repos(spark, rows):
    schema = "repo_id bigint, stars int, is_fork boolean, created_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_full_cells_split_by_stars_then_days(spark):
    # 30 repos for each of three star values on each of two days, and a cap of 30.
    import datetime as dt
    days = [dt.datetime(2018, 3, 1, 8), dt.datetime(2018, 3, 2, 20)]
    rows = [(n, 20 + n % 3, False, days[n // 3 % 2]) for n in range(180)]
    tree = KS.bisect_keyspace(_repos(spark, rows), cap=30, min_stars=20, max_stars=22,
                              date_from="2018-03-01", date_to="2018-03-02")
    kinds = {r["kind"]: r["c"] for r in tree.groupBy("kind").agg(F.count("*").alias("c")).collect()}
    assert kinds == {"leaf": 6, "interior": 5}


def test_leaves_tile_each_band(spark, sf001):
    from forgecat.sources.tables import TableSet
    repos = TableSet(spark, sf001).repos()
    tree = KS.bisect_keyspace(repos, cap=40, date_to="2026-06-30")
    leaves = tree.where(F.col("kind") != "interior")
    total = leaves.agg(F.sum("n")).first()[0]
    assert total == KS.in_scope(repos).count()
    assert leaves.where(F.col("n") > 40).where(F.col("kind") == "leaf").count() == 0
    # Leaves are pairwise disjoint: the sum of their areas equals the roots'.
    area = (F.col("star_max") - F.col("star_min") + 1).cast("long") * \
        (F.datediff("date_max", "date_min") + 1)
    roots = tree.where(F.col("depth") == 0).agg(F.sum(area)).first()[0]
    assert leaves.agg(F.sum(area)).first()[0] == roots


def test_empty_catalog_gives_empty_root_leaves(spark):
    tree = KS.bisect_keyspace(_repos(spark, []))
    rows = tree.collect()
    assert len(rows) == 8 and all(r["kind"] == "leaf" and r["n"] == 0 for r in rows)


def test_running_totals_count_what_lies_inside(spark):
    # Random points and rectangles, among them nested, empty, inverted and extreme ones.
    import datetime as dt
    import random
    draw, day = random.Random(5), lambda n: dt.date(2019, 12, 20) + dt.timedelta(n)
    points = {(draw.choice([-3, 0, 1, 7, 8, 9, 31, 32, 1000, 2**31 - 1]), day(draw.randrange(30))): draw.randrange(1, 9)
              for _ in range(120)}
    ends = [-2**31, -3, 0, 1, 2, 7, 8, 10, 31, 33, 999, 1000, 2**31 - 1]
    rects = {(draw.choice(ends), draw.choice(ends), day(draw.randrange(-3, 33)), day(draw.randrange(-3, 33))) for _ in range(300)}
    got = count_inside(spark.createDataFrame([(s, d, n) for (s, d), n in points.items()], "stars int, created_day date, n long"),
                       spark.createDataFrame(list(rects), "star_min int, star_max int, date_min date, date_max date")).collect()
    assert len(got) == len(rects)
    for r in got:
        inside = sum(n for (s, d), n in points.items() if r.star_min <= s <= r.star_max and r.date_min <= d <= r.date_max)
        assert r.counted == inside, r
