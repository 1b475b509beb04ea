import datetime as dt

import numpy as np
import pytest

from forgecat import jobs
from forgecat.operators import related as RE
from forgecat.plans import progress as PP
from forgecat.session import run_folder
from forgecat.streaming import quota as SQ
from tests.compare import assert_same, rows_of

CASES = [
    (jobs.quota_usage_job, SQ.QUOTA_USAGE_SQL),
    (jobs.crawl_progress_history_job, PP.CRAWL_PROGRESS_HISTORY_SQL),
    (jobs.related_repos_job, RE.RELATED_REPOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_common_topics_are_searched_in_full(spark):
    """With short lists every topic set is crowded; all pairs are the measure."""
    import random
    draw = random.Random(5)
    rows = [(i, draw.choice([None, 5, 5, draw.randrange(99)]), draw.sample("abcdefg", draw.randrange(0, 6)) + draw.choice([[], [""], ["a"]]))
            for i in range(300)]
    rows += [(i, 7, ["a", "b"]) for i in range(300, 400)]
    sets = {i: set(t) - {""} for i, _, t in rows}
    stars = {i: s for i, s, _ in rows}
    expected = []
    for a, mine in sets.items():
        near = [(-len(mine & other) / len(mine | other), stars[b] is None, -(stars[b] or 0), b)
                for b, other in sets.items() if a != b and mine & other]
        expected += [(a, n, r[3], -r[0]) for n, r in enumerate(sorted(near)[:4], 1)]
    repos = spark.createDataFrame(rows, "repo_id long, stars int, topics array<string>")
    got = [tuple(r) for r in RE.related_repos(repos, k=4, whole=3).orderBy("repo_id", "rank").collect()]
    assert got == sorted(expected)
    assert RE.related_repos(repos.limit(0)).count() == 0


def test_a_common_topic_is_searched_without_comparing_all_its_repos():
    """Every row carries one common topic and up to six of 60 others."""
    draw = np.random.default_rng(4)
    carries = np.zeros((3000, 60), int)
    for row in carries:
        row[draw.choice(60, draw.integers(0, 7), replace=False)] = 1
    pairs = []

    class Counted(RE.TopicList):
        def compare(self, rows, *more):
            pairs.append(len(rows) ** 2)
            super().compare(rows, *more)

    size = carries.sum(1) + 1
    found = Counted(size, 5, 100)
    found.search(np.arange(3000), *np.nonzero(carries), 1)
    row, other, alike = found.best()
    both = carries @ carries.T + 1
    expected = both / (size[:, None] + size - both)
    assert np.array_equal(row, np.repeat(np.arange(3000), 5)) and sum(pairs) < 3000 ** 2 / 4
    mine = row == other  # a row meets itself too, with fewer topics than it has
    for i in range(0, 3000, 50):
        expected[i, i] = -1
        best = list(np.lexsort((np.arange(3000), -expected[i]))[:5])
        got = list(other[(row == i) & ~mine])
        assert got == best[:len(got)] and len(got) >= 4
        assert np.array_equal(alike[(row == i) & ~mine], expected[i, got])


def test_quota_counts_no_request_twice_after_a_restart(spark, tmp_path):
    """The logs are made up: a late request, a refusal and a replayed attempt."""
    hour = lambda h, m=0: dt.datetime(2026, 7, 1, h, m)
    pages = lambda rows: spark.createDataFrame([(i, "q", 1, 1, s, at) for i, s, at in rows], "page_id long, query string, page int, attempt int, status int, fetched_at timestamp_ntz")
    drains = lambda rows: spark.createDataFrame([(i, s, at) for i, s, at in rows], "request_id long, status int, landed_at timestamp_ntz")
    names = lambda rows: spark.createDataFrame(rows, "full_name string, attempt int, status int, attempted_at timestamp_ntz")
    work, paths = run_folder(spark, "quota-test"), [str(tmp_path / n) for n in ("pages", "drains", "names")]

    def land(*tables):
        for table, path in zip(tables, paths):
            table.write.mode("append").parquet(path)
        return rows_of(SQ.quota_usage(spark, *paths, work, max_files_per_trigger=1))

    land(pages([(1, 200, hour(5)), (2, 429, hour(5, 59))]), drains([(1, None, hour(5, 1))]), names([("a/b", 1, 503, hour(5))]))
    got = land(pages([(3, 200, hour(9))]), drains([(2, 200, hour(5, 2))]), names([("a/b", 1, 503, hour(5)), ("a/b", 2, 200, hour(6))]))
    at = lambda h: hour(h).isoformat(sep=" ")
    share = lambda n, quota: round(n / quota, 9)
    expected = [("enrichment", at(5), 1, 0, 1, share(1, 15000)), ("enrichment", at(6), 1, 0, 0, share(1, 15000)),
                ("search", at(5), 4, 1, 1, share(4, 1800)), ("search", at(9), 1, 0, 0, share(1, 1800))]
    assert got == expected
    assert rows_of(SQ.quota_usage(spark, *paths, work)) == expected


def test_a_late_first_attempt_can_overrule_an_answer(spark):
    """Made-up attempts: number 2 answers on the first day, number 1, refused for good, lands on the third."""
    day = lambda n: dt.date(2026, 7, n)
    attempts = spark.createDataFrame([("a/b", 2, "found", False, day(1)), ("a/b", 1, "fatal", False, day(3)), ("c/d", 1, "not_found", False, day(2)), ("e/f", 1, "server_error", True, day(1))],
                                     "full_name string, attempt int, class string, retryable boolean, day date")
    got = {tuple(r) for r in PP.answered_periods(attempts).collect()}
    assert got == {("a/b", day(1), day(3)), ("c/d", day(2), None)}
