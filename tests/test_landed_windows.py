import datetime as dt
import json

import pytest
from forgecat.operators import landed_windows as LW
from forgecat.schemas import CRAWL_WINDOWS, ECO_ATTEMPTS, REPOS, SEARCH_PAGES
from forgecat.session import run_folder, written
from forgecat.sources.search_pages import page_results


def _query(stars):
    return f"stars:{stars}..{stars} fork:false created:2020-01-01..2020-12-31"


def _page(page_id, stars, page, total, ids, **more):
    """A landed page of one window, made up for the tests."""
    items = [{"id": i, "full_name": f"fen/r{i}", "stargazers_count": stars} for i in ids]
    body = json.dumps({"total_count": total, "items": items} | more)
    return (page_id, _query(stars), page, 1, 200, None, None, dt.datetime(2026, 6, 23), body)


def _landed(spark, rows):
    pages = spark.createDataFrame(rows, SEARCH_PAGES)
    return written(page_results(pages), f"{run_folder(spark, 'landed-test')}/p")


def test_drained_windows(spark):
    rows = [
        _page(1, 11, 1, 150, range(100)), _page(2, 11, 2, 150, range(100, 150)),      # whole
        _page(3, 12, 1, 150, range(100)),                                             # page 2 missing
        _page(4, 13, 1, 250, range(100)), _page(5, 13, 2, 250, []),                   # ended by an empty page
        _page(6, 14, 1, 0, []),                                                       # nothing to fetch
        _page(7, 15, 2, 150, range(50)),                                              # page 1 missing
        _page(8, 16, 1, 1, [1]), _page(9, 16, 1, 2, [1, 2]),                          # the last landed page counts
        _page(10, 17, 1, 250, range(100)), _page(11, 17, 3, 250, []),                 # empty page after a missing one
        (12, "stars:1..2", 1, 1, 200, None, None, dt.datetime(2026, 6, 23), json.dumps({"total_count": 0})),
    ]
    got = LW.landed_windows(_landed(spark, rows)).select("star_min", "total_count", "fetched").collect()
    assert sorted(map(tuple, got)) == [(11, 150, 150), (13, 250, 100), (14, 0, 0), (16, 2, 2)]


def test_vanished_repos_need_a_whole_window_and_an_unseen_id(spark):
    day = dt.datetime(2020, 5, 1)
    repos = spark.createDataFrame([(1, "a", 11, False, day), (2, "b", 11, False, day), (3, "c", 12, False, day),
                                   (4, "d", 11, True, day), (5, "e", 11, None, day), (6, "f", 11, False, None)],
                                  "repo_id long, full_name string, stars int, is_fork boolean, created_at timestamp_ntz")
    pages = _landed(spark, [_page(1, 11, 1, 1, [1]), _page(2, 12, 1, 1, [9], incomplete_results=True)])
    assert [r.repo_id for r in LW.vanished_repos(repos, pages).collect()] == [2]
