"""The services here are made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from forgecat.operators.fetch import Response
from forgecat.plans.crawl_search import crawl_search
from forgecat.schemas import CRAWL_WINDOWS
from forgecat.session import run_folder

DAY = "2022-02-02"


def crawl(spark, calls, windows, failing):
    """Star values 50 to 53 on one day hold 150 repos each; the cap is 200."""
    def search(query, page):
        with open(calls, "a") as f:
            f.write(f"{query}#{page}\n")
        low, high = map(int, query.split(" ")[0].removeprefix("stars:").split(".."))
        if (low, high, page) in failing:
            return Response(400)
        total = 150 * (high - low + 1)
        items = [{"id": low * 1000 + page * 100 + i} for i in range(max(0, min(100, total - 100 * page + 100)))]
        return Response(200, json.dumps({"total_count": total, "items": items}))

    pages, marked = crawl_search(windows, search, run_folder(spark, "live-test"), "2026-07-06 00:00:00", cap=200, min_stars=50,
                                 max_stars=53, date_from=DAY, date_to=DAY, sleep=lambda s: None, partitions=2)
    done = {(r.star_min, r.star_max) for r in marked.where(F.col("done_at").isNotNull()).collect()}
    asked = open(calls).read().split()
    os.truncate(calls, 0)
    return pages, marked, done, asked


def test_failures_are_left_for_the_next_run(spark, tmp_path):
    calls = str(tmp_path / "calls")
    none = spark.createDataFrame([], CRAWL_WINDOWS)
    pages, marked, done, asked = crawl(spark, calls, none, {(50, 50, 1), (53, 53, 2)})
    assert done == {(51, 51), (52, 52)}
    lines = open(calls).read()
    assert lines == "" and pages.count() == 10 and pages.select("page_id").distinct().count() == 10
    again, marked, done, _ = crawl(spark, calls, marked, set())
    assert done == {(50, 53), (50, 51), (52, 53), (50, 50), (51, 51), (52, 52), (53, 53)}
    assert again.count() == 3 + 2 * 2
    nothing, _, _, asked = crawl(spark, calls, marked, set())
    assert nothing.count() == 0 and asked == []
