import json
import os

import pytest
from pyspark.sql import functions as F

from forgecat import jobs
from forgecat.operators.ranking import least_stars_of_top
from forgecat.plans import report as PR
from forgecat.session import run_folder
from forgecat.sources import sinks
from forgecat.sources.tables import TableSet
from tests.compare import assert_same


def _doc(path):
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(parts)).strip()
    return json.loads(text)


def test_report_outputs_read_back(spark, sf001):
    t = TableSet(spark, sf001)
    out = run_folder(spark, "report-test")
    counts = {r["output"]: r["entries"] for r in PR.build_report(t.repos(), t.windows(), out,
                                                                  "2026-07-06 00:00:00").collect()}
    meta = _doc(f"{out}/meta.json")
    assert meta["generated_at"] == "2026-07-06T00:00:00Z" and meta["total_repos"] == t.repos().count()
    top = _doc(f"{out}/top_repos.json")
    assert len(top) == counts["top_repos"] == 1000
    assert [r["rank"] for r in top] == list(range(1, 1001))
    assert all(a["stars"] >= b["stars"] for a, b in zip(top, top[1:]))
    trends = _doc(f"{out}/trends.json")
    assert [r["year"] for r in trends] == sorted(r["year"] for r in trends)
    assert len(_doc(f"{out}/topics.json")) == counts["topics"] <= 100
    assert len(_doc(f"{out}/languages.json")) == counts["languages"] <= 40
    cov = _doc(f"{out}/coverage.json")
    assert len(cov["bands"]) == 8 and cov["bands"][0]["label"] == "10–19"
    assert len(cov["cells"]) == 8 and all(len(row) == len(cov["months"]) for row in cov["cells"])
    assert counts["coverage"] == 8 * len(cov["months"])
    health = _doc(f"{out}/health.json")
    assert len(health["dds_buckets"]) == 5 and health["enriched_stats"] > 0
    extract = spark.read.parquet(f"{out}/extract")
    assert extract.count() == counts["extract"] == t.repos().count()


def test_extract_is_sorted_within_and_across_files(spark, sf001):
    t = TableSet(spark, sf001)
    path = f"{run_folder(spark, 'extract-test')}/extract"
    sinks.write_ranking(t.repos(), path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    last_min = None
    for f in files:
        stars = [r[0] for r in spark.read.parquet(os.path.join(path, f)).select("stars").collect()]
        non_null = [s for s in stars if s is not None]
        assert non_null == sorted(non_null, reverse=True)
        if non_null and last_min is not None:
            assert non_null[0] <= last_min
        if non_null:
            last_min = non_null[-1]
    back = sinks.read_ranking(spark, path)
    assert back.where(F.col("language").isNull() | F.col("topics").isNull()).count() == 0
    assert back.count() == t.repos().count()


def test_empty_summaries_are_empty_arrays(spark):
    empty = spark.createDataFrame([], "year int, repos long, stars long")
    doc = sinks.summary_document(empty, ["year"]).first()["value"]
    assert doc == "[]"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_of_extract_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.top_of_extract_job(spark, root), root, sinks.TOP_OF_EXTRACT_SQL)


def test_top_of_extract_reads_no_lower_stars(spark, sf001):
    path = f"{run_folder(spark, 'extract-test')}/extract"
    sinks.write_ranking(TableSet(spark, sf001).repos(), path)
    top = sinks.read_top_ranking(spark, path, 50)
    least = top.agg(F.min("stars")).first()[0]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(stars,{least})" in plan and top.count() == 50


def test_least_stars_of_top(spark):
    counts = spark.createDataFrame([(3, 5), (4, 1), (5, 1), (900, 2), (0, 4), (None, 9)], "stars int, repos long")
    expected = [900, 900, 5, 4, 3, 3, 3, 3, 3, 0, 0, 0, 0, None]
    assert [least_stars_of_top(counts, k) for k in range(1, 15)] == expected
