"""Small hand-built cases for the catalog rules, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from forgecat.functions.bands import star_bands
from forgecat.operators import health as HE
from forgecat.operators import search as SE
from forgecat.operators.keyspace import skip_done_windows
from forgecat.schemas import INGEST_COLUMNS
from forgecat.sources.tables import conform_repos


def _bands(spark, lo, hi):
    return [(r["star_min"], r["star_max"]) for r in star_bands(spark, lo, hi).orderBy("visit").collect()]


def test_star_bands_full_and_clipped(spark):
    full = _bands(spark, 10, 10_000_000)
    assert len(full) == 8 and full[0] == (5000, 10_000_000) and full[-1] == (10, 19)
    assert _bands(spark, 60, 777) == [(500, 777), (200, 499), (100, 199), (60, 99)]
    assert _bands(spark, 33, 33) == [(33, 33)]
    assert _bands(spark, 1, 9) == []


def _catalog(spark, rows, cols):
    return conform_repos(spark.createDataFrame(rows, cols))


def test_health_of_a_small_catalog(spark):
    at = dt.datetime(2026, 5, 4)
    rows = [(1, "loom/warp", 3, 0.55, '["license"]', 7.0, at), (2, "loom/weft", 8, 0.41, '["funding","license"]', 2.0, at),
            (3, "loom/heddle", 1, 0.99, "[]", 6.0, at), (4, "loom/reed", None, None, None, None, at)]
    repos = _catalog(spark, rows, "repo_id bigint, full_name string, eco_subscribers int, eco_dds double, "
                                  "eco_files string, eco_scorecard_score double, eco_synced_at timestamp_ntz")
    h = HE.health_summary(repos).first()
    assert h["enriched_stats"] == 3
    assert sum(b["repos"] for b in h["dds_buckets"]) == 3 and h["dds_buckets"][4]["repos"] == 1
    assert [(f["kind"], f["present"], f["rate"]) for f in h["files"]] == [("license", 2, 1.0), ("funding", 1, 0.5)]
    assert (h["scorecard_count"], h["scorecard_avg"]) == (3, 5.0)


def test_dds_edges(spark):
    vals = [0.6, 1.0, -0.2, 1.5, 0.0, None]
    rows = [(i, f"o/{i}", 1, v) for i, v in enumerate(vals)]
    repos = _catalog(spark, rows, "repo_id bigint, full_name string, eco_subscribers int, eco_dds double")
    got = {r["bucket"]: r["repos"] for r in HE.dds_histogram(repos).collect()}
    assert got == {0: 2, 1: 0, 2: 1, 3: 0, 4: 2}


def test_search_wildcards_are_literal(spark):
    # Made-up repositories whose text holds the characters a LIKE pattern treats specially.
    rows = [(1, "o/pct", 5, "100% pure", '["cli"]'), (2, "o/under", 5, "a_b", '["CLI","tool"]'),
            (3, "o/back", 9, "back\\slash", '["cli","tool"]'), (4, "o/quote", 9, "it's", "[]"),
            (5, "o/plain", 1, "100 pure", None)]
    repos = _catalog(spark, rows, "repo_id bigint, full_name string, stars int, description string, topics string")

    def total(q, lang="", topics=()):
        return SE.search_total(repos, q, lang, topics).first()["total"]

    assert total("100%") == 1 and total("a_b") == 1 and total("_") == 1
    assert total("k\\s") == 1 and total("it's") == 1 and total("  \t") == 5
    assert total("", topics=["cli"]) == 2 and total("", topics=["cli", "tool"]) == 1
    assert total("CLI") == 3
    top = SE.search(repos, "", topics=["cli"]).collect()
    assert [r["full_name"] for r in top] == ["o/back", "o/pct"] and top[0]["total"] == 2
    # The top-1000 fallback lower-cases the query but not the topics.
    assert [r["full_name"] for r in SE.search_top(repos, "CLI").orderBy("rank").collect()] == ["o/back", "o/pct"]


def _items(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("page_id", "bigint"), ("position", "int"), ("repo_id", "bigint"), ("full_name", "string"),
        ("description", "string"), ("stars", "int")])
    df = spark.createDataFrame(rows, cols)
    for c in INGEST_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c in ("owner", "name", "language", "license",
                                                                      "homepage", "default_branch", "html_url")
                                                   else "int" if c in ("forks", "open_issues", "watchers", "size_kb")
                                                   else "boolean" if c in ("archived", "is_fork")
                                                   else "array<string>" if c == "topics" else "timestamp_ntz"))
    return df


def test_skip_done_windows_needs_exact_bounds(spark):
    d = dt.date
    windows = spark.createDataFrame(
        [(10, 19, d(2020, 1, 1), d(2020, 1, 31), dt.datetime(2026, 1, 1)),
         (20, 49, d(2020, 1, 1), d(2020, 1, 31), None)],
        "star_min int, star_max int, date_min date, date_max date, done_at timestamp_ntz")
    cands = spark.createDataFrame(
        [(10, 19, d(2020, 1, 1), d(2020, 1, 31)), (10, 14, d(2020, 1, 1), d(2020, 1, 31)),
         (20, 49, d(2020, 1, 1), d(2020, 1, 31))],
        "star_min int, star_max int, date_min date, date_max date")
    left = sorted((r["star_min"], r["star_max"]) for r in skip_done_windows(cands, windows).collect())
    assert left == [(10, 14), (20, 49)]
