import datetime as dt

from pyspark.sql import functions as F

from forgecat.operators import attempts as AT
from forgecat.operators.fetch import Response, fetch_enrichment
from forgecat.plans import enrich as PE


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "full_name string")


def _scripted(script):
    """A made-up service answering each name from a list of statuses."""
    calls = {}

    def lookup(name):
        i = calls.get(name, 0)
        calls[name] = i + 1
        status = script[name][min(i, len(script[name]) - 1)]
        if status == "boom":
            raise ConnectionError("made-up network failure")
        return Response(status, '{"subscribers_count": 3}' if status == 200 else None)
    return lookup


def test_retry_policy_in_the_log(spark):
    script = {"a/recovers": [520, 520, 200], "b/exhausts": [520], "c/missing": [404],
              "d/errors": ["boom"], "e/limited": [429, 200]}
    waits = []
    log = fetch_enrichment(_names(spark, script), _scripted(script), partitions=2,
                           sleep=waits.append, clock=lambda: 1_800_000_000.0).cache()
    per = {r["full_name"]: r["n"] for r in log.groupBy("full_name").agg(F.count("*").alias("n")).collect()}
    assert per == {"a/recovers": 3, "b/exhausts": 4, "c/missing": 1, "d/errors": 4, "e/limited": 2}
    out = {r["full_name"]: r["outcome"] for r in AT.resolve_attempts(log).collect()}
    assert out == {"a/recovers": "found", "b/exhausts": "failed", "c/missing": "not_found",
                   "d/errors": "failed", "e/limited": "found"}
    stats = AT.retry_stats(log).first()
    assert stats["server_errors"] == 2 + 4 and stats["rate_limited"] == 1


def test_one_failure_does_not_abort_and_failures_stay_pending(spark, tmp_path):
    names = [f"mill/part-{i}" for i in range(26)]
    script = {n: ([500] if i % 6 == 5 else [200]) for i, n in enumerate(names)}
    log = fetch_enrichment(_names(spark, names), _scripted(script), partitions=4, sleep=lambda s: None)
    repos = spark.createDataFrame(
        [(i, n, 10 + i, None) for i, n in enumerate(names)],
        "repo_id bigint, full_name string, stars int, eco_synced_at timestamp_ntz")
    from forgecat.sources.tables import conform_repos
    catalog = conform_repos(repos)
    enriched, counts = PE.enrich_pass(catalog, log, dt.datetime(2026, 7, 6))
    c = counts.first()
    assert (c["stamped"], c["failed"]) == (22, 4)
    assert enriched.where(F.col("eco_synced_at").isNull()).count() == 4


def test_live_pass_with_a_limit_attempts_the_top_names(spark, tmp_path):
    from forgecat.session import run_folder
    from forgecat.sources.tables import conform_repos
    names = [f"o/n{i}" for i in range(5)]
    script = {n: [200] for n in names}
    script["o/n4"] = ["boom"]
    repos = conform_repos(spark.createDataFrame(
        [(i, n, 100 - i, None) for i, n in enumerate(names)],
        "repo_id bigint, full_name string, stars int, eco_synced_at timestamp_ntz"))
    out = PE.enrich_live(repos, _scripted(script), run_folder(spark, "live-pass"), dt.datetime(2026, 7, 6),
                         limit=2, partitions=2, sleep=lambda s: None)
    stamped = sorted(r["full_name"] for r in out.where(F.col("eco_synced_at").isNotNull()).collect())
    assert stamped == ["o/n0", "o/n1"]


def test_requests_keep_the_interval_over_all_tasks(spark):
    """The clock is moved by the made-up sleep alone, separately in each task."""
    state = {"now": 1_800_000_000.0}

    def sleep(seconds):
        state["now"] += seconds

    names = [f"o/n{i}" for i in range(40)]
    log = fetch_enrichment(_names(spark, names), _scripted({n: [200] for n in names}), partitions=4,
                           sleep=sleep, clock=lambda: state["now"], interval_s=0.5)
    times = [r.attempted_at.timestamp() for r in log.coalesce(1).collect()]
    gaps = [b - a for a, b in zip(times, times[1:]) if b > a]
    assert len(gaps) >= 36 and min(gaps) >= 2.0
