import pytest
from pyspark.sql import functions as F

from forgecat.operators import approx as AP
from forgecat.operators.summaries import topic_occurrences
from forgecat.sources.tables import TableSet


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def repos(request, spark, data_dir):
    return TableSet(spark, f"{data_dir}/{request.param}").repos()


def test_heavy_hitters_meet_their_bounds(spark, repos):
    occ = topic_occurrences(repos)
    n = occ.count()
    exact = {r["topic"]: r["c"] for r in occ.groupBy("topic").agg(F.count("*").alias("c")).collect()}
    got = {r["topic"]: r["repos_estimate"] for r in AP.approx_topic_counts(repos).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
    for t, est in got.items():
        assert exact[t] >= 0.005 * n
        assert abs(est - exact[t]) <= 0.001 * n


def test_heavy_hitters_with_a_small_summary(spark):
    # A skewed made-up topic stream: one topic holds a third of all rows.
    rows = [(i, [f"t{i % 50}"] if i % 3 else ["hot"]) for i in range(30000)]
    repos = spark.createDataFrame(rows, "stars int, topics array<string>").repartition(7)
    got = {r["topic"]: r["repos_estimate"] for r in AP.approx_topic_counts(repos, k=20).collect()}
    assert abs(got["hot"] - 10000) <= 30000 / 21 * 1.0 + 1


def test_distinct_topics_within_five_percent(spark, repos):
    exact = topic_occurrences(repos).select("topic").distinct().count()
    est = AP.approx_distinct_topics(repos).first()["distinct_topics"]
    assert abs(est - exact) <= 0.05 * max(exact, 1)


def test_star_quantile_ranks(spark, repos):
    stars = sorted(r[0] for r in repos.where(F.col("stars").isNotNull()).select("stars").collect())
    n = len(stars)
    for row in AP.approx_star_quantiles(repos).collect():
        lo = sum(1 for s in stars if s < row["stars"])
        hi = sum(1 for s in stars if s <= row["stars"])
        target = row["p"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], "stars int, topics array<string>")
    assert AP.approx_topic_counts(empty).count() == 0
    assert AP.approx_distinct_topics(empty).first()["distinct_topics"] == 0


def test_summary_stays_within_its_counters_between_batches():
    """Many small batches of mostly rare topics, against exact counts."""
    import random
    from collections import Counter

    import pandas as pd

    draw, k, held = random.Random(3), 20, []
    topics = [draw.choice(["python", "web", f"rare{draw.randrange(5000)}"]) for _ in range(9000)]

    def batches():
        for i in range(0, len(topics), 300):
            yield pd.DataFrame({"topic": topics[i:i + 300]})

    for part in AP.misra_gries(k)(batches()):
        held += part.itertuples(index=False)
    exact = Counter(topics)
    assert len(held) <= k and {"python", "web"} <= {t for t, _ in held}
    assert all(0 <= exact[t] - n <= len(topics) / (k + 1) for t, n in held)
