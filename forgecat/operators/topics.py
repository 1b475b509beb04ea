"""Links between topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat.functions import duck as D


def topic_cooccurrence(repos: DataFrame) -> DataFrame:
    """Every pair of topics that some repo carries together, in binary order:
    the repos carrying both, and that number divided by the repos carrying at
    least one. A repeat within a repo counts once; empty topics are skipped.

    Pairs are made within a row, from its own short list, and counted before
    they are shuffled; the two joins then see one row per distinct pair."""
    lists = repos.select(F.sort_array(F.array_distinct(F.filter("topics", lambda t: t != ""))).alias("topics"))
    single = lists.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("topics", lambda a, i: F.transform(
        F.slice("topics", i + 2, F.size("topics")), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")))))
    both = (lists.where(F.size("topics") > 1).select(F.explode(pairs).alias("p"))
            .groupBy("p.topic_a", "p.topic_b").agg(F.count(F.lit(1)).alias("repos")))
    return (both.join(single.select(F.col("topic").alias("topic_a"), F.col("n").alias("_a")), "topic_a")
            .join(single.select(F.col("topic").alias("topic_b"), F.col("n").alias("_b")), "topic_b")
            .select("topic_a", "topic_b", "repos",
                    (F.col("repos") / (F.col("_a") + F.col("_b") - F.col("repos"))).alias("jaccard")))


# Reference SQL (DuckDB, over the stored tables) --------------------------

TOPIC_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS i, list_distinct({D.string_list('topics')}) AS topics FROM repos),
t AS (SELECT * FROM (SELECT i, unnest(topics) AS topic FROM r) u WHERE topic <> ''),
n AS (SELECT topic, count(*) AS n FROM t GROUP BY topic),
p AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS repos
      FROM t a JOIN t b ON a.i = b.i AND a.topic < b.topic GROUP BY ALL)
SELECT topic_a, topic_b, repos, repos / (x.n + y.n - repos) AS jaccard
FROM p JOIN n x ON x.topic = topic_a JOIN n y ON y.topic = topic_b
"""
