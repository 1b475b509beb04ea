"""Repos related by their topics.

How alike two repos are depends only on the topics they share and on how many
each has. Among all repos that carry a set of topics, those with the fewest topics
come first for everyone who shares just this set with them. So a few repos per set
stand for all of them, and only repos that share more need comparing.

Spark deals out one list of repos per topic. Within a list, repos are compared in
full or listed again by each further topic they share, whichever is less work. A
list that is too long for one task is first dealt out by further topics, rarest
first. Repos with equal topics are treated as one, so a large group of copies adds
nothing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgecat.functions import duck as D
from forgecat.session import run_folder, written

LAST = 2**63 - 1
#: Comparing one more list costs about as much as comparing this many pairs.
LIST_COST = 10_000
#: Pairs compared at once.
BLOCK = 4_000_000
#: Rows of the lists that one task should get.
TASK_ROWS = 20_000
NEAR = "id long, near array<struct<unlike:double,place:long,other:long>>"


def tagged_repos(repos: DataFrame) -> DataFrame:
    """repo_id, ``place`` (rising as stars fall) and ``key``, the sorted set of topics."""
    place = F.coalesce(-F.col("stars").cast("long"), F.lit(LAST)).alias("place")
    return repos.select("repo_id", place, F.array_sort(F.array_distinct(F.filter("topics", lambda t: t != ""))).alias("key"))


def topic_groups(tagged: DataFrame, keep: int) -> DataFrame:
    """One row per distinct set of topics: ``key`` (sorted), ``members`` (its
    first ``keep`` repos as (place, repo_id)), and the first one's ``place`` and
    ``id``."""
    first = Window.partitionBy("key").orderBy("place", "repo_id")
    best = tagged.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= keep)
    groups = best.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "repo_id"))).alias("members"))
    return groups.select("key", "members", F.col("members")[0]["place"].alias("place"), F.col("members")[0]["repo_id"].alias("id"))


def rarest_first(groups: DataFrame) -> DataFrame:
    """id, place, ``size`` (number of topics) and ``topics`` of each group: those that
    other groups carry too, ordered by how many do."""
    each = groups.select("id", "place", F.size("key").alias("size"), F.explode("key").alias("topic"))
    carriers = each.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (each.join(carriers, "topic").groupBy("id", "place", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "topic")))["topic"].alias("topics")))


class TopicList:
    """Groups that share ``common`` topics, best place first, with their ``size``.
    ``search`` collects the ``keep`` most alike of each as (row, other, similarity)."""

    def __init__(self, size: np.ndarray, keep: int, list_cost: int):
        self.size, self.keep, self.list_cost, self.found = size, keep, list_cost, []
        # Smaller than any difference of two similarities, even times the number of rows.
        self.tie = 1 / (8.0 * size.max() ** 2 * len(size))

    def search(self, rows: np.ndarray, at: np.ndarray, topic: np.ndarray, common: int) -> None:
        """Compare ``rows``. Row ``at[i]`` of them also carries ``topic[i]``."""
        carriers = np.bincount(topic)
        everywhere = carriers == len(rows)
        common += int(everywhere.sum())
        shared = ((carriers > 1) & ~everywhere)[topic]
        at, topic = at[shared], topic[shared]
        topics, topic, carriers = np.unique(topic, return_inverse=True, return_counts=True)
        if len(rows) ** 2 <= (carriers ** 2 + self.list_cost).sum():
            return self.compare(rows, at, topic, len(topics), common)
        few = rows[np.argsort(self.size[rows], kind="stable")[:self.keep]]
        self.add(rows, np.broadcast_to(few, (len(rows), len(few))), common / (self.size[rows][:, None] + self.size[few] - common))
        if not len(topics):
            return
        rank = np.argsort(np.argsort(carriers, kind="stable"))[topic]
        order = np.lexsort((rank, at))
        at, rank = at[order], rank[order]
        ends = np.cumsum(np.bincount(at, minlength=len(rows)))
        for carried in np.split(np.argsort(rank, kind="stable"), np.cumsum(np.sort(carriers))[:-1]):
            members = at[carried]
            more = ends[members] - carried - 1
            following = np.repeat(carried + 1 - np.cumsum(more) + more, more) + np.arange(more.sum())
            self.search(rows[members], np.repeat(np.arange(len(members)), more), rank[following], common + 1)

    def compare(self, rows: np.ndarray, at: np.ndarray, topic: np.ndarray, topics: int, common: int) -> None:
        carries = np.zeros((len(rows), topics), np.float32)
        carries[at, topic] = 1
        size, step = self.size[rows], max(1, BLOCK // len(rows))
        for start in range(0, len(rows), step):
            both = (carries[start:start + step] @ carries.T).astype(float) + common
            alike = both / (size[start:start + step, None] + size - both)
            others = np.broadcast_to(rows, alike.shape)
            if len(rows) > self.keep:
                best = np.argpartition(self.tie * rows - alike, self.keep - 1, axis=1)[:, :self.keep]
                others, alike = rows[best], np.take_along_axis(alike, best, 1)
            self.add(rows[start:start + step], others, alike)

    def add(self, rows: np.ndarray, others: np.ndarray, alike: np.ndarray) -> None:
        self.found.append((np.repeat(rows, others.shape[1]), others.ravel(), alike.ravel()))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``keep`` most alike of each row, in order. A pair that was met in
        several lists counts with all the topics it was seen to share."""
        row, other, alike = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((-alike, row * len(self.size) + other))
        row, other, alike = row[order], other[order], alike[order]
        first = np.append(True, (row[1:] != row[:-1]) | (other[1:] != other[:-1]))
        row, other, alike = row[first], other[first], alike[first]
        order = np.lexsort((self.tie * other - alike, row))
        row = row[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < self.keep
        return row[kept], other[order][kept], alike[order][kept]


def best_of_list(keep: int, list_cost: int) -> Callable[[pa.Table], pa.Table]:
    """The ``keep`` groups most like each group of one list, as far as the list's
    topics and the ``rest`` tell."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, place = rows["id"].to_numpy(), rows["place"].to_numpy()
        rest = rows["rest"].combine_chunks()
        topic = pc.dictionary_encode(rest.flatten())
        at = np.repeat(np.arange(len(ids)), pc.list_value_length(rest).to_numpy())
        found = TopicList(rows["size"].to_numpy().astype(np.int64), keep, list_cost)
        found.search(np.arange(len(ids)), at, topic.indices.to_numpy(), rows["common"][0].as_py())
        row, other, alike = found.best()
        near = pa.StructArray.from_arrays([pa.array(-alike), pa.array(place[other]), pa.array(ids[other])], ["unlike", "place", "other"])
        ends = np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32)
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(pa.array(ends), near)})
    return run


def nearest_groups(groups: DataFrame, work_dir: str, keep: int, whole: int, list_cost: int = LIST_COST) -> DataFrame:
    """The ``keep`` groups most like each group, itself included: id, similarity
    and ``other``. One task searches the list of a set of topics that at most
    ``whole`` groups carry; longer lists are dealt out by a further topic."""
    following = lambda topics: F.posexplode(topics).alias("_at", "topic")
    rest = lambda topics: F.slice(topics, F.col("_at") + 2, F.size(topics)).alias("rest")
    carriers = rarest_first(groups).select("*", following("topics")).select("id", "place", "size", F.array("topic").alias("shared"), rest("topics"))
    found = groups.select("id", F.array(F.struct(F.lit(-1.0).alias("unlike"), "place", F.col("id").alias("other"))).alias("near"))
    level = 1
    while True:
        carriers = written(carriers, f"{work_dir}/level{level}")
        long = written(carriers.groupBy("shared").count().where(F.col("count") > whole).select("shared"), f"{work_dir}/long{level}")
        lists = carriers.join(F.broadcast(long), "shared", "left_anti").withColumn("common", F.lit(level))
        tasks = carriers.count() // TASK_ROWS + 1
        found = found.unionByName(lists.repartition(tasks, "shared").groupBy("shared").applyInArrow(best_of_list(keep, list_cost), NEAR))
        if long.isEmpty():
            break
        crowded = carriers.join(F.broadcast(long), "shared")
        order = Window.partitionBy("shared").orderBy("size", "place", "id")
        few = (crowded.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep)
               .groupBy("shared").agg(F.collect_list(F.struct("size", "place", "id")).alias("few")))
        near = F.transform("few", lambda o: F.struct(
            (F.lit(-level) / (F.col("size") + o["size"] - level)).alias("unlike"), o["place"].alias("place"), o["id"].alias("other")))
        found = found.unionByName(crowded.join(F.broadcast(few), "shared").select("id", near.alias("near")))
        carriers = crowded.select("*", following("rest")).select(
            "id", "place", "size", F.concat("shared", F.array("topic")).alias("shared"), rest("rest"))
        level += 1
    each = found.repartition("id").select("id", F.inline("near"))
    # A pair may come from several lists; the first one saw all the topics it shares.
    once = each.groupBy("id", "place", "other").agg(F.min("unlike").alias("unlike"))
    best = Window.partitionBy("id").orderBy("unlike", "place", "other")
    return once.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= keep).select("id", (-F.col("unlike")).alias("similarity"), "other")


def related_repos(repos: DataFrame, k: int = 10, whole: int = 100_000) -> DataFrame:
    """The ``k`` repos most like each repo: repo_id, rank, related_id and
    similarity (shared topics divided by all topics of both). Ties go to more
    stars, then the smaller id. repo_id is unique; repos without topics or
    without a related one do not appear."""
    work = run_folder(repos.sparkSession, "related")
    tagged = written(tagged_repos(repos), f"{work}/tagged").where(F.size("key") > 0)
    groups = written(topic_groups(tagged, k + 1), f"{work}/groups")
    near = nearest_groups(groups, work, k + 1, whole)
    others = groups.select(F.col("id").alias("other"), F.explode("members").alias("m"))
    entry = F.struct((-F.col("similarity")).alias("unlike"), "m.place", "m.repo_id")
    lists = near.join(others, "other").groupBy("id").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1).alias("related"))
    per_repo = tagged.select("repo_id", "key").join(groups.select("key", "id"), "key").join(lists, "id")
    mine = F.slice(F.filter("related", lambda r: r["repo_id"] != F.col("repo_id")), 1, k)
    return per_repo.select("repo_id", F.posexplode(mine).alias("_i", "r")).select(
        "repo_id", (F.col("_i") + 1).cast("int").alias("rank"), F.col("r.repo_id").alias("related_id"), (-F.col("r.unlike")).alias("similarity"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

RELATED_REPOS_SQL = f"""
WITH r AS (SELECT repo_id, stars, unnest(list_distinct({D.string_list('topics')})) AS topic FROM repos),
e AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS size FROM (SELECT * FROM r WHERE topic <> '') t),
p AS (SELECT a.repo_id, b.repo_id AS related_id, any_value(b.stars) AS stars,
             count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity
      FROM e a JOIN e b ON a.topic = b.topic AND a.repo_id <> b.repo_id GROUP BY a.repo_id, b.repo_id)
SELECT repo_id, CAST(row_number() OVER best AS INTEGER) AS rank, related_id, similarity FROM p
WINDOW best AS (PARTITION BY repo_id ORDER BY similarity DESC, stars DESC NULLS LAST, related_id)
QUALIFY row_number() OVER best <= 10
"""
