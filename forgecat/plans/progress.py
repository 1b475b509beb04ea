"""How far a crawl had come at the end of each day.

Replaying the crawl once per day would read everything once per day. Here each
repo and each name is followed through time instead: a repo's name lasts until a
page renames it, a name counts as answered from the response that decides it
until one that overrules it. Where both last, the repo is enriched. Every such
period adds one on its first day and takes one away on the day after its last,
and the running sum of those changes is the figure of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgecat.operators.attempts import ENRICH_BUDGET, classified_attempts
from forgecat.operators.landed_windows import landed_windows
from forgecat.schemas import WINDOW_KEY
from forgecat.session import run_folder, written
from forgecat.sources.search_pages import page_results
from forgecat.streaming.crawl import FOLLOW_CRAWL_SQL


def _on_day(df: DataFrame, at: str, first_day: Column, last_day: Column) -> DataFrame:
    """``day`` that a row counts from; rows after the last day are left out."""
    return df.withColumn("day", F.greatest(F.to_date(at), first_day)).where(F.col(at).isNotNull() & (F.col("day") <= last_day))


def _periods(steps: Column) -> Column:
    """Steps in order of their day, each with the day on which the next begins."""
    return F.transform(steps, lambda s, i: F.struct(
        s["day"].alias("day"), F.get(steps, i + 1)["day"].alias("until"), s["value"].alias("value")))


def name_periods(items: DataFrame) -> DataFrame:
    """Per repo_id, the names that landed items gave it: ``names``, an array of
    (day, value). Of the items landed by a day, the last one counts. A repo that
    many pages return is first reduced to one item per day."""
    best = (items.where("repo_id IS NOT NULL").groupBy("repo_id", "day")
            .agg(F.max(F.struct("page_id", "position", "full_name")).alias("item")))
    steps = best.groupBy("repo_id").agg(F.sort_array(F.collect_list(F.struct("day", "item"))).alias("steps"))
    return steps.select("repo_id", F.transform("steps", lambda s, i: F.struct(
        s["day"].alias("day"), F.array_max(F.slice(F.col("steps")["item"], 1, i + 1))["full_name"].alias("value"))).alias("names"))


def answered_periods(attempts: DataFrame, budget: int = ENRICH_BUDGET) -> DataFrame:
    """full_name, day and ``until`` of each period in which the attempts
    landed so far answer a name, found or not found."""
    final = attempts.where((F.col("attempt") <= budget) & ~F.col("retryable"))
    steps = final.groupBy("full_name").agg(F.sort_array(F.collect_list(F.struct("day", "attempt", "class"))).alias("steps"))
    deciding = F.transform("steps", lambda s, i: F.struct(s["day"].alias("day"), F.array_min(F.transform(
        F.slice("steps", 1, i + 1), lambda a: F.struct(a["attempt"], a["class"].alias("class"))))["class"].alias("value")))
    return (steps.select("full_name", deciding.alias("steps")).select("full_name", F.inline(_periods(F.col("steps"))))
            .where(F.col("value").isin("found", "not_found")).drop("value"))


def crawl_progress_history(pages: DataFrame, repos: DataFrame, windows: DataFrame, attempts: DataFrame,
                           first_day: str, last_day: str) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``: total_repos,
    enriched, pending and windows_done as a crawl over all that had landed by the
    day's end would leave them, starting from ``repos`` and ``windows``."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    results = written(page_results(pages, with_names=True), f"{run_folder(pages.sparkSession, 'progress')}/pages")
    landed = _on_day(results.where("decodes"), "fetched_at", first, last)

    items = (landed.select("day", "page_id", F.posexplode(F.arrays_zip("ids", "names")).alias("position", "item"))
             .select("day", "page_id", "position", F.col("item.ids").alias("repo_id"), F.coalesce("item.names", F.lit("")).alias("full_name")))
    stored = repos.select("repo_id", F.array(F.struct(first.alias("day"), F.col("full_name").alias("value"))).alias("stored"),
                          F.col("eco_synced_at").isNotNull().alias("done"))
    names = F.concat(F.coalesce("stored", F.slice("names", 1, 0)), F.coalesce("names", F.slice("stored", 1, 0)))
    known = stored.join(name_periods(items), "repo_id", "full_outer").select(F.coalesce("done", F.lit(False)).alias("done"), names.alias("names"))
    totals = known.groupBy(F.col("names")[0]["day"].alias("day")).agg(
        F.count(F.lit(1)).alias("total_repos"), F.count_if("done").alias("enriched"))

    named = known.where(~F.col("done")).select(F.inline(_periods(F.col("names")))).withColumnsRenamed({"value": "full_name"})
    answers = answered_periods(_on_day(classified_attempts(attempts), "attempted_at", first, last))
    both = named.join(answers.withColumnsRenamed({"day": "_day", "until": "_until"}), "full_name").select(
        F.greatest("day", "_day").alias("day"), F.least("until", "_until").alias("until")).where("until IS NULL OR day < until")
    changes = both.select(F.inline(F.array(F.struct("day", F.lit(1).alias("enriched")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("enriched")))))

    so_far = landed.withColumn("day", F.explode(F.sequence("day", last)))
    leaves = windows.where("done_at IS NOT NULL AND interior IS NOT TRUE")
    marks = landed_windows(so_far, per=("day",)).select("day", *WINDOW_KEY)
    before = leaves.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("before"))
    added = marks.join(before, WINDOW_KEY, "left").groupBy("day").agg(F.sum(1 - F.coalesce("before", F.lit(0))).alias("windows_added"))

    days = pages.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    moves = (totals.unionByName(changes.where("day IS NOT NULL").groupBy("day").agg(F.sum("enriched").alias("enriched")), allowMissingColumns=True)
             .groupBy("day").agg(F.sum("total_repos").alias("total_repos"), F.sum("enriched").alias("enriched")))
    until_then = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.coalesce(F.sum(c).over(until_then), F.lit(0))
    figures = days.join(moves, "day", "left").join(added, "day", "left").join(leaves.agg(F.count(F.lit(1)).alias("leaves")))
    return figures.select("day", running("total_repos").alias("total_repos"), running("enriched").alias("enriched"),
                          (F.coalesce("windows_added", F.lit(0)) + F.col("leaves")).alias("windows_done")).select(
        "day", "total_repos", "enriched", (F.col("total_repos") - F.col("enriched")).alias("pending"), "windows_done")


# Reference SQL (DuckDB, over the stored tables) --------------------------

#: The summary of a crawl over what had landed by the end of one day.
CRAWL_PROGRESS_ON_DAY_SQL = """
WITH search_pages AS (SELECT * FROM main.search_pages WHERE fetched_at < DATE '{day}' + INTERVAL 1 DAY),
eco_attempts AS (SELECT * FROM main.eco_attempts WHERE attempted_at < DATE '{day}' + INTERVAL 1 DAY)
SELECT DATE '{day}' AS day, s.* FROM (""" + FOLLOW_CRAWL_SQL.replace("{", "{{").replace("}", "}}") + ") s"

CRAWL_PROGRESS_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({CRAWL_PROGRESS_ON_DAY_SQL.format(day=day)}) d"
    for day in [f"2026-06-{d}" for d in range(23, 31)] + [f"2026-07-0{d}" for d in range(1, 6)])
