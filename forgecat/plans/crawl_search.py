"""Enumeration through the forge's live search service.

Unlike ``enumerate_catalog``, which bisects a stored catalog, this job only
learns a window's size by asking the service, so it proceeds level by
level: every frontier window is requested once (the count request is also
page 1), windows over the cap split into two children, and leaves fetch
their remaining pages. Each level's requests run in parallel across the
cluster (one task per partition of windows) and every response, failed
attempts included, is landed raw with an increasing ``page_id`` for the
ingest. Windows whose bounds equal a finished checkpoint row are skipped
with their subtrees. At the end the finished windows are recorded as a new
checkpoint snapshot: a leaf once all its pages have decoded, a split window
once its whole subtree is finished. What failed is left for the next run. The loop runs once per tree level (at most
about 50), never once per window.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions.bands import STAR_CEILING, star_bands
from forgecat.functions.values import as_date
from forgecat.operators.fetch import Response
from forgecat.operators.keyspace import DEFAULT_CAP, split_children, splittable, window_query
from forgecat.operators.ranking import global_position
from forgecat.plans.enumerate import mark_windows
from forgecat.session import written
from forgecat.sources import snapshots
from forgecat.sources.search_pages import body_decodes

KEY = S.WINDOW_KEY
_LANDED = ("star_min int, star_max int, date_min date, date_max date, band_index int, depth int, "
           "query string, page int, attempt int, status int, retry_after_s int, reset_epoch_s long, "
           "fetched_at timestamp_ntz, body string")


def _requester(search: Callable[[str, int], Response], sleep, clock, max_attempts: int = 5):
    def run(batches):
        import datetime as dt

        import pandas as pd
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    now = clock()
                    try:
                        resp = search(r.query, int(r.page))
                    except Exception:
                        resp = Response(None)
                    out.append((r.star_min, r.star_max, r.date_min, r.date_max, r.band_index, r.depth,
                                r.query, int(r.page), attempt, resp.status, resp.retry_after_s,
                                resp.reset_epoch_s,
                                dt.datetime.fromtimestamp(now, dt.timezone.utc).replace(tzinfo=None),
                                resp.body))
                    s = resp.status
                    if not (s is None or s in (403, 429) or 500 <= s <= 599):
                        break
                    if s in (403, 429):
                        wait = (resp.retry_after_s + 1 if resp.retry_after_s and resp.retry_after_s > 0
                                else resp.reset_epoch_s - now + 1
                                if resp.reset_epoch_s is not None and resp.reset_epoch_s - now > 0 else 60)
                    else:
                        wait = 5
                    sleep(wait)
            frame = pd.DataFrame(out, columns=[c.split(" ")[0] for c in _LANDED.split(", ")])
            for c in ("status", "retry_after_s", "reset_epoch_s"):
                frame[c] = frame[c].astype("Int64")
            yield frame
    return run


def _finished(spark, visited_dir: str, levels: int, done: DataFrame, out_dir: str) -> DataFrame:
    """Visited windows (bounds, n, kind) with nothing left to fetch, found
    from the deepest level up: both halves of a split window must be finished
    now or by an earlier crawl."""
    finished = spark.createDataFrame([], "star_min int, star_max int, date_min date, date_max date, n int, kind string")
    below = done
    for level in reversed(range(levels)):
        nodes = spark.read.parquet(f"{visited_dir}/level={level}")
        split = nodes.where(F.col("kind") == "interior").withColumn("parent", F.struct(*KEY, "n", "kind"))
        whole = (split_children(split, keep=("parent",)).join(below, KEY, "left_semi")
                 .groupBy("parent").agg(F.count(F.lit(1)).alias("halves")).where("halves = 2").select("parent.*"))
        leaves = nodes.where((F.col("kind") != "interior") & F.col("drained")).select(*KEY, "n", "kind")
        here = written(leaves.unionByName(whole), f"{out_dir}/level={level}")
        finished, below = finished.unionByName(here), done.unionByName(here.select(*KEY)).distinct()
    return finished


def crawl_search(windows: DataFrame, search: Callable[[str, int], Response], out_dir: str, as_of,
                 cap: int = DEFAULT_CAP, page_size: int = 100, min_stars: int = 10,
                 max_stars: int = STAR_CEILING, date_from: str = "2007-01-01", date_to: str = "2026-06-30",
                 sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.time,
                 partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Crawl, land raw pages below ``<out_dir>/pages`` and commit the new
    checkpoint to ``<out_dir>/crawl_windows``. Returns (pages, checkpoint)."""
    spark = windows.sparkSession
    done = windows.where(F.col("done_at").isNotNull()).select(*KEY).distinct()
    frontier = (star_bands(spark, min_stars, min(max_stars, STAR_CEILING))
                .select("band_index", "star_min", "star_max", as_date(date_from).alias("date_min"),
                        as_date(date_to).alias("date_max"), F.lit(0).alias("depth"))
                .join(done, KEY, "left_anti"))
    pages_dir, visited_dir = f"{out_dir}/pages", f"{out_dir}/visited"
    landed_so_far = 0
    request = _requester(search, sleep, clock)
    level = 0
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        first = frontier.select(*KEY, "band_index", "depth",
                                window_query(*[F.col(c) for c in KEY]).alias("query"), F.lit(1).alias("page"))
        answers = f"{out_dir}/answers/level={level}"
        got = written(first.repartition(partitions).mapInPandas(request, _LANDED), f"{answers}/first")
        ok = got.where((F.col("status") == 200) & body_decodes(F.col("body")))
        counts = ok.select(*KEY, "band_index", "depth", F.try_variant_get(
            F.try_parse_json("body"), "$.total_count", "int").alias("n"))
        more = counts.where((F.col("n") <= cap) | ~splittable()).select(
            *KEY, "band_index", "depth", window_query(*[F.col(c) for c in KEY]).alias("query"),
            F.explode(F.sequence(F.lit(2), F.greatest(F.lit(1), F.ceil(
                F.least(F.col("n"), F.lit(cap)) / F.lit(page_size)).cast("int")))).alias("page"))
        rest = written(more.where(F.col("page") >= 2).repartition(partitions).mapInPandas(request, _LANDED),
                       f"{answers}/rest")
        level_pages = got.unionByName(rest)
        numbered = global_position(level_pages, [F.col("query"), F.col("page"), F.col("attempt")], "pos")
        numbered = numbered.withColumn("page_id", (F.col("pos") + F.lit(landed_so_far)).cast("long"))
        numbered.select(*[f.name for f in S.SEARCH_PAGES.fields]).write.mode("append").parquet(pages_dir)
        landed_so_far = spark.read.schema(S.SEARCH_PAGES).parquet(pages_dir).count()
        kinds = counts.withColumn("kind", F.when(F.col("n") <= cap, "leaf").when(
            splittable(), "interior").otherwise("truncated"))
        decoded = (level_pages.where((F.col("status") == 200) & body_decodes(F.col("body")))
                   .groupBy(*KEY).agg(F.count_distinct("page").alias("pages")))
        needed = F.greatest(F.lit(1), F.ceil(F.least(F.col("n"), F.lit(cap)) / F.lit(page_size)))
        kinds = written(kinds.join(decoded, KEY).select(
            *KEY, "band_index", "depth", "n", "kind", (F.col("pages") >= needed).alias("drained")),
            f"{visited_dir}/level={level}")
        split = kinds.where(F.col("kind") == "interior")
        frontier = split_children(split).join(done, KEY, "left_anti")
        level += 1
    finished = _finished(spark, visited_dir, level, done, f"{out_dir}/finished")
    marked = mark_windows(windows, finished, as_of, cap)
    path = snapshots.commit(marked, f"{out_dir}/crawl_windows", 1, note=f"live crawl, {level} levels")
    pages = (spark.read.schema(S.SEARCH_PAGES).parquet(pages_dir) if landed_so_far
             else spark.createDataFrame([], S.SEARCH_PAGES))
    return pages, snapshots.read_snapshot(spark, path)
