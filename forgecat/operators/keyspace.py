"""The stars-by-creation-day keyspace: scope, bisection into bounded
windows, and the operators over recorded windows.

Bisection rule for a window holding ``n`` in-scope repos (first match):
``n <= cap`` makes a leaf; more than one star value splits the stars at
``lo + (hi - lo) div 2``; more than one day splits the days the same way;
otherwise the window is a truncated leaf. Stars always split before days.

Because the midpoints depend only on a window's bounds, the path of every
(stars, day) point from its band root down to the single-star, single-day
window is fixed in advance (at most 24 star halvings and 24 day halvings).
``bisect_keyspace`` therefore expands each histogram point into that
ancestor chain and counts every potential node in one aggregate, instead of
one job per tree level. The tree is then the roots plus both children of
every node that holds more than ``cap`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgecat.functions.bands import STAR_CEILING, band_of, star_bands
from forgecat.functions.values import as_date, overlap_days, overlap_ints
from forgecat.operators.rectangles import count_inside, join_points, month_index, rect_cells, star_bucket
from forgecat.operators.summaries import leaf_filter
from forgecat.schemas import WINDOW_KEY
from forgecat.session import checkpoint_root

DEFAULT_CAP = 1000
DEFAULT_DATE_FROM = "2007-01-01"
_STAR_STEPS = 32
_DAY_STEPS = 32


def in_scope(repos: DataFrame, min_stars: int = 10, max_stars: int = STAR_CEILING,
             date_from: str = DEFAULT_DATE_FROM, date_to: str = "2026-06-30") -> DataFrame:
    """Non-forks within inclusive star and creation-day bounds: repo_id,
    stars, created_day. The day bound is written as a half-open timestamp
    range so that it reaches the Parquet scan as a pushed filter."""
    start = F.lit(f"{date_from} 00:00:00").cast("timestamp_ntz")
    end = F.lit((dt.date.fromisoformat(date_to) + dt.timedelta(days=1)).isoformat()
                + " 00:00:00").cast("timestamp_ntz")
    return (repos.where((F.col("is_fork") == F.lit(False))
                        & F.col("stars").between(min_stars, max_stars)
                        & (F.col("created_at") >= start) & (F.col("created_at") < end))
            .select("repo_id", "stars", F.to_date("created_at").alias("created_day")))


def star_day_histogram(points: DataFrame) -> DataFrame:
    """Rows per (stars, created_day): the only input bisection needs."""
    return points.groupBy("stars", "created_day").agg(F.count(F.lit(1)).alias("n"))


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def _day_of(n: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), n)


def _halving_path(lo: Column, hi: Column, target: Column, steps: int) -> Column:
    """Array of {lo, hi} from [lo, hi] down to [target, target], halving at
    lo + (hi - lo) div 2 and keeping the half that holds ``target``."""
    def node(a, b):
        return F.struct(a.cast("int").alias("lo"), b.cast("int").alias("hi"))

    init = F.struct(lo.cast("int").alias("lo"), hi.cast("int").alias("hi"),
                    F.array(node(lo, hi)).alias("path"))

    def step(acc, _i):
        a, b = acc["lo"], acc["hi"]
        mid = a + ((b - a) / F.lit(2)).cast("int")
        left = target <= mid
        na = F.when(left, a).otherwise(mid + 1)
        nb = F.when(left, mid).otherwise(b)
        nxt = F.struct(na.cast("int").alias("lo"), nb.cast("int").alias("hi"),
                       F.concat(acc["path"], F.array(node(na, nb))).alias("path"))
        return F.when(a < b, nxt).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["path"]


def _ancestor_chains(root_lo: Column, root_hi: Column, d0: Column, d1: Column,
                     stars: Column, day: Column) -> tuple[Column, Column]:
    """Every window that the bisection of root [root_lo, root_hi] x [d0, d1]
    could create around point (stars, day), as structs of star_min, star_max,
    date_min, date_max: those cut by stars, root first, then those by days."""
    star_path = _halving_path(root_lo, root_hi, stars, _STAR_STEPS)
    day_path = _halving_path(_day_number(d0), _day_number(d1), _day_number(day), _DAY_STEPS)
    by_stars = F.transform(star_path, lambda p: F.struct(
        p["lo"].alias("star_min"), p["hi"].alias("star_max"),
        d0.alias("date_min"), d1.alias("date_max")))
    by_days = F.transform(F.slice(day_path, 2, 1 << 20), lambda p: F.struct(
        stars.cast("int").alias("star_min"), stars.cast("int").alias("star_max"),
        _day_of(p["lo"]).alias("date_min"), _day_of(p["hi"]).alias("date_max")))
    return by_stars, by_days


def _roots(spark: SparkSession, min_stars: int, max_stars: int, date_from: str, date_to: str) -> DataFrame:
    return star_bands(spark, min_stars, max_stars).select(
        "band_index", "star_min", "star_max",
        as_date(date_from).alias("date_min"), as_date(date_to).alias("date_max"))


def node_counts(points: DataFrame, roots: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """In-scope rows of every tree node that the bisection can reach (nodes
    with rows only).

    Windows are cut by stars first, so their nodes follow from one count per
    star value. Only a star value that alone exceeds ``cap`` is cut by days,
    and only its (stars, day) counts are looked at again."""
    hist = star_day_histogram(points).withColumn("band_index", band_of(F.col("stars")))
    r = roots.select("band_index", F.col("star_min").alias("r_lo"), F.col("star_max").alias("r_hi"),
                     F.col("date_min").alias("r_d0"), F.col("date_max").alias("r_d1"))
    hist = hist.join(F.broadcast(r), "band_index")
    by_stars, _ = _ancestor_chains(*[F.col(c) for c in ("r_lo", "r_hi", "r_d0", "r_d1")], F.col("stars"), F.col("r_d0"))
    per_star = (hist.groupBy("band_index", "stars", "r_lo", "r_hi", "r_d0", "r_d1").agg(F.sum("n").alias("n"))
                .select("band_index", "stars", "n", by_stars.alias("path")))
    star_nodes = per_star.select("band_index", "n", F.posexplode_outer("path").alias("depth", "w"))
    # A day's path is the same for every star value, and a calendar has few days.
    path = _halving_path(*[_day_number(F.col(c)) for c in ("r_d0", "r_d1", "created_day")], _DAY_STEPS)
    days = hist.select("created_day", "r_d0", "r_d1").distinct().select("created_day", F.slice(path, 2, 1 << 20).alias("path"))
    crowded = per_star.where(F.col("n") > cap).select("stars", F.size("path").alias("above"))
    star, lo, hi = F.col("stars").cast("int"), _day_of(F.col("p.lo")), _day_of(F.col("p.hi"))
    day_nodes = (hist.join(crowded, "stars").join(days, "created_day")
                 .select("band_index", "n", "stars", "above", F.posexplode_outer("path").alias("below", "p")).where("p IS NOT NULL")
                 .select("band_index", "n", (F.col("above") + F.col("below")).alias("depth"),
                         F.struct(star.alias("star_min"), star.alias("star_max"), lo.alias("date_min"), hi.alias("date_max")).alias("w")))
    nodes = star_nodes.union(day_nodes)
    return (nodes.groupBy("band_index", "depth", F.col("w.star_min").alias("star_min"),
                          F.col("w.star_max").alias("star_max"),
                          F.col("w.date_min").alias("date_min"), F.col("w.date_max").alias("date_max"))
            .agg(F.sum("n").alias("n")))


def split_children(split: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both children of each window in ``split`` (band_index, depth and the
    four bounds), by the bisection rule: stars first, then days. Columns
    named in ``keep`` are copied to the children."""
    by_stars = F.col("star_min") < F.col("star_max")
    smid = F.col("star_min") + ((F.col("star_max") - F.col("star_min")) / F.lit(2)).cast("int")
    d0, d1 = _day_number(F.col("date_min")), _day_number(F.col("date_max"))
    dmid = d0 + ((d1 - d0) / F.lit(2)).cast("int")

    def win(a, b, c, d):
        return F.struct(a.cast("int").alias("star_min"), b.cast("int").alias("star_max"),
                        c.alias("date_min"), d.alias("date_max"))

    left = F.when(by_stars, win(F.col("star_min"), smid, F.col("date_min"), F.col("date_max"))) \
        .otherwise(win(F.col("star_min"), F.col("star_max"), F.col("date_min"), _day_of(dmid)))
    right = F.when(by_stars, win(smid + 1, F.col("star_max"), F.col("date_min"), F.col("date_max"))) \
        .otherwise(win(F.col("star_min"), F.col("star_max"), _day_of(dmid + 1), F.col("date_max")))
    kids = split.select(*keep, "band_index", (F.col("depth") + 1).alias("depth"),
                        F.explode(F.array(left, right)).alias("w"))
    return kids.select(*keep, "band_index", "depth", "w.*")


def splittable() -> Column:
    """True for a window with more than one star value or more than one day."""
    return (F.col("star_min") < F.col("star_max")) | (F.col("date_min") < F.col("date_max"))


def bisect_keyspace(repos: DataFrame, cap: int = DEFAULT_CAP, min_stars: int = 10,
                    max_stars: int = STAR_CEILING, date_from: str = DEFAULT_DATE_FROM,
                    date_to: str = "2026-06-30") -> DataFrame:
    """Every node of the bisection tree of each star band: the four bounds,
    n, kind ('leaf', 'interior' or 'truncated'), depth and band_index.
    Empty leaves are included."""
    spark = repos.sparkSession
    checkpoint_root(spark)
    max_stars = min(max_stars, STAR_CEILING)
    roots = _roots(spark, min_stars, max_stars, date_from, date_to)
    points = in_scope(repos, min_stars, max_stars, date_from, date_to)
    counts = node_counts(points, roots, cap).checkpoint()
    keys = WINDOW_KEY
    root_nodes = roots.withColumn("depth", F.lit(0)).join(
        counts.select(*keys, "n"), keys, "left")
    split = counts.where((F.col("n") > cap) & splittable())
    kids = split_children(split).join(counts.select(*keys, "n"), keys, "left")
    tree = root_nodes.select("band_index", "depth", *keys, "n").unionByName(
        kids.select("band_index", "depth", *keys, "n"))
    tree = tree.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    kind = (F.when(F.col("n") <= cap, "leaf").when(splittable(), "interior").otherwise("truncated"))
    return tree.select(*keys, "n", kind.alias("kind"), F.col("depth").cast("int"), "band_index")


def ancestors(nodes: DataFrame, min_stars: int = 10, max_stars: int = STAR_CEILING,
              date_from: str = DEFAULT_DATE_FROM, date_to: str = "2026-06-30") -> DataFrame:
    """For each tree node (four bounds, depth, band_index), itself and every
    ancestor up to its root: the node's key plus a_* bounds of the
    ancestor."""
    spark = nodes.sparkSession
    roots = _roots(spark, min_stars, min(max_stars, STAR_CEILING), date_from, date_to).select(
        "band_index", F.col("star_min").alias("r_lo"), F.col("star_max").alias("r_hi"),
        F.col("date_min").alias("r_d0"), F.col("date_max").alias("r_d1"))
    chain = F.concat(*_ancestor_chains(F.col("r_lo"), F.col("r_hi"), F.col("r_d0"), F.col("r_d1"),
                                       F.col("star_min"), F.col("date_min")))
    x = nodes.join(F.broadcast(roots), "band_index").select(
        *WINDOW_KEY, "depth", F.posexplode_outer(chain).alias("a_depth", "a"))
    return x.where(F.col("a_depth") <= F.col("depth")).select(
        *WINDOW_KEY, F.col("a.star_min").alias("a_star_min"), F.col("a.star_max").alias("a_star_max"),
        F.col("a.date_min").alias("a_date_min"), F.col("a.date_max").alias("a_date_max"))


# Operators over recorded windows ------------------------------------------

def leaf_windows(windows: DataFrame) -> DataFrame:
    """Finished leaves: done_at set and interior not TRUE (NULL is a leaf)."""
    return windows.where(leaf_filter())


def truncated_windows(windows: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Single-star, single-day leaves that still exceed ``cap``."""
    return (leaf_windows(windows)
            .where((F.col("star_min") == F.col("star_max")) & (F.col("date_min") == F.col("date_max"))
                   & (F.col("total_count") > cap))
            .select(*WINDOW_KEY, "total_count", "fetched",
                    (F.col("total_count") - F.lit(cap)).alias("lost")))


def window_query(star_min: Column, star_max: Column, date_min: Column, date_max: Column) -> Column:
    """Search text that selects one window."""
    return F.format_string("stars:%d..%d fork:false created:%s..%s", star_min, star_max,
                           F.date_format(date_min, "yyyy-MM-dd"), F.date_format(date_max, "yyyy-MM-dd"))


def window_queries(windows: DataFrame) -> DataFrame:
    """Extraction manifest: one query text per recorded window."""
    return windows.select(*WINDOW_KEY, window_query(
        F.col("star_min"), F.col("star_max"), F.col("date_min"), F.col("date_max")).alias("query"))


def _non_fork_points(repos: DataFrame) -> DataFrame:
    return (repos.where((F.col("is_fork") == F.lit(False)) & F.col("stars").isNotNull()
                        & F.col("created_at").isNotNull())
            .select("repo_id", "stars", F.to_date("created_at").alias("created_day")))


def window_page_plan(windows: DataFrame, drain_log: DataFrame, cap: int = DEFAULT_CAP, page_size: int = 100) -> DataFrame:
    """Pages that finished leaf windows still need and that have not landed:
    the work list of a resumed drain. A leaf without a count needs page 1,
    which reports it. A page has landed once any request for it was answered
    and stored, with however many items."""
    need = F.when(F.col("total_count").isNull(), 1).otherwise(
        F.ceil(F.least(F.col("total_count"), F.lit(cap)) / F.lit(page_size))).cast("int")
    leaves = windows.where(F.col("done_at").isNotNull() & ~F.col("interior").eqNullSafe(True))
    pages = (leaves.withColumn("_need", need).where("_need > 0").select(*WINDOW_KEY, "_need").distinct()
             .select(*WINDOW_KEY, F.explode(F.sequence(F.lit(1), F.col("_need"))).alias("page")))
    landed = drain_log.where((F.col("status") == 200) & F.col("items").isNotNull()).select(*WINDOW_KEY, "page")
    return pages.join(landed, [*WINDOW_KEY, "page"], "left_anti").withColumn(
        "query", window_query(*[F.col(c) for c in WINDOW_KEY]))


def recount_windows(repos: DataFrame, windows: DataFrame) -> DataFrame:
    """Non-fork repos inside every recorded window (zeros included) beside
    the count the crawl reported."""
    hist = star_day_histogram(_non_fork_points(repos))
    out = windows.join(count_inside(hist, windows.select(*WINDOW_KEY).distinct()), WINDOW_KEY, "left")
    counted = F.coalesce(F.col("counted"), F.lit(0)).cast("long")
    return out.select(*WINDOW_KEY, "total_count", counted.alias("counted"),
                      (counted - F.col("total_count")).cast("long").alias("diff"))


def drain_windows(repos: DataFrame, windows: DataFrame, cap: int = DEFAULT_CAP,
                  page_size: int = 100) -> DataFrame:
    """Each finished leaf's first ``cap`` repos by stars (ties by repo_id),
    numbered into pages. The per-leaf limit runs partially before the
    shuffle, so a hot leaf sends at most ``cap`` rows per task."""
    leaves = leaf_windows(windows).select(*WINDOW_KEY).distinct()
    pairs = join_points(_non_fork_points(repos), leaves)
    w = Window.partitionBy(*WINDOW_KEY).orderBy(F.col("stars").desc(), F.col("repo_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
    return ranked.select(*WINDOW_KEY, "repo_id", F.col("rank").cast("int"),
                         F.ceil(F.col("rank") / F.lit(page_size)).cast("int").alias("page"))


def overlapping_leaf_windows(windows: DataFrame) -> DataFrame:
    """Unordered pairs of finished leaves that share a star value and a day.
    Candidates meet in shared grid cells; each pair is emitted once, from
    the cell that holds the lower corner of the overlap."""
    leaves = leaf_windows(windows).select(*WINDOW_KEY).distinct()
    a = rect_cells(leaves.select(*[F.col(c).alias(f"a_{c}") for c in WINDOW_KEY]), "a_")
    b = rect_cells(leaves.select(*[F.col(c).alias(f"b_{c}") for c in WINDOW_KEY]), "b_")
    ka = F.struct(*[F.col(f"a_{c}") for c in WINDOW_KEY])
    kb = F.struct(*[F.col(f"b_{c}") for c in WINDOW_KEY])
    lo_star = F.greatest("a_star_min", "b_star_min")
    lo_day = F.greatest("a_date_min", "b_date_min")
    cond = ((a["_sb"] == b["_sb"]) & (a["_mi"] == b["_mi"]) & (ka < kb)
            & (F.col("a_star_min") <= F.col("b_star_max")) & (F.col("b_star_min") <= F.col("a_star_max"))
            & (F.col("a_date_min") <= F.col("b_date_max")) & (F.col("b_date_min") <= F.col("a_date_max")))
    pairs = a.join(b, cond).where((a["_sb"] == star_bucket(lo_star)) & (a["_mi"] == month_index(lo_day)))
    return pairs.select(
        *[f"a_{c}" for c in WINDOW_KEY], *[f"b_{c}" for c in WINDOW_KEY],
        overlap_ints(F.col("a_star_min"), F.col("a_star_max"), F.col("b_star_min"), F.col("b_star_max"))
        .alias("overlap_stars"),
        overlap_days(F.col("a_date_min"), F.col("a_date_max"), F.col("b_date_min"), F.col("b_date_max"))
        .alias("overlap_days"))


def repos_outside_leaves(repos: DataFrame, windows: DataFrame, date_to: str = "2026-06-30") -> DataFrame:
    """In-scope repos that no finished leaf covers."""
    leaves = leaf_windows(windows).select(*WINDOW_KEY).distinct()
    return join_points(in_scope(repos, date_to=date_to), leaves, how="left_anti").select(
        "repo_id", "stars", "created_day")




# Reference SQL (DuckDB, over the stored tables) --------------------------

_SCOPE = """is_fork = false AND stars BETWEEN 10 AND 10000000
  AND CAST(created_at AS DATE) BETWEEN DATE '2007-01-01' AND DATE '2026-06-30'"""

_LEAF = "done_at IS NOT NULL AND interior IS NOT TRUE"

IN_SCOPE_REPOS_SQL = f"""
SELECT repo_id, stars, CAST(created_at AS DATE) AS created_day FROM repos WHERE {_SCOPE}
"""

BISECT_KEYSPACE_SQL = f"""
WITH RECURSIVE pts AS (SELECT stars, CAST(created_at AS DATE) AS d FROM repos WHERE {_SCOPE}),
tree(star_min, star_max, date_min, date_max, depth, n) AS (
  SELECT lo, hi, DATE '2007-01-01', DATE '2026-06-30', 0,
         (SELECT count(*) FROM pts WHERE stars BETWEEN lo AND hi)
  FROM (VALUES (10, 19), (20, 49), (50, 99), (100, 199), (200, 499), (500, 999), (1000, 4999),
               (5000, 10000000)) b(lo, hi)
  UNION ALL
  SELECT c.star_min, c.star_max, c.date_min, c.date_max, c.depth,
         (SELECT count(*) FROM pts WHERE pts.stars BETWEEN c.star_min AND c.star_max
            AND pts.d BETWEEN c.date_min AND c.date_max)
  FROM (SELECT CASE WHEN t.star_min < t.star_max
                    THEN CASE WHEN k.side = 1 THEN t.star_min
                              ELSE t.star_min + (t.star_max - t.star_min) // 2 + 1 END
                    ELSE t.star_min END AS star_min,
               CASE WHEN t.star_min < t.star_max
                    THEN CASE WHEN k.side = 1 THEN t.star_min + (t.star_max - t.star_min) // 2
                              ELSE t.star_max END
                    ELSE t.star_max END AS star_max,
               CASE WHEN t.star_min < t.star_max OR k.side = 1 THEN t.date_min
                    ELSE t.date_min + CAST((t.date_max - t.date_min) // 2 + 1 AS INTEGER) END AS date_min,
               CASE WHEN t.star_min < t.star_max OR k.side = 2 THEN t.date_max
                    ELSE t.date_min + CAST((t.date_max - t.date_min) // 2 AS INTEGER) END AS date_max,
               t.depth + 1 AS depth
        FROM tree t CROSS JOIN (VALUES (1), (2)) k(side)
        WHERE t.n > 1000 AND (t.star_min < t.star_max OR t.date_min < t.date_max)) c
)
SELECT CAST(star_min AS INTEGER) AS star_min, CAST(star_max AS INTEGER) AS star_max, date_min, date_max,
       CAST(n AS BIGINT) AS n,
       CASE WHEN n <= 1000 THEN 'leaf'
            WHEN star_min < star_max OR date_min < date_max THEN 'interior' ELSE 'truncated' END AS kind,
       CAST(depth AS INTEGER) AS depth
FROM tree
"""

LEAF_WINDOWS_SQL = f"SELECT * FROM crawl_windows WHERE {_LEAF}"

TRUNCATED_WINDOWS_SQL = f"""
SELECT star_min, star_max, date_min, date_max, total_count, fetched, total_count - 1000 AS lost
FROM crawl_windows
WHERE {_LEAF} AND star_min = star_max AND date_min = date_max AND total_count > 1000
"""

WINDOW_QUERIES_SQL = """
SELECT star_min, star_max, date_min, date_max,
       'stars:' || star_min || '..' || star_max || ' fork:false created:' ||
       strftime(date_min, '%Y-%m-%d') || '..' || strftime(date_max, '%Y-%m-%d') AS query
FROM crawl_windows
"""

_NON_FORK = """SELECT repo_id, stars, CAST(created_at AS DATE) AS d FROM repos
  WHERE is_fork = false AND stars IS NOT NULL AND created_at IS NOT NULL"""

RECOUNT_WINDOWS_SQL = f"""
WITH p AS ({_NON_FORK})
SELECT w.star_min, w.star_max, w.date_min, w.date_max, w.total_count,
       count(p.repo_id) AS counted, count(p.repo_id) - w.total_count AS diff
FROM crawl_windows w LEFT JOIN p
  ON p.stars BETWEEN w.star_min AND w.star_max AND p.d BETWEEN w.date_min AND w.date_max
GROUP BY w.star_min, w.star_max, w.date_min, w.date_max, w.total_count
"""

DRAIN_WINDOWS_SQL = f"""
WITH p AS ({_NON_FORK}), l AS (SELECT DISTINCT star_min, star_max, date_min, date_max
                               FROM crawl_windows WHERE {_LEAF}),
r AS (SELECT l.*, p.repo_id, row_number() OVER (PARTITION BY l.star_min, l.star_max, l.date_min,
             l.date_max ORDER BY p.stars DESC, p.repo_id) AS rank
      FROM l JOIN p ON p.stars BETWEEN l.star_min AND l.star_max AND p.d BETWEEN l.date_min AND l.date_max)
SELECT star_min, star_max, date_min, date_max, repo_id, CAST(rank AS INTEGER) AS rank,
       CAST(ceil(rank / 100) AS INTEGER) AS page
FROM r WHERE rank <= 1000
"""

OVERLAPPING_LEAF_WINDOWS_SQL = f"""
WITH l AS (SELECT DISTINCT star_min, star_max, date_min, date_max FROM crawl_windows WHERE {_LEAF})
SELECT a.star_min AS a_star_min, a.star_max AS a_star_max, a.date_min AS a_date_min,
       a.date_max AS a_date_max, b.star_min AS b_star_min, b.star_max AS b_star_max,
       b.date_min AS b_date_min, b.date_max AS b_date_max,
       CAST(least(a.star_max, b.star_max) - greatest(a.star_min, b.star_min) + 1 AS BIGINT) AS overlap_stars,
       CAST(least(a.date_max, b.date_max) - greatest(a.date_min, b.date_min) + 1 AS INTEGER) AS overlap_days
FROM l a JOIN l b
  ON (a.star_min, a.star_max, a.date_min, a.date_max) < (b.star_min, b.star_max, b.date_min, b.date_max)
 AND a.star_min <= b.star_max AND b.star_min <= a.star_max
 AND a.date_min <= b.date_max AND b.date_min <= a.date_max
"""

REPOS_OUTSIDE_LEAVES_SQL = f"""
WITH p AS ({IN_SCOPE_REPOS_SQL}), l AS (SELECT * FROM crawl_windows WHERE {_LEAF})
SELECT repo_id, stars, created_day FROM p
WHERE NOT EXISTS (SELECT 1 FROM l WHERE p.stars BETWEEN l.star_min AND l.star_max
                                    AND p.created_day BETWEEN l.date_min AND l.date_max)
"""


def skip_done_windows(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Candidates whose four bounds do not exactly equal a finished
    checkpoint row (leaf or interior); containment does not count."""
    done = windows.where(F.col("done_at").isNotNull()).select(*WINDOW_KEY).distinct()
    return candidates.join(done, WINDOW_KEY, "left_anti")

WINDOW_PAGE_PLAN_SQL = f"""
WITH need AS (SELECT star_min, star_max, date_min, date_max,
                     CASE WHEN total_count IS NULL THEN 1 ELSE ceil(least(total_count, 1000) / 100.0) END AS n
              FROM crawl_windows WHERE done_at IS NOT NULL AND interior IS NOT TRUE),
p AS (SELECT star_min, star_max, date_min, date_max, CAST(i AS INTEGER) AS page
      FROM need, (SELECT unnest(range(1, 11)) AS i) WHERE i <= n)
SELECT p.*, w.query FROM p JOIN ({WINDOW_QUERIES_SQL}) w USING (star_min, star_max, date_min, date_max)
WHERE NOT EXISTS (SELECT 1 FROM drain_log d WHERE d.star_min = p.star_min AND d.star_max = p.star_max
  AND d.date_min = p.date_min AND d.date_max = p.date_max AND d.page = p.page AND d.status = 200 AND d.items IS NOT NULL)
"""
