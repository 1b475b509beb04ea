"""The coverage grid: star bands by calendar months, with the density of
catalog repos and the share of each cell's area that finished leaf windows
cover.

Coverage is by area (star values x days), not by repos: a leaf covering
half of a month in one band gives that cell 0.5. Leaves of crawls with
different end dates overlap, and their areas add up before the cap at 1.
The leaf-to-cell intersection explodes each leaf into the months and bands
it touches, so the work follows the output rather than leaves x cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgecat.functions import duck as D
from forgecat.functions.bands import BANDS, band_hi, band_label, band_lo, band_of
from forgecat.functions.bands import first_band_reaching, last_band_starting
from forgecat.functions.values import as_ntz, month_label, overlap_days, overlap_ints, round_scaled
from forgecat.operators.keyspace import leaf_windows
from forgecat.schemas import WINDOW_KEY

AXIS_START = "2007-01-01"


def coverage_months(repos: DataFrame, as_of) -> DataFrame:
    """Every month from 2007-01 through the later of ``as_of`` and the
    newest created_at: month_index (0 for 2007-01), month, first_day,
    last_day, days. The axis has at most 12 rows per year up to the last
    representable year, so joins broadcast it safely."""
    newest = repos.agg(F.max("created_at").alias("m"))
    end = F.greatest(as_ntz(as_of), F.coalesce(F.col("m"), as_ntz(as_of)))
    months = newest.select(F.explode(F.sequence(
        F.lit(AXIS_START).cast("date"), F.trunc(F.to_date(end), "MM"),
        F.expr("INTERVAL 1 MONTH"))).alias("first_day"))
    return months.select(
        ((F.year("first_day") - 2007) * 12 + F.month("first_day") - 1).cast("int").alias("month_index"),
        month_label(F.col("first_day")).alias("month"),
        "first_day",
        F.last_day("first_day").alias("last_day"),
        F.dayofmonth(F.last_day("first_day")).cast("int").alias("days"))


def coverage_density(repos: DataFrame, as_of=None) -> DataFrame:
    """Repos per (band, creation month) for dated rows of at least 10
    stars created on or after 2007-01; forks included. The axis always
    reaches the newest repo, so no dated row falls after it."""
    dated = repos.where(F.col("created_at").isNotNull()
                        & (F.col("created_at") >= F.lit(f"{AXIS_START} 00:00:00").cast("timestamp_ntz"))
                        & (F.col("stars") >= BANDS[0][0]))
    return (dated.groupBy(band_of(F.col("stars")).alias("band_index"),
                          month_label(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("repos")))


def window_cell_overlap(windows: DataFrame, repos: DataFrame, as_of) -> DataFrame:
    """One row per (finished leaf, band, axis month) whose ranges intersect:
    the leaf's bounds, band_index, month, star_overlap, day_overlap, area."""
    axis = coverage_months(repos, as_of).select("month", "first_day", "last_day")
    leaves = leaf_windows(windows).select(*WINDOW_KEY)
    touched = leaves.where((F.col("star_max") >= BANDS[0][0]) & (F.col("star_min") <= BANDS[-1][1])
                           & (F.col("date_min") <= F.col("date_max")))
    touched = touched.withColumn("band_index", F.explode(F.sequence(
        first_band_reaching(F.greatest(F.col("star_min"), F.lit(BANDS[0][0]))),
        last_band_starting(F.least(F.col("star_max"), F.lit(BANDS[-1][1]))))))
    touched = touched.withColumn("first_day", F.explode(F.sequence(
        F.trunc("date_min", "MM"), F.trunc("date_max", "MM"), F.expr("INTERVAL 1 MONTH"))))
    cells = touched.join(F.broadcast(axis), "first_day")
    so = overlap_ints(F.col("star_min"), F.col("star_max"), band_lo(F.col("band_index")),
                      band_hi(F.col("band_index")))
    do = overlap_days(F.col("date_min"), F.col("date_max"), F.col("first_day"), F.col("last_day"))
    out = cells.select(*WINDOW_KEY, F.col("band_index").cast("int"), "month",
                       so.alias("star_overlap"), do.cast("int").alias("day_overlap"))
    return (out.where((F.col("star_overlap") > 0) & (F.col("day_overlap") > 0))
            .withColumn("area", F.col("star_overlap") * F.col("day_overlap").cast("long")))


def _grid(axis: DataFrame) -> DataFrame:
    """Every band for every axis month (generated, not joined)."""
    return axis.select("month", "days", F.explode(F.sequence(F.lit(0), F.lit(len(BANDS) - 1)))
                       .alias("band_index"))


def coverage_ratio(windows: DataFrame, repos: DataFrame, as_of) -> DataFrame:
    """cov per band and axis month: summed leaf area / cell area, capped at
    1, rounded to 2 places; 0.0 where nothing overlaps."""
    axis = coverage_months(repos, as_of)
    area = (window_cell_overlap(windows, repos, as_of).groupBy("band_index", "month")
            .agg(F.sum("area").alias("area")))
    grid = _grid(axis).join(area, ["band_index", "month"], "left")
    width = (band_hi(F.col("band_index")) - band_lo(F.col("band_index")) + 1).cast("long")
    ratio = F.least(F.lit(1.0), F.coalesce(F.col("area"), F.lit(0)).cast("double")
                    / (width * F.col("days")).cast("double"))
    return grid.select(F.col("band_index").cast("int"), "month", round_scaled(ratio, 2).alias("cov"))


def coverage_matrix(repos: DataFrame, windows: DataFrame, as_of) -> DataFrame:
    """Every band x month cell with its label, density and coverage."""
    return dense_matrix(coverage_density(repos, as_of), coverage_ratio(windows, repos, as_of))


def dense_matrix(density: DataFrame, ratio: DataFrame) -> DataFrame:
    cells = ratio.join(density, ["band_index", "month"], "left")
    return cells.select("band_index", band_label(F.col("band_index")).alias("label"), "month",
                        F.coalesce("repos", F.lit(0)).cast("long").alias("repos"), "cov")


def coverage_levels(repos: DataFrame, windows: DataFrame, as_of) -> DataFrame:
    """Display level 0..4 (log-scaled density) and crawl state per cell."""
    everywhere = Window.partitionBy(F.lit(0))  # the grid: bands times months
    x = coverage_matrix(repos, windows, as_of).withColumn("m", F.greatest(F.lit(1), F.max("repos").over(everywhere)))
    level = F.when(F.col("repos") == 0, F.lit(0)).otherwise(F.least(F.lit(4), F.greatest(F.lit(1), F.ceil(
        F.lit(4.0) * F.log(F.col("repos") + F.lit(1.0)) / F.log(F.col("m") + F.lit(1.0))).cast("int"))))
    state = (F.when(F.col("repos") > 0, "populated").when(F.col("cov") >= 0.5, "scanned")
             .when(F.col("cov") > 0, "partial").otherwise("uncrawled"))
    return x.select("band_index", "month", "repos", "cov", level.cast("int").alias("level"),
                    state.alias("state"))


def coverage_gaps(repos: DataFrame, windows: DataFrame, as_of) -> DataFrame:
    """Cells holding repos that are less than half crawled."""
    return (coverage_matrix(repos, windows, as_of)
            .where((F.col("repos") > 0) & (F.col("cov") < 0.5))
            .select("band_index", "month", "repos", "cov"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

_AS_OF = "TIMESTAMP '2026-07-06 00:00:00'"

COVERAGE_MONTHS_SQL = f"""
WITH e AS (SELECT greatest({_AS_OF}, coalesce(max(created_at), {_AS_OF})) AS e FROM repos),
m AS (SELECT CAST(unnest(generate_series(DATE '2007-01-01', CAST(date_trunc('month', e) AS DATE),
                                          INTERVAL 1 MONTH)) AS DATE) AS first_day FROM e)
SELECT CAST((year(first_day) - 2007) * 12 + month(first_day) - 1 AS INTEGER) AS month_index,
       strftime(first_day, '%Y-%m') AS month, first_day, last_day(first_day) AS last_day,
       CAST(day(last_day(first_day)) AS INTEGER) AS days
FROM m
"""

COVERAGE_DENSITY_SQL = f"""
SELECT CAST({D.band_of('stars')} AS INTEGER) AS band_index, strftime(created_at, '%Y-%m') AS month,
       count(*) AS repos
FROM repos WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2007-01-01' AND stars >= 10
GROUP BY ALL
"""

WINDOW_CELL_OVERLAP_SQL = f"""
WITH ax AS ({COVERAGE_MONTHS_SQL}), b AS (SELECT * FROM {D.BANDS_VALUES}),
l AS (SELECT * FROM crawl_windows WHERE done_at IS NOT NULL AND interior IS NOT TRUE),
x AS (SELECT l.star_min, l.star_max, l.date_min, l.date_max, b.band_index, ax.month,
             CAST(least(l.star_max, b.hi) - greatest(l.star_min, b.lo) + 1 AS BIGINT) AS star_overlap,
             CAST(least(l.date_max, ax.last_day) - greatest(l.date_min, ax.first_day) + 1 AS INTEGER)
               AS day_overlap
      FROM l JOIN b ON l.star_min <= b.hi AND b.lo <= l.star_max
             JOIN ax ON l.date_min <= ax.last_day AND ax.first_day <= l.date_max)
SELECT star_min, star_max, date_min, date_max, CAST(band_index AS INTEGER) AS band_index, month,
       star_overlap, day_overlap, star_overlap * day_overlap AS area
FROM x
"""

COVERAGE_RATIO_SQL = f"""
WITH ax AS ({COVERAGE_MONTHS_SQL}), b AS (SELECT * FROM {D.BANDS_VALUES}),
o AS ({WINDOW_CELL_OVERLAP_SQL}),
a AS (SELECT band_index, month, sum(area) AS area FROM o GROUP BY ALL)
SELECT CAST(b.band_index AS INTEGER) AS band_index, ax.month,
       {D.round_scaled('least(1.0, coalesce(a.area, 0) / ((b.hi - b.lo + 1) * ax.days))', 2)} AS cov
FROM b CROSS JOIN ax LEFT JOIN a ON a.band_index = b.band_index AND a.month = ax.month
"""

COVERAGE_MATRIX_SQL = f"""
WITH r AS ({COVERAGE_RATIO_SQL}), d AS ({COVERAGE_DENSITY_SQL}), b AS (SELECT * FROM {D.BANDS_VALUES})
SELECT r.band_index, b.label, r.month, coalesce(d.repos, 0) AS repos, r.cov
FROM r JOIN b ON b.band_index = r.band_index
LEFT JOIN d ON d.band_index = r.band_index AND d.month = r.month
"""

COVERAGE_LEVELS_SQL = f"""
WITH m AS ({COVERAGE_MATRIX_SQL}), t AS (SELECT greatest(1, max(repos)) AS mx FROM m)
SELECT band_index, month, repos, cov,
       CAST(CASE WHEN repos = 0 THEN 0
                 ELSE least(4, greatest(1, ceil(4.0 * ln(repos + 1) / ln(mx + 1)))) END AS INTEGER) AS level,
       CASE WHEN repos > 0 THEN 'populated' WHEN cov >= 0.5 THEN 'scanned'
            WHEN cov > 0 THEN 'partial' ELSE 'uncrawled' END AS state
FROM m, t
"""

COVERAGE_GAPS_SQL = f"""
WITH m AS ({COVERAGE_MATRIX_SQL})
SELECT band_index, month, repos, cov FROM m WHERE repos > 0 AND cov < 0.5
"""
