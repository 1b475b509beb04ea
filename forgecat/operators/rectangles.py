"""Points-in-rectangles joins on the (stars, creation day) plane.

Spark has no range join, and a nested-loop join of every window against
every repo grows with the product of the two. Instead both sides are keyed
by grid cells: a cell is one power-of-two band of stars (``floor(log2)``)
by one calendar month. A point lies in exactly one cell; a rectangle is
copied to every cell it touches (a few for the narrow windows a bisection
makes, a few thousand at most for a root band). The equi-join on the cell
is then filtered by the exact inclusive bounds.

Adaptive execution picks the join from measured sizes: a small rectangle
side is broadcast, otherwise both sides shuffle on the cell and a hot cell
(such as ten-star repos on a bulk-import day) is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def star_bucket(stars: Column) -> Column:
    """Power-of-two star bucket; monotone in stars, 0 for stars below 1."""
    return F.when(stars < 1, F.lit(0)).otherwise(F.floor(F.log2(stars.cast("double"))).cast("int") + 1)


def month_index(day: Column) -> Column:
    """Months since 0000-01 of a date."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def point_cells(points: DataFrame, stars: str = "stars", day: str = "created_day") -> DataFrame:
    return points.withColumn("_sb", star_bucket(F.col(stars))).withColumn(
        "_mi", month_index(F.col(day)))


def rect_cells(rects: DataFrame, prefix: str = "") -> DataFrame:
    """One row per rectangle and grid cell it touches, with _sb and _mi."""
    p = prefix
    sb = F.explode(F.sequence(star_bucket(F.col(f"{p}star_min")), star_bucket(F.col(f"{p}star_max"))))
    mi = F.explode(F.sequence(month_index(F.col(f"{p}date_min")), month_index(F.col(f"{p}date_max"))))
    valid = (F.col(f"{p}star_min") <= F.col(f"{p}star_max")) & (F.col(f"{p}date_min") <= F.col(f"{p}date_max"))
    return rects.where(valid).withColumn("_sb", sb).withColumn("_mi", mi)


def inside(stars: Column, day: Column, prefix: str = "") -> Column:
    p = prefix
    return (stars.between(F.col(f"{p}star_min"), F.col(f"{p}star_max"))
            & day.between(F.col(f"{p}date_min"), F.col(f"{p}date_max")))


def join_points(points: DataFrame, rects: DataFrame, how: str = "inner",
                stars: str = "stars", day: str = "created_day") -> DataFrame:
    """Each point paired with each rectangle that contains it (``inner``),
    or the points inside any or no rectangle (``left_semi``, ``left_anti``). ``rects`` carries
    star_min, star_max, date_min, date_max and any payload columns."""
    pc = point_cells(points, stars, day)
    rc = rect_cells(rects)
    cond = [pc["_sb"] == rc["_sb"], pc["_mi"] == rc["_mi"],
            pc[stars].between(rc["star_min"], rc["star_max"]),
            pc[day].between(rc["date_min"], rc["date_max"])]
    cond_col = cond[0]
    for c in cond[1:]:
        cond_col = cond_col & c
    joined = pc.join(rc, cond_col, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_sb", "_mi")
    return joined.drop(pc["_sb"]).drop(pc["_mi"]).drop(rc["_sb"]).drop(rc["_mi"])


#: Blocks of star values have 1, 2, 4 ... values; this many sizes hold any int.
BLOCK_SIZES = 33


def _blocks_of(stars: Column) -> Column:
    """The block of each size that a star value lies in."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), lambda size: F.struct(
        size.alias("size"), _halved(_shifted(stars), size).alias("block")))


def _shifted(stars: Column) -> Column:
    return stars.cast("long") + F.lit(1 << 31)


def _halved(value: Column, times: Column) -> Column:
    return F.call_function("shiftright", value, times)


def _blocks_within(lo: Column, hi: Column) -> Column:
    """The fewest blocks that together hold exactly the values lo .. hi: at
    most two of each size, one at either end of what larger blocks leave."""
    def ends(size: Column) -> Column:
        first = -_halved(-_shifted(lo), size)  # rounded up
        end = _halved(_shifted(hi) + 1, size)
        left = F.when((first < end) & (first % 2 == 1), first)
        right = F.when((first + first % 2 < end) & (end % 2 == 1), end - 1)
        return F.transform(F.array_compact(F.array(left, right)),
                           lambda b: F.struct(size.alias("size"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), ends))


def count_inside(histogram: DataFrame, rects: DataFrame) -> DataFrame:
    """``rects`` (distinct star_min, star_max, date_min, date_max) with
    ``counted``, the summed ``n`` of the (stars, created_day, n) rows inside.

    A rectangle is a few blocks of star values, and in each block the
    difference of two running totals over days. So a row of the histogram is
    read once per block size however many rectangles overlap there, and a
    block's totals are one row per day. Empty rectangles count 0."""
    key = ["star_min", "star_max", "date_min", "date_max"]
    real = (F.col("star_min") <= F.col("star_max")) & (F.col("date_min") <= F.col("date_max"))
    edges = F.array(F.struct(F.date_sub("date_min", 1).alias("day"), F.lit(-1).alias("sign")),
                    F.struct(F.col("date_max").alias("day"), F.lit(1).alias("sign")))
    asked = (rects.where(real).select(*key, F.inline(_blocks_within(F.col("star_min"), F.col("star_max"))))
             .select(*key, "size", "block", F.inline(edges)))
    places = asked.select("size", "block", "day").distinct()
    rows = (histogram.select(F.inline(_blocks_of(F.col("stars"))), F.col("created_day").alias("day"), "n")
            .join(places.select("size", "block").distinct(), ["size", "block"], "left_semi"))
    per_day = (rows.unionByName(places.withColumn("n", F.lit(0).cast("long")))
               .groupBy("size", "block", "day").agg(F.sum("n").alias("n")))
    until = Window.partitionBy("size", "block").orderBy("day")
    totals = per_day.withColumn("total", F.sum("n").over(until)).drop("n")
    counted = (asked.join(totals, ["size", "block", "day"]).groupBy(*key)
               .agg(F.sum(F.col("sign") * F.col("total")).alias("counted")))
    return rects.join(counted, key, "left").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("long"))
