"""Star bands: the fixed split of the star axis used by the crawl and by the
coverage grid.

The lower edges of the bands are 10, 20, 50, 100, 200, 500, 1000 and 5000;
each band ends one below the next edge, and the last ends at the star
ceiling of 10,000,000. Nothing below 10 stars is ever covered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower edges of the star bands, low to high.
BAND_EDGES = [10, 20, 50, 100, 200, 500, 1000, 5000]
STAR_CEILING = 10_000_000
# Inclusive (lo, hi) of each band, low to high.
BANDS = [(lo, (BAND_EDGES[i + 1] - 1) if i + 1 < len(BAND_EDGES) else STAR_CEILING)
         for i, lo in enumerate(BAND_EDGES)]
# Display labels of the bands, low to high (en dashes).
BAND_LABELS = ["10–19", "20–49", "50–99", "100–199", "200–499", "500–999", "1k–5k", "5k+"]


def band_of(stars: Column) -> Column:
    """Index of the first band whose upper bound is >= stars; above the
    ceiling, the last band. NULL below the first band or for NULL stars."""
    expr = F.when(stars.isNull() | (stars < BAND_EDGES[0]), F.lit(None).cast("int"))
    for i, (_, hi) in enumerate(BANDS[:-1]):
        expr = expr.when(stars <= hi, F.lit(i))
    return expr.otherwise(F.lit(len(BANDS) - 1))


def band_lo(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(lo) for lo, _ in BANDS]), index + 1)


def band_hi(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(hi) for _, hi in BANDS]), index + 1)


def band_label(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in BAND_LABELS]), index + 1)


def first_band_reaching(stars: Column) -> Column:
    """Lowest band index whose hi >= stars (0 when stars is below 10)."""
    expr = F.when(stars <= BANDS[0][1], F.lit(0))
    for i, (_, hi) in enumerate(BANDS[1:], start=1):
        expr = expr.when(stars <= hi, F.lit(i))
    return expr


def last_band_starting(stars: Column) -> Column:
    """Highest band index whose lo <= stars (NULL when stars is below 10)."""
    expr = F.when(stars >= BANDS[-1][0], F.lit(len(BANDS) - 1))
    for i in range(len(BANDS) - 2, -1, -1):
        expr = expr.when(stars >= BANDS[i][0], F.lit(i))
    return expr


BAND_TABLE_SCHEMA = T.StructType([
    T.StructField("band_index", T.IntegerType(), False),
    T.StructField("lo", T.IntegerType(), False),
    T.StructField("hi", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
])


def band_table(spark: SparkSession) -> DataFrame:
    """The eight bands as a tiny lookup table."""
    rows = [(i, lo, hi, BAND_LABELS[i]) for i, (lo, hi) in enumerate(BANDS)]
    return spark.createDataFrame(rows, BAND_TABLE_SCHEMA)


def star_bands(spark: SparkSession, min_stars: int = 10, max_stars: int = STAR_CEILING) -> DataFrame:
    """Crawl roots for a star range: the bands clipped to [min_stars,
    max_stars], empty ones dropped, highest band first (the order the crawl
    visits them). Columns: band_index, star_min, star_max, visit."""
    rows = []
    for i, (lo, hi) in enumerate(BANDS):
        clo, chi = max(lo, min_stars), min(hi, max_stars)
        if clo <= chi:
            rows.append((i, clo, chi))
    rows.sort(key=lambda r: -r[0])
    rows = [(i, lo, hi, n) for n, (i, lo, hi) in enumerate(rows)]
    schema = "band_index int, star_min int, star_max int, visit int"
    return spark.createDataFrame(rows, schema)
