"""Published outputs: the ranking extract, the summaries as JSON documents,
and the catalog with its lists written back as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions import duck as D
from forgecat.functions.lists import clean_string_list, encode_string_list
from forgecat.operators.ranking import least_stars_of_top, top_k
from forgecat.operators.summaries import ranking_view

#: Folder of the star counts within the extract; readers of the rows pass over
#: names that begin with an underscore.
STAR_COUNTS = "_star_counts"

#: A field without value is written as null, not left out.
KEEP_NULLS = {"ignoreNullFields": "false"}


def catalog_text_lists(repos: DataFrame) -> DataFrame:
    """repo_id and the three lists as compact JSON text (an empty list is
    the text ``null``, the stored form of an absent list)."""
    return repos.select("repo_id", *[encode_string_list(F.col(c)).alias(f"{c}_json")
                                     for c in S.LIST_COLUMNS])


def write_ranking(repos: DataFrame, path: str) -> None:
    """Write the search extract: every row as the seven display columns,
    sorted by stars descending (NULL last), ZSTD Parquet, replacing the
    previous extract. The global sort range-partitions by stars and name, so
    readers skip files by the stars statistics and the many repos of one star
    count spread over several files. Beside the rows stands how many have each
    star count, for ``read_top_ranking``."""
    (ranking_view(repos).orderBy(F.col("stars").desc_nulls_last(), "full_name")
     .write.mode("overwrite").option("compression", "zstd").parquet(path))
    (repos.sparkSession.read.schema("stars int").parquet(path).groupBy("stars").agg(F.count(F.lit(1)).alias("repos"))
     .write.parquet(f"{path}/{STAR_COUNTS}"))


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Scan the extract; NULL becomes '', 0 or []."""
    return _without_nulls(spark.read.schema(S.RANKING).parquet(path))


def read_top_ranking(spark: SparkSession, path: str, k: int = 1000) -> DataFrame:
    """The first ``k`` rows of the extract by stars (NULL last), then name,
    description and address, with their rank. The star count of the last one is
    looked up first, so files and row groups below it are not read."""
    rows = spark.read.schema(S.RANKING).parquet(path)
    least = least_stars_of_top(spark.read.schema("stars int, repos long").parquet(f"{path}/{STAR_COUNTS}"), k)
    if least is not None:
        rows = rows.where(F.col("stars") >= least)
    order = [F.col("stars").desc_nulls_last(), *[F.col(c).asc() for c in ("full_name", "description", "html_url")]]
    top = top_k(rows, order, k)
    return _without_nulls(top, "rank")


def _without_nulls(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        *more,
        F.coalesce("full_name", F.lit("")).alias("full_name"),
        F.coalesce("stars", F.lit(0)).alias("stars"),
        F.coalesce("forks", F.lit(0)).alias("forks"),
        F.coalesce("language", F.lit("")).alias("language"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("html_url", F.lit("")).alias("html_url"),
        clean_string_list(F.col("topics")).alias("topics"))


def summary_document(df: DataFrame, order: list[str] | None = None, single: bool = False) -> DataFrame:
    """One row holding one JSON text: an object for a one-row summary
    (``single``) or an array of objects in ``order`` ([] when empty)."""
    if single:
        return df.select(F.to_json(F.struct(*df.columns), KEEP_NULLS).alias("value"))
    key = [F.col(c) for c in (order or [])]
    packed = df.select(F.struct(*key, F.struct(*df.columns).alias("_row")).alias("_e"))
    docs = packed.agg(F.sort_array(F.collect_list("_e")).alias("_all"))
    return docs.select(F.coalesce(F.to_json(F.transform("_all", lambda e: e["_row"]), KEEP_NULLS),
                                  F.lit("[]")).alias("value"))


def write_summary(doc: DataFrame, path: str) -> None:
    """Write one JSON document (from ``summary_document``) as one text
    file, replacing the previous output."""
    doc.coalesce(1).write.mode("overwrite").text(path)


# Reference SQL (DuckDB, over the stored tables) --------------------------

TOP_OF_EXTRACT_SQL = f"""
WITH e AS (SELECT stars, forks, coalesce(full_name, '') AS full_name, coalesce(language, '') AS language,
                  coalesce(description, '') AS description, coalesce(html_url, '') AS html_url,
                  {D.string_list('topics')} AS topics FROM repos)
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, description, html_url) AS INTEGER) AS rank,
       full_name, coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks, language, description, html_url, topics
FROM e ORDER BY rank LIMIT 1000
"""
