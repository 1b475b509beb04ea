"""Faceted search over the ranking extract: text, language and required
topics, top matches by stars with an exact total, and the filter chips.

User text only ever enters the plan as a literal (``lit``), never as SQL
text, and the substring match is a plain ``contains``: '%', '_' and
backslash match only themselves. Equality on language reaches the Parquet
scan as a pushed filter; the lower-cased substring match cannot and runs in
the generated code after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions import duck as D
from forgecat.operators.ranking import one_row_join, top_k
from forgecat.operators.summaries import top_repos


def display_rows(repos: DataFrame) -> DataFrame:
    """All rows in display form (NULL text as ''), of the catalog or of the
    published extract, which has no ids."""
    return repos.select(
        *[c for c in ["repo_id"] if c in repos.columns], "full_name", "stars", "forks",
        F.coalesce("language", F.lit("")).alias("language"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("html_url", F.lit("")).alias("html_url"),
        "topics")


def filter_language(lang: str) -> Column:
    return F.lit(True) if not lang else (F.col("language") == F.lit(lang))


def filter_topics(topics) -> Column:
    cond = F.lit(True)
    for t in topics or []:
        cond = cond & F.array_contains("topics", F.lit(t))
    return cond


def filter_text(q: str, lower_topics: bool = True) -> Column:
    """Trimmed ``q`` as a case-insensitive literal substring of full_name,
    description or any single topic. With ``lower_topics`` false, topics are
    compared as stored (the top-1000 fallback's rule)."""
    text = (q or "").strip()
    if not text:
        return F.lit(True)
    needle = F.lower(F.lit(text))

    def topic_hit(t):
        return (F.lower(t) if lower_topics else t).contains(needle)

    return (F.lower("full_name").contains(needle) | F.lower("description").contains(needle)
            | F.exists("topics", topic_hit))


def search_filter(q: str = "", lang: str = "", topics=(), lower_topics: bool = True) -> Column:
    return filter_language(lang) & filter_topics(topics) & filter_text(q, lower_topics)


def search_total(repos: DataFrame, q: str = "", lang: str = "", topics=()) -> DataFrame:
    """Exact number of matching rows, independent of any limit."""
    return display_rows(repos).where(search_filter(q, lang, topics)).agg(
        F.count(F.lit(1)).alias("total"))


def search(repos: DataFrame, q: str = "", lang: str = "", topics=(), limit: int = 40) -> DataFrame:
    """The ``limit`` most-starred matches (ties by full_name) with rank and
    the total match count on every row."""
    matches = display_rows(repos).where(search_filter(q, lang, topics))
    ties = ["repo_id"] if "repo_id" in repos.columns else ["description", "html_url"]
    order = [F.col("stars").desc_nulls_last(), F.col("full_name").asc(), *[F.col(c).asc() for c in ties]]
    top = top_k(matches, order, limit)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    return one_row_join(top, total).select(
        "rank", "full_name", "stars", "forks", "language", "description", "html_url", "topics",
        "total")


def search_extract(spark: SparkSession, path: str, q: str = "", lang: str = "", topics=(), limit: int = 40) -> DataFrame:
    """``search`` over the published extract alone; NULL stars sort last and
    show as 0."""
    found = search(spark.read.schema(S.RANKING).parquet(path), q, lang, topics, limit)
    return found.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("stars", "forks")})


def search_top(repos: DataFrame, q: str = "", lang: str = "", topics=(), within: int = 1000) -> DataFrame:
    """The same filter applied to the top ``within`` rows only, with topics
    matched against the lower-cased text without lower-casing them."""
    top = top_repos(repos, within)
    return top.where(search_filter(q, lang, topics, lower_topics=False)).select(
        "rank", "full_name", "stars", "forks", "language", "description", "html_url", "topics")


def language_facets(repos: DataFrame, within: int = 1000) -> DataFrame:
    """Rows per language among the top ``within`` ('' skipped)."""
    counts = (top_repos(repos, within).where(F.col("language") != "")
              .groupBy("language").agg(F.count(F.lit(1)).alias("count")))
    # At most ``within`` languages: one task ranks them.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), "language"))
    return counts.select(rank.cast("int").alias("rank"), "language", "count")


def topic_facets(repos: DataFrame, within: int = 1000) -> DataFrame:
    """Topic occurrences among the top ``within`` ('' skipped)."""
    occ = top_repos(repos, within).select(F.explode("topics").alias("topic")).where(
        F.col("topic") != "")
    counts = occ.groupBy("topic").agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), "topic"))
    return counts.select(rank.cast("int").alias("rank"), "topic", "count")


# Reference SQL (DuckDB, over the stored tables) --------------------------

_DISPLAY = f"""SELECT repo_id, full_name, stars, forks, coalesce(language, '') AS language,
       coalesce(description, '') AS description, coalesce(html_url, '') AS html_url,
       {D.string_list('topics')} AS topics FROM repos"""


def _text_sql(needle: str, lower_topics: bool = True) -> str:
    n = needle.replace("'", "''")
    t = "lower(t)" if lower_topics else "t"
    return (f"(contains(lower(full_name), lower('{n}')) OR contains(lower(description), lower('{n}'))"
            f" OR list_bool_or(list_transform(topics, lambda t: contains({t}, lower('{n}')))))")


SEARCH_CATALOG_SQL = f"""
WITH d AS ({_DISPLAY}),
m AS (SELECT * FROM d WHERE list_contains(topics, 'cli') AND {_text_sql('Parser')})
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS INTEGER) AS rank,
       full_name, stars, forks, language, description, html_url, topics,
       (SELECT count(*) FROM m) AS total
FROM m ORDER BY stars DESC NULLS LAST, full_name, repo_id LIMIT 40
"""

SEARCH_TOTAL_SQL = f"""
WITH d AS ({_DISPLAY})
SELECT count(*) AS total FROM d WHERE {_text_sql('100%_')}
"""

_TOP = f"""SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS INTEGER)
       AS rank, * FROM ({_DISPLAY}) d ORDER BY stars DESC NULLS LAST, full_name, repo_id LIMIT 1000"""

SEARCH_TOP_SQL = f"""
WITH top AS ({_TOP})
SELECT rank, full_name, stars, forks, language, description, html_url, topics FROM top
WHERE {_text_sql('web', lower_topics=False)}
"""

LANGUAGE_FACETS_SQL = f"""
WITH top AS ({_TOP})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, language) AS INTEGER) AS rank, language,
       count(*) AS count
FROM top WHERE language <> '' GROUP BY language
"""

TOPIC_FACETS_SQL = f"""
WITH top AS ({_TOP}), occ AS (SELECT unnest(topics) AS topic FROM top)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, topic) AS INTEGER) AS rank, topic,
       count(*) AS count
FROM occ WHERE topic <> '' GROUP BY topic
"""

SEARCH_EXTRACT_SQL = f"""
WITH m AS (SELECT * FROM ({_DISPLAY}) d WHERE language = 'Python' AND {_text_sql('Kit')})
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, description, html_url) AS INTEGER) AS rank,
       full_name, coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks, language, description, html_url, topics,
       (SELECT count(*) FROM m) AS total
FROM m ORDER BY rank LIMIT 40
"""
