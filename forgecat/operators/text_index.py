"""An index of three-character grams for text search in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgecat.functions import duck as D

GRAM = 3


def folded(text: Column) -> Column:
    """``text`` with A to Z in lower case and nothing else changed."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text: Column) -> Column:
    """The runs of three characters of ``text``, repeats included."""
    def runs(c: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(c) - GRAM)
        return F.when(F.size(c) >= GRAM, F.transform(places, lambda i: F.concat(*[F.get(c, i + k) for k in range(GRAM)])))

    characters = F.array(F.split(folded(text), ""))
    return F.coalesce(F.element_at(F.transform(characters, runs), 1), F.array().cast("array<string>"))


def searched_texts() -> Column:
    return F.array_compact(F.concat(F.array("full_name", "description"), "topics"))


def text_index(repos: DataFrame) -> DataFrame:
    """``gram`` and ``repo_id``, one row for every gram that a repo has in its
    name, description or a topic. Write it sorted by gram: a search then reads
    the row groups of its own grams. A common gram is many rows, never one."""
    own = F.array_distinct(F.flatten(F.transform(searched_texts(), grams)))
    return repos.select("repo_id", F.explode(own).alias("gram")).select("gram", "repo_id")


def gram_counts(index: DataFrame) -> DataFrame:
    """``gram`` and ``repos``, the number of repos that have it."""
    return index.groupBy("gram").agg(F.count(F.lit(1)).alias("repos"))


def search_by_index(index: DataFrame, repos: DataFrame, text: str) -> DataFrame:
    """Rows of ``repos`` with ``text`` in a searched text, A to Z like a to z.
    Only repos that have all its grams are compared; a text of fewer than three
    characters has none, so all rows are."""
    needle = "".join(c.lower() if c.isascii() else c for c in text)
    own = sorted({needle[i:i + GRAM] for i in range(len(needle) - GRAM + 1)})
    if own:
        having = (index.where(F.col("gram").isin(own)).groupBy("repo_id").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") == len(own)))
        repos = repos.join(having, "repo_id", "left_semi")
    return repos.where(F.exists(searched_texts(), lambda t: folded(t).contains(needle)))


# Reference SQL (DuckDB, over the stored tables) --------------------------

BUILD_SEARCH_INDEX_SQL = f"""
WITH t AS (SELECT repo_id, translate(unnest(list_concat([full_name, description], {D.string_list('topics')})),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s FROM repos),
c AS (SELECT repo_id, list_transform(regexp_extract_all(s, '(?s).'), lambda x: x) AS c FROM t WHERE s IS NOT NULL),
g AS (SELECT DISTINCT repo_id, unnest(list_transform(range(1, len(c) - 1), lambda i: c[i] || c[i + 1] || c[i + 2])) AS gram FROM c)
SELECT gram, count(*) AS repos FROM g GROUP BY gram
"""
