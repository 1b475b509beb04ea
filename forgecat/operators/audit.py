"""Checks of a stored catalog before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgecat import schemas as S
from forgecat.functions import json as J

ENRICHED = [c for c in S.ECO_COLUMNS if c != "eco_synced_at"]


def _bad_list(stored: DataFrame, name: str) -> Column:
    """Text that is neither '' nor JSON null nor a list of strings and nulls."""
    if name not in stored.columns or isinstance(stored.schema[name].dataType, T.ArrayType):
        return F.lit(False)
    return J.let(F.col(name), lambda text: text.isNotNull() & (text != "") & ~F.coalesce(
        J.kind(J.parse_whole(text)).isin(*J.STRING_LIST_KINDS), F.lit(False)))


def validate_catalog(stored: DataFrame) -> DataFrame:
    """``repo_id`` and ``broken``, the names of all broken rules, of every row
    of the ``stored`` catalog that breaks one:

    fork; few_stars (below 10 or unknown); bad_name (not owner/name);
    shared_name (enrichment goes by name and cannot tell such rows apart);
    bad_list; bad_score (out of range or NaN); half_enriched (values without a
    stamp). Text compares exactly."""
    shared = stored.groupBy("full_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("full_name", F.lit(True).alias("_shared"))
    outside = lambda c, high: F.col(c).isNotNull() & ~F.col(c).between(0.0, high)
    name = F.concat(F.coalesce("owner", F.lit("")), F.lit("/"), F.coalesce("name", F.lit("")))
    lists = [_bad_list(J.parsing(stored), c) for c in S.LIST_COLUMNS]
    rules = {
        "fork": F.col("is_fork"),
        "few_stars": F.col("stars").isNull() | (F.col("stars") < 10),
        "bad_name": ~F.col("full_name").eqNullSafe(name),
        "shared_name": F.col("_shared"),
        "bad_list": F.greatest(*lists),
        "bad_score": outside("eco_dds", 1.0) | outside("eco_scorecard_score", 10.0),
        "half_enriched": F.col("eco_synced_at").isNull() & F.coalesce(*[F.when(F.col(c).isNotNull(), True) for c in ENRICHED], F.lit(False)),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    checked = stored.join(shared, "full_name", "left").select("repo_id", broken.alias("broken"))
    return checked.where(F.size("broken") > 0)


def broken_per_rule(broken: DataFrame) -> DataFrame:
    """``rule`` and ``repos``, the rows that break it."""
    return broken.select(F.explode("broken").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("repos"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

def _bad_list_sql(c: str) -> str:
    fine = (f"json_type({c}::JSON) = 'NULL' OR (json_type({c}::JSON) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
            f"json_extract({c}::JSON, '$[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true))")
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN false WHEN json_valid({c}) THEN NOT ({fine}) ELSE true END)"


VALIDATE_CATALOG_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY full_name) AS shared FROM repos),
b AS (SELECT repo_id, list_filter([
  CASE WHEN is_fork THEN 'fork' END,
  CASE WHEN stars IS NULL OR stars < 10 THEN 'few_stars' END,
  CASE WHEN full_name IS DISTINCT FROM coalesce(owner, '') || '/' || coalesce(name, '') THEN 'bad_name' END,
  CASE WHEN shared > 1 THEN 'shared_name' END,
  CASE WHEN {' OR '.join(map(_bad_list_sql, S.LIST_COLUMNS))} THEN 'bad_list' END,
  CASE WHEN NOT (eco_dds BETWEEN 0 AND 1) OR NOT (eco_scorecard_score BETWEEN 0 AND 10) THEN 'bad_score' END,
  CASE WHEN eco_synced_at IS NULL AND ({' OR '.join(f'{c} IS NOT NULL' for c in ENRICHED)}) THEN 'half_enriched' END
  ], lambda x: x IS NOT NULL) AS broken FROM r)
SELECT * FROM b WHERE len(broken) > 0
"""
