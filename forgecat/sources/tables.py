"""Typed scans of the catalog (``repos``) and the crawl checkpoint
(``crawl_windows``).

A table that does not exist yet reads as empty. Older layouts are accepted:
the first catalog release had 27 columns, the first checkpoint had no
``interior`` flag, and the list columns may be stored as JSON text or as
arrays. ``conform_repos`` brings any of them to the 34-column working form.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgecat import schemas as S
from forgecat.functions import duck as D
from forgecat.functions.lists import empty_string_list, string_list


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema written in the Parquet footers at ``path``, or None when
    nothing is stored there. Reads metadata only."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan ``path`` with an explicit schema; a missing table is empty."""
    if stored_schema(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _read_schema(stored: T.StructType, columns: list[str]) -> T.StructType:
    """Explicit read schema for the columns present in ``stored``, with the
    list columns in whichever form (text or array) they were written."""
    present = {f.name: f.dataType for f in stored.fields}
    fields = []
    for f in S.REPOS.fields:
        if f.name not in columns or f.name not in present:
            continue
        if f.name in S.LIST_COLUMNS and not isinstance(present[f.name], T.ArrayType):
            fields.append(T.StructField(f.name, T.StringType(), f.nullable))
        else:
            fields.append(f)
    return T.StructType(fields)


def read_repos_stored(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as stored: whatever subset of the 34 columns exists."""
    stored = stored_schema(spark, path)
    if stored is None:
        return spark.createDataFrame([], S.REPOS)
    return spark.read.schema(_read_schema(stored, S.REPOS_COLUMNS)).parquet(path)


def conform_repos(df: DataFrame) -> DataFrame:
    """Working form of any catalog layout: all 34 columns in table order,
    lists decoded to ``array<string>``, missing columns NULL (missing lists
    []). Applying it to its own output changes nothing."""
    have = set(df.columns)
    cols = []
    for f in S.REPOS.fields:
        if f.name in S.LIST_COLUMNS:
            c = string_list(df.schema, f.name) if f.name in have else empty_string_list()
        elif f.name in have:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Scan and conform the catalog at ``path``."""
    return conform_repos(read_repos_stored(spark, path))


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The crawl checkpoint with all eight columns. A stored NULL
    ``interior`` stays NULL (a leaf from before the flag existed); a layout
    without the column reads as FALSE on every row."""
    stored = stored_schema(spark, path)
    if stored is None:
        return spark.createDataFrame([], S.CRAWL_WINDOWS)
    if "interior" in stored.fieldNames():
        return spark.read.schema(S.CRAWL_WINDOWS).parquet(path)
    df = spark.read.schema(S.CRAWL_WINDOWS_LEGACY).parquet(path)
    return df.withColumn("interior", F.lit(False))


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.SEARCH_PAGES)


def read_eco_attempts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.ECO_ATTEMPTS)


class TableSet:
    """The five stored tables of one catalog folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Feeds repeat unknown keys now and then; the last one counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def repos_stored(self) -> DataFrame:
        return read_repos_stored(self.spark, self.path("repos"))

    def repos(self) -> DataFrame:
        return read_catalog(self.spark, self.path("repos"))

    def repos_legacy_stored(self) -> DataFrame:
        return read_repos_stored(self.spark, self.path("repos_legacy"))

    def windows(self) -> DataFrame:
        return read_windows(self.spark, self.path("crawl_windows"))

    def search_pages(self) -> DataFrame:
        return read_search_pages(self.spark, self.path("search_pages"))

    def eco_attempts(self) -> DataFrame:
        return read_eco_attempts(self.spark, self.path("eco_attempts"))


# Reference SQL (DuckDB, over the stored tables) --------------------------

def _conform_sql(table: str, present: list[str]) -> str:
    cols = []
    for c in S.REPOS_COLUMNS:
        if c in S.LIST_COLUMNS:
            cols.append(f"{D.string_list(c)} AS {c}" if c in present else f"[]::VARCHAR[] AS {c}")
        elif c in present:
            cols.append(c)
        else:
            t = {"eco_dds": "DOUBLE", "eco_scorecard_score": "DOUBLE"}.get(c, "INTEGER")
            cols.append(f"CAST(NULL AS {t}) AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


CONFORM_CATALOG_SQL = _conform_sql("repos", S.REPOS_COLUMNS)
CONFORM_LEGACY_REPOS_SQL = _conform_sql("repos_legacy", S.LEGACY_REPOS_COLUMNS)


def _list_json(c: str) -> str:
    text = f"CAST(to_json({D.string_list(c)}) AS VARCHAR)"
    for raw, esc in [("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026")]:
        text = f"replace({text}, '{raw}', '{esc}')"
    return f"CASE WHEN len({D.string_list(c)}) > 0 THEN {text} ELSE 'null' END"


EXPORT_CATALOG_TEXT_LISTS_SQL = f"""
SELECT repo_id, {_list_json('topics')} AS topics_json, {_list_json('eco_topics')} AS eco_topics_json,
       {_list_json('eco_files')} AS eco_files_json
FROM repos
"""
