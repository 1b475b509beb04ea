"""Schemas of the stored tables and of the JSON payloads.

Tables are always read with an explicit schema and never inferred, so a
typo in a source file surfaces as NULLs in a known column rather than as a
silently different table.
"""

from pyspark.sql import types as T

# Columns written by ingest, in table order (after repo_id).
INGEST_COLUMNS = [
    "full_name", "owner", "name", "description", "stars", "forks",
    "open_issues", "watchers", "language", "topics", "license", "homepage",
    "size_kb", "default_branch", "archived", "is_fork", "html_url",
    "created_at", "pushed_at", "updated_at", "source_synced_at",
]

# Columns written by enrichment, in table order.
ECO_COLUMNS = [
    "eco_synced_at", "eco_language", "eco_license", "eco_topics",
    "eco_dependencies", "eco_subscribers", "eco_total_commits",
    "eco_total_committers", "eco_dds", "eco_tags_count", "eco_files",
    "eco_scorecard_score",
]

# The ten values an enrichment result sets (eco_dependencies is reserved).
ECO_VALUE_COLUMNS = [
    "eco_language", "eco_license", "eco_topics", "eco_subscribers",
    "eco_total_commits", "eco_total_committers", "eco_dds", "eco_tags_count",
    "eco_files", "eco_scorecard_score",
]

LIST_COLUMNS = ["topics", "eco_topics", "eco_files"]

_TYPES = {
    "repo_id": T.LongType(),
    "full_name": T.StringType(), "owner": T.StringType(), "name": T.StringType(),
    "description": T.StringType(),
    "stars": T.IntegerType(), "forks": T.IntegerType(),
    "open_issues": T.IntegerType(), "watchers": T.IntegerType(),
    "language": T.StringType(), "topics": T.ArrayType(T.StringType()),
    "license": T.StringType(), "homepage": T.StringType(),
    "size_kb": T.IntegerType(), "default_branch": T.StringType(),
    "archived": T.BooleanType(), "is_fork": T.BooleanType(),
    "html_url": T.StringType(),
    "created_at": T.TimestampNTZType(), "pushed_at": T.TimestampNTZType(),
    "updated_at": T.TimestampNTZType(), "source_synced_at": T.TimestampNTZType(),
    "eco_synced_at": T.TimestampNTZType(),
    "eco_language": T.StringType(), "eco_license": T.StringType(),
    "eco_topics": T.ArrayType(T.StringType()), "eco_dependencies": T.StringType(),
    "eco_subscribers": T.IntegerType(), "eco_total_commits": T.IntegerType(),
    "eco_total_committers": T.IntegerType(), "eco_dds": T.DoubleType(),
    "eco_tags_count": T.IntegerType(), "eco_files": T.ArrayType(T.StringType()),
    "eco_scorecard_score": T.DoubleType(),
}

REPOS_COLUMNS = ["repo_id"] + INGEST_COLUMNS + ECO_COLUMNS
# The first catalog release stopped at eco_dependencies.
LEGACY_REPOS_COLUMNS = REPOS_COLUMNS[: REPOS_COLUMNS.index("eco_dependencies") + 1]


def _struct(columns, text_lists):
    fields = []
    for c in columns:
        t = _TYPES[c]
        if text_lists and c in LIST_COLUMNS:
            t = T.StringType()
        fields.append(T.StructField(c, t, c not in ("repo_id", "full_name")))
    return T.StructType(fields)


# Working form: lists are arrays of strings.
REPOS = _struct(REPOS_COLUMNS, text_lists=False)
# Stored form: lists are compact JSON text.
REPOS_STORED = _struct(REPOS_COLUMNS, text_lists=True)
REPOS_LEGACY_STORED = _struct(LEGACY_REPOS_COLUMNS, text_lists=True)

WINDOW_KEY = ["star_min", "star_max", "date_min", "date_max"]

CRAWL_WINDOWS = T.StructType([
    T.StructField("star_min", T.IntegerType(), False),
    T.StructField("star_max", T.IntegerType(), False),
    T.StructField("date_min", T.DateType(), False),
    T.StructField("date_max", T.DateType(), False),
    T.StructField("total_count", T.IntegerType()),
    T.StructField("fetched", T.IntegerType()),
    T.StructField("done_at", T.TimestampNTZType()),
    T.StructField("interior", T.BooleanType()),
])
CRAWL_WINDOWS_LEGACY = T.StructType(CRAWL_WINDOWS.fields[:-1])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("page", T.IntegerType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("retry_after_s", T.IntegerType()),
    T.StructField("reset_epoch_s", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType()),
])

ECO_ATTEMPTS = T.StructType([
    T.StructField("full_name", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("retry_after_s", T.IntegerType()),
    T.StructField("reset_epoch_s", T.LongType()),
    T.StructField("attempted_at", T.TimestampNTZType(), False),
])

DRAIN_LOG = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("star_min", T.IntegerType(), False),
    T.StructField("star_max", T.IntegerType(), False),
    T.StructField("date_min", T.DateType(), False),
    T.StructField("date_max", T.DateType(), False),
    T.StructField("page", T.IntegerType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("items", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType(), False),
])

# One search item as the forge's search API returns it; times are RFC 3339
# text, converted later.
SEARCH_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("owner", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("stargazers_count", T.IntegerType()),
    T.StructField("forks_count", T.IntegerType()),
    T.StructField("open_issues_count", T.IntegerType()),
    T.StructField("watchers_count", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("license", T.StructType([T.StructField("spdx_id", T.StringType())])),
    T.StructField("homepage", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

SEARCH_BODY = T.StructType([
    T.StructField("total_count", T.IntegerType()),
    T.StructField("incomplete_results", T.BooleanType()),
    T.StructField("items", T.ArrayType(SEARCH_ITEM)),
])

# One enrichment document. dds stays text: it arrives quoted and unquoted.
ENRICHMENT_DOC = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("subscribers_count", T.IntegerType()),
    T.StructField("tags_count", T.IntegerType()),
    T.StructField("commit_stats", T.StructType([
        T.StructField("total_commits", T.IntegerType()),
        T.StructField("total_committers", T.IntegerType()),
    ])),
    T.StructField("metadata", T.StructType([
        T.StructField("files", T.MapType(T.StringType(), T.StringType())),
    ])),
    T.StructField("scorecard", T.StructType([
        T.StructField("data", T.StructType([T.StructField("score", T.DoubleType())])),
    ])),
])

RANKING = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("forks", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
])
