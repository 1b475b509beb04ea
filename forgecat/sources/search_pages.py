"""Decoding of landed search-result pages.

Each ``search_pages`` row is one request attempt. A row is *used* when its
status is 200 and its body decodes: a JSON object whose known fields have
their documented JSON kinds (null is allowed anywhere, unknown fields are
ignored). One wrongly typed known field, or a truncated body, makes the
whole page undecodable; such rows and failed requests go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgecat import schemas as S
from forgecat.functions import duck as D
from forgecat.functions import json as J
from forgecat.functions.lists import clean_string_list
from forgecat.functions.status import search_reason
from forgecat.functions.values import null_if_empty, utc_or_null, as_ntz

_ITEM_INT_FIELDS = ["id", "stargazers_count", "forks_count", "open_issues_count",
                    "watchers_count", "size"]
_ITEM_STRING_FIELDS = ["full_name", "name", "description", "language", "homepage",
                       "default_branch", "html_url", "created_at", "pushed_at", "updated_at"]
_ITEM_BOOL_FIELDS = ["archived", "fork"]


def _item_ok(it: Column) -> Column:
    checks = [J.object_or_null(it, "$")]
    checks += [J.kind_in(it, f"$.{f}", J.INT_KINDS) for f in _ITEM_INT_FIELDS]
    checks += [J.kind_in(it, f"$.{f}", J.STRING_KINDS) for f in _ITEM_STRING_FIELDS]
    checks += [J.kind_in(it, f"$.{f}", J.BOOL_KINDS) for f in _ITEM_BOOL_FIELDS]
    checks += [J.kind_in(it, "$.topics", J.STRING_LIST_KINDS),
               J.object_or_null(it, "$.owner"), J.kind_in(it, "$.owner.login", J.STRING_KINDS),
               J.object_or_null(it, "$.license"), J.kind_in(it, "$.license.spdx_id", J.STRING_KINDS)]
    return J.all_true(*checks)


def variant_decodes(v: Column) -> Column:
    """True when the VARIANT ``v`` is a decodable search response."""
    items_kind = J.kind(v, "$.items")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    items_ok = (items_kind.isNull() | (items_kind == "VOID")
                | (items_kind.startswith("ARRAY") & F.forall(items, _item_ok)))
    return J.all_true(
        v.isNotNull(), J.kind(v).startswith("OBJECT"),
        J.kind_in(v, "$.total_count", J.INT_KINDS),
        J.kind_in(v, "$.incomplete_results", J.BOOL_KINDS),
        items_ok)


def body_decodes(body: Column) -> Column:
    """True when ``body`` is a decodable search response."""
    return J.let(J.parse_whole(body), variant_decodes)


def _decode(body: Column) -> Column:
    """{ok, b}: decodability and the typed body, from one parse."""
    body_type = S.SEARCH_BODY.simpleString()
    return J.let(J.parse_whole(body), lambda v: F.struct(
        variant_decodes(v).alias("ok"), F.try_variant_get(v, "$", body_type).alias("b")))


def decoded_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``decodes`` (status 200 and a decodable body),
    ``reason`` (ok, undecodable, rate_limited, server_error, no_response,
    fatal) and ``_body``, the typed body of a decodable page."""
    d = J.parsing(pages).withColumn("_d", F.when(F.col("status") == 200, _decode(F.col("body"))))
    decodes = F.coalesce(F.col("_d.ok"), F.lit(False))
    return (d.withColumn("decodes", decodes)
            .withColumn("reason", search_reason(F.col("status"), F.col("decodes")))
            .withColumn("_body", F.when(F.col("decodes"), F.col("_d.b")))
            .drop("_d"))


def search_items(pages: DataFrame) -> DataFrame:
    """One row per item occurrence of every used page: page_id, query,
    page, fetched_at, total_count, incomplete_results, position (1-based)
    and ``item``, the typed item struct. Accepts raw pages or the output of
    ``decoded_pages``.

    Raw pages are decoded in one projection. Items are exploded with the
    outer form and empty results dropped after the explode: a plain explode
    lets the optimizer infer a non-empty filter on the decoded array and
    push it, decode included, below the projection, decoding twice."""
    meta = ["page_id", "query", "page", "fetched_at"]
    if "_body" in pages.columns:
        d = pages.select(*meta, F.col("_body").alias("b"))
    else:
        d = J.parsing(pages).where(F.col("status") == 200).select(*meta, _decode(F.col("body")).alias("_d"))
        d = d.select(*meta, F.when(F.col("_d.ok"), F.col("_d.b")).alias("b"))
    out = d.select(
        *meta,
        F.coalesce(F.col("b.total_count"), F.lit(0)).alias("total_count"),
        F.coalesce(F.col("b.incomplete_results"), F.lit(False)).alias("incomplete_results"),
        F.posexplode_outer(F.col("b.items")).alias("pos", "item"))
    return out.where(F.col("pos").isNotNull()).select(*meta[:4], "total_count", "incomplete_results",
                      (F.col("pos") + 1).cast("int").alias("position"), "item")


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """One row per item occurrence: page metadata, position and the item's
    id, full name ('' if absent) and stars (0 if absent)."""
    return search_items(pages).select(
        "page_id", "position", "query", "page", "fetched_at", "total_count",
        "incomplete_results",
        F.col("item.id").alias("item_id"),
        F.coalesce(F.col("item.full_name"), F.lit("")).alias("item_full_name"),
        F.coalesce(F.col("item.stargazers_count"), F.lit(0)).alias("item_stars"))


def invalid_search_pages(pages: DataFrame) -> DataFrame:
    """The quarantine: every row that yields no items, with its reason.
    Accepts raw pages or the output of ``decoded_pages``."""
    decoded = pages if "decodes" in pages.columns else decoded_pages(pages)
    return (decoded.where(~F.col("decodes"))
            .select("page_id", "query", "page", "attempt", "status", "reason"))


def page_results(pages: DataFrame, with_names: bool = False) -> DataFrame:
    """What every landed page returned, without the items' content: page_id,
    query, page, ``decodes``, total_count, incomplete_results and ``ids``, one
    per item; ``with_names`` adds the items' ``names`` and the page's
    ``fetched_at``. Accepts raw pages or the output of ``decoded_pages``. Write
    it before filtering, as a filter on a decoded column decodes again."""
    decoded = pages if "decodes" in pages.columns else decoded_pages(pages)
    names = F.coalesce("_body.items.full_name", F.array().cast("array<string>")).alias("names")
    return decoded.select(
        "page_id", "query", "page", "decodes", *(["fetched_at", names] if with_names else []),
        F.coalesce("_body.total_count", F.lit(0)).alias("total_count"),
        F.coalesce("_body.incomplete_results", F.lit(False)).alias("incomplete_results"),
        F.coalesce("_body.items.id", F.array().cast("array<bigint>")).alias("ids"))


def quarantine_summary(pages: DataFrame) -> DataFrame:
    """Quarantined rows per query and reason, beside all landed rows of the
    query and all quarantined rows of the reason."""
    marks = decoded_pages(pages).select("query", F.when(~F.col("decodes"), F.col("reason")).alias("reason"))
    counts = marks.groupBy("query", "reason").agg(F.count(F.lit(1)).alias("quarantined"))
    landed = counts.groupBy("query").agg(F.sum("quarantined").alias("query_landed"))
    bad = counts.where(F.col("reason").isNotNull())
    reasons = bad.groupBy("reason").agg(F.sum("quarantined").alias("reason_quarantined"))
    return (bad.join(landed, "query").join(F.broadcast(reasons), "reason")
            .select("query", "reason", "quarantined", "query_landed", "reason_quarantined"))


def normalize_items(items: DataFrame, synced_at) -> DataFrame:
    """Search items (from ``search_items``) to catalog-shaped ingest rows
    keyed by page_id and position. Absent text is '', absent numbers 0,
    absent booleans false; language, license and homepage are NULL when
    absent or ''. Text is kept exactly."""
    def it(f):
        return F.col(f"item.{f}")

    def text(f):
        return F.coalesce(it(f), F.lit(""))

    def num(f):
        return F.coalesce(it(f), F.lit(0))

    def flag(f):
        return F.coalesce(it(f), F.lit(False))

    return items.select(
        "page_id", "position",
        it("id").alias("repo_id"),
        text("full_name").alias("full_name"),
        F.coalesce(F.col("item.owner.login"), F.lit("")).alias("owner"),
        text("name").alias("name"),
        text("description").alias("description"),
        num("stargazers_count").alias("stars"),
        num("forks_count").alias("forks"),
        num("open_issues_count").alias("open_issues"),
        num("watchers_count").alias("watchers"),
        null_if_empty(it("language")).alias("language"),
        clean_string_list(it("topics")).alias("topics"),
        null_if_empty(F.col("item.license.spdx_id")).alias("license"),
        null_if_empty(it("homepage")).alias("homepage"),
        num("size").alias("size_kb"),
        text("default_branch").alias("default_branch"),
        flag("archived").alias("archived"),
        flag("fork").alias("is_fork"),
        text("html_url").alias("html_url"),
        utc_or_null(it("created_at")).alias("created_at"),
        utc_or_null(it("pushed_at")).alias("pushed_at"),
        utc_or_null(it("updated_at")).alias("updated_at"),
        as_ntz(synced_at).alias("source_synced_at"),
    )


def normalize_search_items(pages: DataFrame, synced_at) -> DataFrame:
    """Every decoded item occurrence as an ingest row (page_id, position,
    repo_id and the 21 ingest columns)."""
    return normalize_items(search_items(pages), synced_at)


# Reference SQL (DuckDB, over the stored tables) --------------------------

_USED = f"status = 200 AND {D.search_body_decodes('body')}"

_ITEMS = f"""
SELECT page_id, query, page, fetched_at,
       coalesce(CAST(json_extract(body, '$.total_count') AS INTEGER), 0) AS total_count,
       coalesce(CAST(json_extract(body, '$.incomplete_results') AS BOOLEAN), false) AS incomplete_results,
       CAST(u.i AS INTEGER) AS position, json_extract(body, '$.items[' || (u.i - 1) || ']') AS it
FROM search_pages,
     LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT) + 1)) AS i) u
WHERE {_USED}
"""

PARSE_SEARCH_PAGES_SQL = f"""
SELECT page_id, position, query, page, fetched_at, total_count, incomplete_results,
       CAST(json_extract(it, '$.id') AS BIGINT) AS item_id,
       coalesce(json_extract_string(it, '$.full_name'), '') AS item_full_name,
       coalesce(CAST(json_extract(it, '$.stargazers_count') AS INTEGER), 0) AS item_stars
FROM ({_ITEMS}) x
"""

INVALID_SEARCH_PAGES_SQL = f"""
SELECT page_id, query, page, attempt, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status IN (403, 429) THEN 'rate_limited'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' WHEN status = 200 THEN 'undecodable'
            ELSE 'fatal' END AS reason
FROM search_pages WHERE NOT coalesce({_USED}, false)
"""


def _ts(path: str) -> str:
    s = f"json_extract_string(it, '{path}')"
    return (f"(CASE WHEN try_cast({s} AS TIMESTAMPTZ) IS NULL OR "
            f"try_cast({s} AS TIMESTAMPTZ) = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN NULL "
            f"ELSE CAST(timezone('UTC', try_cast({s} AS TIMESTAMPTZ)) AS TIMESTAMP) END)")


NORMALIZE_SEARCH_ITEMS_SQL = f"""
SELECT page_id, position, CAST(json_extract(it, '$.id') AS BIGINT) AS repo_id,
       coalesce(json_extract_string(it, '$.full_name'), '') AS full_name,
       coalesce(json_extract_string(it, '$.owner.login'), '') AS owner,
       coalesce(json_extract_string(it, '$.name'), '') AS name,
       coalesce(json_extract_string(it, '$.description'), '') AS description,
       coalesce(CAST(json_extract(it, '$.stargazers_count') AS INTEGER), 0) AS stars,
       coalesce(CAST(json_extract(it, '$.forks_count') AS INTEGER), 0) AS forks,
       coalesce(CAST(json_extract(it, '$.open_issues_count') AS INTEGER), 0) AS open_issues,
       coalesce(CAST(json_extract(it, '$.watchers_count') AS INTEGER), 0) AS watchers,
       nullif(json_extract_string(it, '$.language'), '') AS language,
       CASE WHEN json_type(it, '$.topics') = 'ARRAY'
            THEN list_transform(json_extract_string(it, '$.topics[*]'), lambda e: coalesce(e, ''))
            ELSE []::VARCHAR[] END AS topics,
       nullif(json_extract_string(it, '$.license.spdx_id'), '') AS license,
       nullif(json_extract_string(it, '$.homepage'), '') AS homepage,
       coalesce(CAST(json_extract(it, '$.size') AS INTEGER), 0) AS size_kb,
       coalesce(json_extract_string(it, '$.default_branch'), '') AS default_branch,
       coalesce(CAST(json_extract(it, '$.archived') AS BOOLEAN), false) AS archived,
       coalesce(CAST(json_extract(it, '$.fork') AS BOOLEAN), false) AS is_fork,
       coalesce(json_extract_string(it, '$.html_url'), '') AS html_url,
       {_ts('$.created_at')} AS created_at, {_ts('$.pushed_at')} AS pushed_at,
       {_ts('$.updated_at')} AS updated_at,
       TIMESTAMP '2026-07-06 00:00:00' AS source_synced_at
FROM ({_ITEMS}) x
"""

LATEST_SEARCH_ITEMS_SQL = f"""
SELECT item_id AS repo_id, arg_max(page_id, (page_id, position)) AS page_id,
       arg_max(position, (page_id, position)) AS position,
       arg_max(item_stars, (page_id, position)) AS stars, count(*) AS seen
FROM ({PARSE_SEARCH_PAGES_SQL}) p WHERE item_id IS NOT NULL GROUP BY item_id
"""

PAGE_RESULTS_SQL = f"""
SELECT page_id, query, page, coalesce(CAST(json_extract(body, '$.total_count') AS INTEGER), 0) AS total_count,
       coalesce(CAST(json_extract(body, '$.incomplete_results') AS BOOLEAN), false) AS incomplete_results,
       CAST(coalesce(json_array_length(body, '$.items'), 0) AS INTEGER) AS items
FROM search_pages WHERE {_USED}
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({INVALID_SEARCH_PAGES_SQL})
SELECT query, reason, count(*) AS quarantined, (SELECT count(*) FROM search_pages s WHERE s.query = q.query) AS query_landed,
       (SELECT count(*) FROM q r WHERE r.reason = q.reason) AS reason_quarantined
FROM q GROUP BY query, reason
"""
