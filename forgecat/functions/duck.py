"""DuckDB SQL fragments used by the reference SQL that the tests compare
the Spark jobs with. They restate the rules of the column functions in a
second engine, over the tables as stored."""


def string_list(c: str) -> str:
    """DuckDB expression: JSON text ``c`` to VARCHAR[] by the typed-decoder
    rule ([] for NULL, null, '', malformed text or a non-string element;
    a null element is '')."""
    return (f"(CASE WHEN json_valid({c}) AND json_type({c}::JSON) = 'ARRAY' "
            f"AND coalesce(list_bool_and(list_transform(json_extract({c}::JSON, '$[*]'), "
            f"lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true) "
            f"THEN list_transform(json_extract_string({c}::JSON, '$[*]'), lambda e: coalesce(e, '')) "
            f"ELSE []::VARCHAR[] END)")


def band_of(stars: str) -> str:
    """DuckDB expression: star band index (NULL below 10 stars)."""
    return (f"(CASE WHEN {stars} IS NULL OR {stars} < 10 THEN NULL WHEN {stars} <= 19 THEN 0 "
            f"WHEN {stars} <= 49 THEN 1 WHEN {stars} <= 99 THEN 2 WHEN {stars} <= 199 THEN 3 "
            f"WHEN {stars} <= 499 THEN 4 WHEN {stars} <= 999 THEN 5 WHEN {stars} <= 4999 THEN 6 "
            f"ELSE 7 END)")


def round_scaled(x: str, places: int) -> str:
    """DuckDB expression: multiply, round half away from zero, divide."""
    s = 10 ** places
    return f"(round(({x}) * {s}.0) / {s}.0)"


# The eight bands as a VALUES list: band_index, lo, hi, label.
BANDS_VALUES = ("(VALUES (0, 10, 19, '10–19'), (1, 20, 49, '20–49'), (2, 50, 99, '50–99'), "
                "(3, 100, 199, '100–199'), (4, 200, 499, '200–499'), (5, 500, 999, '500–999'), "
                "(6, 1000, 4999, '1k–5k'), (7, 5000, 10000000, '5k+')) b(band_index, lo, hi, label)")


def _t(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}'), 'NULL')"


def _is(doc: str, path: str, kinds) -> str:
    ks = ", ".join(f"'{k}'" for k in kinds)
    return f"({_t(doc, path)} IN ({ks}))"


_INT = ["BIGINT", "UBIGINT", "NULL"]
_NUM = ["BIGINT", "UBIGINT", "DOUBLE", "NULL"]
_STR = ["VARCHAR", "NULL"]
_BOOL = ["BOOLEAN", "NULL"]
_OBJ = ["OBJECT", "NULL"]


def _str_list(doc: str, path: str) -> str:
    return (f"({_t(doc, path)} = 'NULL' OR ({_t(doc, path)} = 'ARRAY' AND coalesce(list_bool_and("
            f"list_transform(json_extract({doc}, '{path}[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)))")


_FLOAT_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def enrichment_decodes(body: str) -> str:
    """DuckDB predicate: the enrichment body decodes by the typed rule."""
    dds = f"json_extract_string({body}, '$.commit_stats.dds')"
    checks = [
        f"json_type({body}) = 'OBJECT'",
        _is(body, "$.language", _STR), _is(body, "$.license", _STR), _str_list(body, "$.topics"),
        _is(body, "$.subscribers_count", _INT), _is(body, "$.tags_count", _INT),
        _is(body, "$.commit_stats", _OBJ), _is(body, "$.commit_stats.total_commits", _INT),
        _is(body, "$.commit_stats.total_committers", _INT),
        f"({_is(body, '$.commit_stats.dds', _NUM)} OR ({_t(body, '$.commit_stats.dds')} = 'VARCHAR' AND "
        f"({dds} = '' OR {dds} = 'null' OR regexp_full_match({dds}, '{_FLOAT_RE}'))))",
        _is(body, "$.metadata", _OBJ),
        f"({_t(body, '$.metadata.files')} = 'NULL' OR ({_t(body, '$.metadata.files')} = 'OBJECT' AND "
        f"coalesce(list_bool_and(list_transform(json_extract({body}, '$.metadata.files.*'), "
        f"lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)))",
        _is(body, "$.scorecard", _OBJ), _is(body, "$.scorecard.data", _OBJ),
        _is(body, "$.scorecard.data.score", _NUM),
    ]
    return f"(CASE WHEN json_valid({body}) THEN ({' AND '.join(checks)}) ELSE false END)"


def _item_checks(it: str) -> str:
    checks = [f"json_type({it}) IN ('OBJECT', 'NULL')"]
    checks += [_is(it, f"$.{f}", _INT) for f in
               ["id", "stargazers_count", "forks_count", "open_issues_count", "watchers_count", "size"]]
    checks += [_is(it, f"$.{f}", _STR) for f in
               ["full_name", "name", "description", "language", "homepage", "default_branch", "html_url",
                "created_at", "pushed_at", "updated_at"]]
    checks += [_is(it, "$.archived", _BOOL), _is(it, "$.fork", _BOOL), _str_list(it, "$.topics"),
               _is(it, "$.owner", _OBJ), _is(it, "$.owner.login", _STR),
               _is(it, "$.license", _OBJ), _is(it, "$.license.spdx_id", _STR)]
    return " AND ".join(checks)


def search_body_decodes(body: str) -> str:
    """DuckDB predicate: the search body decodes by the typed rule."""
    items = (f"({_t(body, '$.items')} = 'NULL' OR ({_t(body, '$.items')} = 'ARRAY' AND coalesce(list_bool_and("
             f"list_transform(json_extract({body}, '$.items[*]'), lambda it: {_item_checks('it')})), true)))")
    checks = [f"json_type({body}) = 'OBJECT'", _is(body, "$.total_count", _INT),
              _is(body, "$.incomplete_results", _BOOL), items]
    return f"(CASE WHEN json_valid({body}) THEN ({' AND '.join(checks)}) ELSE false END)"
