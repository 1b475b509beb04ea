"""String lists stored as JSON text.

The catalog keeps ``topics``, ``eco_topics`` and ``eco_files`` as compact
JSON arrays of strings. A typed decoder reads NULL, the text ``null``, an
empty text, malformed text and a list holding a non-string element all as
the empty list, and a ``null`` element as the empty string. Order and
repeats are kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgecat.functions import json as J



def empty_string_list() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast(T.ArrayType(T.StringType()))


def decode_string_list(text: Column) -> Column:
    """JSON text to ``array<string>``; never NULL."""
    v = J.parse_whole(text)
    ok = J.kind(v).isin("ARRAY<STRING>", "ARRAY<VOID>")
    arr = F.try_variant_get(v, "$", "array<string>")
    return F.when(ok, F.transform(arr, lambda x: F.coalesce(x, F.lit("")))).otherwise(
        empty_string_list())


def clean_string_list(arr: Column) -> Column:
    """An already decoded list: NULL becomes [] and NULL elements ''."""
    return F.coalesce(F.transform(arr, lambda x: F.coalesce(x, F.lit(""))), empty_string_list())


def string_list(df_schema, name: str) -> Column:
    """Decode column ``name`` whatever its stored form (text or array)."""
    c = F.col(name)
    if isinstance(df_schema[name].dataType, T.ArrayType):
        return clean_string_list(c)
    return decode_string_list(c)


# Characters a web-safe JSON encoder writes as \u escapes although a plain
# JSON writer leaves them raw: <, >, &, LINE SEPARATOR, PARAGRAPH SEPARATOR.
_HTML_SAFE_ESCAPES = [
    ("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"),
    ("\u2028", "\\u2028"), ("\u2029", "\\u2029"),
]


def encode_string_list(arr: Column) -> Column:
    """``array<string>`` to compact JSON text; an empty or NULL list is the
    text ``null``, the stored form of an absent list."""
    text = F.to_json(arr)
    for raw, escaped in _HTML_SAFE_ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.when(F.size(arr) > 0, text).otherwise(F.lit("null"))
