"""Strict JSON decoding on top of Spark's VARIANT type.

Spark's ``from_json`` is forgiving: it turns a number into a string field's
text and keeps decoding past a wrongly typed field. The catalog's feeds need
the stricter rule of a typed decoder: a known field of the wrong JSON kind
makes the whole document undecodable, and unknown fields are ignored. We
parse once into a VARIANT, check the JSON kind of each known field with
``schema_of_variant``, and only then cast to the typed struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON kinds as schema_of_variant reports them. An absent field has no kind
# (NULL); a JSON null is VOID.
INT_KINDS = ["BIGINT", "VOID"]
STRING_KINDS = ["STRING", "VOID"]
BOOL_KINDS = ["BOOLEAN", "VOID"]
STRING_LIST_KINDS = ["ARRAY<STRING>", "ARRAY<VOID>", "VOID"]


def parsing(df: DataFrame) -> DataFrame:
    """``df``, in a session that accepts objects with a repeated key (the last
    one counts), as the feeds may repeat fields that nobody reads."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_whole(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value, else NULL.

    The parser stops after the first value and ignores what follows. So the
    text is parsed as the first element of an array whose second one is a hash
    of the text: whatever is left over, or closes the array early, shows
    there, and no text holds its own hash."""
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return let(whole, lambda w: F.when(
        (F.try_variant_get(w, "$[1]", "long") == mark) & F.variant_get(w, "$[2]", "variant").isNull(),
        F.variant_get(w, "$[0]", "variant")))


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind at ``path``: 'BIGINT', 'STRING', 'OBJECT<...>', ... or NULL
    when the path is absent."""
    if path == "$":
        return F.schema_of_variant(v)
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def kind_in(v: Column, path: str, allowed) -> Column:
    """True when the field is absent or of one of the allowed kinds."""
    k = kind(v, path)
    return k.isNull() | k.isin(*allowed)


def is_number_kind(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def object_or_null(v: Column, path: str) -> Column:
    """True when the field is absent, null, or a JSON object."""
    k = kind(v, path)
    return k.isNull() | (k == "VOID") | k.startswith("OBJECT")


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def all_true(*conds: Column) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & F.coalesce(c, F.lit(False))
    return out


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Optimizer rules inline a projected column into every expression that
    uses it (a pushed-down filter, for instance), which would parse a large
    JSON text once per field check. Binding the parsed value as a lambda
    variable keeps it to one parse per row."""
    return F.element_at(F.transform(F.array(value), body), 1)
