import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from forgecat.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.rows import SCHEMA, documents, stored


def brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        text = r["text"] or ""
        groups[re.sub("[\x20\x09-\x0d]", "", text)].append((-len(text), r["doc_id"]))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(body.encode()).hexdigest())
            for body, g in groups.items() for _, i in g}


def result(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_odd_rows(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", " \r\f\x0b", " ab", "A b", "x" * 200_000, "x" * 199_999 + " x", "é𝄞", "é 𝄞"]
    docs = documents(spark, texts, first_id=-3)
    got = result(exact_duplicates(spark, docs))
    assert got == brute_force([r.asDict() for r in docs.collect()])
    assert drop_exact_duplicates(spark, docs).columns == docs.columns


def test_same_digest_different_content(spark):
    docs = documents(spark, ["one", "two", "o ne", "three"])
    got = result(exact_duplicates(spark, docs, digest=F.lit(b"same")))
    assert got == brute_force([r.asDict() for r in docs.collect()])


def test_clashing_columns_nulls_and_no_rows(spark):
    docs = documents(spark, ["a", "a"]).withColumn("digest", F.lit(1)).withColumn("body", F.lit("z")).withColumn("kept", F.lit(0))
    assert {i: r[:3] for i, r in result(exact_duplicates(spark, docs)).items()} == {0: (0, 2, True), 1: (0, 2, False)}
    assert exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    no_id = spark.createDataFrame([(None, "a", None, None, None), (5, "a", None, None, None)], SCHEMA)
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(spark, no_id).collect()} == {(None, 5, False), (5, 5, True)}


def test_stored_documents(spark, sf001, odd):
    for root in (sf001, odd):
        df, rows = stored(spark, root)
        assert result(exact_duplicates(spark, df)) == brute_force(rows)


def test_one_row_stays_of_repeated_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (5, "ab"), (3, "c"), (5, "c"), (7, "d"), (None, "d"), (None, "e"), (None, "e"), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text or "") for r in drop_exact_duplicates(spark, docs).collect()]
    assert sorted(kept, key=str) == [(3, "c"), (5, "a b"), (7, "d"), (8, ""), (None, "e")]
