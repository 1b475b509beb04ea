import datetime as dt

import pytest
from pyspark.sql import functions as F
from forgecat.functions.lists import decode_string_list, encode_string_list
from forgecat.sources import search_pages as SP
from forgecat.sources import tables as TB


def test_string_list_rules(spark):
    texts = ['["a",null]', '[1,"a"]', '[]', 'null', '', None, '["a"] x', '"abc"', '["x"',
             '["A","a","a"]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_string_list(F.col("t"))).collect()]
    assert got == [["a", ""], [], [], [], [], [], [], [], [], ["A", "a", "a"]]


def test_text_lists_round_trip(spark):
    # Made-up topic names with characters a web-safe encoder escapes.
    lists = [["a<b", "c&d", "q\"x", "back\\slash"], [], ["é", " "]]
    df = spark.createDataFrame([(x,) for x in lists], "l array<string>")
    enc = df.select(encode_string_list(F.col("l")).alias("t"))
    texts = [r[0] for r in enc.collect()]
    assert texts[0] == '["a\\u003cb","c\\u0026d","q\\"x","back\\\\slash"]'
    assert texts[1] == "null"
    back = enc.select(decode_string_list(F.col("t"))).collect()
    assert [r[0] for r in back] == lists


def test_conform_is_idempotent(spark, sf001):
    once = TB.TableSet(spark, sf001).repos()
    twice = TB.conform_repos(once)
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in twice.schema]
    assert once.exceptAll(twice).count() == 0


def test_text_after_the_value_is_an_error(spark):
    lists = ['["a"] ["b"]', '["a"],["b"]', '["a"]]', '["a"]}', '["a"],7041', '["a"] ', ' ["a"]', '["a"], 7041]']
    df = spark.createDataFrame([(t,) for t in lists], "t string")
    assert [r[0] for r in df.select(decode_string_list(F.col("t"))).collect()] == [[]] * 5 + [["a"]] * 2 + [[]]
    pages = spark.createDataFrame(
        [(i, "q", 1, 1, 200, None, None, None, b) for i, b in enumerate([
            '{"total_count":1,"items":[{"id":5}]}', '{"total_count":1,"items":[{"id":5}]} junk}',
            '{"x":1,"x":2,"total_count":1,"items":[{"id":6}]}'])],
        "page_id bigint, query string, page int, attempt int, status int, retry_after_s int, reset_epoch_s bigint, "
        "fetched_at timestamp_ntz, body string")
    assert sorted(r["item_id"] for r in SP.parse_search_pages(pages).collect()) == [5, 6]
