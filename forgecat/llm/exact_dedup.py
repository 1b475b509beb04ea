"""Exact duplicates of whole texts, on DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.common import staged, unused

SPACES = " \t\n\x0b\f\r"
#: Texts sort by length first and id second, packed into one decimal so that
#: the winner is a fixed-width minimum (hash aggregation needs that).
_STEP = "20000000000000000000"
_SHIFT = "9223372036854775808"


def exact_duplicates(spark: SparkSession, docs: DataFrame, salts: int = 32,
                     digest: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of
    equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty, and empty texts form one group. The longest original
    text stays, then the smallest ``doc_id``; a row without id stays only if
    its group has no other. A repeated ``doc_id`` is one document: its rows
    carry the same marks. Other columns are ignored.

    Copies are combined in three stages that all group by digest and full
    content: within the task that read them, within one of ``salts`` salts
    (a property of the task, so a task sends one row per group), and over the
    salts. A text that fills a third of the table thus reaches no task more
    than ``salts`` times. ``digest`` replaces the SHA-256 of column ``body``
    in grouping; content is compared anyway."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.char_length(text).alias("points"),
                       F.translate(text, SPACES, "").alias("body"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("body", 256)) if digest is None else digest)
    order = F.expr(f"(2147483648 - points) * {_STEP}BD + "
                   f"coalesce(cast(doc_id as decimal(20,0)) + {_SHIFT}BD, 19000000000000000000BD)")
    salted = (rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .withColumn("first", order.cast("decimal(38,0)"))
              .groupBy("digest", "body", "salt").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n")))
    groups = (salted.groupBy("digest", "body").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
              .select("digest", F.xxhash64("body").alias("check"), "group_size",
                      F.expr(f"first % {_STEP}BD").alias("place"))
              .select("digest", "check", "group_size",
                      F.expr(f"if(place = 19000000000000000000BD, null, cast(place - {_SHIFT}BD as bigint))")
                      .alias("keep_id")))
    groups = staged(spark, groups, "text-groups")
    keys = rows.select("doc_id", "digest", F.xxhash64("body").alias("check"),
                       F.sha2("body", 256).alias("text_sha256") if digest is not None else
                       F.lower(F.hex("digest")).alias("text_sha256"))
    return (keys.join(groups, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    It has the ``doc_id`` that ``exact_duplicates`` keeps. Where a group has
    that id (or none) more than once, the longest of those rows stays. Only
    such repeats are grouped with their texts; all other rows stay in place."""
    body, text_of, id_of, rows_of = unused(docs, "body", "text_of", "id_of", "rows_of")
    kept = (exact_duplicates(spark, docs, salts).where("kept")
            .groupBy(F.unhex("text_sha256").alias(text_of), F.col("doc_id").alias(id_of)).agg(F.count(F.lit(1)).alias(rows_of)))
    kept = staged(spark, kept, "kept-texts")
    repeats = staged(spark, kept.where(F.col(rows_of) > 1), "repeated-texts")
    bare = F.translate(F.coalesce(F.col("text"), F.lit("")), SPACES, "")
    rows = docs.withColumn(body, F.unhex(F.sha2(bare, 256)))
    same = F.col("doc_id").eqNullSafe(F.col(id_of)) & (F.col(body) == F.col(text_of))
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.char_length("text"), "text"))
    return (rows.join(kept.where(F.col(rows_of) == 1), same, "left_semi").select(*docs.columns)
            .union(rows.join(repeats, same, "left_semi").groupBy(body).agg(longest.alias("row")).select("row.*")))
