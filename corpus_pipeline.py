"""From raw documents to token ids in five stages.

Each stage takes the session, the documents that the one before it kept and
the folder of stored tables. All but the last return the columns of
``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.common import staged, table
from forgecat.llm.encoders import tokenizer_file
from forgecat.llm.exact_dedup import drop_exact_duplicates
from forgecat.llm.line_quality import fit_line_model, quality_score
from forgecat.llm.mixing import mixed_documents
from forgecat.llm.queries import GOOD_SCORE
from forgecat.llm.shingle_join import drop_near_duplicates
from forgecat.llm.word_bpe import encoded


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line model does not reject."""
    model = fit_line_model(docs, table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_SCORE)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(spark, docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: texts that share four
    fifths of their five-word runs."""
    return drop_near_duplicates(spark, docs, percent=80, size=5)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the numbers that bring sources to their weights; one that
    is taken twice occurs twice."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents."""
    ids = encoded(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written once."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
