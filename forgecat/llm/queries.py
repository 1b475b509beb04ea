"""Training-data jobs over a folder of stored tables.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``conversations`` and ``labels`` (one ``<name>.parquet``
each) and returns the job's result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgecat.llm.cap_filters import near_duplicate_vectors
from forgecat.llm.chat_tree import packed_conversations, read_conversations
from forgecat.llm.collocations import collocations
from forgecat.llm.common import table
from forgecat.llm.encoders import tokenizer_file
from forgecat.llm.exact_dedup import exact_duplicates
from forgecat.llm.hard_negatives import hard_negatives
from forgecat.llm.licenses import license_notices
from forgecat.llm.line_quality import fit_line_model, quality_score
from forgecat.llm.mixing import mix
from forgecat.llm.pseudonyms import with_pseudonyms
from forgecat.llm.repeated_passages import without_repeated_passages
from forgecat.llm.shingle_join import near_duplicate_texts
from forgecat.llm.token_files import read_token_files, write_token_files
from forgecat.llm.word_bpe import decoded, encoded
from forgecat.session import run_folder

#: Notices whose exact places are counted one by one.
COUNTED_LICENSES = ("mit", "apache-2", "cc-by-nc")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document: labels of all notices found, the exact
    places of the most common licenses, and the best match's score."""
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["label"].isin(*COUNTED_LICENSES))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")
    starts = F.transform("exact", lambda n: n["first_word"])
    return (license_notices(table(spark, root, "documents")).withColumn("exact", exact)
            .select("doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels("exact").alias("base_labels"), labels("notices").alias("labels"),
                    F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
                    "notices"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_duplicates(spark, table(spark, root, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back from the packed
    sequences and summed up: turns, text under the loss mask, and length."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    back = read_conversations(packed_conversations(turns, tokenizer), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.array_join("answers", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length(masked).cast("long").alias("loss_chars"), F.sha2(masked, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


#: Documents of this score or more pass as good.
GOOD_SCORE = 0.3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document. A fifth of the labels, by a checksum
    of the document's id, stays out of the fit to measure it on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, root, "documents")
    model = fit_line_model(docs, table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark, table(spark, root, "embeddings"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicate_texts(spark, table(spark, root, "documents"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document under a word-end BPE vocabulary, decoded again;
    both as digests."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = (table(spark, root, "documents").select("doc_id", encoded(F.col("text"), tokenizer).alias("ids"))
            .withColumn("decoded", decoded(F.col("ids"), tokenizer)))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


#: Id written after each document in token files.
END_ID = 2


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to files of equal-length token sequences and read
    every document back from them."""
    folder = f"{run_folder(spark, 'llm')}/sequences"
    index = write_token_files(spark, table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"),
                                                  "file", "first")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mix(table(spark, root, "documents")).drop("source")


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms. The
    secret is ``key`` or the environment's PSEUDONYM_KEY. Without either a
    random one is drawn, so pseudonyms link documents of this run only."""
    secret = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    docs = with_pseudonyms(table(spark, root, "documents").select("doc_id", "text"), secret)
    return docs.select("doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), "replaced")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(spark, table(spark, root, "documents"))


def negatives_of_every_hundredth(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Hard negatives for one vector in a hundred and its five positives."""
    return hard_negatives(spark, vectors, F.col("vec_id") % 100 == 0)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 50 words or more that
    an earlier one has; the text as a digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return (without_repeated_passages(table(spark, root, "documents"))
            .select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")))
