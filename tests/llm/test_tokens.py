import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forgecat.llm.encoders import ByteLevelEncoder, tokenizer_file
from forgecat.llm.token_files import read_token_files, write_token_files
from forgecat.llm.word_bpe import WordEncoder, decoded, encoded
from forgecat.session import run_folder
from tests.llm.rows import SCHEMA, documents

PARTS = ["a", "the", "ing", " ", "  ", "\n", " \n", "\n ", "\t", "\xa0", "!", "'s", "'LL", "é", "ß", "İ", "Σ", "1", "23", "日本",
         "́", "\x00", "\x1c", "\x85", "😀", "<|endoftext|>", "<|startoftext|>", "oooo", "\r\n", "."]


def odd_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_ids_are_the_librarys():
    texts = [*odd_texts(8000), "ab" * 30_000, "!" * 3000, " " * 40, "\n" * 9]
    for encoder, name in ((ByteLevelEncoder, "byte_bpe_50k.json"), (WordEncoder, "word_bpe_49k.json")):
        own, library = encoder(tokenizer_file(name)), Tokenizer.from_str(tokenizer_file(name))
        for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert own.encode(text).tolist() == expected.ids, text[:80]


def test_every_character_below_cjk():
    characters = [chr(c) for c in range(0x3000)]
    texts = [*characters, *(f"ab{c}cd" for c in characters)]
    for encoder, name in ((ByteLevelEncoder, "byte_bpe_50k.json"), (WordEncoder, "word_bpe_49k.json")):
        own, library = encoder(tokenizer_file(name)), Tokenizer.from_str(tokenizer_file(name))
        ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [t for t, expected in zip(texts, ids) if own.encode(t).tolist() != expected] == []


def test_encode_and_decode_columns(spark):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(tokenizer)
    texts = [None, "", *odd_texts(200, 9)]
    df = documents(spark, texts).select("doc_id", encoded("text", tokenizer).alias("ids"))
    for r in df.withColumn("back", decoded("ids", tokenizer)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (ids, library.decode(ids, skip_special_tokens=False))


def test_token_files(spark):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(tokenizer)
    texts = [None, "", "word " * 5000, *odd_texts(60, 5)]
    folder = f"{run_folder(spark, 'token-files')}/out"
    index = write_token_files(spark, documents(spark, texts).repartition(5), folder, tokenizer, 2, length=16, rows=8)
    start = 0
    for r in read_token_files(index, folder).orderBy("doc_id").collect():
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    masked = 0
    for name in {r.file for r in index.select("file").collect()}:
        table = pa.ipc.open_file(pa.memory_map(f"{folder.removeprefix('file://')}/{name}")).read_all()
        assert table.schema.field("tokens").type == pa.list_(pa.uint16(), 16)
        masked += sum(map(sum, table.column("mask").to_pylist()))
    assert masked == start
    assert write_token_files(spark, spark.createDataFrame([], SCHEMA), f"{folder}-none", tokenizer, 2).count() == 0
