"""Token ids in Arrow files of equal-length sequences."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgecat.llm.common import staged
from forgecat.llm.encoders import ByteLevelEncoder


class SequenceFile:
    """One Arrow file: record batches of ``tokens`` and ``mask``, both lists
    of fixed size, uncompressed, so that a reader can map the file and address
    any token by arithmetic. The mask is false where the last sequence is
    filled up."""

    def __init__(self, folder: str, length: int, rows: int, kind: np.dtype):
        self.length, self.rows, self.kind = length, rows, np.dtype(kind)
        self.store, path = fs.FileSystem.from_uri(folder)
        self.store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.arrow"
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(self.kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.store.open_output_stream(f"{path}/{self.name}")
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.count, self.total = [], 0, 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids; returns where they start in the file."""
        start = self.total
        self.waiting.append(ids.astype(self.kind))
        self.count += len(ids)
        self.total += len(ids)
        if self.count >= self.rows * self.length:
            self._write(self.count // (self.rows * self.length) * self.rows * self.length)
        return start

    def _write(self, n: int) -> None:
        flat = np.concatenate(self.waiting)
        for at in range(0, n, self.rows * self.length):
            part = flat[at:min(n, at + self.rows * self.length)]
            sequences = -(-len(part) // self.length)
            tokens = np.zeros(sequences * self.length, self.kind)
            tokens[:len(part)] = part
            mask = np.arange(len(tokens)) < len(part)
            self.out.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (tokens, mask)],
                schema=self.schema))
        self.waiting, self.count = [flat[n:]], len(flat) - n

    def close(self) -> None:
        if self.count:
            self._write(self.count)
        self.out.close()
        self.sink.close()


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      length: int = 2048, rows: int = 256) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``folder`` in
    ascending ``doc_id`` order (null first), each document followed by
    ``end_id``. Null and empty texts are just the end id; a document may span
    sequences.

    Returns the index, one row per document: ``doc_id``, ``file``, ``first``
    (its place in the file), ``n_tokens`` and ``start`` (ids of all documents
    before it). Documents are dealt by ranges of ``doc_id``; each task writes
    one file of its own under a new name, and only files of finished tasks
    are in the index, so lost or repeated tasks do no harm. ``folder`` must
    be one that every executor reaches through ``pyarrow.fs``."""
    size = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    kind = np.uint16 if size < 1 << 16 else np.uint32

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, encoder, end = None, None, np.array([end_id], np.uint32)
        for batch in batches:
            if out is None:
                out, encoder = SequenceFile(folder, length, rows, kind), ByteLevelEncoder(tokenizer_json)
            ids = [np.concatenate([encoder.encode(t), end]) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "file": out.name, "first": [out.add(i) for i in ids],
                                "n_tokens": [len(i) for i in ids]})
        if out:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = staged(spark, ordered.mapInPandas(write, "doc_id long, file string, first long, n_tokens long"), "index")
    before = F.coalesce(F.sum("n").over(Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min(F.struct("doc_id")).alias("least"))
             .select("file", before.alias("before")))
    return index.join(files, "file").select("doc_id", "file", "first", "n_tokens",
                                            (F.col("before") + F.col("first")).alias("start"))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``ids``: each document's ids read from the files, as
    little-endian unsigned 32-bit numbers in a binary column."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, parts = None, []
        for batch in batches:
            ids = []
            for file, first, n in zip(batch["file"], batch["first"], batch["n_tokens"]):
                if file != name:
                    name, parts = file, _batches(store, f"{path}/{file}")
                ids.append(_slice(parts, first, n).astype("<u4").tobytes())
            yield batch.assign(ids=ids)

    near = index.repartition("file").sortWithinPartitions("file", "first")
    return near.mapInPandas(read, "doc_id long, file string, first long, n_tokens long, start long, ids binary")


def _batches(store: fs.FileSystem, path: str) -> list[np.ndarray]:
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    reader = pa.ipc.open_file(source)
    return [reader.get_batch(i).column("tokens").flatten().to_numpy() for i in range(reader.num_record_batches)]


def _slice(parts: list[np.ndarray], first: int, n: int) -> np.ndarray:
    step, out = len(parts[0]), []
    while n > 0:
        part = parts[first // step][first % step:first % step + n]
        out.append(part)
        first, n = first + len(part), n - len(part)
    return out[0] if len(out) == 1 else np.concatenate(out)
