"""Removal of passages that stand word for word in an earlier document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat.llm.common import WordHashes, mixed

#: Words that a task takes at a time.
TAKEN = 1 << 19
#: Buckets of hashes at least, and characters of text per bucket from there on.
BUCKETS, BUCKET_CHARS = 64, 400_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)

ROWS = "bucket int, reference boolean, ids array<long>, counts array<int>, hashes array<{}>, starts array<long>"


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on (0 where they end early)."""
    done, width, result, at = words, 1, np.zeros(len(words), np.uint64), 0
    while True:  # runs of 1, 2, 4 ... words, put together by the bits of the size
        if size & width:
            result = mixed(result * _STEP + _ahead(done, at) + np.uint64(width))
            at += width
        if at == size:
            return result
        done = mixed(done * _STEP + _ahead(done, width))
        width *= 2


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    if by < len(values):
        out[:len(values) - by] = values[by:]
    return out


class Slice:
    """The words of some documents in one array."""

    def __init__(self, ids: list[int], texts: list[list[bytes]], marks: list[int], hashes: WordHashes):
        self.marks = np.array(marks, np.int64)
        self.ids, self.lengths = np.array(ids, np.int64), np.fromiter(map(len, texts), np.int64, len(texts))
        self.words = np.concatenate([np.empty(0, np.uint64), *map(hashes.of, texts)])
        self.ends = np.cumsum(self.lengths)
        self.row = np.repeat(np.arange(len(ids)), self.lengths)
        self.place = np.arange(len(self.words)) - (self.ends - self.lengths)[self.row]

    def whole(self, size: int) -> np.ndarray:
        """Places from which a document has ``size`` words."""
        return self.place + size <= self.lengths[self.row]


def words_and_mark(text: str | None) -> tuple[list[bytes], int]:
    """Runs of anything but ASCII white space, and a checksum that tells apart
    the texts of one ``doc_id``; it stands above the 32 bits of a place."""
    whole = (text or "").encode("utf-8", "surrogatepass")
    return whole.split(), (zlib.crc32(whole) >> 1) << 32


def _dealt(part: Slice, at: np.ndarray, buckets: np.ndarray, hashes: np.ndarray, reference: bool, starts: bool) -> pa.RecordBatch:
    """Places ``at`` of a slice as one row per bucket, grouped by document."""
    order = np.argsort(buckets[at], kind="stable")
    at = at[order]
    bucket, row = buckets[at], part.row[at]
    new_run = np.ones(len(at), bool)
    new_run[1:] = (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1])
    runs = np.flatnonzero(new_run)
    new = np.flatnonzero(np.diff(bucket, prepend=-1))
    by_run = pa.array(np.append(np.searchsorted(runs, new), len(runs)), pa.int32())
    by_place = pa.array(np.append(new, len(at)), pa.int32())
    none = pa.nulls(len(new), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[new], pa.int32()), pa.array(np.full(len(new), reference)),
         pa.ListArray.from_arrays(by_run, pa.array(part.ids[row[runs]])),
         pa.ListArray.from_arrays(by_run, pa.array(np.diff(runs, append=len(at)), pa.int32())),
         pa.ListArray.from_arrays(by_place, pa.array(hashes[at])),
         pa.ListArray.from_arrays(by_place, pa.array(part.place[at] + part.marks[row])) if starts else none],
        ["bucket", "reference", "ids", "counts", "hashes", "starts"])


def seen_earlier(rows: DataFrame, report_references: bool) -> DataFrame:
    """Which hashes of ``rows`` a reference with a smaller id holds too.

    Returns ``id`` and ``found``, the hashes' starts or, without starts, bucket
    and hash in one number; with ``report_references`` also those of the
    references that were met. A bucket's references are held in a task, reduced
    to the smallest id per hash; all else passes by as a stream, so a passage in
    any number of documents costs one step for each."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, kept, index = None, [], None
        for batch in batches:
            for i in range(batch.num_rows):
                own, reference = batch["bucket"][i].as_py(), batch["reference"][i].as_py()
                if own != bucket:
                    if index and report_references:
                        yield met(bucket, kept, index)
                    bucket, kept, index = own, [], None
                values = {c: batch[c][i].values for c in ("ids", "counts", "hashes", "starts")}
                ids, counts = values["ids"].to_numpy(), values["counts"].to_numpy()
                hashes = values["hashes"].to_numpy()
                if reference:
                    kept.append((np.repeat(ids, counts), hashes))
                    continue
                index = index or indexed(kept)
                names, first, hit = index
                if not len(names):
                    continue
                at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                here = (names[at] == hashes) & (np.repeat(ids, counts) > first[at])
                if here.any():
                    hit[at[here]] = True
                    found = values["starts"].to_numpy()[here] if values["starts"] is not None else joined(own, hashes[here])
                    yield by_document(np.repeat(ids, counts)[here], found)
        if index and report_references:
            yield met(bucket, kept, index)

    def indexed(kept: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not kept:
            return np.empty(0), np.empty(0), np.empty(0)
        ids, hashes = map(np.concatenate, zip(*kept))
        order = np.lexsort((ids, hashes))
        names, at = np.unique(hashes[order], return_index=True)
        return names, ids[order][at], np.zeros(len(names), bool)

    def met(bucket: int, kept: list, index: tuple) -> pa.RecordBatch:
        names, _, hit = index
        out = []
        for ids, hashes in kept:
            here = hit[np.searchsorted(names, hashes)]
            out.append((ids[here], hashes[here]))
        ids, hashes = map(np.concatenate, zip(*out))
        return by_document(ids, joined(bucket, hashes))

    return (rows.repartition("bucket").sortWithinPartitions("bucket", F.desc("reference"))
            .mapInArrow(match, "id long, found array<long>"))


def joined(bucket: int | np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (np.asarray(bucket, np.int64) << np.int64(32)) | (hashes.astype(np.int64) & np.int64(0xFFFFFFFF))


def by_document(ids: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """One row per run of equal ids."""
    new = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[new], pa.int64()), pa.ListArray.from_arrays(pa.array(np.append(new, len(ids)), pa.int32()), pa.array(found, pa.int64()))],
        ["id", "found"])


def _slices(batches: Iterator[pa.RecordBatch], least: int, columns: tuple[str, ...] = ()) -> Iterator[tuple]:
    """Slices of documents of ``least`` words or more, with other columns."""
    hashes, taken, waiting = WordHashes(), [], 0
    for batch in batches:
        for i, text, *more in zip(batch["doc_id"].to_pylist(), batch["text"], *(batch[c] for c in columns)):
            words, mark = words_and_mark(text.as_py())
            if len(words) >= least:
                taken.append((i, words, mark, more))
                waiting += len(words)
            if waiting >= TAKEN:
                *own, more = zip(*taken)
                yield Slice(*own, hashes), more
                taken, waiting = [], 0
    if taken:
        *own, more = zip(*taken)
        yield Slice(*own, hashes), more


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id`` and ``starts``: the places (plus the text's mark) from which
    ``window`` words of a document stand in one with a smaller id too."""
    block = (window + 1) // 2  # every window holds a whole reference block
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = np.uint64(max(BUCKETS, -(-chars // BUCKET_CHARS)))
    high = np.uint64(32)
    named = docs.where("doc_id is not null").select("doc_id", "text")

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> high) * n_buckets >> high).astype(np.int64)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _slices(batches, window):
            hashes = run_hashes(part.words, block)
            buckets, short = bucket_of(hashes), hashes.astype(np.uint32).view(np.int32)
            whole = part.whole(block)
            yield _dealt(part, np.flatnonzero(whole & (part.place % block == 0)), buckets, short, True, False)
            yield _dealt(part, np.flatnonzero(whole), buckets, short, False, False)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, more in _slices(batches, window, ("anchors",)):
            hashes = run_hashes(part.words, block)
            known = joined(bucket_of(hashes), hashes.astype(np.uint32))
            ends = part.ends.tolist()
            near = np.zeros(len(known) + 1, np.int64)
            for start, end, (anchors,) in zip([0, *ends], ends, more):
                at = start + np.flatnonzero(np.isin(known[start:end], anchors.values.to_numpy()))
                np.add.at(near, np.maximum(at - (window - block), start), 1)
                np.add.at(near, at + 1, -1)
            at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & part.whole(window))
            exact = run_hashes(mixed(part.words + _STEP), window)
            buckets = bucket_of(run_hashes(part.words, window))
            for reference in (True, False):
                yield _dealt(part, at, buckets, exact.view(np.int64), reference, not reference)

    def gathered(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy(F.col("id").alias("doc_id")).agg(F.flatten(F.collect_list("found")).alias(name))

    anchors = gathered(seen_earlier(named.mapInArrow(blocks, ROWS.format("int")), True), "anchors")
    near = named.join(anchors, "doc_id").mapInArrow(windows, ROWS.format("long"))
    return gathered(seen_earlier(near, False), "starts")


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the passages that an earlier document has word for word.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``removed`` (spans of words, ``first`` and ``end``) and ``text``, the kept
    words joined by blanks. A word goes if ``window`` consecutive words around
    it also stand in a document with a smaller ``doc_id``; only the texts as
    given count. Words are runs of anything but ASCII white space. Null and
    short texts lose nothing. Rows without id lose nothing and take nothing
    from others. Rows with one ``doc_id`` are one document that may lose words
    only to smaller ids. Other columns are ignored.

    Blocks of half a window, side by side, are the reference index of a
    document, and the run of that length from every word on is looked up in
    it. Any repeated window holds a whole block, so none is missed. Hits are
    then extended: the whole windows around them are compared by a second,
    longer hash, and windows that overlap join to maximal repeats. Nothing is
    ever paired: a passage is compared with the smallest id that has it."""
    starts = repeated_windows(docs, window)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for i, text, found in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["starts"]):
                    (words, mark), spans = words_and_mark(text), []
                    places = np.unique(found.values.to_numpy()) - mark if found.is_valid else np.empty(0)
                    places = places[(places >= 0) & (places < len(words))]
                    if len(places):
                        cuts = np.flatnonzero(np.diff(places) > window) + 1
                        spans = [(int(own[0]), min(int(own[-1]) + window, len(words))) for own in np.split(places, cuts)]
                        for first, end in reversed(spans):
                            del words[first:end]
                    rows.append({"doc_id": i, "n_words": len(words) + sum(b - a for a, b in spans),
                                 "removed": [{"first": a, "end": b} for a, b in spans],
                                 "text": b" ".join(words).decode("utf-8", "replace")})
                yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("removed", pa.list_(span)), ("text", pa.string())])
    rows = docs.select("doc_id", "text")
    # Texts are dealt by id once for both joins: the same rows, the same shuffle.
    marked = (rows.where("doc_id is not null").join(starts, "doc_id", "left")
              .union(rows.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<long>"))))
    return marked.mapInArrow(kept, "doc_id long, n_words long, removed array<struct<first:long,end:long>>, text string")
