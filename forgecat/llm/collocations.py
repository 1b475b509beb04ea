"""Phrase collocations, counted in stripes: next-word counters per prefix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgecat.llm.common import staged

#: Characters that end a piece. Phrases stay within pieces, whose words are
#: parted by blanks and tabs.
PIECE_ENDS = ".,;:!?\n\x0b\f\r"
#: Stands for the end of a piece among words. No UTF-8 text holds this byte.
END = b"\xff"
_ENDS = bytes(255 if chr(b) in PIECE_ENDS else b for b in range(256))
#: Words that a task counts before it hands on their stripes.
COUNTED = 1 << 20
#: A word's stripe is cut into parts of about this many occurrences or more, so
#: that no more than MOST_CUT words have a cut one.
PART_WORDS, MOST_CUT = 20_000, 1 << 16
#: A pair of words with this many parts each can fill several by itself, so its
#: third words are dealt out too.
HEAVY_PARTS = 16


def _language() -> Column:
    return F.coalesce("lang", F.lit("und"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, its occurrences; A-Z in lower case."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.explode(F.split(text, r"[ \t.,;:!?\n\x0b\f\r]+"))
    return (docs.select(_language().alias("lang"), words.alias("word")).where("word <> ''")
            .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))


def numbered_words(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, bytes]:
    """``word_counts`` with a 64-bit hash per word and language as ``id``, and
    the suffix it takes. A longer suffix is tried until no two ids are equal,
    so the ids stand for the words exactly."""
    words, suffix = staged(spark, word_counts(docs), "words"), b""
    while True:
        name = F.concat(F.encode("lang", "UTF-8"), F.lit(END), F.encode("word", "UTF-8"), F.lit(suffix))
        numbered = words.withColumn("id", F.xxhash64(name))
        if numbered.groupBy("id").count().where("count > 1 or id = 0").isEmpty():
            return numbered, suffix
        suffix += END


class Numbers(dict):
    """Numbers the words of a language; ``ids`` has the id of each number."""

    def __init__(self, lang: str, suffix: bytes, ids: list[int]):
        super().__init__({END: 0})
        self.prefix, self.suffix, self.ids = lang.encode() + END, suffix, ids

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.ids)
        self.ids.append(xxhash.xxh64_intdigest(self.prefix + word + self.suffix, 42))
        return number


def stripes(tokens: np.ndarray, starts: int, ids: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next-word counters, two words deep, of the first ``starts`` tokens.

    A token is a place in ``ids``; 0 ends a piece. Returns the first word and
    part of each stripe, where its entries start, and all entries: second
    word, third word (0: none) and count."""
    present, tokens = np.unique(np.append(tokens, [0, 0]), return_inverse=True)
    ids, parts, n = ids[present], parts[present], len(present)
    first, second, third = tokens[:-2][:starts], tokens[1:-1][:starts], tokens[2:][:starts]
    # Numbers are dense here, so three of them fit one 64-bit number.
    runs = ((first * n + second) * n + np.where(second > 0, third, 0))[(first > 0) & (second > 0)]
    runs, counts = np.unique(runs, return_counts=True)
    first, second, third = runs // n // n, runs // n % n, runs % n
    dealt = ids.view(np.uint64)[second] >> np.uint64(17)
    heavy = np.minimum(parts[first], parts[second]) >= HEAVY_PARTS
    dealt = np.where(heavy, dealt ^ ids.view(np.uint64)[third] >> np.uint64(11), dealt)
    part = (dealt % parts[first].astype(np.uint64)).astype(np.int64)
    order = np.lexsort((part, first))
    first, second, third, part, counts = (a[order] for a in (first, second, third, part, counts))
    new = np.flatnonzero(_changes(first, part))
    return ids[first[new]], part[new], np.append(new, len(first)), ids[second], ids[third], counts.astype(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


def merged(first: np.ndarray, part: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, least: int,
           heavy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up the entries of stripes.

    Returns the phrases of two words (third 0) and of three that occur
    ``least`` times, their counts and, for pairs, the count of the most
    frequent longer phrase. A pair of two ``heavy`` words may go on in other
    parts, so its share is returned whatever it is."""
    if not len(n):
        return first, second, third, n, n
    order = np.lexsort((third, second, part, first))
    first, part, second, third, n = (a[order] for a in (first, part, second, third, n))
    pair, run = np.flatnonzero(_changes(first, part, second)), np.flatnonzero(_changes(first, part, second, third))
    totals, counts = np.add.reduceat(n, pair), np.add.reduceat(n, run)
    counts = np.where((third[run] != 0) & (counts >= least), counts, 0)
    longer = np.maximum.reduceat(counts, np.searchsorted(run, pair))
    pairs = (totals >= least) | (np.isin(first[pair], heavy) & np.isin(second[pair], heavy))
    longer, totals, pair, run, counts = longer[pairs], totals[pairs], pair[pairs], run[counts > 0], counts[counts > 0]
    at = np.concatenate([pair, run])
    return (first[at], second[at], np.concatenate([np.zeros(len(pair), np.int64), third[run]]),
            np.concatenate([totals, counts]), np.concatenate([longer, np.zeros(len(run), np.int64)]))


def phrase_counts(docs: DataFrame, words: DataFrame, suffix: bytes, least: int) -> DataFrame:
    """Phrases of two and three words that occur ``least`` times or more.

    Word ids ``a``, ``b`` and ``c`` (0 in pairs), the count ``f`` and, for
    pairs, ``after``: the count of the most frequent phrase of three words
    that starts with it.

    Every task keeps a counter of next words for each first word that it
    reads. These stripes meet by first word and are merged entry by entry; one
    structure so gives the extensions of a prefix, its total and its most
    frequent extension. Stripes of frequent words are cut into parts by the
    next word, so no task gets all of a hot word."""
    total = words.agg(F.sum("n")).first()[0] or 0
    size = max(PART_WORDS, -(-total // MOST_CUT))
    cut = {r.id: -(-r.n // size) for r in words.where(F.col("n") > size).select("id", "n").collect()}
    heavy = np.array([i for i, n in cut.items() if n >= HEAVY_PARTS], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, texts, waiting = [0], {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if lang not in numbers:
                    numbers[lang] = Numbers(lang, suffix, ids)
                own = (text or "").encode().lower().translate(_ENDS).replace(END, b" \xff ").split()
                own.append(END)
                texts.append(np.fromiter(map(numbers[lang].__getitem__, own), np.int64, len(own)))
                waiting += len(own)
                if waiting >= COUNTED:
                    yield from handed_on(ids, texts)
                    ids, numbers, texts, waiting = [0], {}, [], 0
        if waiting:
            yield from handed_on(ids, texts)

    def handed_on(ids: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        names, tokens = np.array(ids, np.uint64).view(np.int64), np.concatenate(texts)
        parts = np.fromiter((cut.get(i, 1) for i in names.tolist()), np.int64, len(names))
        for start in range(0, len(tokens), COUNTED):
            first, part, at, *entries = stripes(tokens[start:start + COUNTED + 2], COUNTED, names, parts)
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(e)) for e in entries]
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(part), *lists], ["first", "part", "second", "third", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            new = np.flatnonzero(_changes(batch["first"].to_numpy(), batch["part"].to_numpy()))
            if len(new) > 1:
                yield sums([*rest, batch.slice(0, new[-1])])
                rest = []
            rest.append(batch.slice(new[-1]))
        if rest:
            yield sums(rest)

    def sums(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        row = np.repeat(np.arange(len(table)), table["n"].value_lengths().to_numpy())
        entries = [table[c].flatten().to_numpy() for c in ("second", "third", "n")]
        found = merged(table["first"].to_numpy()[row], table["part"].to_numpy()[row], *entries, least, heavy)
        return pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["a", "b", "c", "f", "after"])

    counted = docs.select(_language().alias("lang"), "text").mapInArrow(
        count, "first long, part long, second array<long>, third array<long>, n array<long>")
    return (counted.repartition("first", "part").sortWithinPartitions("first", "part")
            .mapInArrow(merge, "a long, b long, c long, f long, after long")
            .groupBy("a", "b", "c").agg(F.sum("f").alias("f"), F.max("after").alias("after")).where(F.col("f") >= least))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are ignored, and every row counts, repeated or not. Phrases are
    two or three words in a row within a piece (see PIECE_ENDS) that occur
    ``least`` times. A phrase falls into two parts at each cut; the cut with
    the lowest ``floor(1000000 * a * a / (l * r))`` is its ``score``, where
    ``a``, ``l`` and ``r`` count the phrase and both parts. Phrases inside a
    longer one with ``covered`` percent of their count are left out. Equal
    scores rank by count, then by text. ``n`` counts the language's words."""
    words, suffix = numbered_words(spark, docs)
    phrases = staged(spark, phrase_counts(docs, words, suffix, least), "phrases")
    known = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("c = 0"), phrases.where("c <> 0")
    before = triples.groupBy(F.col("b").alias("a"), F.col("c").alias("b")).agg(F.max("f").alias("before"))

    def word(place: str, *more: str) -> DataFrame:
        return known.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"),
                            F.col("n").alias(f"n_{place}"), *more)

    def score(left: str, right: str) -> Column:
        exact = [f"cast({c} as decimal(14,0))" for c in ("f", "f", left, right)]
        return F.expr("{} * {} * 1000000BD div ({} * {})".format(*exact))

    two = (pairs.join(before, ["a", "b"], "left")
           .where(F.greatest("after", F.coalesce("before", F.lit(0))) * 100 < F.col("f") * covered)
           .join(word("a", "lang"), "a").join(word("b"), "b")
           .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("f").alias("a"),
                   F.col("n_a").alias("l"), F.col("n_b").alias("r"), score("n_a", "n_b").alias("score")))
    three = (triples.join(pairs.select("a", "b", F.col("f").alias("n_ab")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("n_bc")), ["b", "c"])
             .join(word("a", "lang"), "a").join(word("b"), "b").join(word("c"), "c")
             .withColumn("one", score("n_a", "n_bc")).withColumn("two", score("n_ab", "n_c"))
             .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("f").alias("a"),
                     F.expr("if(one <= two, n_a, n_ab)").alias("l"), F.expr("if(one <= two, n_bc, n_c)").alias("r"),
                     F.least("one", "two").alias("score")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
