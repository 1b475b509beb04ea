"""Mixing sources to target weights in whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgecat.llm.common import unused

#: Most copies of one document in the mix.
MOST_REPEATS = 3
#: Words that the exact subset-sum fit places, tried in this order: the fewer,
#: the closer the mix stays to an even share of all sizes.
FIT_WORDS = (1 << 12, 1 << 16, 1 << 22)


def _content() -> Column:
    """Tells rows apart that have the same ``doc_id`` or none."""
    return F.xxhash64("source", "text")


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``content`` (a hash) and ``size``, the number of
    runs of characters other than ASCII white space (null text: 0)."""
    size = F.coalesce(F.expr(r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", _content().alias("content"), size.alias("size"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words per source.

    Sources in code point order (null last) take the weights in turn and
    share all words by them. No target exceeds ``repeats`` times its source;
    the excess goes to the other sources by weight. That is one water level:
    sources are filled in order of size per weight until the rest fit. Only
    the list of sources meets in one task."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    filled = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(filled), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    levels = (totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * repeats)
              .withColumn("fill", F.col("most") / F.col("weight")).withColumn("level", level))
    # Past the first source that fits, the levels only fall.
    final = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(every)
    return (levels.withColumn("final", final)
            .select("source", "source_size",
                    F.when(F.col("final").isNull() | (F.col("final") * F.col("weight") >= F.col("most")),
                           F.col("most").cast("double"))
                    .otherwise(F.col("final") * F.col("weight")).alias("target")))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as
    near below ``budget`` as possible.

    Every size first gives its share, rounded down, then sizes give one more
    in order of what rounding cost them; where long documents leave much, the
    sizes that still fit share that in the same way. Then some documents go
    back, and a bounded knapsack places their words and the rest exactly. It
    gets more words to place while it misses the budget, so a budget of up to
    the last of FIT_WORDS is always met as nearly as the sizes allow."""
    useful = sizes > 0
    take, left = _even_share(sizes, np.where(useful, counts, 0), max(int(budget), 0))
    best, least = take, left
    for words in FIT_WORDS:
        if not least:
            break
        kept, room = _given_back(sizes, take, left, words)
        more, missed = _knapsack(sizes, np.where(useful, counts - kept, 0), min(room, words))
        if missed + max(room - words, 0) < least:
            best, least = kept + more, missed + max(room - words, 0)
    return best


def _even_share(sizes: np.ndarray, counts: np.ndarray, left: int) -> tuple[np.ndarray, int]:
    """Documents taken evenly over sizes, and the words still to place."""
    take, spare = np.zeros(len(sizes), np.int64), counts
    while left and (total := int((sizes * spare).sum())):
        share = spare * (min(left, total) / total)
        more = np.minimum(np.floor(share).astype(np.int64), spare)
        left -= int((sizes * more).sum())
        for i in np.lexsort((sizes, -(share - more))):
            if more[i] < spare[i] and sizes[i] <= left:
                more[i] += 1
                left -= int(sizes[i])
        take += more
        spare = np.where(sizes <= left, counts - take, 0)
    return take, left


def _given_back(sizes: np.ndarray, take: np.ndarray, room: int, words: int) -> tuple[np.ndarray, int]:
    """``take`` without some documents, one of each size in turn, so that up to
    ``words`` words are to be placed."""
    kept, before = take.copy(), -1
    while room != before:
        before = room
        for i in np.flatnonzero((kept > 0) & (sizes > 0) & (sizes <= words - room)):
            if sizes[i] <= words - room:
                kept[i] -= 1
                room += int(sizes[i])
    return kept, room


def _knapsack(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, int]:
    """Documents whose words add up to the most that fits ``room``, and what
    is missing. Counts are tried in binary steps; each sum remembers the step
    that first reached it."""
    take, reached = np.zeros(len(sizes), np.int64), np.zeros(room + 1, bool)
    via, steps = np.zeros(room + 1, np.int32), []
    reached[0] = True
    for i in np.argsort(-counts, kind="stable"):
        spare, step = int(counts[i]), 1
        while spare > 0 and (words := int(sizes[i]) * min(step, spare)) <= room and not reached[room]:
            step = min(step, spare)
            new = np.flatnonzero(reached[:room + 1 - words] & ~reached[words:]) + words
            via[new], reached[new] = len(steps), True
            steps.append((i, step, words))
            spare, step = spare - step, step * 2
    at = int(np.flatnonzero(reached)[-1])
    missed = room - at
    while at:
        i, step, words = steps[via[at]]
        take[i] += step
        at -= words
    return take, missed


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17, buckets: int = 1024,
        repeats: int = MOST_REPEATS) -> DataFrame:
    """How much of each document a mix by source weights takes.

    One row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, the document's words in the
    mix (its size times 0 to ``repeats``). A source takes whole copies of
    itself as long as they fit; for the rest of its budget documents are
    counted by exact size, a subset-sum fit says how many of each size to
    take, and the seed says which: those first in the order of a hash of
    ``doc_id``, or of source and text where it is null. Documents without
    words take nothing. Reruns agree; rows that repeat a ``doc_id`` can
    differ. Other columns are ignored.

    Documents of one source and size are spread over ``buckets`` by hash, and
    only within a bucket are they ranked, so equal sizes in a hot source
    never meet in one task."""
    return _planned(docs, weights, seed, buckets, repeats).drop("content")


def _planned(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17, buckets: int = 1024,
             repeats: int = MOST_REPEATS) -> DataFrame:
    """What ``mix`` returns, with the ``content`` of each row."""
    sized = (with_sizes(docs).withColumn("draw", F.xxhash64(F.coalesce("doc_id", "content"), F.lit(seed)))
             .withColumn("bucket", F.shiftrightunsigned("draw", 32) % buckets))
    targets = source_targets(sized, weights, repeats).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    counts = sized.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    budget = F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    by_size = (counts.groupBy("source", "size").agg(F.sum("n").alias("n")).alias("c")
               .join(targets.withColumn("budget", budget).alias("t"), F.expr("c.source <=> t.source"))
               .select("c.source", "size", "n", "source_size", "target", "copies", "budget"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        more = fit_budget(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), int(group["budget"].iloc[0]))
        return group.assign(more=more)[["source", "size", "source_size", "target", "copies", "more"]]

    plan = by_size.groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, copies long, more long")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (counts.withColumn("before", before).alias("c")
            .join(plan.alias("p"), F.expr("c.source <=> p.source and c.size = p.size"))
            .select("c.source", "c.size", "bucket", "source_size", "target", "copies",
                    (F.col("more") - F.col("before")).alias("here")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id"))
    return (sized.withColumn("rank", rank).alias("d")
            .join(plan.alias("p"), F.expr("d.source <=> p.source and d.size = p.size and d.bucket = p.bucket"))
            .select("doc_id", "content", "d.source", "d.size", "source_size", "target",
                    (F.col("d.size") * (F.col("copies") + (F.col("rank") <= F.col("here")).cast("long")))
                    .alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Rows with the
    same ``doc_id`` (or none), source and text are taken equally often."""
    content, id_of, drawn, times, copy = unused(docs, "content", "id_of", "drawn", "times", "copy")
    taken = (_planned(docs, **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias(id_of), F.col("content").alias(drawn))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias(times)))
    same = F.col("doc_id").eqNullSafe(F.col(id_of)) & (F.col(content) == F.col(drawn))
    return (docs.withColumn(content, _content()).join(taken, same)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns))
