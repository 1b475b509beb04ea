"""Short license notices in texts, found despite a few wrong characters."""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case, digits and all bytes of other characters;
#: anything else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase in parts of (text, characters that may be wrong). The parts
    that tell licenses apart, names and versions, allow none."""

    label: str
    parts: tuple[tuple[str, int], ...]

    @property
    def phrase(self) -> bytes:
        return "".join(text for text, _ in self.parts).encode()

    @property
    def errors(self) -> int:
        return sum(n for _, n in self.parts)


def _versioned(label: str, name: str, version: str) -> Notice:
    return Notice(label, ((f"{name} license version ", 2), (version, 0)))


NOTICES = (
    Notice("mit", (("under the ", 1), ("mit", 0), (" license", 1))),
    _versioned("apache-2", "apache", "2"),
    Notice("cc-by-nc", (("cc by nc", 0),)),
    _versioned("gpl-2", "gnu general public", "2"),
    _versioned("gpl-3", "gnu general public", "3"),
    _versioned("lgpl-3", "gnu lesser general public", "3"),
    _versioned("mpl-2", "mozilla public", "2"),
    Notice("bsd-3-clause", (("bsd 3 clause", 0), (" license", 1))),
)


class Searcher:
    """Finds the notices in one text at a time."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.plans = []
        for notice in notices:
            phrase, pieces = notice.phrase, notice.errors + 1
            cuts = [len(phrase) * i // pieces for i in range(pieces + 1)]
            seeds = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
            fuzzy = "".join(f"(?:{regex.escape(text, special_only=True)})" + f"{{e<={n}}}" * (n > 0)
                            for text, n in notice.parts)
            self.plans.append((notice, phrase, seeds, regex.compile(f"(?b) {fuzzy} ".encode())))

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """Number of words, and (label, first word, end word, edits, text)
        of every place, exact ones first for each notice."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        joined = b" " + b" ".join(words) + b" "
        found = []
        for notice, phrase, seeds, pattern in self.plans:
            starts = sorted({p - offset for offset, seed in seeds for p in _places(joined, seed)})
            spans = [(s, s + len(phrase)) for s in starts
                     if s > 0 and joined[s - 1:s + len(phrase) + 1] == b" " + phrase + b" "]
            edits = [0] * len(spans)
            taken = list(spans)
            slack = notice.errors
            for s in starts if slack else ():
                # Search only between the notices already found.
                after = bisect(taken, s, key=itemgetter(0))
                low = max(0, s - slack - 1, taken[after - 1][1] if after else 0)
                high = min(s + len(phrase) + slack + 1, taken[after][0] if after < len(taken) else len(joined))
                if high - low < len(phrase) - slack + 2:
                    continue
                if m := pattern.search(joined, low, high):
                    insort(taken, span := (m.start() + 1, m.end() - 1))
                    spans.append(span)
                    edits.append(sum(m.fuzzy_counts))
            at, word, words_before = 0, -1, {}
            for a, _ in taken:
                word += joined.count(b" ", at, a)
                at, words_before[a] = a, word
            for (a, b), n in zip(spans, edits):
                first = words_before[a]
                found.append((notice.label, first, first + joined.count(b" ", a, b) + 1, n,
                              joined[a:b].decode("utf-8", "replace")))
        return len(words), found


def _places(text: bytes, seed: bytes) -> Iterator[int]:
    at = text.find(seed)
    while at >= 0:
        yield at
        at = text.find(seed, at + 1)


SCHEMA = ("n_words long, notices array<struct<label:string,first_word:long,end_word:long,edits:int,"
          "score:double,text:string>>")


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` for every row of ``docs``.

    Words are runs of digits, ASCII letters (case ignored) and non-ASCII
    characters; a notice is a place where the words of a phrase stand in a
    row, whatever separates them, with its label, word span, number of wrong
    characters, ``score`` (1 for an exact place) and text.

    A phrase with up to k errors is cut into k + 1 pieces, one of which must
    be intact. Plain search for the pieces gives candidate places, and only
    there does a bounded-error pattern run. Null and empty texts have no
    words and no notices. Rows are independent: no shuffle."""
    lengths = {n.label: len(n.phrase) for n in notices}

    @F.pandas_udf(SCHEMA)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searcher = Searcher(notices)
        for batch in texts:
            rows = []
            for text in batch:
                n, found = searcher.find(text)
                rows.append((n, [(label, a, b, edits, 1 - edits / lengths[label], words)
                                 for label, a, b, edits, words in found]))
            yield pd.DataFrame(rows, columns=["n_words", "notices"])

    return docs.select("doc_id", search("text").alias("_found")).select("doc_id", "_found.*")
