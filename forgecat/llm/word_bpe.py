"""Encoding with word-end BPE vocabularies by dynamic programming."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgecat.llm.encoders import byte_letters

WORD_END = "</w>"
#: Stands for the word end while matching; no vocabulary character.
END = "\x00"
NEVER = 1 << 60
#: Documents that a task encodes or decodes before it hands on the results.
HANDED_ON = 256
#: Words of ASCII and Latin letters take a short way through normalisation
#: and splitting if their lower-case form is made of PIECES alone, which holds
#: for LOWERED; all others go through the library's.
COMMON = re.compile("[!-~\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+")
LOWERED = re.compile("[!-@\\[-~\xdf-\xf6\xf8-\u024f]+")
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\u024f]+|[0-9]|[!-/:-@\\[-`{-~]+")
LETTERS = byte_letters()


def letters_of(piece: str) -> str:
    """The characters that stand for the bytes of ``piece``."""
    return piece if piece.isascii() else piece.encode().decode("latin-1").translate(LETTERS)


class WordEncoder(dict):
    """Ids of texts under a BPE vocabulary whose last tokens carry a word end.

    For every prefix of a word exactly one token can end its encoding. It is
    among the vocabulary entries that are suffixes of the prefix, which an
    automaton over the vocabulary reports in one pass, and it is the one that
    is compatible with the last token of the prefix before it: merging the
    two tokens' text afresh must not join anything across their boundary. So
    one last token per prefix is stored, and following them back from the end
    gives the ids, in time linear in the word, however long.

    Words recur, so the ids of up to LIMIT words are kept, and those of up to
    PIECES_LIMIT pieces that words are made of."""

    LIMIT = 700_000
    PIECES_LIMIT = 100_000

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.ids = model["vocab"]
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.made = {self.ids[a + b]: (self.ids[a], self.ids[b], r) for r, (a, b) in enumerate(pairs)}
        self.match = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if token not in self.special:
                text = token.removesuffix(WORD_END) + END if token.endswith(WORD_END) and token != WORD_END else token
                self.match.add_word(text, (len(text), i))
        self.match.make_automaton()
        self.right_edges, self.left_edges, self.compatible = {}, {}, {}
        self.pieces = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as 32-bit numbers; null counts as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids = array("i", self._word(word)).tobytes()
        return ids

    def _word(self, word: str) -> list[int]:
        for special, i in self.special.items():
            if special in word:
                before, _, after = word.partition(special)
                return [*self._word(before), i, *self._word(after)]
        if COMMON.fullmatch(word) and LOWERED.fullmatch(lowered := word.lower()):
            return [i for piece in PIECES.findall(lowered) for i in self._piece(letters_of(piece))]
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [i for piece, _ in pieces for i in self._piece(piece)]

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= self.PIECES_LIMIT:
                self.pieces.clear()
            ids = self.pieces[piece] = self._last_tokens(piece + END)
        return ids

    def _last_tokens(self, text: str) -> list[int]:
        n, fits = len(text), self.compatible
        last, starts = [-1] * (n + 1), [0] * (n + 1)
        for end, (length, token) in self.match.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                left = last[start]
                if left < 0:
                    continue
                fit = fits.get((left, token))
                if not (self._fits(left, token) if fit is None else fit):
                    continue
            last[end], starts[end] = token, start
        ids, at = [], n
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _fits(self, left: int, right: int) -> bool:
        if len(self.compatible) >= self.LIMIT:
            self.compatible.clear()
        fit = self.compatible[left, right] = not any(
            (r := self.rank.get((a, b))) is not None and r < until_a and r <= until_b
            for a, until_a in self._edges(left, 1, self.right_edges)
            for b, until_b in self._edges(right, 0, self.left_edges))
        return fit

    def _edges(self, token: int, side: int, kept: dict) -> list[tuple[int, int]]:
        """The symbols that stand at one side of a token while it is merged,
        each with the rank of the merge that ends it."""
        edges = kept.get(token)
        if edges is None:
            edges, until, at = [], NEVER, token
            while True:
                edges.append((at, until))
                if at not in self.made:
                    break
                until, at = self.made[at][2], self.made[at][side]
            kept[token] = edges
        return edges


def encoded(text: Column, tokenizer_json: str) -> Column:
    """Ids of ``text`` as the tokenizer file gives them without special
    tokens added; an empty array for null and empty texts."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_json)
        for batch in parts(batches):
            ids = [encoder.encode(t) for t in batch.to_pylist()]
            yield lists(ids)

    return encode(text)


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """Text of ``ids`` as the library decodes them when the file names no
    decoder: token strings joined by spaces."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = Tokenizer.from_str(tokenizer_json)
        strings = [library.id_to_token(i) for i in range(library.get_vocab_size())]
        for batch in parts(batches):
            flat, ends = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum(
                batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            yield pa.array((" ".join(map(strings.__getitem__, flat[a:b].tolist())) for a, b in zip([0, *ends], ends)),
                           pa.string())

    return decode(ids)


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in short slices, so that a task never holds the results of
    thousands of long documents at once."""
    for batch in batches:
        for start in range(0, len(batch), HANDED_ON):
            yield batch.slice(start, HANDED_ON)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """A list array that takes over the numbers without converting each."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32, copy=False))
