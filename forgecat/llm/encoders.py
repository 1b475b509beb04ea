"""Whole texts to the ids of a byte-level BPE tokenizer, quickly.

The ids are those of the ``tokenizers`` library for the same file. Most words
of a corpus recur, so ids are kept per word: the split rule of byte-level BPE
never joins text across a single space, which makes the ids of a text the ids
of its space-led words one after the other."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From here on Unicode grew after the split rule's tables were made.
FIRST_LATE_CHARACTER = "԰"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks. ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Spaced(Exception):
    """White space that a split at single spaces and line ends would cut."""


class ByteLevelEncoder(dict):
    """Keeps the ids (as little-endian 32-bit bytes) of up to LIMIT words."""

    LIMIT = 700_000

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self.special = tuple(t.content for t in self.library.get_added_tokens_decoder().values())
        letters = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        self.core = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.marks = {c: self._ids(c) for c in ".,;:!?|)"}

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as 32-bit numbers; null counts as empty."""
        if not text:
            return np.empty(0, np.uint32)
        try:
            if ("\n\n\n" in text or "\n " in text or " \n" in text or text.endswith("\n\n")
                    or any(s in text for s in self.special)):
                raise _Spaced
            first, *rest = text.replace("\n", " \n").split(" ")
            return np.frombuffer(b"".join([self._ids(first), *map(self.__getitem__, rest)]), np.uint32)
        except _Spaced:
            return np.frombuffer(self._ids(text), np.uint32)

    def __missing__(self, word: str) -> bytes:
        """Ids of a word with the space before it, or with its line end."""
        inner = word.removeprefix("\n")
        if not word or inner and (inner[0].isspace() or inner[-1].isspace()):
            raise _Spaced
        if len(self) >= self.LIMIT:
            self.clear()
        if word[0] == "\n":
            ids = self._ids(word)
        elif word[-1] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self._ids(" " + word)
        self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        if not text.isascii() and max(text) >= FIRST_LATE_CHARACTER or "<" in text and any(
                s in text for s in self.special):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.core.encode_ordinary(text)
        return array("I", ids).tobytes()


def byte_letters() -> str:
    """The character that stands for each of the 256 bytes in a vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    letters = "".join(chr(b if b in own else next(other)) for b in range(256))
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    return letters
