"""Chat conversations as token sequences that share their first turns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgecat.llm.encoders import ByteLevelEncoder

#: The control strings of the template: an instruction between [INST] and
#: [/INST] with its role on the first line, an answer between <s> and </s>.
ASK, ASK_END, ANSWER, ANSWER_END = "[INST]", "[/INST]", "<s>", "</s>"
#: A control string in a text gets one more backslash after its bracket than
#: it had, so that no text contains a control string and each can be undone.
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST\]|s>))")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST\]|s>))")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Opening, escaped text and closing of one turn."""
    if role == "assistant":
        return ANSWER, escape(text), ANSWER_END
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{ASK}{name}\n", escape(text), ASK_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(ANSWER, at):
            end = formatted.index(ANSWER_END, at)
            turns.append(("assistant", unescape(formatted[at + len(ANSWER):end])))
            at = end + len(ANSWER_END)
        else:
            end, line = formatted.index(ASK_END, at), formatted.index("\n", at)
            name = unescape(formatted[at + len(ASK):line])
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
            turns.append((role, unescape(formatted[line + 1:end])))
            at = end + len(ASK_END)
    return turns


NODES = ("array<struct<first:int,end:int,position:int,parent:int,answer_first:int,answer_end:int,"
         "attends:array<struct<first:int,end:int>>>>")
PACK = f"pack string, tokens array<int>, nodes {NODES}, conversations array<struct<conv_id:long,node:int>>"


class _Pack:
    """One sequence under construction: turns in depth-first order."""

    def __init__(self, encoder: ByteLevelEncoder):
        self.encoder, self.tokens, self.nodes, self.leaves = encoder, [], [], []
        self.size, self.path = 0, []  # path: (turn, node) of the last conversation

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            self.path.append((turn, self._node(turn, parent)))
        self.leaves.append((conv_id, self.path[-1][1] if self.path else -1))

    def _node(self, turn: tuple[str, str], parent: int) -> int:
        first, ends = self.size, []
        for part in turn_parts(*turn):
            self.tokens.append(ids := self.encoder.encode(part))
            self.size += len(ids)
            ends.append(self.size)
        answer = ends[:2] if turn[0] == "assistant" else (first, first)
        position, attends = 0, [(first, self.size)]
        if parent >= 0:
            up = self.nodes[parent]
            position = up[2] + up[1] - up[0]
            attends = [*up[6], (first, self.size)]
            if attends[-2][1] == first:
                attends[-2:] = [(attends[-2][0], self.size)]
        self.nodes.append((first, self.size, position, parent, *answer, attends))
        return len(self.nodes) - 1


def packed_conversations(turns: DataFrame, tokenizer_json: str, most_tokens: int = 1 << 16,
                         most_conversations: int = 1024) -> DataFrame:
    """Pack conversations (``conv_id``, ``turn``, ``role``, ``text``) into
    token sequences in which shared first turns stand once.

    A row is one sequence: its ``tokens``, its turns as ``nodes`` in
    depth-first order, and the node at which each conversation ends. A node
    has its token range, the ``position`` id of its first token (positions go
    on from the parent, not from the neighbour), the range of the answer's
    text (empty for other roles), and what its tokens may attend to: the
    ranges of its ancestors and itself, neighbours joined.

    Turns sort by ``turn``, equal ones by role and text; null turns come
    first; null roles and texts count as empty; repeated rows are turns.
    Conversations are sorted by their turns, which is the depth-first order of
    their prefix tree, and cut into sequences after ``most_tokens`` tokens or
    ``most_conversations`` conversations. A first turn that a third of all
    conversations share is thus repeated once per sequence, and no task needs
    to hold its whole subtree. Equal conversations are spread by ``conv_id``."""
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    talks = (turns.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("text"))))
                  .alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteLevelEncoder(tokenizer_json)
        now = _Pack(encoder)

        def finished() -> pd.DataFrame:
            name = f"{now.leaves[0][0]}-{len(now.leaves)}"
            tokens = np.concatenate([np.empty(0, np.uint32), *now.tokens]).astype(np.int32)
            return pd.DataFrame({"pack": [name], "tokens": [tokens], "nodes": [now.nodes], "conversations": [now.leaves]})

        for batch in batches:
            for conv_id, talk in zip(batch["conv_id"], batch["turns"]):
                if now.size >= most_tokens or len(now.leaves) >= most_conversations:
                    yield finished()
                    now = _Pack(encoder)
                now.add(None if pd.isna(conv_id) else int(conv_id), [(t["role"], t["text"]) for t in talk])
        if now.leaves:
            yield finished()

    ordered = talks.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInPandas(pack, PACK)


READ = ("conv_id long, turns array<struct<role:string,text:string>>, formatted string, "
        "answers array<string>")


def read_conversations(packs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every conversation read back from the packed sequences: its turns, its
    formatted text, and the texts under the loss mask, unescaped."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library = ByteLevelEncoder(tokenizer_json).library
        for batch in batches:
            rows = []
            for tokens, nodes, leaves in zip(batch["tokens"], batch["nodes"], batch["conversations"]):
                text = lambda a, b: library.decode(tokens[a:b].tolist(), skip_special_tokens=False) if b > a else ""
                texts = [text(n["first"], n["end"]) for n in nodes]
                answers = [unescape(text(n["answer_first"], n["answer_end"])) for n in nodes]
                for leaf in leaves:
                    path, node = [], leaf["node"]
                    while node >= 0:
                        path.append(node)
                        node = nodes[node]["parent"]
                    path.reverse()
                    formatted = "".join(texts[i] for i in path)
                    masked = [answers[i] for i in path if texts[i].startswith(ANSWER)]
                    rows.append((leaf["conv_id"], [{"role": r, "text": t} for r, t in parse_turns(formatted)],
                                 formatted, masked))
            if rows:
                out = pd.DataFrame(rows, columns=["conv_id", "turns", "formatted", "answers"])
                yield out.astype({"conv_id": "Int64"})

    return packs.mapInPandas(read, READ)
