"""Conversations as training text: turns between control strings, with a loss mask.

A turn is written as ``<|im_start|>role``, a newline, its text and
``<|im_end|>``.  Strings inside texts that would read as control strings, of
this template or of another common one, get a backslash after their first
character; one that is there already is joined by a second, so the text can be
read back exactly.  The loss mask lists where the texts to learn from stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.reply_trees import best_paths, chained

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLES = ("assistant",)

# Control strings: <|...|>, <s>, </s>, [INST], [/INST].
_TAIL = r"(\||/?s>|/?INST\])"
_CONTROL = re.compile(r"([<\[]\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _TAIL)

_FIELDS = "tree_id long, path int, n_turns long, text string, loss array<struct<start:long,size:long>>"


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of (role, text) turns, and start and size of each learnt part in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        # The first newline ends the role, so it can't hold one itself.
        head = START + escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escaped(text)
        if role in LEARNT_ROLES:
            loss.append((at + len(head), len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a training text."""
    found = []
    for turn in text.split(END)[:-1]:
        role, body = turn.removeprefix(START).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        found.append((role, unescaped(body)))
    return found


def learnt_text(text: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask, as it was before it was formatted."""
    return "".join(unescaped(text[start:start + size]) for start, size in loss)


def format_branches(texts: DataFrame, branches: DataFrame) -> DataFrame:
    """(tree_id, path, n_turns, text, loss) per branch, from the texts of its messages.

    ``texts`` has tree_id, message_id, role and text, ``branches`` comes from
    ``best_paths``.  Null roles and texts are empty ones.  Rows that repeat an id
    stand side by side.  Texts are dealt out by message, so that a tree with very
    many messages is no task's own, and only those of chosen branches are gathered.
    """
    turn = F.struct("at", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    gathered = (texts.select("tree_id", "message_id", "role", "text")
                .join(branches, ["tree_id", "message_id"]).groupBy("tree_id", "path")
                .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                turns = [(t["role"], t["text"]) for t in batch.column("turns")[row].as_py()]
                text, loss = formatted(turns)
                yield pa.RecordBatch.from_arrays([
                    batch.column("tree_id").slice(row, 1), batch.column("path").slice(row, 1),
                    pa.array([len(turns)]), pa.array([text]),
                    pa.array([[{"start": a, "size": n} for a, n in loss]],
                             pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))],
                    ["tree_id", "path", "n_turns", "text", "loss"])

    return gathered.select(F.col("tree_id").cast("long"), "path", "turns").mapInArrow(write, _FIELDS)


def format_threads(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best branches of every reply tree, each as one conversation.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.
    """
    return format_branches(messages, best_paths(messages, keep))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of a table (conv_id, turn, role, text) as one row, whatever its length."""
    texts, replies = chained(turns)
    return format_branches(texts, best_paths(replies))


def read_conversations(conversations: DataFrame) -> DataFrame:
    """(tree_id, path, n_chars, turns, learnt) as read from the training texts of ``format_branches``.

    ``n_chars`` is the length of the training text, ``turns`` are its roles and
    texts and ``learnt`` is all text under the loss mask.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                loss = [(part["start"], part["size"]) for part in batch.column("loss")[row].as_py()]
                turns = [{"role": role, "text": body} for role, body in turns_of(text)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("tree_id").slice(row, 1), batch.column("path").slice(row, 1),
                    pa.array([len(text)]), pa.array([turns], pa.list_(turn)),
                    pa.array([learnt_text(text, loss)])],
                    ["tree_id", "path", "n_chars", "turns", "learnt"])

    return conversations.select("tree_id", "path", "text", "loss").mapInArrow(
        read, "tree_id long, path int, n_chars long, turns array<struct<role:string,text:string>>, "
              "learnt string")
