r"""Render conversations as training text that can be read back exactly.

Grammar of a turn::

    ### role: text
    </turn>

Marks inside a text must be escaped by a backslash. Every turn is rendered as it
is, read back by the parser and compared with its source. While they differ, the
text's marks get one more backslash, of which the parser takes one off again.
Turns are rendered one by one, so a conversation of any length needs the memory
of one turn; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "### ", "\n</turn>\n"
_MARK = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
_HEAD = re.compile(r"### ([A-Za-z0-9_.~%/-]*): ")
#: The role whose texts carry the training loss.
LEARNT = "assistant"


def parse(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of all turns. Raises ``ValueError`` where the grammar is broken."""
    turns, at = [], 0
    while at < len(rendered):
        head = _HEAD.match(rendered, at)
        end = rendered.find(_CLOSE, head.end()) if head else -1
        if end < 0:
            raise ValueError(f"no turn at character {at}")
        text = rendered[head.end() : end]
        if any(not mark[1] for mark in _MARK.finditer(text)):
            raise ValueError(f"a mark without a backslash in the turn at character {at}")
        turns.append((unquote(head[1]), _ESCAPED.sub(r"\1\2", text)))
        at = end + len(_CLOSE)
    return turns


def render(role: str, text: str) -> str:
    """One turn as text from which :func:`parse` recovers exactly this role and text."""
    for written in (text, _MARK.sub(r"\\\1\2", text)):
        turn = f"{_OPEN}{quote(role)}: {written}{_CLOSE}"
        try:
            if parse(turn) == [(role, text)]:
                return turn
        except ValueError:
            continue
    raise ValueError(f"a turn of role {role!r} cannot be rendered reversibly")


def _render_all(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for roles, texts in batches:
        turns = [render(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        yield pa.array(turns, pa.string())


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with each turn's ``rendered`` text.

    Null roles and texts are rendered as empty ones.
    """
    return conversations.withColumn("rendered", F.arrow_udf(_render_all, "string")("role", "text"))


class _Digest:
    """What has been read back from one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str) -> None:
        self.chars += len(rendered)
        for role, text in parse(rendered):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == LEARNT:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        hashes = self.all.hexdigest(), self.loss.hexdigest()
        return self.conv_id, self.turns, hashes[0], self.loss_chars, hashes[1], self.chars


_DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in _DIGEST.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    current: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, rendered in zip(batch.column("conv_id").to_pylist(), batch.column("rendered").to_pylist()):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(rendered)
        if done:
            yield batch_of(done)
    if current is not None:
        yield batch_of([current.row()])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation.

    Number of turns, digest of all roles and texts, length and digest of the
    texts under the loss mask (:data:`LEARNT` turns, without their marks) and the
    length of the formatted text. Turns stand by ``turn``, nulls first, then by
    role and text; repeated rows stay. Rows without ``conv_id`` are one
    conversation. A conversation is streamed, never held whole.
    """
    turns = format_turns(conversations.select("conv_id", "turn", "role", "text"))
    placed = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.select("conv_id", "rendered").mapInArrow(_read_back, _DIGEST)
