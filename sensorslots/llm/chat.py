"""Conversations as token sequences with a loss mask.

Every part of a turn is encoded on its own and the reserved ids that mark turns
are put in between, so no text can ever produce a mark.  In the written form the
marks are plain strings; a text that holds one gets a backslash inside it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Marks of a turn's start, of the end of its role and of its end; their ids follow the vocabulary's.
MARKS = ("<|turn|>", "<|says|>", "<|done|>")
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    """Put a backslash into everything that looks like the start of a mark."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, with the marks as reserved ids."""
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    first = max(table.values()) + 1
    return tiktoken.Encoding(
        "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={m: first + i for i, m in enumerate(MARKS)}
    )


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids for every turn, in the order of its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    count as empty.  Returned are ``conv_id``, ``place`` (order in the
    conversation, from 0), ``token_offset`` (tokens before the turn), ``ids``, ``loss_from``
    and ``loss_to``: the ids to learn from, which are an assistant's text, are
    those from ``loss_from`` up to ``loss_to``, counted in the whole conversation.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks)
        start, says, done = (own.encode_single_token(m) for m in MARKS)
        for batch in batches:
            ids, head = [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                front = [start, *own.encode_ordinary(escape(role or "")), says]
                ids.append([*front, *own.encode_ordinary(escape(text or "")), done])
                head.append(len(front))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(head, pa.int32())],
                ["conv_id", "turn", "role", "text", "ids", "head"],
            )

    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    ).mapInArrow(encode, "conv_id long, turn long, role string, text string, ids array<int>, head int")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    learn = F.col("role") == "assistant"
    return rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("place"),
        before.alias("token_offset"),
        "ids",
        F.when(learn, before + F.col("head")).alias("loss_from"),
        F.when(learn, before + F.size("ids") - 1).alias("loss_to"),
    )


def read_turn(ids: list[int], own: tiktoken.Encoding) -> tuple[str, str, str]:
    """(role, text, written form) of one formatted turn."""
    start, says, done = (own.encode_single_token(m) for m in MARKS)
    middle = ids.index(says)
    if ids[0] != start or ids[-1] != done:
        raise ValueError("a turn begins and ends with its marks")
    role, text = own.decode(ids[1:middle]), own.decode(ids[middle + 1 : -1])
    return unescape(role), unescape(text), own.decode(ids)


def read_conversations(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """What the token ids of ``format_turns`` say, one row a conversation.

    ``n_turns``; ``turns_sha256`` over role, line end, text, line end of every turn;
    ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; and
    ``formatted_chars``, the length of the written form.  Turns pass by one at a
    time, so a conversation of any length needs no more memory than its longest turn.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks)
        now: list | None = None

        def row(done: list) -> tuple:
            conv, n, turns, learned, loss, written = done
            return conv, n, turns.hexdigest(), learned, loss.hexdigest(), written

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

        for batch in batches:
            rows = []
            for conv, offset, ids, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now[0] != conv:
                    if now:
                        rows.append(row(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, written = read_turn(ids, own)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[5] += len(written)
                if low is not None:
                    learned = unescape(own.decode(ids[low - offset : high - offset]))
                    now[3] += len(learned)
                    now[4].update(learned.encode())
            yield batch_of(rows)
        if now:
            yield batch_of([row(now)])

    schema = pa.schema(
        [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]
    )
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "token_offset", "ids", "loss_from", "loss_to")
        .mapInArrow(read, ", ".join(f"{n} {'string' if n.endswith('sha256') else 'long'}" for n in names))
    )
