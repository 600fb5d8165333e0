"""Packing of tokenised documents into sequences of bounded length: best two fit.

A sequence is filled greedily with the longest pieces that still fit.  Then its
shortest piece gives way to two others that fill its room and the gap more
tightly.  All sequences of the same make-up are planned at once from the number
of pieces of each length, so the plan's size depends on the sequence length only
and not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorslots.llm.storage import saved

SEQUENCE_TOKENS = 2048
#: Each length's pieces are numbered in this many parts, so a length shared by very many stays spread.
PARTS = 64
#: Distinct words whose ids each Python worker remembers.
REMEMBERED_WORDS = 300_000
#: Documents tokenised before their pieces are handed on.
BATCH_ROWS = 500
#: Marks that often follow a word and are encoded apart from it.
PUNCTUATION = ".,;:!?%$#*&|"
#: Letters whose lower case and normal form are one letter each, whatever stands beside them.
SIMPLE = frozenset(c for c in map(chr, range(0x130)) if c.isalpha())
#: The tokenizer writes bytes that are no visible ISO-8859-1 character as letters from U+0100 on.
BYTE_LETTERS = {
    byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD))
}


class WordEncoder(dict):
    """Ids, as little-endian bytes, of every stretch of text without white space.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its stretches in a row.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.rstrip(PUNCTUATION)
        if core != word and core[-1:].isalnum():
            out = self[core] + self[word[len(core) :]]
        elif word.isalpha() and SIMPLE.issuperset(word):
            lower = word.lower()
            out = self[lower] if lower != word else self._word(lower)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            out = pack_numbers(f"<{len(ids)}I", *ids)
        self[word] = out
        return out

    def _word(self, word: str) -> bytes:
        """A lower-case word of simple letters needs no normalising or splitting."""
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))
        return pack_numbers(f"<{len(tokens)}I", *[t.id for t in tokens])

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to the tokenizer
            return self[text]
        return b"".join(map(self.__getitem__, text.split()))


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenised_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` of all documents.

    A document's ids end with id 0; null text counts as empty.  Only documents
    longer than a sequence are cut.  ``ids`` are little-endian 32-bit numbers, or null
    without ``keep_ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = _encoder(definition), 4 * SEQUENCE_TOKENS
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, len(b), BATCH_ROWS)):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text or "") + bytes(4)
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc, at // step, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def best_two_fit(counts: np.ndarray, room: int) -> list[tuple[list[int], int]]:
    """(lengths of the pieces in a sequence, number of such sequences) that use up ``counts``.

    ``counts[n]`` is the number of pieces of length n.
    """
    left = np.array(counts, np.int64)
    sizes = np.arange(len(left))
    plan = []

    def longest(most: int) -> int:
        return int(np.where(left[: most + 1] > 0, sizes[: most + 1], 0).max())

    while left.any():
        held, gap = [], room
        while gap and (n := longest(gap)):
            held.append(n)
            left[n] -= 1
            gap -= n
        if gap and len(held) > 1:
            last, wide = held[-1], gap + held[-1]
            there = np.flatnonzero(left[: wide + 1])
            partner = np.maximum.accumulate(np.where(left[: wide + 1] > 0, sizes[: wide + 1], 0))[wide - there]
            fits = (partner > 0) & ((partner != there) | (left[there] > 1))
            both = np.where(fits, there + partner, 0)
            if len(both) and both.max() > last:
                best = int(both.argmax())
                held[-1:] = [int(there[best]), int(partner[best])]
                left[last] += 1
                left[there[best]] -= 1
                left[partner[best]] -= 1
        lengths, each = np.unique(held, return_counts=True)
        more = int((left[lengths] // each).min())
        left[lengths] -= more * each
        plan.append((held, more + 1))
    return plan


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must be from 1 to ``room``.

    Pieces are numbered within their length, in parts, and the plan says which
    numbers go to which sequences.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    cells = {(r["length"], r["part"]): r["count"] for r in pieces.groupBy("length", "part").count().collect()}
    counts = np.zeros(room + 1, np.int64)
    before = []
    for (length, number), n in sorted(cells.items()):
        before.append((length, number, int(counts[length])))
        counts[length] += n
    used, flow, sequence = np.zeros(room + 1, np.int64), [], 0
    for held, times in best_two_fit(counts, room):
        offset = 0
        for length in held:
            first = int(used[length])
            flow.append((length, first, first + times - 1, sequence - first, offset))
            used[length] += times
            offset += length
        sequence += times
    starts = spark.createDataFrame(before, "length long, part int, before long")
    plan = spark.createDataFrame(flow, "length long, low long, high long, shift long, offset long")
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return (
        pieces.withColumn("place", place)
        .join(F.broadcast(starts), ["length", "part"])
        .withColumn("place", F.col("place") + F.col("before"))
        .join(F.broadcast(plan), "length")
        .where(F.col("place").between(F.col("low"), F.col("high")))
        .withColumn("sequence_id", F.col("place") + F.col("shift"))
        .drop("part", "place", "before", "low", "high", "shift")
    )


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """All documents packed: one row a piece with its ids, its sequence and its place there."""
    return pack(saved(tokenised_pieces(docs, definition, id_col, text_col, keep_ids), "pieces"))
