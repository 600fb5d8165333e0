"""Batches of texts as arrays of code points, for hashing words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Characters hashed at once; a longer text is hashed alone.
BATCH_CHARS = 1 << 18


@cache
def _table(kind: str) -> np.ndarray:
    test = {"letters": str.isalpha, "words": str.isalnum}[kind]
    return np.fromiter((test(chr(c)) for c in range(0x110000)), bool, 0x110000)


def values(column: pa.Array, rows: int = 256) -> Iterator:
    """The values of an Arrow column, a few at a time as Python objects."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


def batches(texts: list[str | None] | pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(number of the first text, lower-cased texts) in pieces of about BATCH_CHARS."""
    first, held, size = 0, [], 0
    for i, text in enumerate(values(texts) if isinstance(texts, pa.Array) else texts):
        text = (text or "").lower()
        if held and size + len(text) > BATCH_CHARS:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def letters(texts: list[str], kind: str = "letters") -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, 0 for what is no letter, and where each text begins.

    A 0 stands before each text and after the last.
    """
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return np.where(_table(kind)[points], points, np.uint32(0)), starts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def ngram_buckets(points: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, (places, buckets) of the character n-grams inside words.

    An n-gram may take in the boundary before or after its word.
    """
    no_letter = np.concatenate([[0], np.cumsum(points == 0, dtype=np.int32)])
    for n in sizes:
        count = len(points) - n + 1
        if count <= 0:
            continue
        inside = no_letter[n - 1 : n - 1 + count] == no_letter[1 : 1 + count]
        if n == 2:
            inside = (points[:count] > 0) | (points[1 : 1 + count] > 0)
        at = np.flatnonzero(inside)
        h = np.full(len(at), 0x811C9DC5 + n, np.uint32)
        for k in range(n):
            h = (h ^ points[at + k]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        yield at, (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
