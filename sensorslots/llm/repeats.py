"""Passages that occur more than once, found by partitioning stretches of words by their minimisers.

A window is a fixed number of consecutive words.  Its minimiser is the smallest
hash among the short runs of words inside it, so equal windows have equal
minimisers.  Consecutive windows that share one travel as one packed string to
the minimiser's bucket, where sorting brings all of a bucket's strings together
and its windows are counted by their own text, never by a hash.

Runs of words that are frequent in the whole table are the last choice for a
minimiser, so a phrase that very many texts share does not fill one bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import mix, values
from sensorslots.llm.storage import saved

WINDOW_WORDS = 35
#: Words of the runs that minimisers are chosen from.
RUN_WORDS = 5
#: Windows in one packed string, at most; a 64-bit mask says which of them repeat.
MOST_WINDOWS = 32
#: Cells of the sketch that tells frequent runs; a cell is frequent at this many times the mean.
CELLS, FREQUENT = 1 << 20, 4
#: Runs that a task must have seen in a cell to report it.
REPORTED = 8
#: Packed strings that a share of 1 / HOT of all strings equal are joined without a shuffle; there are HOT at most.
HOT = 4096
#: Passes over the buckets; only one pass's packed strings, about three times its share of the text, are on disk at a time.
PASSES = 4
#: Bytes of text hashed at once, and bytes of packed strings whose windows are counted at once.
TEXT_BYTES, COUNT_BYTES = 1 << 20, 1 << 21

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * TEXT_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * TEXT_BYTES)


def plain_words(text: str | None) -> bytes:
    """The words of a text in UTF-8, joined by one space; splitting bytes knows exactly the six plain blanks."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").split())


class Words:
    """Several texts in a row: where each word begins and ends, and the number of each text's first word."""

    def __init__(self, texts: list[bytes]):
        self.bytes = b" ".join(texts)
        data = np.frombuffer(self.bytes, np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], gaps + 1])
        self.ends = np.concatenate([gaps, [len(data)]])
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.first = np.searchsorted(self.starts, np.cumsum(sizes) - sizes)
        self.count = np.diff(np.append(self.first, len(self.starts)))

    def run_hashes(self, n: int) -> np.ndarray:
        """A hash of each run of ``n`` words, the same wherever the run stands."""
        if len(self.starts) < n:
            return np.zeros(0, np.uint64)
        size = len(self.bytes)
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((np.frombuffer(self.bytes, np.uint8) + np.uint64(1)) * up[:size])])
        starts = self.starts[: len(self.starts) - n + 1]
        return mix((sums[self.ends[n - 1 :]] - sums[starts]) * down[starts])


def grouped(texts: Iterable[str | None], size: int = TEXT_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, texts as plain words) in groups of about ``size`` bytes; a longer text stands alone."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        plain = plain_words(text)
        if held and total + len(plain) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(plain)
        total += len(plain) + 1
    if held:
        yield first, held


def _minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    reach = 1
    while reach * 2 <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def packed_stretches(words: Words, window: int, run: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first word in it, windows, minimiser, first byte, end byte) of each stretch of windows that share a minimiser."""
    hashes = words.run_hashes(run)
    if len(hashes) <= window - run:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    order = (hashes >> np.uint64(1)) | (frequent[hashes & np.uint64(CELLS - 1)].astype(np.uint64) << np.uint64(63))
    minimum = _minima(order, window - run + 1)
    per_text = np.maximum(words.count - window + 1, 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = words.first[text] + within
    minimum = minimum[at]
    new = np.ones(len(at), bool)
    new[1:] = (minimum[1:] != minimum[:-1]) | (within[1:] == 0)
    begin = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
    begin = np.flatnonzero(place % MOST_WINDOWS == 0)
    size = np.diff(np.append(begin, len(at)))
    first = at[begin]
    return text[begin], within[begin], size, minimum[begin], words.starts[first], words.ends[first + size + window - 2]


def repeating_windows(strings: list[bytes], counts: list[int], window: int) -> np.ndarray:
    """For each packed string a mask of its windows that occur more than once; ``counts`` says how often each string does."""
    words = Words(strings)
    windows = words.count - window + 1
    string = np.repeat(np.arange(len(strings)), windows)
    within = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = words.first[string] + within
    data = words.bytes
    texts = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + window - 1].tolist(), strict=True)]
    seen = Counter(texts)
    repeats = np.fromiter((seen[t] > 1 for t in texts), bool, len(texts)) | (np.array(counts)[string] > 1)
    return np.bitwise_or.reduceat(repeats.astype(np.int64) << within, np.cumsum(windows) - windows)


def _frequent_runs(texts: DataFrame, window: int, run: int) -> np.ndarray:
    """Which cells of the sketch hold frequent runs, counted over all texts.

    A task reports only cells well above its own mean, and so can few cells be
    frequent in the end: CELLS / FREQUENT at most, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, part in grouped(values(batch.column(0))):
                hashes = Words(part).run_hashes(run)
                cells += np.bincount((hashes & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        high = np.flatnonzero(cells > max(REPORTED, FREQUENT * cells.mean()))
        # Cell -1 carries the number of all runs.
        cell, n = np.append(high, -1), np.append(cells[high], cells.sum())
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    counts = saved(texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "frequent-runs")
    total = counts.where("cell < 0").agg(F.sum("n")).first()[0] or 0
    limit = max(64.0, FREQUENT * total / CELLS)
    high = counts.where((F.col("cell") >= 0) & (F.col("n") > limit)).select("cell").toPandas()["cell"]
    frequent = np.zeros(CELLS, bool)
    frequent[high.to_numpy(np.int64)] = True
    return frequent


def repeated_words(docs: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the words that repeated windows cover.

    Columns: ``document`` (a struct of all columns of ``docs``, whatever their
    names), ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    space.  Words are separated by blanks, tabs and line ends and are compared
    unchanged.  A window repeats when the same words also start anywhere else,
    in the same text or another; all its copies are removed.  Null counts as
    empty, and a text with fewer words than a window loses none.  Repeated rows
    are texts of their own, and so repeat each other.  An empty table gives an
    empty result.
    """
    if not run <= window < MOST_WINDOWS * 2:
        raise ValueError("a window must hold a run, and fewer than 64 words")
    rows = saved(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")),
        "repeat-documents",
    )
    texts = rows.select("row", F.col(f"document.`{text_col}`").alias("text"))
    frequent = _frequent_runs(texts.select("text"), window, run)

    def stretches(batches: Iterator[pa.RecordBatch], turn: int | None = None) -> Iterator[pa.RecordBatch]:
        """The packed strings of one pass with their buckets, or the places of all strings."""
        for batch in batches:
            for first, part in grouped(values(batch.column(1))):
                words = Words(part)
                text, start, _, minimum, begin, end = packed_stretches(words, window, run, frequent)
                if turn is not None:
                    mine = minimum % PASSES == turn
                    minimum, begin, end = minimum[mine], begin[mine], end[mine]
                packed = [words.bytes[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                if turn is not None:
                    # Copies inside one batch travel once, with their number.
                    bucket = dict(zip(packed, minimum.view(np.int64).tolist(), strict=True))
                    number = Counter(packed)
                    columns = [pa.array(bucket.values(), pa.int64()), pa.array(number.keys(), pa.binary()), pa.array(number.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "n"])
                else:
                    row = batch.column(0).to_numpy()[first + text]
                    yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(start.astype(np.int32)), pa.array(packed, pa.binary())], ["row", "start", "packed"])

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        size, last = 0, None  # strings of ``last``, the newest bucket, stand at the end of ``held``
        newest: dict[bytes, int] = {}
        for batch in batches:
            for bucket, packed, n in zip(*(values(c) for c in batch.columns), strict=True):
                if bucket != last:
                    held.update(newest)
                    newest, last = {}, bucket
                    if size > COUNT_BYTES:
                        yield masks(held)
                        held, size = {}, 0
                if packed not in newest:
                    size += len(packed)
                newest[packed] = newest.get(packed, 0) + n
        held.update(newest)
        if held:
            yield masks(held)

    def masks(held: dict[bytes, int]) -> pa.RecordBatch:
        mask = repeating_windows(list(held), list(held.values()), window)
        found = pa.array(mask != 0)
        columns = [pa.array(held.keys(), pa.binary()).filter(found), pa.array(mask).filter(found), pa.array(held.values(), pa.int64()).filter(found)]
        return pa.RecordBatch.from_arrays(columns, ["packed", "mask", "n"])

    def counted(turn: int) -> DataFrame:
        strings = texts.mapInArrow(lambda b: stretches(b, turn), "bucket long, packed binary, n long")
        buckets = strings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count_buckets, "packed binary, mask long, n long")
        return saved(buckets.select(F.unhex(F.md5("packed")).alias("key"), "mask", "n"), "repeated-stretches", free_disk=True)

    repeats = reduce(DataFrame.unionByName, [counted(turn) for turn in range(PASSES)])
    total = repeats.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") > F.lit(total / HOT)
    places = texts.mapInArrow(stretches, "row long, start int, packed binary").select("row", "start", F.unhex(F.md5("packed")).alias("key"))
    # Strings with very many copies find their masks without a shuffle; their rows then carry a key that no other has.
    hot = repeats.where(is_hot).select("key", F.col("mask").alias("hot_mask"))
    spread = F.when(F.col("hot_mask").isNull(), F.col("key")).otherwise(F.encode(F.concat_ws(":", "row", "start"), "UTF-8"))
    marks = (
        places.join(F.broadcast(hot), "key", "left")
        .withColumn("key", spread)
        .join(repeats.where(~is_hot).select("key", "mask"), "key", "left")
        .select("row", "start", F.coalesce("hot_mask", "mask").alias("mask"))
        .where("mask is not null")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "mask")).alias("marks"))
    )

    def keep(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(values(texts), values(marks), strict=True):
            words = plain_words(text).split()
            left = words
            if found:
                # +1 where a repeated window begins, -1 behind its end: a word is covered where the sum is positive.
                steps = np.zeros(len(words) + 1, np.int64)
                start = np.array([m["start"] for m in found])
                mask = np.array([m["mask"] for m in found], np.int64)
                at = (start[:, None] + np.arange(MOST_WINDOWS))[(mask[:, None] >> np.arange(MOST_WINDOWS)) & 1 == 1]
                np.add.at(steps, at, 1)
                np.add.at(steps, at + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
            out.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept": b" ".join(left).decode("utf-8", "surrogatepass")})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    cut = F.arrow_udf(keep, "n_words long, n_removed long, kept string")
    return (
        rows.join(marks, "row", "left")
        .select("document", cut(F.col(f"document.`{text_col}`"), F.col("marks")).alias("cut"))
        .select("document", "cut.*")
    )
