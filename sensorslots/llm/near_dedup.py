"""Near copies by weighted dart signatures, banded joins and an exact check.

Darts are thrown at the region of every element of a document: its weight times
a range of ranks.  The dart of lowest rank at each coordinate makes the
signature, so two documents agree at a coordinate as often as their weighted
sets overlap.  Documents that agree on a whole band are compared exactly on
their sets of word runs, and linked documents form one class.  Where a band
holds too many documents to compare them all, those that share none of their
rarest runs are left out, since they cannot overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import batches, letters, mix
from sensorslots.llm.storage import saved

WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 coordinates miss 1 in 20,000 pairs of similarity 0.8, fewer above.
BANDS, ROWS = 25, 5
#: Each document of a band's group is compared with this many of its most central ones.
LEADERS = 2
#: Ids sent to every task instead of shuffling whole texts (16 bytes each).
BROADCAST_ROWS = 2_000_000

_POISSON = np.cumsum([np.exp(-1.0) / float(np.prod(range(1, n + 1) or [1])) for n in range(12)])
_U = np.uint64


def word_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, and where each text's runs begin.

    Words are lower-case letters and digits.  A text of one to four words is one run.
    """
    points, starts = letters(texts, "words")
    is_word = points > 0
    first = np.flatnonzero(is_word[1:] & ~is_word[:-1]) + 1
    if not len(first):
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    word_of = np.cumsum(np.concatenate([[False], is_word[1:] & ~is_word[:-1]])) - 1
    at = np.flatnonzero(is_word)
    place = (at - first[word_of[at]]).astype(_U)
    letter = mix(points[at].astype(_U) + (place << _U(24)))
    words = mix(np.add.reduceat(letter, np.searchsorted(at, first)))
    begin = np.searchsorted(first, starts)
    counts = np.diff(begin)
    runs = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    doc = np.repeat(np.arange(len(texts)), runs)
    head = begin[:-1][doc] + np.arange(offsets[-1]) - offsets[:-1][doc]
    out = np.zeros(len(head), _U)
    for k in range(WORDS):
        there = head + k < begin[1:][doc]
        out = out * _U(0x100000001B3) + np.where(there, words[np.minimum(head + k, len(words) - 1)], _U(0))
    return mix(out), offsets


def distinct_runs(texts: list[str]) -> list[np.ndarray]:
    runs, offsets = word_runs(texts)
    return [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def dart_signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, size: int) -> np.ndarray:
    """Signatures (docs x size) of weighted sets given as rows of (doc, element, weight).

    The ranks are cut into unit cells.  Each unit of an element's weight gets one
    dart a cell on average; how many, where they land and which coordinate
    they count for follow from hashes of element, unit and cell.  Few cells
    suffice for large sets; sets that leave a coordinate empty throw further.
    A document without elements has a signature of zeros.
    """
    out = np.zeros((docs, size), np.uint32)
    units = np.ceil(weight).astype(np.int64)
    rows = np.repeat(np.arange(len(doc)), units)
    unit = np.arange(len(rows)) - np.repeat(np.cumsum(units) - units, units)
    part = np.minimum(weight[rows] - unit, 1.0)
    base = mix(element[rows] + mix(unit.astype(_U)) * _U(unit.any()))
    doc = doc[rows]
    total = np.bincount(doc, part, minlength=docs)
    cells = np.ceil(size * (np.log(size) + 1) / np.maximum(total, 1)).astype(np.int64)
    todo = total > 0
    while todo.any():
        use = todo[doc]
        d, b, p = doc[use], base[use], part[use]
        n = cells[d]
        r = np.repeat(np.arange(len(d)), n)
        cell = np.arange(len(r)) - np.repeat(np.cumsum(n) - n, n)
        h = mix(b[r] + mix(cell.astype(_U) + _U(77)))
        darts = np.searchsorted(_POISSON, (h >> _U(11)) * 2.0**-53)
        i = np.repeat(np.arange(len(r)), darts)
        dart = np.arange(len(i)) - np.repeat(np.cumsum(darts) - darts, darts)
        h = mix(h[i] + (dart.astype(_U) + _U(1)) * _U(0xD1342543DE82EF95))
        r = r[i]
        if (p < 1).any():
            hit = (mix(h + _U(5)) >> _U(11)) * 2.0**-53 < p[r]
            h, r, i = h[hit], r[hit], i[hit]
        rank = cell[i] + (h >> _U(32)) * 2.0**-32
        slot = d[r] * size + ((h & _U(0xFFFFFFFF)) * _U(size) >> _U(32)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")
        got = np.zeros(docs * size, np.uint32)
        got[slot[order]] = (mix(h[order] + _U(9)) >> _U(32)).astype(np.uint32) | np.uint32(1)
        got = got.reshape(docs, size)
        full = todo & (got > 0).all(axis=1)
        out[full] = got[full]
        todo &= ~full
        cells *= 2
    return out


def _signed(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_in:
        keys, texts = batch.column(0), batch.column(1)
        for first, part in batches(texts):
            sets = distinct_runs(part)
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets)
            doc = np.repeat(np.arange(len(part)), sizes)
            signature = dart_signatures(doc, flat, np.ones(len(flat)), len(part), BANDS * ROWS)
            bands = np.full((len(part), BANDS), 1, _U) * np.arange(1, BANDS + 1, dtype=_U)
            for row in range(ROWS):
                bands = mix(bands + signature[:, row::ROWS])
            same = np.zeros(len(part), _U)
            filled = np.flatnonzero(sizes)
            if len(filled):
                same[filled] = np.add.reduceat(mix(flat + _U(3)), (np.cumsum(sizes) - sizes)[filled])
            offsets = pa.array(np.arange(0, (len(part) + 1) * BANDS, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    keys.slice(first, len(part)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(same.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                ],
                ["key", "runs", "same", "bands"],
            )


def _run_sets(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_in:
        for first, part in batches(batch.column(1)):
            sets = distinct_runs(part)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            runs = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(part)), pa.ListArray.from_arrays(pa.array(offsets), runs)], ["key", "set"]
            )


def _overlap(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets have the wanted overlap: a, b, set_a, set_b."""
    for batch in pairs:
        sets = []
        for column in (batch.column(2), batch.column(3)):
            offsets = column.offsets.to_numpy()
            values = column.values.to_numpy(zero_copy_only=False)
            sets.append([values[x:y] for x, y in zip(offsets[:-1], offsets[1:], strict=True)])
        near = []
        for a, b in zip(*sets, strict=True):
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            near.append(shared >= SIMILARITY * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], ["a", "b", "near"])


def connected(edges: DataFrame) -> DataFrame:
    """(node, class) for all nodes of the links (a, b); the class is its smallest node.

    Every pass hands each node the smallest class among its neighbours and then
    follows that class to its own, so long chains shorten quickly.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")), "links")
    state = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("class")).withColumnRenamed("a", "node"), "classes")
    while True:
        heard = (
            both.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("class").alias("heard"))
        )
        step = state.join(heard, "node").select("node", "class", F.least("class", "heard").alias("lower"))
        up = state.select(F.col("node").alias("lower"), F.col("class").alias("top"))
        new = saved(
            step.join(up, "lower").select("node", F.least("lower", "top").alias("class"), F.col("class").alias("old")), "classes"
        )
        state = new.select("node", "class")
        if new.where(F.col("class") != F.col("old")).isEmpty():
            return state


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``key``, ``class_id``, ``class_size`` and ``kept``.

    Two texts are linked when their sets of five-word runs overlap by 0.8 or more
    (shared runs over all runs); a class holds all texts joined by links, and
    its document with the smallest id stays.  A text without words, or null, is
    alone in its class.  ``key`` is a hash of id and text; of rows that repeat
    both, one stays at most.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    signed = saved(
        docs.select(
            key.alias("key"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id")
        ).transform(_with_signatures),
        "signatures",
    )
    worded = signed.where("runs > 0")
    sets = saved(worded.groupBy("same", "runs").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    firsts = worded.join(sets.select("node"), F.col("key") == F.col("node"), "left_semi").dropDuplicates(["key"])
    bands = firsts.select(F.col("key").alias("node"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(bands.join(shared, "band"), "bands")
    links = _links(members, texts)
    classes = connected(links)
    of_set = sets.join(classes, "node", "left").select("same", "runs", F.coalesce("class", "node").alias("class"))
    named = signed.join(of_set, ["same", "runs"], "left").select(
        "doc_id", "key", F.coalesce("class", "key").alias("class"), F.monotonically_increasing_id().alias("row")
    )
    named = saved(named, "named")
    best = named.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "key", "row")).alias("best"), F.count(F.lit(1)).alias("class_size")
    )
    return named.join(best, "class").select(
        "doc_id", "key", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept")
    )


def _with_signatures(rows: DataFrame) -> DataFrame:
    """(doc_id, key, runs, same, bands) of rows of (key, text, doc_id)."""
    packed = rows.select(F.struct("doc_id", "key").alias("key"), "text")
    schema = "key struct<doc_id:bigint,key:bigint>, runs long, same long, bands array<long>"
    return packed.mapInArrow(_signed, schema).select("key.*", "runs", "same", "bands")


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all documents that share a band and overlap enough.

    Documents are compared with the most central ones of each shared band: those
    that share the most bands with the most others.  Bands whose documents are
    then still in several classes are searched again with the next ones, until
    none is left over or a search finds no new link.  Documents of the bands left
    over then are compared with all others that share a rare run with them.
    """
    central = members.groupBy("node").agg(F.sum(F.log2("n")).alias("weight"))
    members = saved(members.join(central, "node"), "band-members")
    nodes = members.select("node").distinct()
    ids = F.broadcast(nodes) if nodes.count() <= BROADCAST_ROWS else nodes
    sets = saved(
        texts.join(ids, F.col("key") == F.col("node"), "left_semi").mapInArrow(_run_sets, "key long, set array<long>")
        .dropDuplicates(["key"]),
        "run-sets",
    )
    found: list[DataFrame] = []
    tried = 0
    open_bands = members.withColumn("class", F.col("node"))
    while True:
        order = Window.partitionBy("band").orderBy(F.desc("weight"), "node")
        top = (
            open_bands.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= tried + LEADERS)
            .where(F.col("place") > tried)
            .select("band", F.col("node").alias("b"), F.col("weight").alias("w"), F.col("class").alias("other"))
        )
        pairs = open_bands.join(top, "band").where(
            (F.col("class") != F.col("other"))
            & ((F.col("weight") < F.col("w")) | ((F.col("weight") == F.col("w")) & (F.col("node") > F.col("b"))))
        )
        near = _near(pairs.select(F.col("node").alias("a"), "b"), sets)
        found.append(near)
        links = reduce(DataFrame.union, found)
        tried += LEADERS
        if near.isEmpty():
            rest = open_bands.where(F.col("n") > tried).select("node", "class").distinct()
            return links if rest.isEmpty() else links.union(_near(_sharing_rare_runs(rest, sets), sets))
        classes = connected(links)
        state = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        split = state.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count(F.lit(1)).alias("m"))
        open_bands = saved(
            state.join(split.where((F.col("x") != F.col("y")) & (F.col("m") > tried)).select("band"), "band"), "open-bands"
        )
        if open_bands.isEmpty():
            return links


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets of runs overlap enough."""
    pairs = saved(pairs.distinct(), "pairs")
    return saved(
        pairs.join(sets.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_overlap, "a long, b long, near boolean")
        .where("near")
        .select("a", "b"),
        "near",
    )


def _sharing_rare_runs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, class) in different classes, with every pair that overlaps enough.

    Each set is put in one order, rarest runs first.  Sets that overlap enough
    share so many runs that the first shared one has few places before it: at
    most the size less the needed overlap, in either set.  In the smaller set
    those places are about half as many as in the larger, so what all documents
    of a template have in common seldom brings two of them together.
    """
    needed = SIMILARITY / (1 + SIMILARITY)
    runs = sets.join(nodes, F.col("key") == F.col("node")).select(
        "node", "class", F.size("set").alias("size"), F.explode("set").alias("run")
    )
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    own = Window.partitionBy("node")
    alone = F.col("size") - F.count(F.lit(1)).over(own)
    place = alone + F.row_number().over(own.orderBy("docs", "run")) - 1
    first = saved(
        runs.join(common, "run")
        .withColumn("place", place)
        .where(F.col("place") <= (1 - SIMILARITY) * F.col("size") + 1e-6)
        .select("run", "node", "class", "size", "place"),
        "rare-runs",
    )
    a, b = first.alias("a"), first.where(F.col("place") <= (1 - 2 * needed) * F.col("size") + 1e-6).alias("b")
    overlap = needed * (F.col("a.size") + F.col("b.size")) - 1e-6
    return a.join(b, F.col("a.run") == F.col("b.run")).where(
        (F.col("a.class") != F.col("b.class"))
        & ((F.col("a.size") > F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.node") > F.col("b.node"))))
        & (F.col("a.place") <= F.col("a.size") - overlap)
        & (F.col("b.place") <= F.col("b.size") - overlap)
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one document of each class, with all their columns."""
    keys = near_copies(docs, id_col, text_col).groupBy("key").agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
    keys = saved(keys.where("not stays or rows > 1"), "gone-or-repeated")
    ids = F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
    key = F.xxhash64(docs[id_col], docs[text_col])
    once = docs.join(ids, key == ids["key"], "left_anti")
    repeated = keys.where("stays")
    if repeated.isEmpty():
        return once
    number = "_".join(["key", *docs.columns])  # no column of docs has this name
    again = docs.withColumn(number, key).join(repeated, F.col(f"`{number}`") == repeated["key"], "left_semi")
    return once.union(again.dropDuplicates([number]).drop(number))
