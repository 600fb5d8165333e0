"""Hard negatives for contrastive training, searched in R-trees of whole-number vectors.

Vectors are packed into tiles by sorting and slicing one coordinate after the
other (STR packing), and every tile holds a tree of minimum bounding boxes.  A box
bounds each coordinate, so it bounds the inner product with any anchor from
below and above.  The search opens the most promising box first and leaves out
boxes that lie outside a request's score window, or strictly below the worst of
the rows it already has.

Anchors are handed to the tiles in blocks of bounded size.  A block is first
searched in a small share of the tiles; what it finds there lets the other
tiles leave out most of their boxes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.llm.storage import saved
from sensorslots.session import fresh_location

#: Vectors in one tree, in one of its leaves, and boxes below one box.
TILE_ROWS, LEAF_ROWS, FANOUT = 16_384, 64, 8
#: Numbers in the vectors of one block of anchors (8 bytes each), and requests searched together.
BLOCK_NUMBERS, TOGETHER = 1 << 21, 512
#: Inner products up to here are exact in double precision.
EXACT = 1 << 53

HITS = "request long, row long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def str_order(vectors: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """An order of the rows in which every ``leaf`` of them in a row lie close together."""
    axes = np.argsort(-np.ptp(vectors.astype(float), axis=0), kind="stable")

    def tiled(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or depth == len(axes):
            return [rows]
        slabs = math.ceil(leaves ** (1 / (len(axes) - depth)))
        size = leaf * -(-leaves // slabs)
        rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        return [part for at in range(0, len(rows), size) for part in tiled(rows[at : at + size], depth + 1)]

    return np.concatenate(tiled(np.arange(len(vectors)), 0)) if len(vectors) else np.zeros(0, int)


@dataclass
class Requests:
    """What is looked for: the best ``k`` rows of the same or of another label whose score lies in a window."""

    vectors: np.ndarray  # of the anchors
    anchor: np.ndarray  # for each request the place of its anchor
    row: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    floor: np.ndarray  # the k-th best score known so far, or minus infinity
    same_label: bool
    k: int


class BoxTree:
    """An R-tree over vectors of one length."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        order = str_order(vectors)
        self.vectors, self.rows, self.ids, self.labels = vectors[order], rows[order], ids[order], labels[order]
        starts = np.arange(0, len(order), LEAF_ROWS)
        boxes = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.levels = [boxes]
        while len(boxes[0]) > FANOUT:
            starts = np.arange(0, len(boxes[0]), FANOUT)
            boxes = np.minimum.reduceat(boxes[0], starts), np.maximum.reduceat(boxes[1], starts)
            self.levels.append(boxes)

    def search(self, asked: Requests, part: slice) -> tuple[np.ndarray, ...]:
        """(request, row, id, score) of the rows found for the requests in ``part``."""
        anchors, anchor = np.unique(asked.anchor[part], return_inverse=True)
        vectors = asked.vectors[anchors]
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high, label, own = asked.low[part], asked.high[part], asked.label[part], asked.row[part]
        worst = asked.floor[part].copy()
        k, n = asked.k, len(anchor)
        score = np.full((n, k), -np.inf, vectors.dtype)
        ids = np.full((n, k), np.iinfo(np.int64).max)
        rows = np.full((n, k), -1)
        queue: list[tuple] = []
        tick = 0

        def add(level: int, first: int, last: int, who: np.ndarray) -> None:
            nonlocal tick
            lower, upper = (b[first:last].T for b in self.levels[level])
            most = (up @ upper + down @ lower)[anchor[who]]
            least = (up @ lower + down @ upper)[anchor[who]]
            open_ = (most >= np.maximum(worst, low)[who, None]) & (least <= high[who, None])
            for box in np.flatnonzero(open_.any(axis=0)):
                mine = open_[:, box]
                tick += 1
                heapq.heappush(queue, (-most[mine, box].max(), tick, level, first + box, who[mine], most[mine, box]))

        add(len(self.levels) - 1, 0, len(self.levels[-1][0]), np.arange(n))
        while queue:
            _, _, level, box, who, most = heapq.heappop(queue)
            who = who[most >= worst[who]]
            if not len(who):
                continue
            if level:
                add(level - 1, box * FANOUT, min((box + 1) * FANOUT, len(self.levels[level - 1][0])), who)
                continue
            leaf = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            used, which = np.unique(anchor[who], return_inverse=True)
            found = (vectors[used] @ self.vectors[leaf].T)[which]
            fits = (found >= np.maximum(worst, low)[who, None]) & (found <= high[who, None]) & (self.rows[leaf] != own[who, None])
            fits &= (self.labels[leaf] == label[who, None]) == asked.same_label
            some = fits.any(axis=1)
            who, found, fits = who[some], found[some], fits[some]
            if not len(who):
                continue
            wide = fits.shape
            all_score = np.hstack([score[who], np.where(fits, found, -np.inf)])
            all_ids = np.hstack([ids[who], np.where(fits, self.ids[leaf], np.iinfo(np.int64).max)])
            all_rows = np.hstack([rows[who], np.where(fits, np.broadcast_to(self.rows[leaf], wide), -1)])
            best = np.lexsort((all_rows, all_ids, -all_score), axis=1)[:, :k]
            score[who], ids[who], rows[who] = (np.take_along_axis(a, best, 1) for a in (all_score, all_ids, all_rows))
            worst[who] = np.maximum(worst[who], score[who, k - 1])
        request, place = np.nonzero(rows >= 0)
        return request + part.start, rows[request, place], ids[request, place], score[request, place].astype(np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def _search_tiles(tiles: DataFrame, asked: Requests) -> DataFrame:
    """The best rows of every tile for every request."""
    shared = tiles.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        held: list[pa.RecordBatch] = []

        def found() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            numbers = [table.column(c).to_numpy() for c in ("row", "id", "label")]
            tree = BoxTree(_matrix(table.column("vector"), wanted.vectors.dtype.type), *numbers)
            for at in range(0, len(wanted.anchor), TOGETHER):
                hits = tree.search(wanted, slice(at, min(at + TOGETHER, len(wanted.anchor))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in hits], ["request", "row", "id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TILE_ROWS:
                yield from found()
                held.clear()
        if sum(map(len, held)):
            yield from found()

    return tiles.select("row", "id", "label", "vector").mapInArrow(search, HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("request").orderBy(F.desc("score"), "id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _tiled(rows: DataFrame, name: str) -> DataFrame:
    """Rows dealt into tiles of about TILE_ROWS by slabs of the first coordinate, then by the second.

    Rows with equal coordinates are told apart by their number, so copies of one vector spread over tiles.
    """
    tiles = max(1, -(-rows.count() // TILE_ROWS))
    slabs = math.ceil(math.sqrt(tiles))
    first, second = F.get("vector", F.lit(0)), F.get("vector", F.lit(1))
    cuts = rows.agg(F.percentile_approx(first, [i / slabs for i in range(1, slabs)] or [0.5], 1000)).first()[0] or []
    slab = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < first)) if cuts else F.lit(0)
    return saved(rows.withColumn("slab", slab).repartitionByRange(tiles, "slab", second, "row"), name)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    Components become whole numbers, floor(scale * x), and a row's score is its inner
    product with the anchor, so scores and ties are exact; ties go to the smaller id.
    An anchor's positives are its ``positives`` best other rows of the same label.
    Its negatives for a positive are the best rows of another label whose score is
    between the two ``percent`` of the positive's, so none score above a true match.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or a label, and
    vectors that are null or hold a null or a number that is not finite, take no
    part.  Vectors are compared with those of their own length.  Repeated rows are
    rows of their own.  Inner products must fit 64 bits.  A table without anchors
    gives an empty result.
    """
    value = F.col(vector_col).cast("array<double>")
    rows = saved(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            F.transform(value, lambda x: F.floor(x * scale)).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
            F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))).alias("whole"),
        )
        .where("id is not null and label is not null and whole")
        .drop("whole"),
        "whole-number-vectors",
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count_if("asks").alias("anchors"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")
    )
    path = fresh_location(vectors.sparkSession, "hard-negatives")
    vectors.sparkSession.createDataFrame([], RESULT).write.parquet(path)
    for n, anchors, most in lengths.where("anchors > 0").orderBy("n").collect():
        same = rows.where(F.size("vector") == n)
        blocks = -(-anchors * max(n, 1) // BLOCK_NUMBERS)
        exact = n * (most or 0) ** 2 < EXACT
        tiles = _waves(same)
        for block in range(blocks):
            asked = same.where("asks").where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)
            found = _block_negatives(asked, tiles, positives, negatives, percent, np.float64 if exact else np.longdouble)
            found.write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(RESULT).parquet(path)


def _waves(rows: DataFrame) -> list[DataFrame]:
    """Tiles of a small share of the rows, and tiles of all others."""
    share = math.isqrt(max(1, rows.count() // TILE_ROWS)) + 1
    early = F.pmod(F.xxhash64("row", F.lit("early")), F.lit(share)) == 0
    return [_tiled(rows.where(early), "early-tiles"), _tiled(rows.where(~early), "late-tiles")]


def _search(tiles: list[DataFrame], asked: Requests) -> DataFrame:
    """The best rows of all tiles for each request, with their ``rank``."""
    early, late = tiles
    known = saved(_best(_search_tiles(early, asked), asked.k), "early-hits")
    floors = known.where(F.col("rank") == asked.k).select("request", "score").toPandas()
    asked.floor[floors["request"].to_numpy()] = floors["score"].to_numpy()
    return saved(_best(known.drop("rank").unionByName(_search_tiles(late, asked)), asked.k), "hits")


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down, without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _block_negatives(
    anchors: DataFrame, tiles: list[DataFrame], positives: int, negatives: int, percent: tuple[int, int], number: type
) -> DataFrame:
    """The hard negatives of one block of anchors; the block and its positives pass through the driver."""
    block = anchors.select("row", "id", "label", "vector").toArrow()
    row, ids, label = (block.column(c).to_numpy() for c in ("row", "id", "label"))
    vectors, n = _matrix(block.column("vector"), number), len(row)
    free = np.full(n, np.inf, number)
    same = Requests(vectors, np.arange(n), row, label, -free, free, -free, True, positives)
    found = _search(tiles, same).toPandas()
    anchor, score = found["request"].to_numpy(), found["score"].to_numpy()
    low, high = -_percent(-score, percent[0]), _percent(score, percent[1])
    nothing = np.full(len(anchor), -np.inf, number)
    other = Requests(vectors, anchor, row[anchor], label[anchor], low.astype(number), high.astype(number), nothing, False, negatives)
    pairs = pa.table(
        {"request": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": found["id"].to_numpy(), "positive_score": score}
    )
    return (
        _search(tiles, other)
        .join(F.broadcast(anchors.sparkSession.createDataFrame(pairs)), "request")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
