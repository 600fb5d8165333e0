"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are turned by learned rotations and reduced to the signs of their
components.  The code is cut into one-byte substrings, each with an index of its
own.  Two codes within a given Hamming distance must be close in some substring,
so probing the near values of every substring finds all codes in the radius.
Those are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the rotations are learned from.
SAMPLE = 8_000
ROTATIONS = 4
#: Most vectors indexed in one task, and most queries searched in one.
INDEX_ROWS, QUERY_ROWS = 250_000, 50_000
#: A search ends when enough codes lie this many bits inside the probed radius.
MARGIN_BITS = 16

_BYTES = np.arange(256)
#: By a number of bits: for every byte, the bytes that differ from it in just so many.
_APART = [_BYTES[:, None] ^ _BYTES[np.bitwise_count(_BYTES) == bits] for bits in range(9)]


def learn_rotations(vectors: np.ndarray, count: int = ROTATIONS, steps: int = 15, seed: int = 3) -> np.ndarray:
    """Rotations side by side that bring unit vectors close to their own signs."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(count):
        turn = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
        for _ in range(steps if len(vectors) else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
            turn = left @ right
        out.append(turn)
    return np.hstack(out)


@dataclass
class CodeIndex:
    """Codes of a set of vectors, sorted by every substring."""

    ids: np.ndarray
    vectors: np.ndarray
    rotations: np.ndarray

    def __post_init__(self) -> None:
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.codes = self.encode(self.vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable").T.ravel()
        starts = np.array([np.searchsorted(np.sort(c), np.arange(257)) for c in self.codes.T])
        self.starts = starts + len(self.ids) * np.arange(len(starts))[:, None]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotations > 0, axis=1)

    def at_distance(self, code: np.ndarray, step: int) -> np.ndarray:
        """Which rows have a substring exactly ``step`` bits away.

        Steps from 0 on find all codes in a radius of (step + 1) x substrings - 1.
        """
        part, value = np.arange(len(code))[:, None], _APART[step][code]
        begin = self.starts[part, value].ravel()
        size = self.starts[part, value + 1].ravel() - begin
        place = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        found = np.zeros(len(self.ids), bool)
        found[self.order.take(place)] = True
        return found

    def search(self, own: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest vectors found, without the one whose id is ``own``."""
        code = self.encode(vector[None])[0]
        missed = self.ids != own
        bits = np.full(len(self.ids), 9 * len(code))  # outside every radius
        for step in range(9):
            rows = np.flatnonzero(self.at_distance(code, step) & missed)
            missed[rows] = False
            bits[rows] = np.bitwise_count(self.codes.take(rows, axis=0) ^ code).sum(axis=1)
            radius = (step + 1) * len(code) - 1
            if (bits <= radius - MARGIN_BITS).sum() >= k:
                break
        rows = np.flatnonzero(bits <= radius)
        score = (self.vectors.take(rows, axis=0) @ vector) / (self.norms[rows] * np.linalg.norm(vector))
        if len(rows) > k:  # only the best, with all that equal the last of them, need sorting
            best = ~(-score > np.partition(-score, k - 1)[k - 1])
            rows, score = rows[best], score[best]
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][best], score[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k nearest other vectors of each query.

    Nearness is the cosine in double precision, ties go to the smaller id.
    Vectors that are null, zero, or that hold a null or a number that is not
    finite take no part.  Every other row is indexed.  Vectors of different
    lengths have no cosine, so each is compared with those of its own length.
    Index and queries are searched in blocks of bounded size.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("v", lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asks")).collect()
    found = [_found(usable.where(F.size("v") == r["n"]), r["n"], r["rows"], r["asks"], k) for r in sizes if r["asks"]]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _found(usable: DataFrame, length: int, rows: int, asks: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest in each block, for ``rows`` vectors (id, v, asks) of one length."""
    spark = usable.sparkSession
    places = 1 << 20
    few = F.pmod(F.xxhash64("id", F.lit("learn")), F.lit(places)) < int(places * min(1, SAMPLE / rows)) + 1
    sample = np.array([r["v"] for r in usable.where(few).select("v").collect()]).reshape(-1, length)
    rotations = learn_rotations(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // INDEX_ROWS))
    query_blocks = -(-asks // QUERY_ROWS)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(index) and len(queries):
            codes = CodeIndex(index["id"].to_numpy(), _matrix(index["v"]), rotations)
            for own, vector in zip(queries["id"].to_numpy(), _matrix(queries["v"]), strict=True):
                ids, score = codes.search(own, vector, k)
                for column, values in zip(out, (np.full(len(ids), own), ids, score), strict=True):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = usable.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("part"))
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(query_blocks)).cast("int")
    queries = usable.where("asks").select("id", "v", part.alias("part"), every(blocks).alias("block"))
    schema = "query_id long, vec_id long, score double"
    return index.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(search, schema)
