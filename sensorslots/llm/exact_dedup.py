"""Exact copies by distributed radix partitioning on successive bytes.

Documents are split by the first bytes of their normalised text, and only
groups of two or more are split again by the next, wider stretch of bytes.  A
group is finished when its texts have ended: all their bytes were then equal,
so no digest decides equality.  Each split is one aggregation that combines
rows before the shuffle, so a text with very many copies costs one row a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.storage import saved

#: Bytes of the first split; each later split reads WIDEN times as many.
FIRST_BYTES = 48
WIDEN = 16

#: Rows whose ids are sent to every task instead of shuffling the documents (24 bytes each).
BROADCAST_ROWS = 2_000_000


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _attach(rows: DataFrame, few: DataFrame, count: int, on: str, how: str) -> DataFrame:
    return rows.join(F.broadcast(few) if count <= BROADCAST_ROWS else few, on, how)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Columns: ``document`` (a struct of all columns of ``docs``, whatever their
    names), ``keep_id`` (id of the row that stays), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.  Texts are equal when they
    match after removing white space; null equals empty.  The row with the most
    characters stays, then the smallest id (null ids last), so exactly one row of
    fully repeated rows stays.  An empty table gives an empty result.
    """
    plain = without_spaces(F.col(text_col))
    rows = saved(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
            F.col(id_col).alias("id"),
            F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars"),
            F.encode(plain, "UTF-8").alias("body"),
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "document",
            "id",
            "chars",
            F.octet_length("body").alias("bytes"),
            F.substring("body", 1, FIRST_BYTES).alias("digit"),
            F.sha2("body", 256).alias("text_sha256"),
        ),
        "radix-rows",
    )
    members = _members(rows, text_col)
    best = members.groupBy("node").agg(
        F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("n"), "id", "row")).alias("best"),
        F.count(F.lit(1)).alias("size"),
    )
    groups = saved(
        members.join(best, "node").select(
            "row", F.col("best.id").alias("first_id"), "size", (F.col("row") == F.col("best.row")).alias("stays")
        ),
        "radix-groups",
    )
    return _attach(rows, groups, groups.count(), "row", "left").select(
        "document",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce("stays", F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _members(rows: DataFrame, text_col: str) -> DataFrame:
    """(row, id, chars, node) of all rows whose text occurs more than once."""
    done = []
    level = rows.select("row", "id", "chars", "bytes", F.lit(0).cast("long").alias("node"), "digit")
    width, end = FIRST_BYTES, FIRST_BYTES
    while True:
        ended = F.col("bytes") <= end
        keys = ["node", "digit", "ended"]
        level = level.withColumn("ended", ended)
        split = level.groupBy(*keys).agg(F.min("row").alias("child"), F.count(F.lit(1)).alias("n")).where("n > 1")
        kept = [c for c in level.columns if c not in ("node", "digit")]
        left = saved(level.join(split, keys).select(*kept, F.col("child").alias("node")), "radix-split")
        done.append(left.where("ended").select("row", "id", "chars", "node"))
        left = left.where(~F.col("ended")).drop("ended")
        count = left.count()
        if not count:
            return reduce(DataFrame.unionByName, done)
        if "body" not in left.columns:
            texts = rows.select("row", F.encode(without_spaces(F.col(f"document.`{text_col}`")), "UTF-8").alias("body"))
            left = _attach(texts, left, count, "row", "inner")
        width *= WIDEN
        level = left.withColumn("digit", F.substring("body", end + 1, width))
        end += width


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return exact_copies(docs, id_col, text_col).where("kept").select("document.*")
