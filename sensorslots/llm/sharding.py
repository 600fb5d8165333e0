"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document belongs to the first point
clockwise of its own place; when that point's shard is full, it goes on
clockwise.  Only the number of documents at each place of the ring reaches the
driver (a fixed number of places, whatever the input), where the flow of
overflowing documents is worked out; each document then finds its shard and
slot from its rank at its place.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring and points of each shard.
RING_PLACES = 1 << 14
VIRTUAL_NODES = 128


def ring_owners(shards: int, places: int = RING_PLACES, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each place: that of the next virtual node clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % places, shard)
    owners, owner = [0] * places, at[min(at)]
    for place in range(places - 1, -1, -1):
        owner = at.get(place, owner)
        owners[place] = owner
    return owners


def overflow_plan(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, last rank, shard, first slot) for all documents.

    Each pass lets the waiting documents of every place enter the shard they
    stand at, as far as it has room; the others step on clockwise.
    """
    used, places = [0] * len(room), len(owners)
    waiting = {place: (n, place) for place, n in sorted(counts.items()) if n}
    ranks: dict[int, int] = defaultdict(int)
    plan = []
    while waiting:
        for place, (n, at) in list(waiting.items()):
            shard = owners[at]
            enter = min(n, room[shard] - used[shard])
            if enter > 0:
                plan.append((place, ranks[place], ranks[place] + enter - 1, shard, used[shard]))
                used[shard] += enter
                ranks[place] += enter
            if n == enter:
                del waiting[place]
                continue
            while used[owners[at]] >= room[owners[at]]:
                at = (at + 1) % places
            waiting[place] = (n - enter, at)
    return plan


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot for every row of ``docs``; shard sizes differ by one row at most.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes and 8 more; null text has none),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard).  The id decides the place on the ring; rows that repeat an id, or
    have none, share a place and overflow from it like all others.
    """
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(RING_PLACES)).cast("int")
    counts = {r["place"]: r["count"] for r in docs.groupBy(place.alias("place")).count().collect()}
    each, more = divmod(sum(counts.values()), shards)
    plan = overflow_plan(counts, ring_owners(shards), [each + (s < more) for s in range(shards)])
    spark = docs.sparkSession
    flow = spark.createDataFrame(plan, "place int, low long, high long, shard int, first_slot long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        place.alias("place"),
    )
    rank = F.row_number().over(Window.partitionBy("place").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("rank", rank.cast("long"))
        .join(F.broadcast(flow), "place")
        .where(F.col("rank").between(F.col("low"), F.col("high")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))
    )
