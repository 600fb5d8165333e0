"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Every word is hashed, and so are the words that one edit makes of it.  The edits
are looked up in Bloom filters over the vocabulary, one filter for each word length, whose
bits for one word lie in one block.  Only the few edits that a filter holds are shuffled,
and an exact join with the vocabulary removes the false ones.

Filters are handed out in pieces of bounded size.  A vocabulary whose filters exceed
that size is probed in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import mix, values
from sensorslots.llm.storage import saved

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Bits of a filter for each word, bits that a word sets, and 64-bit numbers in a block.
WORD_BITS, PROBES, BLOCK = 16, 6, 8
#: Blocks in one piece of a filter (64 bytes each), and pieces broadcast together.
PIECE_BLOCKS, PIECES = 1 << 15, 32
#: Edits hashed at once.
EDITS = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 1) -> DataFrame:
    """(doc_id, word) for every whole run of Latin letters of at least ``shortest``; only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # A run that is long enough is matched from its first letter to its last one.
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", upper, upper.lower()).alias("word")
    )


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, code points) of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        points = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield at, points.reshape(len(at), n).astype(np.uint64)


def word_hashes(words: pa.Array) -> pa.Array:
    out = np.zeros(len(words), np.uint64)
    for at, points in _by_length(words.to_pylist()):
        out[at] = (points * _powers(_BASE, points.shape[1])).sum(axis=1, dtype=np.uint64)
    return pa.array(out.view(np.int64))


def edits(points: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, word, hash) of words of one length with a character less, or with one replaced by a later one.

    The other two kinds of edits are these, seen from the other word.
    """
    n = points.shape[1]
    up = _powers(_BASE, n)
    terms = points * up
    sums = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = sums[:, -1:]
    # What follows the missing character moves one place to the left.
    shorter = (sums - terms) + (whole - sums) * np.uint64(pow(_BASE, -1, 1 << 64))
    differs = np.ones(points.shape, bool)
    differs[:, 1:] = points[:, 1:] != points[:, :-1]  # one of equal neighbours is enough
    word, place = np.nonzero(differs)
    yield n - 1, word, shorter[word, place]
    for first in range(0, len(alphabet), max(1, EDITS // points.size)):
        letters = alphabet[first : first + max(1, EDITS // points.size)]
        word, place, letter = np.nonzero(points[:, :, None] < letters)
        yield n, word, whole[word, 0] + (letters[letter] - points[word, place]) * up[place]


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each hash's block, and the bits that it sets there."""
    first = mix(hashes)
    second = mix(first + np.uint64(1))
    block = ((first >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    parts = [(h >> np.uint64(9 * k)) & np.uint64(511) for h in (first, second) for k in range(PROBES // 2)]
    return block.astype(np.int64), parts


def _blocks(words: int) -> int:
    return -(-words * WORD_BITS // (64 * BLOCK))


def _build_filters(keyed: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """(length, piece, bits) of all filters; a piece takes a bounded number of words."""

    def piece(lengths: pa.Array, hashes: pa.Array) -> pa.Array:
        length, out = lengths.to_numpy(), np.zeros(len(lengths), np.int32)
        for n in np.unique(length):
            of = length == n
            out[of] = _bits(hashes.to_numpy().view(np.uint64)[of], _blocks(sizes[int(n)]))[0] // PIECE_BLOCKS
        return pa.array(out)

    def build(key: tuple, group: pa.Table) -> pa.Table:
        length, number = (k.as_py() for k in key)
        block, parts = _bits(group.column("hash").to_numpy().view(np.uint64), _blocks(sizes[length]))
        bits = np.zeros(min(PIECE_BLOCKS, _blocks(sizes[length]) - number * PIECE_BLOCKS) * BLOCK, np.uint64)
        for part in parts:
            at = (block - number * PIECE_BLOCKS) * BLOCK + (part >> np.uint64(6)).astype(np.int64)
            np.bitwise_or.at(bits, at, np.uint64(1) << (part & np.uint64(63)))
        return pa.table({"length": pa.array([length], pa.int32()), "piece": pa.array([number], pa.int32()), "bits": [bits.tobytes()]})

    dealt = keyed.select("length", F.arrow_udf(piece, "int")("length", "hash").alias("piece"), "hash")
    return dealt.groupBy("length", "piece").applyInArrow(build, "length int, piece int, bits binary")


def _probe(keyed: DataFrame, filters: dict[tuple[int, int], np.ndarray], sizes: dict[int, int], alphabet: np.ndarray) -> DataFrame:
    """(row, edit) for each edit that one of the given pieces holds."""
    shared = keyed.sparkSession.sparkContext.broadcast(filters)

    def held(length: int, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes whose bits are all set."""
        found = []
        pieces = [p for n, p in shared.value if n == length]
        if not pieces:
            return np.zeros(0, np.int64)
        block, parts = _bits(hashes, _blocks(sizes[length]))
        for piece in pieces:
            bits = shared.value[length, piece]
            at = np.flatnonzero(block // PIECE_BLOCKS == piece)
            for part in parts:
                where = (block[at] - piece * PIECE_BLOCKS) * BLOCK + (part[at] >> np.uint64(6)).astype(np.int64)
                at = at[(bits[where] >> (part[at] & np.uint64(63))) & np.uint64(1) == 1]
            found.append(at)
        return np.concatenate(found)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for at, points in _by_length(list(values(batch.column(1)))):
                together = max(1, EDITS // (points.shape[1] * max(1, len(alphabet))))
                for first in range(0, len(at), together):
                    for length, word, hashes in edits(points[first : first + together], alphabet):
                        hit = held(length, hashes)
                        if len(hit):
                            columns = [pa.array(rows[at[first + word[hit]]]), pa.array(hashes[hit].view(np.int64))]
                            yield pa.RecordBatch.from_arrays(columns, ["row", "edit"])

    lengths = {n for n, _ in filters}
    near = sorted(lengths | {n + 1 for n in lengths})
    return keyed.where(F.col("length").isin(near)).select("row", "word").mapInArrow(probe, "row long, edit long")


def _roots(forms: DataFrame) -> DataFrame:
    """(row, root) of all words with a form: where following forms ends.

    Every pass doubles the steps followed.  Each form is several times as frequent
    as its word, so the ways are short and never run in a circle.
    """
    state = saved(forms.select("row", F.col("form_row").alias("root")), "word-roots")
    while True:
        on = state.select(F.col("row").alias("root"), F.col("root").alias("further"))
        step = saved(state.join(on, "root", "left").select("row", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        if step.where("further is not null").isEmpty():
            return step.select("row", "root")
        state = step.select("row", "root")


def spelling_variants(words: DataFrame, word_col: str = "word", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence) with each word's usual form.

    The vocabulary holds the words of at least ``shortest`` characters that occur at
    least ``least`` times.  Two words are near when one inserted, deleted or replaced
    character turns one into the other.  Columns: ``word``; ``form``, its most frequent
    near word (ties: the first in code-point order) if that occurs at least ``times``
    times as often, else null; ``root``, where following the forms ends, the word itself without a
    form; ``n``; ``n_near``, the number of near words; ``form_n``.  Null words are left
    out; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = (
        words.where(F.char_length(word_col) >= shortest)
        .groupBy(F.col(word_col).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least)
    )
    vocabulary = saved(counts.withColumn("row", F.monotonically_increasing_id()), "vocabulary")
    keyed = saved(
        vocabulary.select("row", "word", "n", F.char_length("word").alias("length"), F.arrow_udf(word_hashes, "long")("word").alias("hash")),
        "hashed-vocabulary",
    )
    sizes = {r[0]: r[1] for r in keyed.groupBy("length").count().collect()}
    characters = keyed.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in characters if r.c), np.uint64)
    filters = saved(_build_filters(keyed, sizes), "word-filters")
    pieces = [(n, p) for n in sorted(sizes) for p in range(-(-_blocks(sizes[n]) // PIECE_BLOCKS))]
    maybe = []
    for first in range(0, len(pieces), PIECES):
        lengths, numbers = zip(*pieces[first : first + PIECES], strict=True)
        some = filters.where(F.col("length").between(min(lengths), max(lengths)) & F.col("piece").between(min(numbers), max(numbers)))
        held = {(r.length, r.piece): np.frombuffer(r.bits, np.uint64) for r in some.collect() if (r.length, r.piece) in pieces[first : first + PIECES]}
        maybe.append(saved(_probe(keyed, held, sizes, alphabet), "probable-edits"))
    if not maybe:
        return vocabulary.select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"))
    edited = maybe[0]
    for more in maybe[1:]:
        edited = edited.unionByName(more)

    def side(name: str) -> DataFrame:
        return keyed.select(F.struct("row", "word", "n").alias(name), F.col("hash").alias("edit"), F.col("row").alias(f"{name}_row"))

    pairs = (
        edited.join(side("b"), "edit")
        .drop("edit")
        .join(side("a").drop("edit"), F.col("row") == F.col("a_row"))
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
    )
    both = pairs.select(F.explode(F.array(F.struct(F.col("a.row").alias("row"), F.col("b").alias("near")), F.struct(F.col("b.row").alias("row"), F.col("a").alias("near")))).alias("p"))
    best = F.min(F.struct((-F.col("p.near.n")).alias("less"), F.col("p.near.word").alias("form"), F.col("p.near.row").alias("form_row")))
    near = both.groupBy("p.row").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = saved(
        vocabulary.join(near, "row", "left").select(
            "row",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"),
            F.when(is_form, F.col("best.form_row")).alias("form_row"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    names = vocabulary.select(F.col("row").alias("root"), F.col("word").alias("root_word"))
    roots = _roots(found.where("form_row is not null")).join(names, "root").select("row", "root_word")
    return found.join(roots, "row", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
