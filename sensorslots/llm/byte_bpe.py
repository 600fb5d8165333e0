"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

A text is split into words; a block of documents is reduced to its distinct
words, and each of them is encoded once.  Encoding folds over the word's bytes:
every step merges the adjacent tokens whose union has the lowest rank.  The
ranks are arrays that come with every block.  Decoded bytes are joined as
ISO-8859-1 text, one character a byte.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as the tokenizer library knows it.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Bits of an id, and of a rank, in the numbers that are merged; those between them tell where a token begins.
ID_BITS = 20
RANK_SHIFT = 43
#: Above all ranks.
NEVER = (1 << ID_BITS) - 1
BEGINS = (1 << RANK_SHIFT) - 1 - NEVER
#: A block of documents shares its words' encodings.  It ends at so many bytes of words, or of distinct words.
BLOCK_BYTES = 64_000_000
DISTINCT_BYTES = 12_000_000
#: Words that are numbered, or put together again, at a time.
RUN_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of all byte strings of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in file if line.strip())}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once: a fold of one step hands it on uncopied."""
    return F.aggregate(F.array(F.lit(0)), value, lambda held, _: held, body)


class RankLiterals:
    """The ranks as arrays: where a left token's row begins, and in it the rank of its union with each right token.

    Most rows are nearly empty, so they lie in one another's gaps.  An entry holds its
    left token above the rank of the union, which tells it from those of other rows.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        count = max(ranks.values()) + 1
        if count >= NEVER:
            raise ValueError(f"a vocabulary may have up to {NEVER - 1} ids")
        rights: dict[int, list[tuple[int, int]]] = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    rights.setdefault(left, []).append((right, rank))
        #: Where each token's row begins; the last is that of the border, which merges with nothing.
        self.rows = np.zeros(count + 1, np.int32)
        self.unions = np.full(4 * count, NEVER << ID_BITS, np.int64)
        tries = np.random.default_rng(0)
        for left, entries in sorted(rights.items(), key=lambda row: -len(row[1])):
            places, unions = np.array(entries).T
            row = next((r for r in tries.integers(0, len(self.unions) - count, 200) if self._free(r + places)), None)
            if row is None:
                row = len(self.unions)
                self.unions = np.concatenate([self.unions, np.full(2 * count, NEVER << ID_BITS, np.int64)])
            self.rows[left] = row
            self.unions[row + places] = left << ID_BITS | unions
        self.border = count
        #: Ids of the single bytes.
        self.bytes = np.array([ranks.get(bytes([i]), count) for i in range(256)], np.int32)
        pieces = [""] * count
        for piece, rank in ranks.items():
            pieces[rank] = piece.decode("latin-1")
        self.pieces = pa.array(pieces)
        #: Bytes of a long word that are encoded at a time: at least four of the longest tokens.
        self.stretch = max(256, 4 * max(map(len, ranks)))

    def begun(self, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The bytes of words that begin at ``starts``, each as a number that ``merge_pieces`` takes."""
        left = self.bytes[text].astype(np.int64)
        right = np.append(left[1:], self.border)
        right[starts[1:][starts[1:] > 0] - 1] = self.border
        ranks = np.minimum(self.unions[self.rows[left] + right] ^ left << ID_BITS, NEVER)
        places = np.arange(1, len(text) + 1) - np.repeat(starts[:-1], np.diff(starts))
        return ranks << RANK_SHIFT | (places << ID_BITS & BEGINS) | left

    def _free(self, places: np.ndarray) -> bool:
        return bool((self.unions[places] == NEVER << ID_BITS).all())


def token_id(piece: Column) -> Column:
    return piece.bitwiseAND(F.lit(NEVER))


def union(left: Column, right: Column) -> Column:
    """Rank of two tokens' union, in the upper bits; NEVER there if it is no token."""
    entry = F.get(F.col("unions"), F.get(F.col("rows"), left.cast("int")) + right.cast("int"))
    return F.shiftleft(F.least(entry.bitwiseXOR(F.shiftleft(left, ID_BITS)), F.lit(NEVER)), RANK_SHIFT)


def merge_pieces(word: Column, border: int) -> Column:
    """Tokens of a word, given as its bytes.

    The fold holds one number for each token: the rank of its union with the next
    one, then where it begins (from 1), then its id.  So the least is the next merge, and
    its rank is the new token's id.  A merge looks up the two unions that it changes; all
    else is copied by whole-array functions, since a lambda is interpreted for every
    element.  A border stands before and after the word, so every merge has a
    token on both sides.
    """
    first_edge = F.lit(NEVER << RANK_SHIFT | border)
    last_edge = F.lit((NEVER + 1 << RANK_SHIFT) - 1 - NEVER | border)
    own = F.lit((1 << RANK_SHIFT) - 1)
    begins = F.lit(BEGINS)

    def merged(near: Column, least: Column, at: Column) -> Column:
        token = F.shiftright(least, RANK_SHIFT)
        before, after = F.get(near, at - 2), F.get(near, at + 1)
        changed = F.array(
            union(token_id(before), token).bitwiseOR(before.bitwiseAND(own)),
            union(token, token_id(after)).bitwiseOR(least.bitwiseAND(begins)).bitwiseOR(token),
        )
        return F.concat(F.slice(near, F.lit(1), at - 2), changed, F.slice(near, at + 2, F.size(near)))

    def place(near: Column, least: Column) -> Column:
        """As array_position, which is slower here: it leaves its loop by an exception."""
        return F.size(F.filter(near, lambda x: x.bitwiseAND(begins) <= least.bitwiseAND(begins)))

    def step(near: Column, _: Column) -> Column:
        return let(
            F.array_min(near),
            lambda least: F.when(least >= F.lit(NEVER << RANK_SHIFT), near).otherwise(
                let(place(near, least), lambda at: merged(near, least, at))
            ),
        )

    return F.aggregate(
        word, F.concat(F.array(first_edge), word, F.array(last_edge)), step, lambda near: F.slice(near, F.lit(2), F.size(near) - 2)
    )


def token_ids(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: token_id(token).cast("int"))


def encode_word(word: Column, ranks: RankLiterals) -> Column:
    """Ids (array of int) of a word given as its bytes, in the numbers of ``merge_pieces``.

    A long word is encoded in overlapping stretches, so time grows with its length
    and not with the square.  Each stretch begins at a token in the middle of the
    one before.  If it begins with that same token, both encodings join there: no
    merge crosses the border of two tokens that are neighbours in either.  If it
    does not, the word is encoded again in stretches twice as long, at last in one.
    """
    size = F.size(word)

    def state(done: Column, at: Column, end: Column, stretch: Column) -> Column:
        return F.struct(done.alias("done"), at.alias("at"), end.alias("end"), stretch.alias("stretch"))

    def begin(token: Column) -> Column:
        return F.shiftright(token.bitwiseAND(F.lit(BEGINS)), ID_BITS).cast("int")

    def step(held: Column, _: Column) -> Column:
        at, end, stretch = held["at"], held["end"], held["stretch"]

        def joined(tokens: Column) -> Column:
            def place(i: Column | int) -> Column:
                return at - 1 + begin(F.get(tokens, i))

            def up_to(count: Column) -> Column:
                return F.concat(held["done"], F.array(token_ids(F.slice(tokens, F.lit(1), count))))

            middle = F.size(F.filter(tokens, lambda token: begin(token) <= F.shiftright(stretch, 1)))
            return (
                F.when((end > 0) & (place(1) != end), state(nothing, F.lit(1), F.lit(0), stretch * 2))
                .when(at + stretch > size, state(up_to(F.size(tokens)), size + 1, F.lit(0), stretch))
                .otherwise(let(middle, lambda m: state(up_to(m - 1), place(m - 1), place(m), stretch)))
            )

        def placed(byte: Column, i: Column) -> Column:
            """A byte as in a word of its own stretch, whose last byte has no union with the next one."""
            own = byte.bitwiseAND(F.lit(-1 - BEGINS)).bitwiseOR(F.shiftleft((i + 1).cast("long"), ID_BITS))
            return F.when(i + 1 < stretch, own).otherwise(own.bitwiseOR(F.lit(NEVER << RANK_SHIFT)))

        part = F.transform(F.slice(word, at, stretch), placed)
        return F.when(at > size, held).otherwise(let(part, lambda part: let(merge_pieces(part, ranks.border), joined)))

    nothing = F.array().cast("array<array<int>>")
    # A stretch moves on by a quarter of its length at least, and each doubling halves their number.
    steps = F.floor(size * 8 / ranks.stretch).cast("int") + 64
    long = F.aggregate(
        F.sequence(F.lit(1), steps),
        state(nothing, F.lit(1), F.lit(0), F.lit(ranks.stretch)),
        step,
        lambda held: F.flatten(held["done"]),
    )
    return F.when(size <= ranks.stretch, token_ids(merge_pieces(word, ranks.border))).otherwise(long)


def _one(values: pa.Array) -> pa.ListArray:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _runs(lists: pa.ListArray, most: int) -> Iterator[slice]:
    """Neighbouring lists that have at most so many elements together, or a single longer one."""
    ends = lists.offsets.to_numpy()
    first = 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield slice(first, last)
        first = last


def _blocks(batches: Iterator[pa.RecordBatch], ranks: RankLiterals) -> Iterator[pa.RecordBatch]:
    """Each block's documents as numbers of its distinct words, these as their bytes, and the ranks.

    A block takes in many batches, since each of its distinct words is encoded once.
    """
    tables = [_one(pa.array(ranks.rows)), _one(pa.array(ranks.unions)), _one(ranks.pieces)]

    def block(docs: list[pa.StructArray], words: pa.StringArray) -> pa.RecordBatch:
        _, starts, text = words.buffers()
        starts = np.frombuffer(starts, np.int32)[: len(words) + 1] if len(words) else np.zeros(1, np.int32)
        single = ranks.begun(starts, np.frombuffer(text or b"", np.uint8)[: starts[-1]])
        return pa.RecordBatch.from_arrays(
            [_one(pa.concat_arrays(docs)), _one(pa.ListArray.from_arrays(pa.array(starts), pa.array(single))), *tables],
            ["docs", "words", "rows", "unions", "pieces"],
        )

    none = pa.array([], pa.string())
    docs, size, known = [], 0, none
    for batch in batches:
        for run in _runs(batch.column(1), RUN_WORDS):
            ids, lists = batch.column(0)[run], batch.column(1)[run]
            words = lists.flatten()
            own = pc.dictionary_encode(words)
            # Words that are known keep their numbers, since they come first.
            joint = pc.dictionary_encode(pa.concat_arrays([known, own.dictionary]))
            numbers = joint.indices[len(known) :].take(own.indices)
            known = joint.dictionary
            offsets = pc.subtract(lists.offsets, lists.offsets[0])
            docs.append(pa.StructArray.from_arrays([ids, pa.ListArray.from_arrays(offsets, numbers)], ["doc_id", "words"]))
            size += words.nbytes
            if size >= BLOCK_BYTES or known.nbytes >= DISTINCT_BYTES:
                full, docs, size, known = block(docs, known), [], 0, none
                yield full
    if docs:
        yield block(docs, known)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` for every row of ``docs``.

    ``ids`` are little-endian 32-bit numbers in a binary; ``decoded`` are the bytes
    that they stand for.  Null counts as empty text, which has no ids.  Special
    tokens in a text are encoded as ordinary text.
    """
    literals = RankLiterals(ranks)
    split = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0)).alias("words"),
    )
    blocks = split.mapInArrow(
        lambda batches: _blocks(batches, literals),
        "docs array<struct<doc_id:bigint,words:array<int>>>, words array<array<bigint>>, "
        "rows array<int>, unions array<bigint>, pieces array<string>",
    )
    encoded = blocks.select("docs", F.transform("words", lambda word: encode_word(word, literals)).alias("ids"), "pieces")
    decoded = encoded.select(
        "docs",
        "ids",
        F.transform(
            "ids", lambda ids: F.encode(F.array_join(F.transform(ids, lambda i: F.get(F.col("pieces"), i)), ""), "ISO-8859-1")
        ).alias("decoded"),
    )
    return decoded.mapInArrow(_assembled, "doc_id long, n_tokens long, ids binary, decoded binary")


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's ids and decoded bytes from those of its words."""
    for batch in batches:
        for row in range(len(batch)):
            docs, ids, decoded = (batch.column(i)[row].values for i in range(3))
            numbers = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(numbers)])
            doc_ids, lists = docs.field("doc_id"), docs.field("words")
            for run in _runs(lists, RUN_WORDS):
                own = _joined(tokens, lists[run])
                size = pc.cast(pc.divide(pc.binary_length(own), 4), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[run], size, own, _joined(decoded, lists[run])], ["doc_id", "n_tokens", "ids", "decoded"]
                )


def _joined(values: pa.BinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    """For each list of places, the values there joined: they already lie side by side once they are taken."""
    _, ends, data = values.take(lists.flatten()).buffers()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    ends = np.frombuffer(ends, np.int32)[bounds] if bounds[-1] else np.zeros(len(bounds), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
