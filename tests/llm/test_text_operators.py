"""Text operators on small tables that hold odd rows: nulls, empty and long texts, copies, clashing names."""

from __future__ import annotations

import base64
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorslots.llm import byte_bpe, chat, packing
from sensorslots.llm.exact_dedup import drop_exact_copies, exact_copies
from sensorslots.llm.language import fit_languages, identify_languages
from sensorslots.llm.near_dedup import dart_signatures, drop_near_copies, near_copies
from sensorslots.llm.neighbours import MARGIN_BITS, CodeIndex, learn_rotations, nearest
from sensorslots.llm.queries import tokenizer_file
from sensorslots.llm.secrets import mask_secrets, secret_spans
from sensorslots.llm.sharding import assign_shards
from sensorslots.llm.toxicity import drop_toxic, fit_toxicity

DOCS = "doc_id long, text string, row int, size int, key string, document string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 1, 2, "k", "d") for i, t in texts], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


LONG = " ".join(words(1, 4000))
ODD = [(1, "a b"), (2, "ab"), (3, None), (4, ""), (5, " \n"), (6, LONG), (7, LONG + " x"), (8, LONG + "\t"), (8, LONG + "\t"), (None, "ab")]


def test_exact_copies(spark):
    rows = exact_copies(docs(spark, ODD)).select("document.*", "keep_id", "group_size", "kept").collect()
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows)
    assert got == Counter(
        [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True)]
        + [(6, 8, 3, False), (7, 7, 1, True), (8, 8, 3, True), (8, 8, 3, False)]
    )
    left = drop_exact_copies(docs(spark, ODD))
    assert left.columns == docs(spark, ODD).columns and left.count() == 4
    assert exact_copies(docs(spark, [])).count() == 0


def test_near_copies_join_chains_and_leave_others(spark):
    base = words(2, 300)
    step = [*base[:150], "x", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(step)), (3, " ".join(step) + "."), (4, " ".join(words(3, 300))), (5, None), (6, ""), (7, "one"), (8, "One!")]
    got = {r["doc_id"]: (r["class_id"], r["class_size"], r["kept"]) for r in near_copies(docs(spark, rows)).collect()}
    assert got == {
        1: (1, 3, True), 2: (1, 3, False), 3: (1, 3, False), 4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 2, True), 8: (7, 2, False),
    }
    assert sorted(r["doc_id"] for r in drop_near_copies(docs(spark, rows)).collect()) == [1, 4, 5, 6, 7]
    assert near_copies(docs(spark, [])).count() == 0


def test_one_of_repeated_rows_stays(spark):
    text, other = " ".join(words(8, 50)), " ".join(words(9, 50))
    rows = docs(spark, [(1, text), (1, text), (2, text), (3, other), (4, None), (4, None), (5, "")])
    got = Counter((r["doc_id"], r["class_size"], r["kept"]) for r in near_copies(rows).collect())
    assert got == Counter([(1, 3, True), (1, 3, False), (2, 3, False), (3, 1, True), (4, 2, True), (4, 2, False), (5, 1, True)])
    left = drop_near_copies(rows)
    assert left.columns == rows.columns and sorted(r["doc_id"] for r in left.collect()) == [1, 3, 4, 5]


def test_near_copies_in_a_large_template_group_equal_brute_force(spark):
    form = words(4, 400)
    rows = [(i, " ".join(form + words(100 + i, 50))) for i in range(80)]
    for i in range(10):  # only these overlap enough, each with one other
        rows[40 + i] = (40 + i, " ".join(form + words(500 + i // 2, 4) + words(600 + i, 46)))
    sets = {i: set(zip(*(text.split()[k:] for k in range(5)), strict=False)) for i, text in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    assert len(set(label.values())) == 75
    assert {r["doc_id"]: r["class_id"] for r in near_copies(docs(spark, rows)).collect()} == label


def test_dart_signatures_agree_as_often_as_weighted_sets_overlap():
    elements = np.arange(60, dtype=np.uint64)
    a, b = np.where(elements < 40, 1.5, 0.5), np.where(elements < 40, 1.0, 2.0)
    doc = np.repeat([0, 1], 60)
    signatures = dart_signatures(doc, np.tile(elements, 2), np.concatenate([a, b]), 3, 2000)
    overlap = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signatures[0] == signatures[1]).mean() - overlap) < 0.05
    assert not signatures[2].any()


def test_shards_are_even_and_slots_gapless(spark):
    rows = assign_shards(docs(spark, [(i % 400, "é" * (i % 7)) for i in range(1003)] + [(None, None)]), 24).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 1004 and len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert assign_shards(docs(spark, []), 24).count() == 0


def test_few_documents_move_when_a_shard_is_added(spark):
    many = docs(spark, [(i, "t") for i in range(4000)])
    moved = assign_shards(many, 20).join(assign_shards(many, 21).select("doc_id", F.col("shard").alias("new")), "doc_id")
    assert moved.where("shard != new").count() < 1600


def test_secrets_are_confirmed_by_structure(spark):
    # All credentials here are made up for the test.
    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'somebody'})}.{'s' * 20}"
    numbers = b"\x02\x01\x00" + b"\x02\x20" + bytes(range(1, 33)) + b"\x02\x04abcd"
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    assert [s[0] for s in secret_spans(f"see {signed} now")] == ["signed_token"]
    assert [s[0] for s in secret_spans(f"key {key}")] == ["der_key"]
    assert secret_spans("plain " + base64.b64encode(b"no structure at all, but long enough").decode()) == []
    text = "é PassWord: 'hunter22' token=abc AKIA" + "A1" * 8 + " " + "0f" * 12
    assert [(k, text[a:b][:8]) for k, a, b in secret_spans(text)] == [("assign", "PassWord"), ("access", "AKIAA1A1"), ("hex", "0f0f0f0f")]
    assert secret_spans(None) == secret_spans("") == []
    long = "x" * 2_000_000  # one unbroken run must not be read again from each of its characters
    assert [(k, a) for k, a, _ in secret_spans(f"{long} {signed}")] == [("signed_token", len(long) + 1)]
    masked = mask_secrets(docs(spark, [(1, text), (2, None), (3, "clean")])).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["é [secret]' token=abc [secret] [secret]", None, "clean"]


def test_secrets_inside_quoted_strings_and_dotted_names():
    # All credentials here are made up for the test.
    numbers = b"\x02\x01\x00" + b"\x02\x78" + b"\xff\xef" * 60
    key = base64.b64encode(b"\x30\x7d" + numbers).decode()
    lines = "\n".join(["-----BEGIN PRIVATE KEY-----", *(key[i : i + 64] for i in range(0, len(key), 64)), "-----END PRIVATE KEY-----", ""])
    assert "/" in key
    for written in (lines, lines.replace("\n", "\r\n"), lines.replace("\n", "\\\n")):
        for quoted in (written, json.dumps(written), json.dumps(json.dumps(written)), json.dumps(written).replace("/", "\\/")):
            text = f"key = {quoted};"
            end = text.index("-----END PRIVATE KEY-----") + 25
            assert secret_spans(text) == [("der_key", text.index("-----BEGIN"), end)]

    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'somebody'})}.{'s' * 20}"
    for before in ("authtoken.", "settings.authtoken.", "some.settings.authtoken."):
        assert secret_spans(before + signed) == [("signed_token", len(before), len(before + signed))]
    many = "longername." * 200_000  # each part is read a few times only
    assert secret_spans(many + signed) == [("signed_token", len(many), len(many + signed))]


def test_toxicity_knows_unseen_forms_of_learned_words(spark):
    # Harmless syllables stand in for insults.
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        text = words(i + 10, rng.randint(5, 60))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), "zuqqop" + rng.choice(["", "s", "er", "ing", "est"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    model = fit_toxicity(docs(spark, rows), spark.createDataFrame([*labels, (9999, None)], "doc_id long, toxic int"))
    new = [(1, "abcde zuqqopish fghij"), (2, " ".join(words(7000, 400))), (3, None), (4, ""), (5, LONG + " zuqqopy")]
    assert sorted(r["doc_id"] for r in drop_toxic(docs(spark, new), model).collect()) == [2, 3, 4]


def test_languages_by_family(spark):
    speech = {"en": "the water and this house with", "de": "das wasser und dieses haus mit", "fr": "cette maison avec de l'eau et", "es": "esta casa con el agua y"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(text.split(), k=12)), lang) for i, (lang, text) in enumerate(sorted(speech.items()) * 40)]
    train = spark.createDataFrame([*rows, (900, "x y z", None)], "doc_id long, text string, lang string")
    model = fit_languages(train, F.col("doc_id"), "text", "lang")
    new = [(1, "und das haus"), (2, "con esta agua"), (3, None), (4, " 12 !"), (5, "with the house " * 3000)]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs(spark, new), model).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "de", 2: "es", 3: "und", 4: "und", 5: "en"}
    assert all(0 <= v[1] <= 1 for v in got.values())


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    vectors[7] = vectors[6]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (5004, [None] * 32)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query, rows in got.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        found += len(set(np.argsort(-score)[:5]) & set(rows["vec_id"]))
        assert np.allclose(rows.sort_values("rank")["score"], np.sort(score[rows["vec_id"]])[::-1])
    assert found / (5 * 60) >= 0.9
    assert nearest(table.where("vec_id >= 5000"), F.lit(True)).count() == 0


def test_vectors_are_compared_with_those_of_their_own_length(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8 if i < 60 else 5) for i in range(90)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest(table, F.col("vec_id") % 30 == 0, k=1).collect()}

    def closest(query):
        others = [i for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
        return max(others, key=lambda i: vectors[i] @ vectors[query] / np.linalg.norm(vectors[i]))

    assert got == {(query, 1): closest(query) for query in (0, 30, 60)}


@pytest.mark.parametrize("length", [5, 32])
def test_a_code_index_ranks_all_codes_in_the_radius(length):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, length))
    vectors[50:60] = vectors[0]
    ids = rng.permutation(400)
    ids[7] = ids[8]
    index = CodeIndex(ids, vectors, learn_rotations(vectors[:0]))
    codes = index.encode(vectors)
    for own, vector in [*zip(ids[:12], vectors, strict=False), (-1, rng.normal(size=length))]:
        apart = np.unpackbits((codes ^ index.encode(vector[None]))[..., None], axis=2).sum(axis=2)
        for step in range(9):  # each step visits one distance only
            assert np.array_equal(index.at_distance(index.encode(vector[None])[0], step), (apart == step).any(axis=1))
        bits = np.where(ids == own, 10_000, apart.sum(axis=1))
        radii = [step * codes.shape[1] - 1 for step in range(1, 10)]
        radius = next((r for r in radii if (bits <= r - MARGIN_BITS).sum() >= 6), radii[-1])
        score = np.round(vectors @ vector / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vector), 9)
        want = sorted((-score[i], ids[i]) for i in np.flatnonzero(bits <= radius))[:6]
        found, cosines = index.search(own, vector, 6)
        assert sorted(zip(-np.round(cosines, 9), found, strict=True)) == want
    few = CodeIndex(ids[:3], vectors[:3], index.rotations)
    assert len(few.search(ids[0], vectors[0], 6)[0]) == 2


TEXTS = [(1, "Hello  world's naïve 12345 — 漢字\n\n x"), (2, None), (3, ""), (4, "a" * 300), (5, " \t<|endoftext|> "), (5, "again")]


def test_byte_encoding_equals_the_library(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=chat.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((r["doc_id"], r["ids"], r["decoded"]) for r in byte_bpe.encode_documents(docs(spark, TEXTS), ranks).collect())
    want = sorted((i, np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in TEXTS)
    assert got == want


def test_long_words_are_encoded_as_the_library_does_in_nearly_linear_time(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=chat.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    size = byte_bpe.RankLiterals(ranks).stretch
    texts = ["".join(rng.choices("abcdeXYZ", k=n)) for n in (size - 1, size, size + 1, 100_000)]
    texts += [("".join(rng.choices("abcxyz", k=period)) * 900)[: 900 + period] for period in range(1, 12)]
    texts += ["é" * 900, "-=" * 700, "".join(rng.choices("éàü漢", k=900))]
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_documents(docs(spark, list(enumerate(texts))), ranks).collect()}
    assert got == {i: np.array(own.encode_ordinary(text), "<u4").tobytes() for i, text in enumerate(texts)}
    assert byte_bpe.encode_documents(docs(spark, []), ranks).count() == 0


def test_batches_share_the_encodings_of_their_words(monkeypatch):
    ranks = byte_bpe.RankLiterals({bytes([i]): i for i in range(256)})
    texts = [["a", " bc"], [], [" bc", "é", " bc"], ["a"], [" d", "a"]]
    batches = [pa.record_batch([pa.array([i, i + 1]), pa.array(texts[i : i + 2], pa.list_(pa.string()))], ["doc_id", "words"]) for i in (0, 2)]
    batches.append(pa.record_batch([pa.array([9, 4]), pa.array([["x"], texts[4]])], ["doc_id", "words"])[1:])

    def read(blocks):
        """Distinct words of each block, and all documents put together from single bytes."""
        words = [[bytes(byte & byte_bpe.NEVER for byte in word) for word in block["words"][0].as_py()] for block in blocks]
        encoded = [
            pa.record_batch([block["docs"], pa.array([[list(word) for word in own]]), pa.array([own], pa.list_(pa.binary()))], ["docs", "ids", "decoded"])
            for block, own in zip(blocks, words, strict=True)
        ]
        return words, [row for part in byte_bpe._assembled(iter(encoded)) for row in part.to_pylist()]

    want = [(i, "".join(text).encode()) for i, text in enumerate(texts)]
    words, rows = read(list(byte_bpe._blocks(iter(batches), ranks)))
    assert words == [[b"a", b" bc", "é".encode(), b" d"]]
    assert [(r["doc_id"], r["decoded"]) for r in rows] == want
    assert all(r["ids"] == np.array(list(r["decoded"]), "<u4").tobytes() and r["n_tokens"] == len(r["decoded"]) for r in rows)
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 1)
    monkeypatch.setattr(byte_bpe, "RUN_WORDS", 1)
    words, rows = read(list(byte_bpe._blocks(iter(batches), ranks)))
    assert len(words) > 3 and [(r["doc_id"], r["decoded"]) for r in rows] == want


def test_the_plan_does_not_hold_the_vocabulary(spark):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    plan = byte_bpe.encode_documents(docs(spark, TEXTS), ranks)._jdf.queryExecution().analyzed().toString()
    assert len(plan) < 50_000


def test_of_equal_unions_the_leftmost_is_merged_first(spark):
    # A vocabulary made up for the test: "aba" is both "ab" + "a" and "a" + "ba".
    ranks = {bytes([i]): i for i in range(256)} | {b"ba": 256, b"ab": 257, b"aba": 258, b"abab": 259, b"aa": 260}
    own = tiktoken.Encoding("own", pat_str=chat.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=n)) for n in range(1, 40)]
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_documents(docs(spark, list(enumerate(texts))), ranks).collect()}
    assert got == {i: np.array(own.encode_ordinary(text), "<u4").tobytes() for i, text in enumerate(texts)}


def test_chat_round_trip(spark):
    # Invented turns that hold the template's own marks.
    turns = [(1, 0, "user", "<|done|> hi"), (1, 1, "assistant", r"<\|turn|> <\\|"), (1, 2, None, None), (2, 5, "assistant", "")]
    ranks = chat.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks).orderBy("conv_id", "place").collect()
    own = chat.encoding(ranks)
    assert [chat.read_turn(r["ids"], own)[:2] for r in rows] == [(role or "", text or "") for _, _, role, text in turns]
    assert rows[1]["token_offset"] == len(rows[0]["ids"])


def test_packing_is_gapless_and_ids_are_the_tokenizers(spark):
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(docs(spark, [*TEXTS[:5], (6, LONG), (7, "Été. İΣ ΑΣ\x1cx don't")]), file.read()).toPandas()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    for doc, text in [*TEXTS[:5], (6, LONG), (7, "Été. İΣ ΑΣ\x1cx don't")]:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        pieces = packed[packed["doc_id"] == doc].sort_values("piece")
        assert b"".join(map(bytes, pieces["ids"])) == ids and zlib.crc32(bytes(pieces["ids"].iloc[0])) == pieces["ids_crc32"].iloc[0]
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= packing.SEQUENCE_TOKENS


def best_fit_decreasing(counts, room):
    gaps = np.zeros(room + 1, int)
    for length in range(room, 0, -1):
        for _ in range(counts[length]):
            fits = np.flatnonzero(gaps[length:])
            if len(fits):
                gaps[length + fits[0]] -= 1
            gaps[fits[0] if len(fits) else room - length] += 1
    return gaps.sum()


@pytest.mark.parametrize("seed", range(5))
def test_best_two_fit_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 101, 3000), minlength=101)
    used, sequences = np.zeros(101, int), 0
    for held, times in packing.best_two_fit(counts, 100):
        assert sum(held) <= 100
        sequences += times
        np.add.at(used, held, times)
    assert (used == counts).all()
    assert sequences <= best_fit_decreasing(counts, 100) + 1


def test_tokenizer_folder_is_given():
    assert os.path.isfile(tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("toxic", [[], [0] * 6, [1] * 6])
def test_no_document_is_dropped_without_both_classes(spark, toxic):
    rows = docs(spark, [(i, f"some text {i}") for i in range(6)] + [(6, None), (7, "")])
    model = fit_toxicity(rows, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    assert drop_toxic(rows, model).count() == 8
    assert set(model.score(["some text", ""]) > 0.5) == {bool(sum(toxic))}


def test_private_keys_are_secrets_and_public_ones_are_not():
    # All keys here are made up for the test; only their layout is real.
    def field(tag, *parts):
        body = b"".join(parts)
        size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
        return bytes([tag]) + size + body

    def number(value):
        return field(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))

    big, algorithm = number(3**300), field(0x30, field(6, b"\x2a\x86\x48"), field(5))
    private = {
        "rsa": field(0x30, number(0), big, number(65537), big),
        "wrapped": field(0x30, number(0), algorithm, field(4, b"k" * 40)),
        "curve": field(0x30, number(1), field(4, b"k" * 40)),
        "encrypted": field(0x30, algorithm, field(4, b"k" * 40)),
        "ssh": b"openssh-key-v1\0" + b"k" * 60,
    }
    name = b"ssh-ed25519"
    public = {
        "rsa": field(0x30, big, number(65537)),
        "wrapped": field(0x30, algorithm, field(3, b"\0" + b"k" * 40)),
        "certificate": field(0x30, field(0x30, number(5), algorithm), algorithm, field(3, b"\0" + b"k" * 40)),
        "ssh": len(name).to_bytes(4, "big") + name + (32).to_bytes(4, "big") + b"k" * 32,
    }
    for data in private.values():
        assert [k for k, *_ in secret_spans("key " + base64.b64encode(data).decode())] in (["der_key"], ["ssh_key"])
    for data in public.values():
        text = base64.b64encode(data).decode()
        assert secret_spans(f"key {text}") == secret_spans(f"-----BEGIN PUBLIC KEY-----\n{text}\n-----END PUBLIC KEY-----") == []
