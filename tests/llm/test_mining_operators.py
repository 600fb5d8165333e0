"""Hard negatives, spelling variants and repeated passages against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorslots.llm import hard_negatives as trees
from sensorslots.llm import repeats, spelling
from sensorslots.llm.hard_negatives import hard_negatives
from sensorslots.llm.repeats import repeated_words
from sensorslots.llm.spelling import letter_runs, spelling_variants

VECTORS = "vec_id long, label int, embedding array<double>, row int, score int"
DOCS = "doc_id long, text string, row int, start int, document string"


def mined(rows, positives=5, negatives=5):
    """All pairs, for tables small enough to compare with."""
    whole = [
        (i, label, [int(np.floor(256 * x)) for x in v])
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = []
    for at, (a, label, v) in enumerate(whole):
        if a % 3:
            continue
        scores = [(-sum(x * y for x, y in zip(v, w)), b, m) for k, (b, m, w) in enumerate(whole) if k != at and len(w) == len(v)]
        for p, b, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            fits = sorted(s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)[:negatives]
            out += [(a, b, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return Counter(out)


@pytest.mark.parametrize("tile", [40, 16_384])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, tile):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (near[i % 6] + rng.normal(size=8) * 0.3).round(1).tolist()) for i in range(200)]
    rows += [(200 + i, i % 2, [0.5] * 8) for i in range(70)]  # one vector very often: only ids break the ties
    odd = [(300, 1, None), (303, 1, [1.0, None] + [0.0] * 6), (306, None, [1.0] * 8), (309, 1, [float("nan")] * 8), (None, 1, [1.0] * 8)]
    odd += [(312, 0, [float("inf")] * 8), (315, 0, [0.0] * 8), (318, 0, [1.0, 2.0]), (319, 0, [1.0, 1.0]), (320, 1, [1.0, 1.5]), (321, 0, [])]
    rows += odd + [(3, 0, [2.0] * 8), (3, 0, [2.0] * 8)]
    monkeypatch.setattr(trees, "TILE_ROWS", tile)
    monkeypatch.setattr(trees, "BLOCK_NUMBERS", 400)  # several blocks of anchors
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], VECTORS)
    got = Counter(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 3 == 0).collect())
    assert got == mined(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_inner_products_beyond_double_precision_stay_exact(spark):
    big = float(1 << 20)
    rows = [(0, 1, [big, big, 1.0]), (1, 1, [big, big, 3.0]), (2, 2, [big, big, 2.0]), (4, 2, [big, big, 1.0]), (5, 2, [big, big, 4.0])]
    got = hard_negatives(spark.createDataFrame([(*r, 1, 2) for r in rows], VECTORS), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.negative_id for r in got] == [2, 4] and got[0].positive_score - got[0].negative_score == 65536


def test_boxes_outside_the_window_are_not_opened():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(2000, 4)) + 50, rng.normal(size=(2000, 4)) - 50]).round()
    rows = np.arange(len(vectors))
    tree = trees.BoxTree(vectors, rows, rows, rows % 2)
    opened = []
    data = tree.vectors
    tree.vectors = type("Seen", (), {"__getitem__": lambda _, leaf: opened.append(leaf) or data[leaf]})()
    free = np.full(1, np.inf)
    asked = trees.Requests(vectors[:1], np.zeros(1, int), rows[:1], rows[:1] % 2, -free, free, -free, True, 5)
    _, found, _, score = tree.search(asked, slice(0, 1))
    exact = vectors @ vectors[0]
    exact[1::2] = exact[0] = -np.inf
    assert sorted(score) == sorted(np.sort(exact)[-5:]) and len(found) == 5
    assert 0 < len(opened) < 20


def variants(words, shortest=7, least=2, times=10):
    """Near words by comparing every pair."""
    known = {w: n for w, n in Counter(w for w in words if w and len(w) >= shortest).items() if n >= least}
    near = defaultdict(set)
    for a in known:
        for b in known:
            if len(a) == len(b):
                one = sum(x != y for x, y in zip(a, b)) == 1
            else:
                short, long = sorted((a, b), key=len)
                one = len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
            if one:
                near[a].add(b)
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= times * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.choice([7, 8, 9])))
        words += [word] * rng.choice([1, 2, 3, 30, 400])
    words += ["mistake"] * 2000 + ["mistace"] * 150 + ["mistacee"] * 12 + ["imistacee"] * 1 + ["short"] * 50 + [None, ""] * 3
    words += ["aaaaaaaa"] * 3 + ["aaaaaaa"] * 40 + ["x" * 20_000] * 2 + ["x" * 20_001] * 20  # long runs without a break
    words += ["日本語の言葉です"] * 2 + ["日本語の言葉でし"] * 20
    monkeypatch.setattr(spelling, "PIECE_BLOCKS", 2)  # filters in pieces, and several passes
    monkeypatch.setattr(spelling, "PIECES", 3)
    table = spark.createDataFrame([(w, 1, "k") for w in words], "word string, row int, hash string")
    got = [tuple(r) for r in spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == variants(words)
    assert spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(table, times=1)


def test_letter_runs_are_whole_and_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "Ärger-MACHT_Müller2go xÀÿ"), (2, None), (3, ""), (4, "日本 abc")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs, shortest=3).collect()] == [(1, "Ärger"), (1, "macht"), (1, "müller"), (1, "xÀÿ"), (4, "abc")]


def without_repeats(texts, window):
    lists = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in lists for i in range(len(w) - window + 1))
    out = []
    for words in lists:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


@pytest.mark.parametrize("batch", [1 << 20, 500])
def test_repeated_words_equal_brute_force(spark, monkeypatch, batch):
    rng = random.Random(9)

    def some(n):
        return " ".join(rng.choices(["to", "be", "or", "é", "not", " x", "question."], k=n))

    passage, line = some(60), some(12)
    texts = [some(30) + "\n" + passage + " \t" + some(20) for _ in range(5)]  # a passage with other blanks around it
    texts += [some(25) + " " + line + " " + some(25) for _ in range(40)]  # a frequent line, never a whole window
    texts += [passage] * 3 + [None, "", " \n", "word", "a b " * 300, "same " * 34, "same " * 35, "same " * 36, some(5000)]
    texts += [" ".join(passage.split()[5:39]), " ".join(passage.split()[5:40])]  # one word too few, just enough
    monkeypatch.setattr(repeats, "TEXT_BYTES", batch)
    monkeypatch.setattr(repeats, "COUNT_BYTES", batch)
    monkeypatch.setattr(repeats, "HOT", 20)
    docs = spark.createDataFrame([(i, t, 1, 2, "d") for i, t in enumerate(texts)], DOCS)
    rows = repeated_words(docs).orderBy("document.doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in rows] == without_repeats(texts, 35)
    assert rows[0].document.asDict() == {"doc_id": 0, "text": texts[0], "row": 1, "start": 2, "document": "d"}
    assert repeated_words(docs.limit(0)).count() == 0
