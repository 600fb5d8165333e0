"""Toxicity from bags of subwords: averaged embeddings in a linear softmax.

Every word is the bag of its character n-grams, so a misspelt or newly built
word shares most of its vectors with known ones.  Texts are scored in windows of
a few words and take the score of their worst window, so one insult counts
the same in a short and in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import batches, letters, ngram_buckets
from sensorslots.llm.sampling import balanced_sample

WINDOW_WORDS = 6
SIZES, BITS, DIMENSIONS = (3, 4, 5), 18, 8
#: An n-gram gets a vector when at least 3 training texts, and 1 in this many, hold it.
RARE = 250
DECAY = 1e-5
#: Labelled rows used for training, by class, and the longest text used for it.
PER_LABEL, MAX_CHARS = {0: 3000, 1: 1500}, 6_000


def window_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, bucket) of all n-grams, and the first window of each text, the total last.

    A text without letters has one window without n-grams.
    """
    points, starts = letters(texts)
    is_start = np.concatenate([[False], (points[1:] > 0) & (points[:-1] == 0)])
    word = np.cumsum(is_start)
    before = np.concatenate([[0], word])[starts]
    windows = np.maximum(1, -(-np.diff(before) // WINDOW_WORDS))
    offsets = np.concatenate([[0], np.cumsum(windows)])
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    window_of = offsets[:-1][text] + (np.arange(len(text)) - (before[:-1] - before[0])[text]) // WINDOW_WORDS
    found = list(ngram_buckets(points, SIZES, BITS))
    window = np.concatenate([window_of[word[at + 1] - 1] for at, _ in found] or [np.zeros(0, int)])
    return window, np.concatenate([b for _, b in found] or [np.zeros(0, int)]).astype(np.int64), offsets


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log odds: its embedding times the softmax weights.

    ``fitted`` is false when the labels showed no difference between the classes.
    """

    odds: np.ndarray
    bias: float
    fitted: bool = True

    def score(self, texts: list[str]) -> np.ndarray:
        window, bucket, offsets = window_ngrams(texts)
        n = np.bincount(window, minlength=offsets[-1])
        logit = np.bincount(window, self.odds[bucket], minlength=offsets[-1]) / np.maximum(n, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logit, offsets[:-1]), -30, 30)))


def fit_subword_softmax(texts: list[str], toxic: np.ndarray, steps: int = 60, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on whole batches.

    At first every window has the label of its text.  Later the windows of a toxic
    text that look harmless are left out, all but its worst, and harmless
    windows count by how toxic they look.
    """
    parts, starts, first = [], [], 0
    held = np.zeros(1 << BITS, np.int64)
    for _, batch in batches(texts):
        window, bucket, offsets = window_ngrams(batch)
        text = np.repeat(np.arange(len(batch)), np.diff(offsets))
        held += np.bincount(np.unique((text[window] << BITS) + bucket) & ((1 << BITS) - 1), minlength=1 << BITS)
        parts.append((window.astype(np.int32), bucket.astype(np.int32), int(offsets[-1])))
        starts.append(offsets[:-1] + first)
        first += offsets[-1]
    starts = np.concatenate(starts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, first)))
    common = held >= max(3, len(texts) // RARE)
    used, number = np.flatnonzero(common), (np.cumsum(common) - 1).astype(np.int32)
    parts = [(w[common[b]], number[b[common[b]]], n) for w, b, n in parts]
    size = np.maximum(np.concatenate([np.bincount(w, minlength=n) for w, _, n in parts]), 1)
    ends = np.cumsum([n for _, _, n in parts])
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.1, (len(used), DIMENSIONS)), rng.normal(0, 0.5, DIMENSIONS), np.zeros(1)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    label = toxic[text].astype(float)
    for step in range(1, steps + 1):
        embeddings, softmax, bias = values
        odds = embeddings @ softmax
        logit = np.concatenate([np.bincount(w, odds[b], minlength=n) for w, b, n in parts]) / size + bias
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        weight = np.ones(first)
        if step > steps // 3:
            worst = np.maximum.reduceat(p, starts)[text]
            weight = np.where(label > 0, (p == worst) | (p > 0.5), 0.02 + p**2)
        positive, negative = (weight * label).sum(), (weight * (1 - label)).sum()
        weight = weight * np.where(label > 0, 0.25 / max(positive, 1), 0.75 / max(negative, 1))
        slope = weight * (p - label)
        shares = np.split(slope / size, ends[:-1])
        each = sum(np.bincount(b, share[w], minlength=len(used)) for (w, b, _), share in zip(parts, shares, strict=True))
        slopes = [np.outer(each, softmax) + DECAY * embeddings, each @ embeddings, np.array([slope.sum()])]
        for i, g in enumerate(slopes):
            m, v = moments[i]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            values[i] = values[i] - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    odds = np.zeros(1 << BITS, np.float32)
    odds[used] = values[0] @ values[1]
    return ToxicityModel(odds, float(values[2][0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on about PER_LABEL rows of each class of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and texts are not used, nor are texts longer than MAX_CHARS.  Without
    both classes nothing can be learned: every text then takes the score of the one
    class known, and 0 where there is none.
    """
    known = labels.select(F.col("doc_id").alias("key"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = balanced_sample(known, F.col("key"), "toxic", PER_LABEL)
    rows = (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .where(F.char_length("text") <= MAX_CHARS)
        .join(F.broadcast(chosen), "key")
        .select("text", "toxic", "key")
        .toPandas()
        .sort_values("key")
    )
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if rows["toxic"].any() else -30.0, fitted=False)
    texts, toxic = list(rows["text"]), rows["toxic"].to_numpy()
    check = np.arange(len(texts)) % 5 == 0
    model = fit_subword_softmax([t for t, c in zip(texts, check, strict=True) if not c], toxic[~check])
    return calibrated(model, [t for t, c in zip(texts, check, strict=True) if c], toxic[check])


def calibrated(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Move the even odds to the middle of the gap that best parts the classes of texts not trained on."""
    if len(set(toxic)) < 2:
        return model
    p = np.concatenate([model.score(part) for _, part in batches(texts)])
    logit = np.log(p / (1 - p))
    order = np.argsort(logit)
    cuts = (logit[order][1:] + logit[order][:-1]) / 2
    missed = np.cumsum(toxic[order] == 1)[:-1] / max((toxic == 1).sum(), 1)
    wrong = 1 - np.cumsum(toxic[order] == 0)[:-1] / max((toxic == 0).sum(), 1)
    best = np.lexsort((-np.diff(logit[order]), missed + wrong))[0]
    return ToxicityModel(model.odds, model.bias - float(cuts[best]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of each whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(part) for _, part in batches(texts)] or [np.zeros(0)]))

    return F.arrow_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are more likely harmless than toxic, with all their columns.

    A null text counts as empty, and repeated rows are judged alike.  A model that could
    not be fitted, for want of labels of both classes, drops nothing.
    """
    if not model.fitted:
        return docs
    return docs.where(toxicity(F.col(text_col), model) < 0.5)
