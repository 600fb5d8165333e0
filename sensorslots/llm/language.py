"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines read the frequencies of character n-grams.  One
machine per family tells the families apart; inside a family, one machine for
each pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import batches, letters, ngram_buckets
from sensorslots.llm.sampling import balanced_sample

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
    "indic": ("hi", "bn", "mr", "ne", "ur", "gu", "pa"),
}
UNKNOWN = "und"
SIZES, BITS = (2, 3), 12
#: Training rows for each language, and the longest text used for training.
PER_LANGUAGE, MAX_CHARS = 1200, 20_000


def ngram_frequencies(texts: list[str]) -> np.ndarray:
    """Share of each n-gram bucket in each text; a text without letters has zeros."""
    points, starts = letters(texts)
    counts = np.zeros(len(texts) << BITS)
    for at, bucket in ngram_buckets(points, SIZES, BITS):
        text = np.searchsorted(starts, at + 1, side="right") - 1
        counts += np.bincount((text << BITS) + bucket, minlength=len(counts))[: len(counts)]
    counts = counts.reshape(len(texts), -1)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 60, penalty: float = 1e-3) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine with squared hinge loss."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, last = w.copy(), w.copy()
    rate = 0.5 / (float((share * (x**2).sum(axis=1)).sum()) + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        w = ahead - rate * (penalty * ahead - 2 * (share * slack * y) @ x)
        ahead, last = w + step / (step + 3) * (w - last), w
    return w


@dataclass
class LanguageModel:
    """Machines as columns over n-gram buckets: one a family, then one a pair of related languages."""

    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure the choice is, from 0 to 1."""
        points, starts = letters(texts)
        sums, seen = np.zeros((self.weights.shape[1], len(texts))), np.zeros(len(texts))
        for at, bucket in ngram_buckets(points, SIZES, BITS):
            text = np.searchsorted(at, starts - 1)
            there = np.diff(text)
            some = np.flatnonzero(there)
            seen += there
            if len(some):
                for machine, column in enumerate(self.weights.T):
                    sums[machine, some] += np.add.reduceat(column[bucket], text[:-1][some], dtype=np.float64)
        margins = (sums / np.maximum(seen, 1)).T + self.bias
        certain = 1 / (1 + np.exp(-np.clip(2 * margins, -30, 30)))
        family = margins[:, : len(self.families)].argmax(axis=1)
        votes = np.zeros((len(texts), len(self.languages)))
        for machine, (a, b) in enumerate(self.pairs, len(self.families)):
            votes[:, a] += certain[:, machine]
            votes[:, b] += 1 - certain[:, machine]
        out, score = np.zeros(len(texts), int), np.zeros(len(texts))
        for f, members in enumerate(self.families):
            rows = np.flatnonzero(family == f)
            own = votes[np.ix_(rows, members)]
            out[rows] = np.array(members)[own.argmax(axis=1)]
            rivals = max(len(members) - 1, 1)
            score[rows] = certain[rows, f] * (own.max(axis=1) / rivals if len(members) > 1 else 1)
        named = [self.languages[i] if n else UNKNOWN for i, n in zip(out, seen, strict=True)]
        return named, np.where(seen > 0, score, 0.0)


def fit_languages(docs: DataFrame, key: Column, text_col: str, lang_col: str) -> LanguageModel:
    """Fit on about PER_LANGUAGE labelled rows a language; a null label or text is not used."""
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.char_length("text") <= MAX_CHARS) & F.col("text").rlike(r"\p{L}")
    )
    sample = balanced_sample(rows, F.col("key"), "lang", PER_LANGUAGE).select("text", "lang").toPandas()
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], [[0]], [], np.zeros((1 << BITS, 1)), np.zeros(1))
    x = np.concatenate([ngram_frequencies(part) for _, part in batches(list(sample["text"]))])
    label = np.searchsorted(languages, sample["lang"])
    scale = 1 / (x.std(axis=0) + 1e-4)
    center = x.mean(axis=0)
    x = np.hstack([(x - center) * scale / np.sqrt(x.shape[1]), np.ones((len(x), 1), np.float32)]).astype(np.float32)
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    groups: dict[str, list[int]] = {}
    for i, lang in enumerate(languages):
        groups.setdefault(family_of.get(lang, lang), []).append(i)
    families = list(groups.values())
    machines = [fit_machine(x, np.isin(label, members)) for members in families]
    pairs = [pair for members in families for pair in combinations(members, 2)]
    for a, b in pairs:
        rows = (label == a) | (label == b)
        machines.append(fit_machine(x[rows], label[rows] == a))
    w = np.array(machines).T
    weights = w[:-1] * (scale / np.sqrt(len(scale)))[:, None]
    return LanguageModel(languages, families, pairs, weights, w[-1] - center @ weights)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row; ``und`` and 0 where a text has no letters."""

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches(part.column(1)):
                lang, score = model.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, len(texts)), pa.array(lang), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
