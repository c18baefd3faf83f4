"""Toxicity score of texts: a linear model over character n-grams weighted by naive Bayes ratios.

Each n-gram that occurs in a text counts once.  Its value is the log of how much more
often toxic training texts contain it than others do, and logistic regression
learns a weight for each of these values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.samples import fold, labelled_texts
from creditlens.llm.words import GOLDEN, slices, words_of

#: Lengths of the n-grams, in characters; words are joined by single spaces.
SIZES = (5, 6, 8)
#: N-grams are told apart by so many hash values.
_BITS = 20
BUCKETS = 1 << _BITS
#: Fewest training texts with an n-gram, and the least log ratio either way, for it to count.
_LEAST_TEXTS, _LEAST_RATIO = 4, 0.5


class Model(NamedTuple):
    """For each n-gram its ratio times learnt weight, and its ratio squared; the intercept."""

    grams: np.ndarray
    bias: float


def _features(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the distinct hash values of its n-grams."""
    last = np.zeros(BUCKETS, np.int32)
    for lo, hi in slices(texts):
        w = words_of(texts[lo:hi])
        # Each word is followed by a space, each text begins with one.
        sizes, number = np.diff(w.letter_offsets), np.arange(len(w.starts))
        place = number + 1 + np.repeat(np.arange(hi - lo), np.diff(w.offsets))
        chars = np.full(len(w.letters) + len(sizes) + hi - lo + max(SIZES), 32, np.uint64)
        chars[np.arange(len(w.letters)) + np.repeat(place, sizes)] = w.letters
        bounds = w.letter_offsets[w.offsets] + w.offsets + np.arange(hi - lo + 1)
        grams, rolling, known = [], np.zeros(bounds[-1], np.uint64), 0
        for n in SIZES:
            for i in range(known, n):
                rolling = rolling * np.uint64(0x100000001B3) + chars[i : i + len(rolling)]
            grams.append(((rolling * GOLDEN) >> np.uint64(64 - _BITS)).astype(np.int32))
            known = n
        for start, end in zip(bounds[:-1], bounds[1:]):
            found = np.concatenate([g[start : max(start, end - n + 1)] for g, n in zip(grams, SIZES)])
            order = np.arange(len(found), dtype=np.int32)
            last[found] = order
            yield found[last[found] == order]


def fit(texts: list[str], labels: np.ndarray, steps: int = 50, l2: float = 1e-5, rate: float = 0.3) -> Model:
    """Learn from texts and their 0/1 labels; without both classes every text gets their share of ones."""
    y = np.asarray(labels, float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros((BUCKETS, 2), np.float32), 9.0 * (y.mean() * 2 - 1) if len(y) else -9.0)
    rows = list(_features(texts))
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    columns, doc = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
    toxic, clean = (np.bincount(columns, weights=(y == k)[doc], minlength=BUCKETS) for k in (1, 0))
    ratio = np.log((toxic + 1) / (y.sum() + 2)) - np.log((clean + 1) / ((1 - y).sum() + 2))
    ratio[(toxic + clean < _LEAST_TEXTS) | (np.abs(ratio) < _LEAST_RATIO)] = 0
    used = ratio[columns] != 0
    columns, doc = columns[used], doc[used]
    values = ratio[columns]
    length = np.sqrt(1 + np.bincount(doc, weights=values**2, minlength=len(y)))
    values /= length[doc]
    w, bias = np.zeros(BUCKETS), 0.0
    m, v, mb, vb = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    for t in range(1, steps + 1):
        z = np.bincount(doc, weights=values * w[columns], minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        g = np.bincount(columns, weights=values * error[doc], minlength=BUCKETS) + l2 * w
        m, v, mb, vb = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, 0.9 * mb + 0.1 * error.sum(), 0.99 * vb + 0.01 * error.sum() ** 2
        pace = rate * np.sqrt(1 - 0.99**t) / (1 - 0.9**t)
        w -= pace * m / (np.sqrt(v) + 1e-8)
        bias -= pace * mb / (np.sqrt(vb) + 1e-8)
    return Model(np.stack([w * ratio, ratio**2], 1).astype(np.float32), float(bias))


def score(model: Model, texts: list[str]) -> np.ndarray:
    """Probability that each text is toxic."""
    sums = np.array([np.ones(len(f), np.float32) @ model.grams[f] for f in _features(texts)]).reshape(-1, 2)
    z = sums[:, 0] / np.sqrt(1 + sums[:, 1]) + model.bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def toxicity(model: Model, text: str, spark: SparkSession) -> Column:
    """The score of the whole text in column ``text``; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(score(shared.value, part.fillna("").tolist()))

    return scored(F.col(text))


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 1000) -> Model:
    """Fit on at most ``per_class`` toxic and as many other documents, named by ``labels.toxic``."""
    sample = labelled_texts(documents, labels, "toxic", per_class, max_chars=10_000)
    return fit(sample["text"].tolist(), sample["y"].to_numpy())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn(documents, labels.where(fold("doc_id", 5) != 0))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(model, "text", spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
